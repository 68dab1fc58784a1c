"""Format conversations whose turns are lists of typed content parts.

A visitor renders each part in order: text is escaped, and an image, audio clip or document
becomes a placeholder with a URI and the number of tokens that it will expand to.

    <turn role="user">What is this? <image/></turn>
    <turn role="assistant">A cat.</turn>

Text cannot inject a marker or placeholder, and ``parse_turns`` restores the text exactly.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    floor,
    least,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from casewright.llm.bpe import Encoder, Vocabulary, encoder_udf
from casewright.llm.texts import clean_text
from casewright.operators.joins import attach
from casewright.operators.ordering import ascending, with_row_number
from casewright.sources.workspace import stage

MEDIA_KINDS = ("image", "audio", "document")
PART_FIELDS = {
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURNS_PER_SEGMENT = 512

# Escape a character if it starts a control string, or could once the next part is appended.
_AMPERSAND_ESCAPE_PATTERN = r"&(?=lt;|amp;|[a-z]*+\z)"
_BRACKET_ESCAPE_PATTERN = rf"<(?=/?(?:turn|{'|'.join(MEDIA_KINDS)})|/?[a-z]*+\z)"
_TEXT_ENTITIES = {"&": "&amp;", "<": "&lt;"}
_ROLE_ENTITIES = {**_TEXT_ENTITIES, '"': "&quot;"}
_TURN_PATTERN = r'(?s)<turn role="([^"]*)">(.*?)</turn>\n'
_SEGMENT_KEYS = ("conv_id", "segment")
_TURN_ORDER = ("turn", "role", "parts")


def content_part(kind: str, **fields: Column | str | float) -> Column:
    """Build a content part struct of the given kind. Unspecified ``PART_FIELDS`` are null."""
    values = (
        lit(fields.get(name)).cast(PART_FIELDS[name]).alias(name)
        for name in PART_FIELDS
    )
    return struct(lit(kind).alias("kind"), *values)


def with_text_parts(turns_df: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each turn's ``text`` in a single text part."""
    return turns_df.withColumn("parts", array(content_part("text", text=clean_text())))


@dataclass(frozen=True)
class PartVisitor:
    """Renders a content part as a piece: a struct of kind, content, uri and expanded token count.

    Set the fields or override a method to match a model's encoders. A null kind is treated as text
    and an unknown kind as a document. A missing or invalid size counts as one unit.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    max_tiles: int = 16
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        kind = coalesce(part["kind"], lit("text"))
        return (
            when(kind == "text", self.text(part))
            .when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    def text(self, part: Column) -> Column:
        text = coalesce(make_valid_utf8(part["text"]), lit(""))
        escaped = regexp_replace(text, _AMPERSAND_ESCAPE_PATTERN, "&amp;")
        return _build_piece(
            "text", regexp_replace(escaped, _BRACKET_ESCAPE_PATTERN, "&lt;")
        )

    def image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_units(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        n_tiles = least(tiles_x * tiles_y, lit(self.max_tiles))
        return _build_piece(
            "image", lit("<image/>"), part["uri"], n_tiles * self.tokens_per_tile
        )

    def audio(self, part: Column) -> Column:
        n_tokens = _ceil_units(part["seconds"]) * self.tokens_per_second
        return _build_piece("audio", lit("<audio/>"), part["uri"], n_tokens)

    def document(self, part: Column) -> Column:
        n_tokens = _ceil_units(part["pages"]) * self.tokens_per_page
        return _build_piece("document", lit("<document/>"), part["uri"], n_tokens)


def format_chats(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format turns (conv_id, turn, role, parts) into one row per conversation and segment.

    The output columns are conv_id, segment, whole, n_turns, formatted, loss_spans, attachments,
    media_tokens and n_tokens. Spans (start, length) cover the text parts of ``loss_role``, and
    attachments are (start, kind, uri, n_tokens); both use zero-based code point offsets into
    ``formatted``. ``n_tokens`` is the media token count plus the tokens of each marker and text
    part, encoded separately.

    A conversation of up to ``turns_per_segment`` turns produces one row with ``whole`` set. Longer
    ones are split at turn boundaries to bound row and task size, and can be reassembled in
    ``segment`` order. Turns are sorted by number (nulls last), then by role and parts. Duplicate
    rows are kept. Null ids form one conversation; a null role, parts array or part is treated as
    empty.
    """
    turns_df = turns_df.select(
        "conv_id", "turn", clean_text("role").alias("role"), "parts"
    )
    opening_tag = concat(
        lit('<turn role="'), _replace_all(col("role"), _ROLE_ENTITIES), lit('">')
    )
    pieces = concat(
        array(_build_piece("marker", opening_tag)),
        transform(coalesce("parts", array()), lambda part: visitor.visit(part)),
        array(_build_piece("marker", lit("</turn>\n"))),
    )
    turn_rank = row_number().over(
        Window.partitionBy(*_SEGMENT_KEYS).orderBy(*map(ascending, _TURN_ORDER))
    )
    ranked_df = _with_segments(turns_df, turns_per_segment).withColumn("nth", turn_rank)
    exploded_df = ranked_df.select("*", posexplode(pieces).alias("place", "piece"))
    offset_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy("nth", "place")
    offsets_df = (
        exploded_df.select(*_SEGMENT_KEYS, "whole", "nth", "role", "place", "piece.*")
        .withColumn("length", length("content").cast("long"))
        .withColumn("start", F.sum("length").over(offset_window) - col("length"))
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct("start", *fields))))

    is_non_empty = col("length") > 0
    is_media = col("kind").isin(*MEDIA_KINDS)
    is_loss_target = is_non_empty & (col("kind") == "text") & (col("role") == loss_role)
    segments_df = offsets_df.groupBy(*_SEGMENT_KEYS).agg(
        bool_and("whole").alias("whole"),
        count_if(col("place") == 0).alias("n_turns"),
        array_join(collect_sorted(is_non_empty, "content")["content"], "").alias(
            "formatted"
        ),
        collect_sorted(is_loss_target, "length").alias("loss_spans"),
        collect_sorted(is_media, "kind", "uri", "n_tokens").alias("attachments"),
        coalesce(F.sum("n_tokens"), lit(0)).alias("media_tokens"),
        collect_list(when(~is_media, col("content"))).alias("texts"),
    )
    # Apply the Python UDF last: Spark loses track of partitioning after it and would shuffle again.
    text_tokens = encoder_udf(turns_df.sparkSession, vocabulary, "long", _count_tokens)(
        "texts"
    )
    return segments_df.withColumn("n_tokens", col("media_tokens") + text_tokens).drop(
        "texts"
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted segment into unescaped (role, text) structs, dropping placeholders."""

    def parse_turn(role: Column, content: Column) -> Column:
        text = regexp_replace(content, f"<(?:{'|'.join(MEDIA_KINDS)})/>", "")
        return struct(
            _unescape(role, _ROLE_ENTITIES).alias("role"),
            _unescape(text, _TEXT_ENTITIES).alias("text"),
        )

    return zip_with(
        *(regexp_extract_all(formatted, lit(_TURN_PATTERN), i) for i in (1, 2)),
        parse_turn,
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return _unescape(
            substr(formatted, span["start"] + 1, span["length"]), _TEXT_ENTITIES
        )

    return array_join(transform(loss_spans, extract_span), "")


def _with_segments(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``whole`` and ``segment`` (stretch, part), with at most ``max_turns`` turns per segment.

    Long conversations are bucketed by turn number (``stretch``), which needs no sort. Only buckets
    oversized by duplicate or null turn numbers need a distributed sort to split them (``part``).
    """

    def find_oversized_groups(rows: DataFrame, *keys: str) -> DataFrame:
        return stage(rows.groupBy(*keys).count().where(col("count") > max_turns))

    within_limit = col("count").isNull()
    # Turns with a null number go in the last bucket.
    turn_bucket = coalesce(floor(col("turn") / max_turns), lit(2**63 - 1))
    bucket = when(within_limit, 0).otherwise(turn_bucket).alias("stretch")
    segment = struct(bucket, lit(0).cast("long").alias("part"))
    with_counts_df = attach(
        turns_df,
        find_oversized_groups(turns_df, "conv_id"),
        ["conv_id"],
        "count",
        "left",
    )
    bucketed_df = with_counts_df.withColumns(
        {"whole": within_limit, "segment": segment}
    ).drop("count")
    oversized_df = find_oversized_groups(bucketed_df.where("NOT whole"), *_SEGMENT_KEYS)
    if oversized_df.isEmpty():
        return bucketed_df
    flagged_df = attach(bucketed_df, oversized_df, _SEGMENT_KEYS, "count", "left")
    ranked_df = with_row_number(
        stage(flagged_df.where(~within_limit)), ["conv_id", *_TURN_ORDER]
    )
    part = expr(f"(row_no - 1) DIV {max_turns}")
    split_df = ranked_df.withColumn("segment", col("segment").withField("part", part))
    return (
        flagged_df.where(within_limit)
        .select(bucketed_df.columns)
        .union(split_df.select(bucketed_df.columns))
    )


def _count_tokens(encoder: Encoder, rows: pa.Array) -> pa.Array:
    counts = (
        map(encoder.count, map(encoder.split, texts)) for texts in rows.to_pylist()
    )
    return pa.array(map(sum, counts), pa.int64())


def _build_piece(
    kind: str,
    content: Column,
    uri: Column | None = None,
    n_tokens: Column | None = None,
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        content.alias("content"),
        lit(uri).cast("string").alias("uri"),
        lit(n_tokens).cast("long").alias("n_tokens"),
    )


def _ceil_units(size: Column) -> Column:
    """Round ``size`` up to whole units, defaulting to 1 if it is null or out of range."""
    return when(size.between(1, 2**31), ceil(size)).otherwise(1)


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _unescape(text: Column, entities: dict[str, str]) -> Column:
    return _replace_all(
        text, {entity: char for char, entity in reversed(entities.items())}
    )
