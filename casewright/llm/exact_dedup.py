"""Exact deduplication by content-defined chunk recipes, in built-in functions only.

A text is cut into chunks at places that its own bytes choose, and each chunk gets an identifier.
The ordered identifiers are the text's recipe, and texts are equal exactly when their recipes are.
Only recipes are grouped and joined. The bytes of a chunk move once at most, to verify that its
identifier stands for nothing else, and only if it belongs to a recipe that occurs twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    explode,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sha2,
    struct,
    substring,
    transform,
    when,
)

from casewright.llm.texts import text_key, clean_text
from casewright.llm.verdicts import filter_documents
from casewright.operators.joins import attach
from casewright.sources.workspace import stage

MIN_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 4_096

_WHITESPACE = " \t\n\v\f\r"
# A chunk ends where a sliding window hashes to this value. The hash is the low two bits of every
# twelfth byte, which can all be the last byte of a character whether it takes 1, 2, 3 or 4.
_BOUNDARY_HASH = (1, 2, 0, 3)
_STRIDE = 12
_DIGEST_BYTES = 32


def find_exact_duplicates(docs: DataFrame, id_bytes: int = 12) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256, recipe, text_key.

    Texts are equal if they are identical once spaces, tabs and line breaks are deleted, so null,
    empty and blank texts form one group. ``text_sha256`` digests that form, and ``text_key`` the
    original. The row with the most code points stays, then the one with the smallest doc_id, null
    last. Repeated rows count as copies, and exactly one row of every group is kept.

    Identifiers have ``id_bytes`` bytes. Should one stand for two chunks, they are widened.
    """
    while True:
        recipes = stage(_build_chunk_recipes(docs, id_bytes))
        claim = struct(-col("n_chars"), isnull("doc_id"), "doc_id", "text_key", "row")
        groups = stage(
            recipes.groupBy("recipe")
            .agg(count("*").alias("group_size"), F.min(claim).alias("keeper"))
            .where("group_size > 1")
            .withColumns(
                {"keep_id": col("keeper.doc_id"), "keep_row": col("keeper.row")}
            )
            .drop("keeper")
        )
        if _chunk_ids_are_collision_free(docs, groups, id_bytes):
            break
        if id_bytes >= _DIGEST_BYTES:
            raise RuntimeError("two different chunks have the same SHA-256")
        id_bytes *= 2
    alone = col("group_size").isNull()
    return attach(recipes, groups, ["recipe"], "group_size", "left").select(
        "doc_id",
        when(alone, col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (alone | (col("row") == col("keep_row"))).alias("kept"),
        "text_sha256",
        "recipe",
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that ``find_exact_copies`` keeps, with their own columns only."""
    return filter_documents(docs, find_exact_duplicates(docs))


def content_defined_chunks(text: Column) -> Column:
    """The UTF-8 bytes of a text in chunks, one character per byte.

    A border depends on the bytes just before it, so an edit changes only the chunks around it.
    """
    classes = (
        "".join(f"\\x{byte:02x}" for byte in range(bits, 256, 4))
        for bits in _BOUNDARY_HASH
    )
    border = f".{{{_STRIDE - 1}}}".join(f"[{members}]" for members in classes)
    window = 1 + _STRIDE * (len(_BOUNDARY_HASH) - 1)
    shortest = MIN_CHUNK_BYTES - window
    longest = MAX_CHUNK_BYTES - window
    pattern = f"(?s).{{{shortest},{longest}}}?{border}|.{{1,{MAX_CHUNK_BYTES}}}"
    return regexp_extract_all(
        decode(text.cast("binary"), "ISO-8859-1"), lit(pattern), 0
    )


def _normalise_whitespace(text: Column) -> Column:
    for blank in _WHITESPACE:
        text = replace(text, lit(blank))
    return text


def _chunk_id(chunk: Column, id_bytes: int) -> Column:
    return substring(text_key(chunk), 1, id_bytes)


def _build_chunk_recipes(docs: DataFrame, id_bytes: int) -> DataFrame:
    texts = docs.select("doc_id", clean_text().alias("text"))
    chunks = content_defined_chunks(col("normalised"))
    return texts.withColumn("normalised", _normalise_whitespace(col("text"))).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        length("text").alias("n_chars"),
        text_key(col("text")).alias("text_key"),
        sha2("normalised", 256).alias("text_sha256"),
        transform(chunks, lambda chunk: _chunk_id(chunk, id_bytes)).alias("recipe"),
    )


def _chunk_ids_are_collision_free(
    docs: DataFrame, groups: DataFrame, id_bytes: int
) -> bool:
    """Whether each identifier in a repeated recipe stands for one run of bytes only."""
    uses = groups.select(explode("recipe").alias("identifier"), "group_size")
    relied_on = stage(uses.groupBy("identifier").agg(F.sum("group_size").alias("uses")))
    chunk = explode(content_defined_chunks(_normalise_whitespace(clean_text()))).alias(
        "chunk"
    )
    named = docs.select(chunk).withColumn(
        "identifier", _chunk_id(col("chunk"), id_bytes)
    )
    store = attach(named, relied_on, ["identifier"], "uses").select(
        "identifier", "chunk"
    )
    return store.distinct().groupBy("identifier").count().where("count > 1").isEmpty()
