"""Chat formatting. All turns and attachments are made up for the tests."""

import random
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, regexp_count, spark_partition_id

from casewright.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    format_chats,
    extract_loss_text,
    parse_turns,
    with_text_parts,
)
from casewright.llm.chat_audit import audit_chats
from casewright.sources.tables import create_local_df
from casewright.sources.workspace import stage
from tests.helpers import assert_rows, setting
from tests.llm.corpus import EDGE_CASE_TEXTS, sha256, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string"
PART_STRUCT_DDL = ", ".join(
    f"{name}: {dtype}" for name, dtype in {"kind": "string", **PART_FIELDS}.items()
)
FRAGMENTS = ["<", "/", "turn", ">\n", "&", "lt;", "amp;", "\\", "𐐎"]
FRAGMENTS += ["<image/>", '<turn role="user">']


def make_typed_turns(spark, rows):
    return create_local_df(
        spark, rows, f"{TURN_SCHEMA}, parts array<struct<{PART_STRUCT_DDL}>>"
    )


def make_text_turns(spark, rows):
    turns_df = create_local_df(spark, rows, f"{TURN_SCHEMA}, text string").repartition(
        3
    )
    return with_text_parts(with_conflicting_columns(turns_df))


def expected_digests(conv_id, turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_formats_media_as_ordered_placeholders_with_uris_and_token_counts(
    spark, vocabulary, tokenizer
):
    question = [
        {"kind": "text", "text": "𐐎 See "},
        {"kind": "image", "uri": "cat.png", "width": 1_024, "height": 513},
        {"kind": "audio", "uri": "purr.wav", "seconds": 2.1},
        {"kind": "document", "uri": "vet.pdf", "pages": 3},
    ]
    answer = [{"text": "A cat"}, {"kind": "image", "uri": "crop.png"}, {"text": "."}]
    turns_df = make_typed_turns(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    (chat,) = format_chats(turns_df, vocabulary).collect()
    assert chat.formatted == (
        '<turn role="user">𐐎 See <image/><audio/><document/></turn>\n'
        '<turn role="assistant">A cat<image/>.</turn>\n'
    )
    assert chat.attachments == [
        (24, "image", "cat.png", 4 * 256),
        (32, "audio", "purr.wav", 3 * 25),
        (40, "document", "vet.pdf", 3 * 512),
        (87, "image", "crop.png", 256),
    ]
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["A cat", "."]
    text_parts = [
        '<turn role="user">',
        "𐐎 See ",
        '<turn role="assistant">',
        "A cat",
        ".",
    ]
    n_text_tokens = sum(
        len(tokenizer.encode(part).ids) for part in text_parts + ["</turn>\n"] * 2
    )
    assert (chat.media_tokens, chat.n_tokens) == (2_891, 2_891 + n_text_tokens)


def test_handles_null_and_invalid_parts(spark, vocabulary):
    parts = [
        None,
        {"kind": "text"},
        {"kind": "video", "uri": "v"},
        {"kind": "audio", "seconds": float("nan")},
        {"kind": "image", "width": 2**31 - 1, "height": 2**31 - 1},
        {"kind": "document", "pages": -4},
    ]
    turns_df = make_typed_turns(spark, [(1, 0, "user", parts), (1, 1, None, None)])
    (chat,) = format_chats(
        turns_df, vocabulary, PartVisitor(tokens_per_tile=10)
    ).collect()
    actual = [(attachment.kind, attachment.n_tokens) for attachment in chat.attachments]
    assert actual == [
        ("document", 512),
        ("audio", 25),
        ("image", 160),
        ("document", 512),
    ]
    assert (
        chat.formatted.endswith('</turn>\n<turn role=""></turn>\n')
        and chat.loss_spans == []
    )


def test_escaping_prevents_marker_injection_within_and_across_parts(spark, vocabulary):
    rng = random.Random(1)
    cases = [list(triple) for triple in product(FRAGMENTS, repeat=3)]
    cases += [
        ["".join(rng.choices(FRAGMENTS, k=4)) for _ in range(3)] for _ in range(1_500)
    ]
    rows = [
        (i, 0, "assistant", [{"text": t} for t in texts])
        for i, texts in enumerate(cases)
    ]
    formatted = col("formatted")
    result_df = format_chats(make_typed_turns(spark, rows), vocabulary).select(
        "conv_id",
        regexp_count(formatted, lit("</?(turn|image)")),
        extract_loss_text(formatted, col("loss_spans")),
        inline(parse_turns(formatted)),
    )
    assert_rows(
        result_df,
        [(i, 2, "".join(t), "assistant", "".join(t)) for i, t in enumerate(cases)],
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark, vocabulary):
    ordered_turns = [
        (-1, 'odd"><&', "x"),
        (0, None, None),
        (0, "assistant", "a"),
        (0, "assistant", "b"),
    ]
    ordered_turns += [(1, "assistant", "twice")] * 2 + [(None, "user", "last")]
    rows = [(None, *turn) for turn in reversed(ordered_turns)]
    rows += [(2, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    audit_df = audit_chats(format_chats(make_text_turns(spark, rows), vocabulary))
    expected = [
        expected_digests(None, [turn[1:] for turn in ordered_turns]),
        expected_digests(2, [("assistant", text) for text in EDGE_CASE_TEXTS]),
    ]
    assert_rows(audit_df.select(audit_df.columns[:5]), expected)


def test_splits_long_conversation_into_bounded_segments(spark, vocabulary):
    turns = [
        (min(n, 900), ["assistant", "user"][n >= 950], f"line {n:04d}")
        for n in range(1_000)
    ]
    rows = [(1, *turn) for turn in turns]
    segments_df = format_chats(
        make_text_turns(spark, rows), vocabulary, turns_per_segment=16
    )
    assert segments_df.agg(F.max("n_turns")).first()[0] == 16
    assert audit_chats(segments_df).first()[:5] == expected_digests(
        1, [turn[1:] for turn in turns]
    )


def test_short_conversation_is_one_row_regardless_of_turn_numbers(spark, vocabulary):
    rows = [(1, turn, "user", str(turn)) for turn in (None, 10**12, -5, 511, 512)]
    (chat,) = format_chats(make_text_turns(spark, rows), vocabulary).collect()
    expected_turns = (
        f'<turn role="user">{turn}</turn>\n' for turn in (-5, 511, 512, 10**12, None)
    )
    assert chat.whole and chat.formatted == "".join(expected_turns)


def test_formatting_uses_a_single_shuffle(spark, vocabulary, capsys):
    turns_df = stage(
        make_text_turns(spark, [(1, 0, "user", "hello"), (2, 0, "user", "again")])
    )
    format_chats(turns_df, vocabulary).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_skewed_turn_number_is_split_across_partitions(spark, vocabulary, as_if_large):
    turns = [("assistant", f"line {max(n, 5_000):05d}") for n in range(12_000)]
    rows = [(1, 0, *turn) for turn in reversed(turns)] + [(2, 0, "user", "hello")]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        segments_df = format_chats(
            make_text_turns(spark, rows), vocabulary, turns_per_segment=64
        )
        segments_df = stage(segments_df.withColumn("task", spark_partition_id()))
    turns_per_task = [
        n_turns for _, n_turns in segments_df.groupBy("task").sum("n_turns").collect()
    ]
    assert (
        max(turns_per_task) < len(rows) / 4
        and segments_df.agg(F.max("n_turns")).first()[0] == 64
    )
    audit_df = audit_chats(segments_df)
    expected = [expected_digests(1, turns), expected_digests(2, [("user", "hello")])]
    assert_rows(audit_df.select(audit_df.columns[:5]), expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        audit_chats(format_chats(make_text_turns(spark, []), vocabulary)).collect()
        == []
    )
