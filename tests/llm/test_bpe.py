"""Test BPE encoding, decoding and incremental token counting against the tokenizers library."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct, when

from casewright.llm.bpe import (
    Encoder,
    Vocabulary,
    decode,
    encode,
    encode_with_round_trip_check,
)
from casewright.llm.token_counts import (
    EDITS_SCHEMA,
    apply_edit_log,
    apply_edits,
    count_tokens,
)
from casewright.sources.tables import create_local_df
from casewright.sources.workspace import stage
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)

# Fragments that tokenize differently when concatenated.
FRAGMENTS = [" ", "  ", "\n", "'", "l", "ll", "s", "re", "1", "!", "é", "🙂", "a"]
FRAGMENTS += ["<|endof", "text|>"]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def encode_to_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text() | st.text("aein=-0 ") | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)
def test_encoder_matches_reference_on_arbitrary_text(encoder, tokenizer, text):
    assert encoder.ids(encoder.split(text)).tolist() == encode_to_ids(tokenizer, text)


def test_encoder_matches_reference_on_separate_and_concatenated_tokens(
    encoder, tokenizer, vocabulary
):
    token_strings = [token.decode(errors="ignore") for token in vocabulary.tokens]
    for text in ("\n".join(token_strings), "".join(token_strings).replace(" ", "")):
        assert encoder.ids(encoder.split(text)).tolist() == encode_to_ids(
            tokenizer, text
        )


def test_encoder_matches_reference_on_recent_unicode_characters(encoder, tokenizer):
    for code_point in [*range(0x2000), *range(0x10000, 0x33500, 97)]:
        text = "a{0}'s 1{0}'ll!{0}\n".format(chr(code_point))
        assert encoder.ids(encoder.split(text)).tolist() == encode_to_ids(
            tokenizer, text
        )


def test_edge_case_and_duplicate_rows_round_trip(spark, vocabulary, tokenizer):
    rows = [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "twice", None)
    ] * 2
    docs = with_conflicting_columns(table(spark, rows))
    decoded_df = decode(encode(docs, vocabulary), vocabulary)
    assert decoded_df.columns == docs.columns
    expected = [
        (i, len(encode_to_ids(tokenizer, t)), encode_to_ids(tokenizer, t), t or "")
        for i, t, _ in rows
    ]
    assert_rows(decoded_df.select("doc_id", "n_tokens", "ids", "decoded"), expected)
    checked_df = encode_with_round_trip_check(docs, vocabulary).select(
        "doc_id", "n_tokens", "ids", "round_trips"
    )
    assert_rows(checked_df, [(*row[:3], True) for row in expected])


def test_decode_matches_reference_on_invalid_utf8_and_unknown_ids(
    spark, vocabulary, tokenizer
):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(100, 256), 50_256, 60_000], k=8) for _ in range(200)
    ]
    ids_df = create_local_df(
        spark, enumerate([*id_lists, None, [None, -1, 64]]), "n int, ids array<int>"
    )
    texts = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert_rows(decode(ids_df, vocabulary).drop("ids"), enumerate([*texts, "", "a"]))


def test_special_token_matching_can_be_disabled():
    encoder = Encoder(Vocabulary.load(match_specials=False))
    assert 50_256 not in encoder.ids(encoder.split("<|endoftext|>"))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_counts_stay_exact_across_two_edit_logs(spark, vocabulary, tokenizer):
    rng = random.Random(2)

    def generate_text(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = [generate_text(400) for _ in range(300)] + EDGE_CASE_TEXTS
    counts_df = stage(
        count_tokens(with_conflicting_columns(documents(spark, texts)), vocabulary)
    )
    for edits_per_pass in (1_000, 15):
        expected_counts = [
            (i, len(encode_to_ids(tokenizer, text))) for i, text in enumerate(texts)
        ]
        assert_rows(counts_df.select("doc_id", "n_tokens"), expected_counts)
        edit_log, texts = [], [text or "" for text in texts]
        for sequence in range(6_000):
            i, length = rng.randrange(len(texts)), rng.choice([0, 0, 1, 2, 5, 150])
            start = rng.randint(0, len(texts[i]))
            replacement = generate_text(rng.choice([0, 1, 1, 2, 200]))
            texts[i] = texts[i][:start] + replacement + texts[i][start + length :]
            edit_log.append((i, sequence, start, length, replacement))
        rng.shuffle(edit_log)
        schema = "doc_id long, sequence int, start int, length int, replacement string"
        edit_log = create_local_df(
            spark, [*edit_log, (None, 0, 0, 0, "x"), (-1, 0, 0, 0, "x")], schema
        )
        columns = counts_df.columns
        counts_df = apply_edit_log(counts_df, edit_log, vocabulary, edits_per_pass)
        assert counts_df.columns == columns
    expected = [
        (i, text, len(encode_to_ids(tokenizer, text))) for i, text in enumerate(texts)
    ]
    assert_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)


def test_small_edit_reencodes_incrementally_without_shuffle(spark, vocabulary):
    docs = stage(documents(spark, [generate_prose(random.Random(3), 50_000)]))
    edit = array(struct(lit(150_000), lit(3), lit("new words")))
    edited_df = apply_edits(
        count_tokens(docs, vocabulary).withColumn("edits", edit), vocabulary
    )
    assert 0 < edited_df.first().reencoded_chars < 400
    assert "Exchange" not in get_physical_plan(edited_df)


def test_handles_edge_case_edits_and_null_token_trees(spark, vocabulary):
    cases = [
        (None, "a b c"),
        ([None, {"start": None, "length": 1, "replacement": "x"}], "a b c"),
        ([{"start": 99, "length": 5, "replacement": " d"}], "a b c d"),
        ([{"start": -2, "length": 4, "replacement": None}], "b c"),
        ([{"start": 1, "length": None, "replacement": " x"}], "a x b c"),
        ([{"start": 0, "length": 99, "replacement": ""}], ""),
    ]
    rows = [(i, "a b c", edits) for i, (edits, _) in enumerate(cases)]
    docs = create_local_df(spark, rows, f"n int, text string, edits {EDITS_SCHEMA}")
    counts_df = count_tokens(docs, vocabulary)
    counts_df = counts_df.withColumn(
        "token_tree", when(col("n") % 2 == 0, col("token_tree"))
    )
    expected = [(i, text, len(text.split())) for i, (_, text) in enumerate(cases)]
    assert_rows(
        apply_edits(counts_df, vocabulary).select("n", "text", "n_tokens"), expected
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    docs = documents(spark, [])
    assert decode(encode(docs, vocabulary), vocabulary).collect() == []
    counts_df = count_tokens(docs, vocabulary).withColumn("edits", lit(None))
    assert apply_edits(counts_df, vocabulary).collect() == []
