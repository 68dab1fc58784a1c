"""Test exact deduplication against a reference that groups by text, ignoring ASCII whitespace."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from casewright.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    sha256,
    table,
    with_conflicting_columns,
    words,
)


def expected_dedup_results(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups["".join(words(text))].append((-len(text or ""), doc_id is None, doc_id))
    for normalized_text, group in groups.items():
        ids = [
            doc_id
            for *_, doc_id in sorted(group, key=lambda row: (*row[:2], row[2] or 0))
        ]
        yield from (
            (i, ids[0], len(ids), rank == 0, sha256(normalized_text))
            for rank, i in enumerate(ids)
        )


@pytest.fixture(scope="module")
def rows():
    long_text = generate_prose(random.Random(1), 5_000)
    texts = EDGE_CASE_TEXTS * 2 + [
        long_text,
        long_text.replace("\n", "\r\n"),
        long_text + "x",
        "X" + long_text[1:],
        "One",
    ]
    texts += ["a b", "ab", "b a", "a\u00a0b"] + ["hot"] * 40
    duplicate_rows = [(900, "same", "s")] * 3 + [
        (None, "same", "s"),
        (None, "no id", "s"),
    ] * 2
    return (
        [(i, text, None) for i, text in enumerate(texts)]
        + duplicate_rows
        + [(3, "other", "s")]
    )


def test_duplicate_groups_and_retained_rows_match_reference(spark, rows):
    result_df = find_exact_duplicates(with_conflicting_columns(table(spark, rows)))
    assert_rows(result_df.drop("recipe", "text_key"), expected_dedup_results(rows))


def test_keeps_one_full_row_per_group_with_salted_joins(spark, rows, as_if_large):
    docs = with_conflicting_columns(table(spark, rows))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual = [
        (row.doc_id, sha256("".join(words(row.text)))) for row in deduped_df.collect()
    ]
    expected = [
        (i, digest)
        for i, _, _, is_kept, digest in expected_dedup_results(rows)
        if is_kept
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_widens_chunk_ids_on_collision(spark):
    result_df = find_exact_duplicates(
        documents(spark, [f"text {n % 600}" for n in range(700)]), id_bytes=1
    )
    assert result_df.where("kept").count() == 600
    assert len(result_df.first().recipe[0]) > 1


@pytest.mark.parametrize("shift", [0, 0x400, 0x4E00], ids=["latin", "cyrillic", "han"])
def test_insertion_changes_only_nearby_chunks(spark, shift):
    text = "".join(
        chr(ord(c) + shift) for c in generate_prose(random.Random(2), 20_000)
    )
    docs = documents(spark, [text, text[:100] + "new" + text[100:]]).orderBy("doc_id")
    (original_chunks,), (edited_chunks,) = docs.select(
        content_defined_chunks(col("text"))
    ).collect()
    assert "".join(original_chunks).encode("latin-1") == text.encode()
    assert max(map(len, original_chunks)) <= MAX_CHUNK_BYTES
    assert (
        len(set(original_chunks) - set(edited_chunks)) <= 3 < len(original_chunks) / 20
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
