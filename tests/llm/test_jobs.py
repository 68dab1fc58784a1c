"""Test the built-in jobs and pipeline on sample tables, and the pipeline stages on edge cases."""

import zlib

import pandas as pd
import pytest

import corpus_pipeline
from casewright.llm import jobs, jobs_sql
from casewright.llm.__main__ import main
from casewright.sources.tables import read_table
from casewright.sources.workspace import stage
from tests.helpers import assert_matches_sql, assert_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sha256,
    table,
    with_conflicting_columns,
    words,
)


def read_texts_by_id(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.quality_rule_verdicts, jobs_sql.QUALITY_RULE_VERDICTS),
        (jobs.exact_copy_groups, jobs_sql.EXACT_COPY_GROUPS),
    ],
    ids=["rules", "copies"],
)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, job, sql, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_language_model_beats_unigram_baseline_on_holdout(spark, sample_dir):
    scores_df = jobs.language_model_scores(spark, sample_dir)
    holdout_ids = [
        i for i in read_texts_by_id(sample_dir) if zlib.crc32(str(i).encode()) % 7 == 2
    ]
    sql = f"WITH held_out_ids AS (FROM unnest({holdout_ids})) FROM ({jobs_sql.UNIGRAM_SCORES})"
    assert_matches_sql(scores_df.drop("score", "perplexity"), sql, sample_dir)
    holdout_scores = scores_df.where("held_out").toPandas()
    assert (holdout_scores.score > holdout_scores.base_score).mean() > 0.9


def test_token_ids_and_counts_match_tokenizers_library(
    spark, small_dir, tokenizer, workspace
):
    texts = read_texts_by_id(small_dir)
    ids = {i: tokenizer.encode(text).ids for i, text in texts.items()}
    expected = [
        (i, len(ids[i]), sha256(",".join(map(str, ids[i]))), sha256(texts[i]))
        for i in ids
    ]
    assert_rows(jobs.bpe_round_trip(spark, small_dir), expected)
    main(["count_document_tokens", "--data", small_dir, "--output", workspace.root])
    counts_df = workspace.read("count_document_tokens").drop("token_tree")
    assert_rows(counts_df, [row[:2] for row in expected])


def test_classifiers_separate_low_quality_and_toxic_text_from_clean_text(
    spark, sample_dir
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet").rename(
        columns={"toxic": "flagged"}
    )
    predictions = labels.merge(jobs.quality_grades(spark, sample_dir).toPandas())
    predictions = predictions.merge(jobs.toxicity_grades(spark, sample_dir).toPandas())
    high_quality = predictions[predictions.quality == 1]
    assert (
        high_quality.kept.mean() > 0.99
        and predictions.kept[predictions.quality == 0].mean() < 0.05
    )
    assert high_quality.toxic[high_quality.flagged == 1].mean() > 0.95
    assert predictions.toxic[predictions.flagged == 0].mean() < 0.01


def test_formats_one_row_per_conversation(spark, small_dir):
    turn_counts_df = (
        read_table(spark, small_dir, "conversations").groupBy("conv_id").count()
    )
    chats_df = jobs.formatted_conversations(spark, small_dir)
    assert collect_sorted(chats_df.select("conv_id", "n_turns")) == collect_sorted(
        turn_counts_df
    )


def test_each_stage_transforms_previous_stage_output(
    spark, sample_dir, tokenizer, monkeypatch
):
    results = [read_table(spark, sample_dir, "documents")]

    def stage_and_record(df):
        results.append(stage(df))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "stage", stage_and_record)
    corpus_pipeline.run(spark, sample_dir)
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = (
        result.toPandas() for result in results
    )
    assert (
        set(raw.doc_id)
        > set(filtered.doc_id)
        > set(exact_deduped.doc_id)
        > set(near_deduped.doc_id)
    )
    assert (
        len(exact_deduped)
        == filtered.text.map(lambda text: "".join(words(text))).nunique()
    )

    def compute_source_size_std(docs):
        return (
            docs.text.map(lambda text: len(words(text)))
            .groupby(docs.source)
            .sum()
            .std()
        )

    assert set(mixed.doc_id) < set(near_deduped.doc_id) and compute_source_size_std(
        mixed
    ) < 0.7 * compute_source_size_std(near_deduped)
    assert sorted(encoded.doc_id) == sorted(mixed.doc_id) and encoded.round_trips.all()
    texts = read_texts_by_id(sample_dir)
    assert all(
        list(r.ids) == tokenizer.encode(texts[r.doc_id]).ids
        for r in encoded.itertuples()
    )


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, small_dir):
    rows = [(-1 - i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "twice", None)
    ] * 2
    docs = with_conflicting_columns(table(spark, rows))
    row_counts = []
    input_dtypes = docs.dtypes
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(stage_fn(spark, docs, small_dir))
        row_counts.append(docs.count())
    assert row_counts == [12, 9, 9, 9, 9] and docs.where("NOT round_trips").isEmpty()


def test_stages_handle_empty_input(spark, small_dir):
    docs = documents(spark, [])
    for _, stage_fn in corpus_pipeline.STAGES:
        docs = stage(stage_fn(spark, docs, small_dir))
    assert docs.collect() == []
