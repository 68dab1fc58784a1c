"""Tests that streaming matches batch results regardless of batching, arrival order or restarts."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col, count

from casewright.models.catalog import ModelCatalog
from casewright.plans.loading_sql import REJECTED_RECORDS
from casewright.sources.files import FileSystemClient
from casewright.sources.tables import create_local_df, read_table, stream_table
from casewright.sources.workspace import Workspace
from casewright.streaming import jobs, jobs_sql
from casewright.streaming.confusion import IncrementalConfusionMatrix
from casewright.streaming.sinks import (
    append_to_table,
    await_queries,
    overwrite_table_per_batch,
    create_aggregation_session,
)
from tests import odd_tables
from tests.helpers import assert_matches_sql, assert_rows, collect_sorted, work_done

PREDICTIONS_SCHEMA = (
    "id long, model_name string, predicted_value int, probability double"
)


def simulate_file_arrivals(source_dir, data_dir, table, parts=3):
    """Write the table's shuffled rows as `parts` files, yielding the data directory after each."""
    shutil.copytree(
        source_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    rows = odd_tables.make_edge_case_tables()[table]
    random.Random(2).shuffle(rows)
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir()
    for part in range(parts):
        odd_tables.write_table(
            table_dir / f"part-{part}.parquet", table, rows[part::parts]
        )
        yield str(data_dir)


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (jobs.stream_daily_load_report, "unlabelled_lines", jobs_sql.DAILY_LOAD_LOG),
        (jobs.stream_numeric_profile, "new_passengers", jobs_sql.NEW_CASE_PROFILE),
        (
            jobs.stream_outcome_crosstab,
            "passengers",
            jobs_sql.OUTCOMES_BY_CLASS_AND_SEX,
        ),
        (jobs.stream_confusion_matrix, "past_predictions", jobs_sql.CONFUSION_MATRICES),
    ],
    ids=["load report", "profile", "crosstab", "confusion"],
)
def test_aggregation_recovers_from_failures_before_and_after_write(
    spark, odd_dir, tmp_path, workspace, monkeypatch, job, table, sql
):
    original_replace = Workspace.replace

    def fail_before_write(*args, **kwargs):
        raise OSError("a stop made up for the test")

    def fail_after_write(*args, **kwargs):
        original_replace(*args, **kwargs)
        fail_before_write()

    failures = [None, fail_before_write, fail_after_write]
    for data_dir, failure in zip(
        simulate_file_arrivals(odd_dir, tmp_path / "data", table), failures
    ):
        if failure:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Workspace, "replace", failure)
                job(spark, data_dir, workspace.root)
        assert_matches_sql(job(spark, data_dir, workspace.root), sql, data_dir)
    assert_matches_sql(job(spark, data_dir, workspace.root), sql, data_dir)


def test_each_line_is_loaded_or_rejected_exactly_once(
    spark, odd_dir, tmp_path, workspace
):
    for data_dir in simulate_file_arrivals(
        odd_dir, tmp_path / "data", "labelled_lines"
    ):
        jobs.stream_load_labelled(spark, data_dir, workspace.root)
    loaded_df = jobs.stream_load_labelled(spark, data_dir, workspace.root)
    assert_matches_sql(loaded_df, jobs_sql.LOADED_LABELLED, data_dir)
    sql = f"SELECT * EXCLUDE (input_name) FROM ({REJECTED_RECORDS}) WHERE input_name = 'labelled'"
    assert_matches_sql(workspace.read("streamed_labelled_rejects"), sql, data_dir)


def test_uncommitted_files_from_failed_batch_are_ignored(spark, tmp_path, workspace):
    spark.range(0, 400, numPartitions=4).write.parquet(
        str(tmp_path / "numbers.parquet")
    )
    stream_df = stream_table(spark, str(tmp_path), "numbers", files_per_batch=2)
    failing_df = stream_df.where(assert_true(col("id") != 399).isNull())
    with pytest.raises(StreamingQueryException):
        await_queries(append_to_table(failing_df, workspace, "copy"))
    await_queries(append_to_table(stream_df, workspace, "copy"))
    assert_rows(workspace.read("copy"), zip(range(400)))


def test_restarted_stream_scores_with_same_model(spark, odd_dir, tmp_path, workspace):
    for data_dir in simulate_file_arrivals(
        odd_dir, tmp_path / "data", "new_passengers", parts=2
    ):
        streamed_df = jobs.stream_score_new_cases(spark, data_dir, workspace.root)
    assert workspace.superseded() == []
    forest = ModelCatalog(workspace).load("RF_MODEL_FULL")
    batch_df = forest.predict(read_table(spark, data_dir, "new_passengers"))
    assert collect_sorted(streamed_df) == collect_sorted(
        batch_df.select(streamed_df.columns)
    )


def test_running_stream_processes_new_files(spark, tmp_path, workspace):
    source_dir = str(tmp_path / "numbers.parquet")
    spark.range(3).write.parquet(source_dir)
    stream_df = stream_table(
        create_aggregation_session(spark), str(tmp_path), "numbers"
    )
    count_df = stream_df.agg(count("*").alias("n"))
    query = overwrite_table_per_batch(
        count_df, workspace, "total", interval="100 milliseconds"
    )
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        for expected in (3, 7):
            query.processAllAvailable()
            assert_rows(workspace.read("total"), [(expected,)])
            spark.range(0, 4, numPartitions=1).write.parquet(source_dir, mode="append")
    finally:
        query.stop()


@pytest.mark.parametrize("cases_per_bucket", [1, 100])
def test_late_higher_ranked_prediction_updates_confusion_matrix(
    spark, workspace, cases_per_bucket
):
    labels_df = create_local_df(spark, [(1, 1), (1, 1), (2, 0)], "id long, label int")
    confusion = IncrementalConfusionMatrix(
        labels_df, "id", "label", workspace, cases_per_bucket
    )
    batches = [
        ([(1, "m", 0, 0.6), (2, "m", 1, 0.7)], [("m", 1, 0, 2), ("m", 0, 1, 1)]),
        ([(1, "m", 1, 0.9), (2, "m", 0, 0.6)], [("m", 1, 1, 2), ("m", 0, 1, 1)]),
        ([(1, "m", 0, 0.8), (2, "m", 0, 0.7)], [("m", 1, 1, 2), ("m", 0, 0, 1)]),
    ]
    for batch_id, (predictions, expected) in enumerate(batches):
        confusion.apply_batch(
            create_local_df(spark, predictions, PREDICTIONS_SCHEMA), batch_id
        )
        assert_rows(confusion.matrices(), expected)
    assert_rows(confusion.best_predictions(), [("m", 1, 1, 0.9), ("m", 2, 0, 0.7)])


def test_per_batch_io_does_not_grow_with_batch_count(spark, workspace, monkeypatch):
    labels_df = spark.range(4_000).select(
        "id", (col("id") % 2).cast("int").alias("label")
    )
    confusion = IncrementalConfusionMatrix(
        labels_df, "id", "label", workspace, cases_per_bucket=200
    )
    original_names_in = FileSystemClient.names_in
    listed_names = []
    costs = []

    def record_listing(fs, directory):
        listed_names.extend(names := original_names_in(fs, directory))
        return names

    monkeypatch.setattr(FileSystemClient, "names_in", record_listing)
    for batch_id in range(12):
        listed_names.clear()
        predictions = [(batch_id, f"model {n}", 1, 0.9) for n in range(100)]
        with work_done(spark) as metrics:
            confusion.apply_batch(
                create_local_df(spark, predictions, PREDICTIONS_SCHEMA), batch_id
            )
        costs.append((metrics["rows_read"], len(listed_names)))
    rows_read, listing_sizes = zip(*costs[2:])
    assert (
        max(rows_read) < 1.25 * min(rows_read) < 4_000 / 2
        and len(set(listing_sizes)) == 1
    )
    assert_rows(
        confusion.matrices().drop("model_name").distinct(), [(0, 1, 6), (1, 1, 6)]
    )
    active_files = workspace.read("case_standings").inputFiles()
    assert not [
        file for file in active_files for path in workspace.superseded() if path in file
    ]
