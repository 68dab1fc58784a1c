"""Tests for data skew handling, large-input code paths and physical query plans."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, nullifzero, spark_partition_id, when

from casewright.models.preparation import Preparation
from casewright.operators import joins
from casewright.operators.audit import audit_imputation
from casewright.operators.copies import repeat_rows
from casewright.operators.lookup import Lookup
from casewright.operators.ordering import with_row_number
from casewright.plans import (
    evaluation,
    exploration,
    loading,
    preparation,
    profiling,
    scoring,
)
from casewright.sources.tables import create_local_df, read_table, stream_table
from casewright.sources.workspace import stage
from casewright.streaming.sinks import append_to_table, await_queries
from tests.helpers import (
    assert_rows,
    max_partition_size,
    get_physical_plan,
    collect_sorted,
    setting,
)


@pytest.fixture
def without_shortcuts(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def test_repeat_rows_distributes_skewed_row_across_partitions(spark):
    counts = [("hot", 100_001), ("edge", 1_000), ("cold", 1), ("none", 0)]
    repeated_df = repeat_rows(
        create_local_df(spark, counts, "k string, n long"), "n", batch=1_000
    )
    assert_rows(repeated_df.groupBy("k").count(), counts[:3])
    assert (
        max_partition_size(repeated_df)
        <= 100_001 / spark.sparkContext.defaultParallelism + 2_000
    )


def test_row_numbers_are_consecutive_with_skewed_sort_key(spark, without_shortcuts):
    key = when(col("id") % 4 == 0, nullifzero(col("id") % 1_000)).otherwise(500)
    df = spark.range(0, 20_000, numPartitions=16).select(key.alias("k"))
    numbered_df = with_row_number(df, ["k"], falling=["k"])
    keys = [k for (k,) in reversed(collect_sorted(df))]
    assert collect_sorted(numbered_df) == list(enumerate(keys, start=1))
    assert max_partition_size(numbered_df) < 20_000 / 3
    assert get_physical_plan(with_row_number(df, ["k"])).count("Exchange") == 1


def test_sorted_table_preserves_order_across_files(spark, sample_dir, workspace):
    files = sorted(
        loading.sort_cases_to_table(spark, sample_dir, workspace.root).inputFiles()
    )
    row_numbers = [
        n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1 and row_numbers == list(range(1, len(row_numbers) + 1))


def test_row_numbers_are_correct_after_task_retry(spark, without_shortcuts):
    def fail_once(batches):
        yield from batches
        task = TaskContext.get()
        if task.partitionId() == 1 and task.attemptNumber() == 0:
            raise OSError("a task failure made up for the test")

    df = spark.range(0, 5_000, numPartitions=4).mapInArrow(fail_once, "id long")
    assert collect_sorted(with_row_number(df, ["id"])) == [
        (n + 1, n) for n in range(5_000)
    ]


def test_large_lookup_join_avoids_skew_from_hot_and_null_keys(spark, without_shortcuts):
    entries = [("long", f"k{n}", n, 1) for n in range(500)] + [("short", "k1", -1, 1)]
    schema = "column_name string, key string, value int, n_rows long"
    lookup = Lookup(create_local_df(spark, entries, schema), 3)
    keys = [[f"k{n % 700}", "k1", "unseen", None][n % 4] for n in range(8_000)]
    df = create_local_df(spark, zip(keys), "k string").repartition(64)
    joined_df = lookup.attach(df, {"a": ("long", col("k")), "b": ("short", col("k"))})
    large_mapping = {key: value for _, key, value, _ in entries[:-1]}
    assert_rows(
        joined_df, [(k, large_mapping.get(k), -1 if k == "k1" else None) for k in keys]
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max_partition_size(joined_df) < 8_000 / 4


@pytest.mark.parametrize("hot", ["k1", "unseen"])
def test_skewed_category_in_stream_is_distributed_across_partitions(
    spark, tmp_path, workspace, without_shortcuts, hot
):
    def make_skewed_df(hot_key):
        other_keys = concat(lit("k"), col("id") % 4_000)
        keys = when(col("id") % 2 == 0, hot_key).otherwise(other_keys).alias("k")
        return spark.range(0, 80_000, numPartitions=1).select("id", keys)

    Preparation.learn(make_skewed_df("k1"), ["k"]).save(spark, str(tmp_path / "model"))
    preprocessor = Preparation.load(spark, str(tmp_path / "model"))
    make_skewed_df(hot).write.parquet(str(tmp_path / "new.parquet"))
    indexed_df = preprocessor.for_trees(stream_table(spark, str(tmp_path), "new"), "id")
    await_queries(
        append_to_table(
            indexed_df.withColumn("task", spark_partition_id()), workspace, "out"
        )
    )
    output_df = workspace.read("out")
    assert (
        output_df.groupBy("task").count().agg(F.max("count")).first()[0] <= 80_000 / 4
    )
    assert (
        preprocessor.for_trees(make_skewed_df(hot), "id")
        .exceptAll(output_df.drop("task"))
        .isEmpty()
    )
    assert output_df.count() == 80_000


def test_salted_join_avoids_skew_from_hot_key(spark, without_shortcuts, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    key = when(col("id") % 2 == 0, col("id") % 1_000).alias("k")
    df = spark.range(0, 16_000, numPartitions=64).select(key)
    joined_df = joins.attach(df, stage(df.groupBy("k").count()), ["k"], "count")
    assert_rows(joined_df.groupBy("count").count(), [(8_000, 8_000), (16, 8_000)])
    assert max_partition_size(joined_df) < 16_000 / 4


def test_category_indices_match_for_inline_and_joined_lookups(
    spark, odd_dir, without_shortcuts
):
    passengers, new_df = (
        read_table(spark, odd_dir, t) for t in ("passengers", "new_passengers")
    )
    passengers = passengers.withColumn("cabin", lit(None).cast("string"))
    predictors = ["ticket", "cabin", "sex", "embarked"]
    inlined = Preparation.learn(passengers, predictors)
    joined = Preparation.learn(passengers, predictors, inline_entries=5)
    assert joined.texts == inlined.texts
    assert collect_sorted(joined.for_trees(new_df, "name")) == collect_sorted(
        inlined.for_trees(new_df, "name")
    )


def test_imputation_audit_is_unchanged_when_id_is_split_into_blocks(
    spark, odd_dir, without_shortcuts
):
    args = read_table(spark, odd_dir, "passengers"), "passengerid", ["age", "embarked"]
    expected = collect_sorted(audit_imputation(*args))
    assert_rows(audit_imputation(*args, values_per_block=2), expected)


@pytest.mark.parametrize(
    "job",
    [
        exploration.impute_age_and_port,
        exploration.prepare_exploration_view,
        preparation.split_build_holdout,
        preparation.apply_stored_fills,
        preparation.auto_prepare_for_linear,
        scoring.naive_bayes_class_probabilities,
    ],
)
def test_imputation_and_scoring_do_not_shuffle(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().sparkPlan()
    while not plan.children().isEmpty():
        assert plan.nodeName() in ("Project", "Filter")
        plan = plan.children().head()


@pytest.mark.parametrize(
    "job",
    [
        evaluation.accuracy_by_segment,
        evaluation.model_agreement_pairs,
        exploration.explore_outcome_crosstabs,
        exploration.impute_audit,
        profiling.case_id_check,
        profiling.unseen_categories,
        scoring.apply_result_check,
        scoring.unscored_cases,
    ],
)
def test_plans_have_no_cross_join_window_python_udf_or_forced_broadcast(
    spark, small_dir, without_shortcuts, job
):
    assert not re.search(
        "Cartesian|Broadcast|Window|Python", get_physical_plan(job(spark, small_dir))
    )


def test_age_report_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(exploration.outcome_by_age_band(spark, small_dir))
    schemas = set(re.findall(r"ReadSchema: struct<(.*?)>", plan))
    assert schemas == {"age:double", "survived:int,age:double"}
