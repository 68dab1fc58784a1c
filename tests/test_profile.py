"""Tests for exact and approximate profiles, checked against NumPy and exact counts."""

import collections

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    current_timestamp,
    lit,
    md5,
    nullifzero,
    sequence,
    transform,
    unix_micros,
    when,
)

from casewright.operators.long_text import long_text_profile
from casewright.operators.profile import (
    QUARTILES,
    null_report,
    numeric_profile,
    text_profile,
)
from casewright.operators.quantiles import compute_distributions
from casewright.operators.sketches import sketch_text_profile
from casewright.plans.profiling import approx_numeric_quartiles, approx_text_profile
from casewright.sources.tables import create_local_df
from tests.helpers import (
    assert_rows,
    get_physical_plan,
    collect_sorted,
    setting,
    work_done,
)

FRACTIONS = [0, 0.001, 0.25, 0.5, 0.9, 1]


def sample_distributions(size):
    rng = np.random.default_rng(5)
    return {
        "normal": rng.normal(size=size),
        "long tail": rng.lognormal(sigma=30, size=size),
        "narrow": 1.7e12 + rng.integers(0, 10_000, size),
        "one.hot.value": np.where(
            rng.random(size) < 0.4, 3.0, rng.normal(3, 1e-3, size)
        ),
        "neighbours": 1 + rng.integers(0, 50, size) * np.finfo(float).eps,
        "tiny": rng.integers(-2_000, 2_000, size) * 5e-324,
    }


@pytest.mark.parametrize("sortable_cell", [1, 100_000])
def test_quantiles_are_exact_across_distributions(spark, sortable_cell):
    columns = sample_distributions(20_000)
    df = spark.createDataFrame(pd.DataFrame(columns)).repartition(5)
    stats = compute_distributions(
        df, list(columns), FRACTIONS, sortable_cell=sortable_cell
    )
    for name, values in columns.items():
        np.testing.assert_allclose(
            stats[name].quantiles,
            np.quantile(values, FRACTIONS),
            rtol=1e-15,
            atol=1e-323,
        )
        assert (stats[name].low, stats[name].high) == (values.min(), values.max())
        assert stats[name].mean == pytest.approx(values.mean())
        assert stats[name].std == pytest.approx(values.std(ddof=1))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.floats(-1e150, 1e150), min_size=1, max_size=30))
def test_quartiles_of_arbitrary_values_match_numpy(spark, values):
    df = create_local_df(spark, zip(values), "x double")
    non_null = [value for value in values if value is not None]
    expected = np.quantile(non_null, QUARTILES).tolist() if non_null else [None] * 3
    assert list(
        compute_distributions(df, ["x"], QUARTILES)["x"].quantiles
    ) == pytest.approx(expected)


def test_quantiles_of_extreme_doubles_do_not_overflow(spark):
    df = create_local_df(spark, zip([-1.7e308, -1e300, 1e300, 1.7e308]), "x double")
    stats = compute_distributions(df, ["x"], [0, 0.5, 1], sortable_cell=1)["x"]
    assert stats.quantiles == (-1.7e308, 0.0, 1.7e308)


def test_raises_when_values_change_between_scans(spark):
    time_dependent = col("id") + unix_micros(current_timestamp()) % 10**9 / 1_000
    with pytest.raises(RuntimeError, match="changed"):
        compute_distributions(
            spark.range(10).select((1e9 + time_dependent).alias("x")), ["x"], [0.5]
        )


def assert_within_rank_error(values, quantiles, rank_error=0.001):
    for fraction, estimate in zip(QUARTILES, quantiles):
        assert (values < estimate).sum() <= (fraction + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (fraction - rank_error) * len(values) - 1


def test_approximate_quantiles_are_within_rank_error_across_distributions(spark):
    columns = sample_distributions(50_000)
    df = spark.createDataFrame(pd.DataFrame(columns))
    for name, stats in compute_distributions(
        df, list(columns), QUARTILES, rank_error=0.001
    ).items():
        assert_within_rank_error(columns[name], stats.quantiles)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_approximate_profile_jobs_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    passengers = pd.read_parquet(f"{data_dir}/passengers.parquet")
    numeric_rows = approx_numeric_quartiles(spark, data_dir).collect()
    text_rows = approx_text_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in numeric_rows + text_rows) == sorted(
        passengers.columns
    )
    for name, n_values, *statistics in numeric_rows:
        values = passengers[name].dropna().to_numpy(float)
        assert n_values == len(values)
        if n_values:
            assert statistics == [values.min(), *sorted(statistics[1:4]), values.max()]
            assert_within_rank_error(values, statistics[1:4])
        else:
            assert statistics == [None] * 5
    for name, n_values, n_unique, top, freq in text_rows:
        counts = collections.Counter(passengers[name].dropna())
        assert n_values == counts.total() and (top in counts if counts else top is None)
        assert abs(n_unique - len(counts)) <= max(1, 0.05 * len(counts))
        assert max(counts.values(), default=0) - counts[top] <= 0.01 * n_values
        assert abs(freq - counts[top]) <= 0.01 * n_values


def test_all_text_profiles_agree_on_ties_and_empty_strings(spark):
    values = [
        ("b", "O'Neil", "z"),
        ("b", "", "y"),
        ("a", "", "x"),
        ("a", "O'Neil", "w"),
    ]
    df = create_local_df(
        spark, [*values, ("A", "", None)], "tied string, blank string, once string"
    )
    expected = [("blank", 5, 2, "", 3), ("once", 4, 4, "w", 1), ("tied", 5, 3, "a", 2)]
    assert collect_sorted(text_profile(df)) == expected
    assert collect_sorted(long_text_profile(df)) == expected
    assert collect_sorted(long_text_profile(df, broadcast_digests=0)) == expected
    assert collect_sorted(sketch_text_profile(df, ["blank"])) == expected[:1]


def test_long_text_is_not_shuffled_when_many_values_tie_for_mode(spark):
    hashes = transform(
        sequence(lit(1), lit(300)), lambda i: md5(concat_ws("-", "n", i))
    )
    text = concat(lit("the same opening " * 9), array_join(hashes, "")).alias("Text")
    df = spark.range(1_000).withColumn("n", col("id") % 600).select(text)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), work_done(
        spark
    ) as metrics:
        actual = collect_sorted(long_text_profile(df, broadcast_digests=20))
    assert actual == collect_sorted(text_profile(df))
    assert 0 < metrics["bytes_shuffled"] < 1_000 * 300 * 32 / 20


def test_sketches_of_many_partitions_are_merged_in_two_levels(spark):
    value = when(col("id") % 5 == 0, "often").otherwise(col("id").cast("string"))
    df = spark.range(0, 20_000, numPartitions=40).select(value.alias("v"))
    profile = sketch_text_profile(df, partitions_per_merge=6)
    assert "Coalesce 16" not in get_physical_plan(profile)
    estimates = pytest.approx(16_001, rel=0.02), "often", pytest.approx(4_000, abs=40)
    assert profile.first() == ("v", 20_000, *estimates)


def test_profiles_lowercase_column_names(spark):
    df = create_local_df(spark, [(1, "a"), (None, None)], "CaseId long, PORT string")
    for profile_fn in (text_profile, long_text_profile, sketch_text_profile):
        assert profile_fn(df).first().column_name == "port"
    assert numeric_profile(df).first().column_name == "caseid"
    assert_rows(null_report(df).select("column_name"), [("caseid",), ("port",)])


def test_profile_is_empty_without_columns_of_matching_type(spark):
    numeric_df = spark.range(3)
    text_df = spark.range(3).select(lit("a").alias("t"))
    for profile_fn in (text_profile, long_text_profile, sketch_text_profile):
        assert profile_fn(numeric_df).collect() == []
    assert numeric_profile(text_df).collect() == []


def test_integer_column_can_be_profiled_as_categorical(spark):
    df = create_local_df(spark, zip([3, 3, 1, None]), "code int")
    assert_rows(text_profile(df, ["code"]), [("code", 3, 2, "3", 2)])


def test_null_report_includes_column_when_percentage_rounds_to_zero(spark):
    df = spark.range(1000).select("id", nullifzero("id").alias("rare"))
    assert_rows(null_report(df), [("rare", 1000, 1, 0)])
