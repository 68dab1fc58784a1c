"""Test imputation, holdout splitting, feature preparation and feature significance."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, current_date

from casewright.models.preparation import Preparation
from casewright.operators.crosstab import chi_square_tests
from casewright.operators.impute import Fills, impute
from casewright.operators.split import HashSplit
from casewright.plans.exploration import feature_significance, prepare_exploration_view
from casewright.plans.preparation import split_build_holdout
from casewright.sources.tables import create_local_df
from tests.helpers import assert_rows, collect_sorted


def reference_chi_square(observed):
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    return ((observed - expected) ** 2 / expected).sum()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "hollow_dir", "empty_dir"])
def test_significance_matches_full_contingency_table(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    passengers = pd.read_parquet(f"{data_dir}/passengers.parquet").query(
        "survived in (0, 1)"
    )
    rng, expected = np.random.default_rng(3), []
    for feature in ["pclass", "sex", "sibsp", "parch", "embarked"]:
        observed = pd.crosstab(passengers[feature], passengers.survived).to_numpy()
        if min(observed.shape) < 2:
            expected.append((feature, int(observed.sum()), 0.0, 0, False))
            continue
        statistic = reference_chi_square(observed)
        dof = len(observed) - 1
        p_value = (rng.chisquare(dof, 1_000_000) > statistic).mean()
        expected.append(
            (feature, int(observed.sum()), float(statistic), dof, p_value < 0.05)
        )
    assert_rows(feature_significance(spark, data_dir), expected)


def test_significance_handles_multiclass_target_and_empty_cells(spark):
    observed = np.array([[5, 0, 2], [1, 7, 0], [0, 3, 3]])
    cases = [
        (row, "abc"[label])
        for (row, label), n in np.ndenumerate(observed)
        for _ in range(n)
    ]
    df = create_local_df(spark, cases, "feature int, value string")
    (actual,) = chi_square_tests(
        df, ["feature"], "value", ["a", "b", "c", "unused"]
    ).collect()
    assert (actual.chi_square, actual.dof) == (
        pytest.approx(reference_chi_square(observed)),
        4,
    )


def test_imputation_preserves_fractions_and_apostrophes(spark, workspace):
    rows = [(1, "O'Neil", None), (2, None, None), (None, "Z", None)]
    df = create_local_df(spark, rows, "n int, s string, blank double")
    expected = [(1.0, "O'Neil", None), (2.0, "O'Neil", None), (1.5, "Z", None)]
    Fills.learn(df).store(workspace, "all")
    assert_rows(Fills.load(workspace, "all").apply(df), expected)
    assert_rows(impute(df, df.columns), expected)


def test_split_is_disjoint_complete_and_independent_of_partitioning(spark):
    split, df = HashSplit("id"), spark.range(10_000)
    build = set(collect_sorted(split.build(df)))
    holdout = set(collect_sorted(split.holdout(df)))
    assert not build & holdout and len(build | holdout) == 10_000
    assert len(build) == pytest.approx(6_100, abs=150)
    assert set(collect_sorted(split.build(df.repartition(13)))) == build


def test_views_are_created_and_replaced(spark, sample_dir, small_dir):
    for data_dir in (sample_dir, small_dir):
        assignments_df = split_build_holdout(spark, data_dir)
        prepare_exploration_view(spark, data_dir)
    for name in ("build", "holdout"):
        split_df = assignments_df.where(col("split_name") == name).drop(
            "bucket", "split_name"
        )
        assert collect_sorted(spark.table(f"{name}_cases")) == collect_sorted(split_df)
    n_rows = spark.read.parquet(f"{small_dir}/passengers.parquet").count()
    assert spark.table("full_cases").count() == n_rows
    assert (
        spark.sql("SELECT count(age_bin) FROM passengers_exploration").first()[0]
        == n_rows
    )


def test_preparation_learns_same_statistics_from_weighted_and_duplicated_rows(spark):
    weighted_rows = [
        (1e9 + 1, "b", 1),
        (1e9 + 2, "a", 2),
        (1e9 + 7, "c", 40),
        (None, None, 5),
    ]
    expanded_rows = [row[:2] for row in weighted_rows for _ in range(row[2])]
    weighted_df = create_local_df(spark, weighted_rows, "x double, s string, w long")
    weighted_prep = Preparation.learn(weighted_df, ["x", "s"], weight="w")
    expanded_prep = Preparation.learn(
        create_local_df(spark, expanded_rows, "x double, s string"), ["x", "s"]
    )
    values = pd.Series([x for x, _ in expanded_rows])
    assert weighted_prep.texts == expanded_prep.texts
    for stats in (weighted_prep.numbers["x"], expanded_prep.numbers["x"]):
        assert stats.mean == pytest.approx(values.mean(), rel=1e-15)
        assert stats.std == pytest.approx(values.fillna(values.mean()).std())


def test_date_predictor_raises_type_error(spark):
    with pytest.raises(TypeError, match="day"):
        Preparation.learn(
            spark.range(1).withColumn("day", current_date()), ["id", "day"]
        )
