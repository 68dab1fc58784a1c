"""Tests for training trees on large tables of mostly distinct rows without a row-level shuffle."""

import pytest
from pyspark.sql.functions import lit

from casewright.models.cells import (
    count_cells,
    find_thresholds,
    find_thresholds_from_stacked,
    with_bins,
)
from casewright.models.classifier import Classifier, train
from casewright.models.settings import (
    DECISION_TREE,
    NAIVE_BAYES,
    RANDOM_FOREST,
    Settings,
)
from casewright.models.training_set import (
    LABEL,
    WEIGHT,
    Problem,
    collapse_to_weighted_rows,
    training_set,
)
from casewright.models.trees import TreeInputs, can_skip_collapse
from tests.helpers import assert_rows, collect_sorted, work_done

PROBLEM = Problem("id", "y", ["a", "b", "c"], [0, 1])


def cases(spark, n_rows):
    """Generate many combinations of low-cardinality predictors, with nulls and invalid labels."""
    return spark.range(0, n_rows, 1, 4).selectExpr(
        "id",
        "nullif(pmod(hash(id, 1), 900), 0) AS a",
        "pmod(hash(id, 2), 700) / 4 AS b",
        "string(nullif(pmod(hash(id, 3), 4), 0)) AS c",
        "if(id % 7 = 0, nullif(pmod(hash(id, 4), 4), 3), int(b > 90 OR c <=> '1')) AS y",
    )


def test_skipping_collapse_trains_same_forest_with_less_shuffle(spark):
    df = cases(spark, 600_000)
    settings = Settings(RANDOM_FOREST, n_trees=3, max_depth=3)
    with work_done(spark) as baseline_metrics, training_set(
        collapse_to_weighted_rows(df, PROBLEM), PROBLEM
    ) as data:
        expected = Classifier.fit(data, settings)
    with work_done(spark) as metrics:
        actual = train(df, PROBLEM, settings)
    assert metrics["bytes_shuffled"] < baseline_metrics["bytes_shuffled"] / 5
    assert actual.n_trained == expected.n_trained
    assert actual.preparation.fills == expected.preparation.fills
    for name, stats in expected.preparation.numbers.items():
        assert vars(actual.preparation.numbers[name]) == pytest.approx(vars(stats))
    scoring_df = cases(spark, 2_000)
    assert_rows(actual.apply(scoring_df), collect_sorted(expected.apply(scoring_df)))


def test_collapse_is_required_for_small_or_repetitive_tables_and_non_tree_models(spark):
    df = cases(spark, 600_000)
    tree_settings = Settings(DECISION_TREE)
    assert can_skip_collapse(df, PROBLEM, [tree_settings])
    assert not can_skip_collapse(df, PROBLEM, [tree_settings, Settings(NAIVE_BAYES)])
    assert not can_skip_collapse(df.withColumn("a", lit(1)), PROBLEM, [tree_settings])
    assert not can_skip_collapse(cases(spark, 510_000), PROBLEM, [tree_settings])


@pytest.mark.parametrize("classes", [[0, 1], [0, 1, 2]])
def test_thresholds_from_value_counts_match_thresholds_from_rows(spark, classes):
    df = cases(spark, 3_000).selectExpr("*", "double(null) AS d", "string(null) AS e")
    problem = Problem("id", "y", ["e", "a", "c", "d", "b"], classes)
    with training_set(
        collapse_to_weighted_rows(df, problem), problem, sum_values=True
    ) as data:
        inputs = TreeInputs.learn(data)
        actual = find_thresholds_from_stacked(
            inputs.values(data.tally), inputs.columns, 8
        )
        assert actual == find_thresholds(inputs.attach(data.undealt), inputs.columns, 8)


def test_cells_do_not_collide_when_features_span_multiple_packed_keys(spark):
    thresholds = {f"x{i}": [value + 0.5 for value in range(31)] for i in range(14)}
    feature_exprs = [
        f"double(pmod(hash(id % 150, {i}), 32)) AS x{i}" for i in range(14)
    ]
    df = spark.range(400).selectExpr(
        *feature_exprs, f"int(id % 2) AS {LABEL}", f"id AS {WEIGHT}"
    )
    expected = with_bins(df, thresholds).groupBy(*thresholds, LABEL).sum(WEIGHT)
    assert_rows(count_cells(df, thresholds), collect_sorted(expected))
