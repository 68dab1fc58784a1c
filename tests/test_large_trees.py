"""Tests for training trees and forests on large tables using aggregated cell counts."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import col, when

from casewright.models import growing, trees
from casewright.models.catalog import ModelCatalog
from casewright.models.cells import find_thresholds
from casewright.models.classifier import train, train_many
from casewright.models.inspection import list_nodes
from casewright.models.settings import DECISION_TREE, RANDOM_FOREST, Settings
from casewright.models.training_set import WEIGHT, Problem
from tests.helpers import assert_rows, collect_sorted, setting

PROBLEM = Problem("id", "y", ["a", "b", "c"], [0, 1, 2])


def cases(spark, n_rows, n_values=20):
    """Generate rows labelled by a rule over all three predictors, with 20% random labels."""
    return spark.range(n_rows).selectExpr(
        "id",
        f"pmod(hash(id, 1), {n_values}) / {n_values} AS a",
        "nullif(pmod(hash(id, 2), 7), 0) AS b",
        "string(pmod(hash(id, 3), 3)) AS c",
        "if(id % 5 = 0, pmod(hash(id, 4), 3), if(a > 0.6, 2, int(b <=> 6 OR c = '1'))) AS y",
    )


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_aggregated_and_row_level_training_produce_same_tree(
    spark, monkeypatch, impurity
):
    df = cases(spark, 3_000)
    settings = Settings(DECISION_TREE, impurity=impurity, max_depth=4)
    row_model = train(df, PROBLEM, settings)
    monkeypatch.setattr(trees, "MAX_UNCOUNTED_CASES", 0)
    agg_model = train(df, PROBLEM, settings)
    assert (
        list_nodes(agg_model) == list_nodes(row_model)
        and len(list_nodes(row_model)) > 5
    )
    assert_rows(agg_model.apply(df), collect_sorted(row_model.apply(df)))
    assert np.allclose(
        *(m.scorer.model.featureImportances.toArray() for m in (agg_model, row_model))
    )


def test_large_forest_bootstraps_full_dataset_without_expanding_rows(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("one row per case")
    )
    n_rows = 600_000
    test_df = cases(spark, 1_000, n_values=99_991)
    forest = train(
        cases(spark, n_rows, n_values=99_991), PROBLEM, Settings(RANDOM_FOREST)
    )
    sample_sizes = [
        t._call_java("rootNode").impurityStats().count()
        for t in forest.scorer.model.trees
    ]
    assert len(sample_sizes) == 20 and np.mean(sample_sizes) == pytest.approx(
        n_rows, abs=n_rows**0.5
    )
    assert np.std(sample_sizes) == pytest.approx(n_rows**0.5, rel=0.5)
    assert forest.predict(test_df).where("predicted_value = y").count() > 830
    ModelCatalog(workspace).store({"m": forest})
    assert_rows(
        ModelCatalog(workspace).load("m").apply(test_df),
        collect_sorted(forest.apply(test_df)),
    )


def test_aggregated_forest_is_independent_of_row_order_and_pass_count(
    spark, monkeypatch
):
    monkeypatch.setattr(trees, "MAX_UNCOUNTED_CASES", 0)
    df = cases(spark, 900)
    settings = Settings(RANDOM_FOREST, n_trees=3, max_depth=2)
    baseline = train(df, PROBLEM, settings)
    monkeypatch.setattr(growing, "COUNTS_PER_PASS", 600)
    retrained = train(df.repartition(7), PROBLEM, settings)
    assert_rows(retrained.apply(df), collect_sorted(baseline.apply(df)))


def test_tree_models_trained_together_share_cell_counts(spark, monkeypatch):
    monkeypatch.setattr(trees, "MAX_UNCOUNTED_CASES", 0)
    monkeypatch.setattr(
        trees, "count_cells", count_cells_spy := Mock(wraps=trees.count_cells)
    )
    df = spark.range(40).selectExpr(
        "id", "double(null) AS a", "1 AS b", "'x' AS c", "2 AS y"
    )
    models = train_many(
        df, PROBLEM, {a: Settings(a) for a in (DECISION_TREE, RANDOM_FOREST)}
    )
    assert count_cells_spy.call_count == 1
    assert all(model.predict(df).first()[-2:] == (2, 1) for model in models.values())


def test_thresholds_use_weights_and_keep_rare_values_of_low_cardinality_columns(spark):
    weighted_df = spark.range(100).selectExpr(
        "double(id) AS many", "double(id = 7) AS few", "1D AS constant"
    )
    weighted_df = weighted_df.withColumn(
        WEIGHT, when(col("many") == 50, 101).otherwise(1)
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        thresholds = find_thresholds(
            weighted_df, ["many", "few", "constant"], max_bins=4
        )
    assert thresholds == {"many": [49.5, 50.5], "few": [0.5], "constant": []}
