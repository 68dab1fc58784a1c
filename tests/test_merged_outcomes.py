"""Tests for evaluating multiple tree models on a shared set of aggregated rows."""

import math

from casewright.models.classifier import predict_outcomes, train
from casewright.models.settings import DECISION_TREE, RANDOM_FOREST, Settings
from casewright.operators.evaluation import as_outcomes, confusion_matrix
from casewright.sources.tables import create_local_df
from tests.helpers import assert_rows, collect_sorted
from tests.test_large_trees import PROBLEM, cases


def test_models_with_different_fill_values_score_equivalent_rows_once(spark):
    df = cases(spark, 20_000, n_values=99_991)
    models = {
        "old": train(df.where("a > 0.5"), PROBLEM, Settings(DECISION_TREE)),
        "new": train(df, PROBLEM, Settings(RANDOM_FOREST, n_trees=5)),
    }
    splits = [
        value for model in models.values() for value in model.scorer.thresholds()["a"]
    ]
    edge_values = [
        None,
        math.nan,
        math.inf,
        -1e300,
        *splits,
        *(math.nextafter(v, 1) for v in splits),
    ]
    edge_rows = [(0, value, 1, "unseen", 2) for value in edge_values]
    df = df.union(
        create_local_df(spark, edge_rows, "id long, a double, b int, c string, y int")
    )
    old_df, new_df = (
        as_outcomes(model.predict(df), name, "y") for name, model in models.items()
    )
    merged_df = predict_outcomes(models, df)
    assert_rows(
        confusion_matrix(merged_df),
        collect_sorted(confusion_matrix(old_df.union(new_df))),
    )
    assert merged_df.count() < 8_000
