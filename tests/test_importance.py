"""Test predictor importance, measured as a random forest's accuracy loss when a predictor is nulled."""

import pytest
from pyspark.sql.functions import lit

from casewright.models.classifier import Classifier, train
from casewright.models.inspection import predictor_importance
from casewright.models.settings import RANDOM_FOREST, Settings
from tests.test_large_trees import PROBLEM, cases


def test_accuracy_loss_is_exact_with_deduplicated_scoring(spark, monkeypatch):
    df = cases(spark, 20_000, n_values=99_991)
    original_predict = Classifier.predict
    scored_counts = []
    forest = train(df, PROBLEM, Settings(RANDOM_FOREST, n_trees=5))

    def predict_spy(model, input_df):
        scored_counts.append(input_df.count())
        return original_predict(model, input_df)

    def compute_accuracy(input_df):
        return (
            original_predict(forest, input_df)
            .selectExpr("avg(int(predicted_value = y))")
            .first()[0]
        )

    monkeypatch.setattr(Classifier, "predict", predict_spy)
    for row in predictor_importance(forest, df).collect():
        ablated_df = df.withColumn(row.predictor, lit(None))
        assert row.accuracy_loss == pytest.approx(
            compute_accuracy(df) - compute_accuracy(ablated_df)
        )
    assert 0 < sum(scored_counts) < 10_000
