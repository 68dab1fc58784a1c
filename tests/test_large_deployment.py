"""Tests for scoring input files with a saved random forest trained on a large table."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.types import StructType

from casewright.models.deployment import score_delivery
from casewright.models.experiment import Experiment
from casewright.models.settings import RANDOM_FOREST, Settings
from casewright.models.training_set import Problem
from tests.helpers import assert_rows


def test_forest_trained_on_cell_counts_scores_raw_files(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("one row per case")
    )
    df = spark.range(640_000).selectExpr(
        "id", "double(id) AS x", "int(id >= 320000) AS y"
    )
    experiment = Experiment(df, Problem("id", "y", ["x"], [0, 1]), workspace)
    assert experiment.train_final("m", Settings(RANDOM_FOREST)).n_trained == 640_000
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "new.csv").write_text(
        "id,x\n1,-5\n2,319999.5\n3,319999.6\n4,9999999\n"
    )
    scored_df = score_delivery(
        str(input_dir), StructType.fromDDL("id long, x double"), workspace, "m"
    )
    assert_rows(scored_df.select("id", "y"), [(1, 0), (2, 0), (3, 1), (4, 1)])
