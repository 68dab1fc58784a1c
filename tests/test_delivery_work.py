"""Test that a delivery is loaded in parallel and each case is scored only once."""

import gzip

from pyspark.sql.functions import input_file_name, udf
from pyspark.sql.types import StructType

from casewright.models.deployment import SCORES, score_delivery
from casewright.models.experiment import Experiment
from casewright.models.settings import DECISION_TREE, Settings
from casewright.models.training_set import Problem
from casewright.models.trees import TreeScorer
from casewright.operators.loading import load_table
from casewright.sources.delimited import read_lines
from tests.helpers import assert_rows, collect_sorted, setting

SCHEMA = "id long, x double"


def test_large_compressed_file_is_loaded_by_multiple_tasks(spark, workspace, tmp_path):
    path = tmp_path / "large.csv.gz"
    bad_line_numbers = [2, 1_000, 1_001, 60_000]
    # The malformed records are synthetic.
    lines = [
        "id,x",
        *(f"{n},{'n/a' if n in bad_line_numbers else 1}" for n in range(2, 60_001)),
    ]
    path.write_bytes(gzip.compress("\n".join(lines).encode()))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"):
        loaded_df = load_table(
            read_lines(spark, str(path)), StructType.fromDDL(SCHEMA), workspace, "t"
        )
    rows_per_file = [
        n_rows for _, n_rows in loaded_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 59_995 and max(rows_per_file) < 40_000
    assert_rows(
        workspace.read("t_rejects").select("line_no"), [(n,) for n in bad_line_numbers]
    )


def test_each_delivered_case_is_scored_once(spark, workspace, tmp_path, monkeypatch):
    df = spark.range(100).selectExpr("id", "double(id) AS x", "int(id >= 50) AS y")
    experiment = Experiment(df, Problem("id", "y", ["x"], [0, 1]), workspace)
    model = experiment.train_final("m", Settings(DECISION_TREE))
    expected = collect_sorted(model.apply(df.where("id IN (1, 99)")))
    path = tmp_path / "new.csv"
    path.write_text("id,x\n1,1\n99,99\n")
    n_scored = spark.sparkContext.accumulator(0)
    original = TreeScorer.probabilities
    counting_udf = udf(
        lambda probs: n_scored.add(1) or probs, "array<double>"
    ).asNondeterministic()

    def probabilities_spy(scorer, cases, output):
        return original(scorer, cases, output).withColumn(output, counting_udf(output))

    monkeypatch.setattr(TreeScorer, "probabilities", probabilities_spy)
    scored_df = score_delivery(str(path), StructType.fromDDL(SCHEMA), workspace, "m")
    assert_rows(scored_df.select("id", "y"), [(1, 0), (99, 1)])
    assert_rows(workspace.read(SCORES), expected)
    assert n_scored.value == 2
