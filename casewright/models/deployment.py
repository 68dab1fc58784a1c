"""Batch inference with a saved model: score, apply a threshold, check coverage and export."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, when
from pyspark.sql.types import StructType

from casewright.functions.columns import column, quote_identifier
from casewright.models.catalog import ModelCatalog
from casewright.models.training_set import Problem
from casewright.operators.loading import SOURCE_FILE, load_table
from casewright.operators.scores import THRESHOLD, count_unscored_cases
from casewright.session import run_concurrently
from casewright.sources.delimited import export_csv, read_lines
from casewright.sources.tables import repartition_small_table
from casewright.sources.workspace import Workspace, stage

log = logging.getLogger(__name__)

SCORES = "scores"
UNSCORED = "unscored"
PREDICTIONS = "predictions"
DELIVERY = "delivery"
KEPT_VIEW = "kept_predictions"


@dataclass(frozen=True)
class Export:
    """Prediction export options. ``header`` defaults to the id and target column names."""

    header: Sequence[str] | None = None
    threshold: float = THRESHOLD
    single_file: bool = False


def store_scores(
    new_cases: DataFrame, workspace: Workspace, model_name: str
) -> DataFrame:
    """Score raw cases with a saved model, then overwrite and return the ``scores`` table."""
    model = ModelCatalog(workspace).load(model_name)
    return workspace.replace(SCORES, model.apply(repartition_small_table(new_cases)))


def export_predictions(
    problem: Problem, workspace: Workspace, config: Export = Export()
) -> DataFrame:
    """Export each scored case's most probable class if above the threshold, and check coverage.

    Creates the persistent view ``kept_predictions``, exports it as ``predictions`` and writes the
    ids missing from it to the ``unscored`` table in ascending order. Returns one row per case, with
    a null target where no class exceeds the threshold.
    """
    workspace.define_view(
        KEPT_VIEW,
        f"SELECT {quote_identifier(problem.id_col)}, prediction AS {quote_identifier(problem.target)}"
        f" FROM {{{SCORES}}} WHERE is_likeliest AND probability > {float(config.threshold)}D",
    )
    accepted_df = workspace.read(KEPT_VIEW)
    top_scores_df = workspace.read(SCORES).where("is_likeliest")
    accepted_df.createOrReplaceTempView(KEPT_VIEW)
    predicted_class = when(col("probability") > config.threshold, col("prediction"))
    predictions_df = top_scores_df.select(
        column(problem.id_col), predicted_class.alias(problem.target)
    )
    run_concurrently(
        workspace.spark,
        lambda: _report_unscored(predictions_df, accepted_df, problem, workspace),
        lambda: export_csv(
            accepted_df, workspace, PREDICTIONS, config.header, config.single_file
        ),
    )
    return predictions_df


def score_delivery(
    path: str,
    schema: StructType,
    workspace: Workspace,
    model_name: str,
    config: Export = Export(),
) -> DataFrame:
    """Run the daily job: score the files at ``path`` with a saved model and export the predictions.

    No training is done. The files are loaded into the ``delivery`` table, with a rejects table and
    a load log. Returns one row per record: its ``file_name`` and either its ``rejected_line``, or
    its id, ``probabilities`` and predicted class.
    """
    model = ModelCatalog(workspace).load(model_name)
    lines = read_lines(workspace.spark, path)
    cases = load_table(lines, schema, workspace, DELIVERY, with_source_file=True)
    # Run inference once and reuse the result for the scores table and the returned records.
    scored_df = model.probabilities(repartition_small_table(cases))
    scored_df = stage(
        scored_df.select(SOURCE_FILE, column(model.problem.id_col), "probabilities")
    )
    workspace.replace(SCORES, model.class_scores(scored_df, "probabilities"))
    export_predictions(model.problem, workspace, config)

    is_above_threshold = array_max("probabilities") > config.threshold
    loaded_df = scored_df.select(
        col(SOURCE_FILE).alias("file_name"),
        column(model.problem.id_col),
        "probabilities",
        when(is_above_threshold, model.likeliest("probabilities")).alias(
            model.problem.target
        ),
    )
    rejected_df = workspace.read(f"{DELIVERY}_rejects")
    rejected_df = rejected_df.select("file_name", col("line_no").alias("rejected_line"))
    return rejected_df.unionByName(loaded_df, allowMissingColumns=True)


def _report_unscored(
    predictions_df: DataFrame,
    accepted_df: DataFrame,
    problem: Problem,
    workspace: Workspace,
) -> None:
    """Only the cases without a class or an id can lack a prediction, so only they are checked.

    They are stored first. Spark then knows their size, and while they are few shuffles no other id.
    """
    id_col = problem.id_col
    case_id = column(problem.id_col)
    candidates_df = stage(
        predictions_df.where(case_id.isNull() | column(problem.target).isNull())
    )
    unscored_df = count_unscored_cases(
        candidates_df, accepted_df.join(candidates_df, id_col, "left_semi"), id_col
    )
    stored_df = workspace.replace(UNSCORED, unscored_df, order=[id_col])
    null_id_agg = F.sum(when(case_id.isNull(), col("n_rows")))
    n_ids, n_without_id = stored_df.agg(count(case_id), null_id_agg).first()
    if n_ids:
        log.warning(
            "%d id(s) lack a prediction: see %s", n_ids, workspace.location(UNSCORED)
        )
    if n_without_id:
        log.info(
            "%d case(s) have no id, so no prediction can be traced to them",
            n_without_id,
        )
