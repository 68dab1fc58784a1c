"""End-to-end workflows. Each fails fast and is safe to rerun after an error."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from casewright.models.deployment import Export, export_predictions, store_scores
from casewright.models.experiment import Experiment
from casewright.models.training_set import Problem
from casewright.operators.ledger import LEDGER, EvaluationLedger, evaluate_predictions
from casewright.operators.loading import load_table
from casewright.operators.profile import null_report, store_profiles
from casewright.plans.exploration import outcomes_by_feature
from casewright.plans.loading import read_input_lines
from casewright.plans.passengers import (
    EXPORT_HEADER,
    FINAL_FOREST,
    FOREST,
    ID,
    LABELLED_SCHEMA,
    SURVIVAL,
    TARGET,
)
from casewright.plans.training import compare_standard_models
from casewright.session import run_concurrently
from casewright.sources.tables import read_table
from casewright.sources.workspace import Workspace

log = logging.getLogger(__name__)

REPORT_TABLES = ("cases", "num_stats", "char_stats", "null_ct", LEDGER)


@dataclass(frozen=True)
class Study:
    """Dataset-specific configuration for ``classify``.

    ``schema`` describes a labelled record. Unlabelled records use the same schema minus the target.
    ``explore`` is an optional function that builds an outcome count report from the labelled table.
    """

    schema: StructType
    problem: Problem
    export: Export = Export()
    explore: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self) -> None:
        required_cols = {
            self.problem.id_col,
            self.problem.target,
            *self.problem.predictors,
        }
        if missing_cols := required_cols - set(self.schema.names):
            raise ValueError(
                f"the schema has no field {', '.join(sorted(missing_cols))}"
            )

    @property
    def unlabelled_schema(self) -> StructType:
        return StructType(
            [field for field in self.schema if field.name != self.problem.target]
        )


PASSENGER_WORKFLOW_CONFIG = Study(
    LABELLED_SCHEMA, SURVIVAL, Export(EXPORT_HEADER), outcomes_by_feature
)


def classify(
    labelled: DataFrame, unlabelled: DataFrame, config: Study, workspace: Workspace
) -> DataFrame:
    """Run the full pipeline from raw labelled and unlabelled input lines to exported predictions.

    Writes the following to the workspace: both loaded tables with their bad records, logs and
    profiles; outcome counts by feature; five candidate models and their evaluation ledger; the
    forest refitted on all labelled cases; its scores; and the ``predictions`` export.

    Returns the predicted class of each unlabelled case.
    """
    with _log_step_failure("load"):
        cases, new_cases = run_concurrently(
            workspace.spark,
            lambda: load_table(labelled, config.schema, workspace, "labelled"),
            lambda: load_table(
                unlabelled, config.unlabelled_schema, workspace, "unlabelled"
            ),
        )
    with _log_step_failure("profile and explore"):
        report_steps = [
            lambda: store_profiles(cases, workspace, "labelled_"),
            lambda: store_profiles(new_cases, workspace, "unlabelled_"),
            lambda: workspace.replace(
                "labelled_null_ct", null_report(cases).drop("n_rows")
            ),
        ]
        if config.explore:
            report_steps.append(
                lambda: workspace.replace("outcomes", config.explore(cases))
            )
        run_concurrently(workspace.spark, *report_steps)
    experiment = Experiment(cases, config.problem, workspace)
    with _log_step_failure("compare models"):
        compare_standard_models(experiment)
    with _log_step_failure("refit the forest"):
        experiment.refit(FOREST, FINAL_FOREST)
    with _log_step_failure("score and export"):
        store_scores(new_cases, workspace, FINAL_FOREST)
        return export_predictions(config.problem, workspace, config.export)


def classify_files_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load and profile the input files, compare five models, refit, score and export."""
    lines = (
        read_input_lines(spark, data_dir, name) for name in ("labelled", "unlabelled")
    )
    return classify(*lines, PASSENGER_WORKFLOW_CONFIG, Workspace(spark, output))


def refresh_reports(
    passengers: DataFrame,
    predictions: DataFrame,
    catalog: DataFrame,
    workspace: Workspace,
    ledger: EvaluationLedger | None = None,
) -> None:
    """Store the cases, their profiles and null report, and metrics for the catalogued models.

    This is idempotent: each step overwrites its tables, including partial output from earlier runs.
    """
    with _log_step_failure("store the cases"):
        cases = workspace.replace("cases", passengers)
    with _log_step_failure("profile"):
        store_profiles(cases, workspace)
    with _log_step_failure("count nulls"):
        workspace.replace("null_ct", null_report(cases).drop("n_rows"))
    with _log_step_failure("fill the ledger"):
        ledger = ledger or EvaluationLedger(workspace)
        ledger.clear()
        ledger.append(
            evaluate_predictions(predictions, cases, catalog, ID, TARGET, workspace)
        )


class InjectedFailure(RuntimeError):
    """Raised deliberately to abort a run when testing failure recovery."""


class _FailingLedger(EvaluationLedger):
    """An evaluation ledger that raises ``InjectedFailure`` after writing one row."""

    def append(self, entries: DataFrame) -> None:
        super().append(entries.orderBy("model_name").limit(1))
        raise InjectedFailure("stopped on purpose after the first ledger row")


def rerun_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test recovery by failing ``refresh_reports`` after its first ledger row, then rerunning it.

    Returns the final row count of each table, which must match that of a single successful run.
    """
    workspace = Workspace(spark, output)
    table_names = ("passengers", "past_predictions", "model_catalog")
    inputs = [read_table(spark, data_dir, name) for name in table_names]
    with suppress(InjectedFailure):
        refresh_reports(*inputs, workspace, _FailingLedger(workspace))
    refresh_reports(*inputs, workspace)
    counts = [
        workspace.read(name).agg(
            lit(name).alias("table_name"), count("*").alias("n_rows")
        )
        for name in REPORT_TABLES
    ]
    return reduce(DataFrame.union, counts)


@contextmanager
def _log_step_failure(name: str) -> Iterator[None]:
    log.info("step '%s' begins", name)
    try:
        yield
    except Exception as error:
        log.error("step '%s' stopped the run: %s", name, error)
        raise
