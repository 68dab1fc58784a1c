"""Experiment tracking: train and evaluate named models, and persist the results of each step."""

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from casewright.models.catalog import ModelCatalog
from casewright.models.classifier import Classifier, predict_outcomes, train, train_many
from casewright.models.settings import Settings, load_settings
from casewright.models.training_set import Problem
from casewright.operators.evaluation import (
    accuracy,
    as_outcomes,
    confusion_matrix,
    confusion_report,
)
from casewright.operators.ledger import EvaluationLedger
from casewright.operators.split import BUILD, FULL, HashSplit
from casewright.session import run_concurrently
from casewright.sources.tables import create_local_df, repartition_small_table
from casewright.sources.workspace import Workspace

log = logging.getLogger(__name__)

MATRICES = "holdout_matrices"
REPORTS = "holdout_reports"

_MODEL_METADATA_SCHEMA = "model_name string, algo_name string, n_trained long, in_sample boolean, refit_of string"


class CandidateModel(NamedTuple):
    """An incumbent or challenger model. ``counts`` is ``(n_cases, n_correct)`` on the holdout."""

    role: str
    model: Classifier
    counts: tuple[int, int]
    kept: bool


class Experiment:
    """A classification problem on a table of labelled cases, split into build and holdout sets.

    Writes the imputation tables, the models and their catalog, the accuracy ledger and each model's
    confusion matrix to the workspace. Matrices are stored in long format and in wide format with
    totals. The wide format is also logged at INFO level.
    """

    def __init__(
        self,
        cases: DataFrame,
        problem: Problem,
        workspace: Workspace,
        split: HashSplit | None = None,
    ):
        self.problem = problem
        self.workspace = workspace
        self.catalog = ModelCatalog(workspace)
        self.ledger = EvaluationLedger(workspace)
        split = split or HashSplit(problem.id_col)
        self.cases = problem.view(cases)
        self.build, self.holdout = split.build(self.cases), repartition_small_table(
            split.holdout(self.cases)
        )
        self._spark = workspace.spark

    def compare(self, settings: Mapping[str, Settings]) -> dict[str, Classifier]:
        """Train each named model on the build set and record its holdout metrics."""
        if not settings:
            return {}
        models = train_many(self.build, self.problem, settings)
        self._record(models, BUILD, lambda: predict_outcomes(models, self.holdout))
        return models

    def predict_holdout(self, name: str, settings: Settings) -> DataFrame:
        """Train and evaluate one model as in ``compare``, and save its per-row holdout predictions.

        Returns the table ``<name>_predictions``: id, target, ``predicted_value, probability``.
        """
        problem = self.problem
        table_name = f"{name}_predictions"
        models = train_many(self.build, problem, {name: settings})

        def score_holdout() -> DataFrame:
            scored_df = models[name].predict(self.holdout).drop(*problem.predictors)
            stored_df = self.workspace.replace(table_name, scored_df)
            return as_outcomes(problem.labelled(stored_df), name, problem.target)

        self._record(models, BUILD, score_holdout)
        return self.workspace.read(table_name)

    def train_final(self, name: str, settings: Settings) -> Classifier:
        """Fit imputation values and a model on all cases, saved separately from the build set's."""
        models = train_many(self.cases, self.problem, {name: settings})
        self._store(models, FULL)
        return models[name]

    def refit(self, original_name: str, name: str) -> Classifier:
        """Train as in ``train_final`` with ``original_name``'s saved settings, and add a ledger row.

        The training data includes the holdout, so the holdout accuracy is marked as in-sample.
        """
        settings = load_settings(self.workspace, original_name)[original_name]
        models = train_many(self.cases, self.problem, {name: settings})
        self._record(
            models,
            FULL,
            lambda: predict_outcomes(models, self.holdout),
            refit_of=original_name,
        )
        return models[name]

    def challenge(self, name: str) -> tuple[CandidateModel, CandidateModel]:
        """Train a challenger with a saved model's settings, and promote it if it performs better.

        Both models are evaluated on this experiment's holdout and recorded in the ledger, the
        challenger as ``<name>_CHALLENGER``. It replaces ``name`` only if it makes strictly more
        correct predictions.
        """
        challenger_name = f"{name}_CHALLENGER"
        settings = load_settings(self.workspace, name)[name]
        models = {
            name: self.catalog.load(name),
            challenger_name: train(self.build, self.problem, settings),
        }
        matrices_df = self._enter(models, predict_outcomes(models, self.holdout))
        counts = dict.fromkeys(models, (0, 0))
        counts |= {
            r.model_name: (r.n_cases, r.n_correct)
            for r in accuracy(matrices_df).collect()
        }
        promoted = counts[challenger_name] > counts[name]
        if promoted:
            # The latest confusion matrix and ledger row for this name must match the promoted model.
            promoted_matrix_df = matrices_df.where(
                col("model_name") == challenger_name
            ).withColumn("model_name", lit(name))
            self._record(
                {name: models[challenger_name]}, BUILD, lambda: promoted_matrix_df
            )
        return (
            CandidateModel("incumbent", models[name], counts[name], not promoted),
            CandidateModel(
                "challenger", models[challenger_name], counts[challenger_name], promoted
            ),
        )

    def report(self, name: str) -> DataFrame:
        """Return a model's stored confusion matrix in wide format with totals."""
        return self._reports([name]).drop("model_name")

    def _reports(self, names: list[str]) -> DataFrame:
        reports_df = self.workspace.read(REPORTS).where(col("model_name").isin(names))
        return reports_df.orderBy("model_name", col("actual") == "TOTAL", "actual")

    def _store(self, models: Mapping[str, Classifier], training_split: str) -> None:
        fill_values = next(iter(models.values())).preparation.fills
        run_concurrently(
            self._spark,
            lambda: fill_values.store(self.workspace, training_split),
            lambda: self.catalog.store(models),
        )

    def _record(
        self,
        models: Mapping[str, Classifier],
        training_split: str,
        score_fn: Callable[[], DataFrame],
        refit_of: str | None = None,
    ) -> None:
        """Save the models, plus confusion matrices and ledger rows for ``score_fn``'s outcomes."""
        run_concurrently(
            self._spark,
            lambda: self._store(models, training_split),
            lambda: self._enter(models, score_fn(), training_split == FULL, refit_of),
        )

    def _enter(
        self,
        models: Mapping[str, Classifier],
        outcomes_df: DataFrame,
        in_sample: bool = False,
        refit_of: str | None = None,
    ) -> DataFrame:
        """Save and log the confusion matrices for ``outcomes_df``, and append to the ledger."""
        workspace = self.workspace
        model_filter = col("model_name").isin(list(models))
        matrices_df = workspace.replace_where(
            MATRICES, model_filter, confusion_matrix(outcomes_df)
        ).where(model_filter)
        metadata_rows = [
            (name, model.settings.algorithm, model.n_trained, in_sample, refit_of)
            for name, model in models.items()
        ]
        entries_df = create_local_df(self._spark, metadata_rows, _MODEL_METADATA_SCHEMA)
        entries_df = entries_df.join(accuracy(matrices_df), "model_name", "left")
        reports_df = confusion_report(matrices_df, self.problem.classes)
        run_concurrently(
            self._spark,
            lambda: self.ledger.append(entries_df.fillna(0, ["n_cases", "n_correct"])),
            lambda: workspace.replace_where(REPORTS, model_filter, reports_df),
        )
        if log.isEnabledFor(logging.INFO):
            report_text = self._reports(list(models)).toPandas().to_string(index=False)
            log.info("confusion matrices:\n%s", report_text)
        return matrices_df
