"""The accuracy ledger: an append-only table with one row per model evaluation."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, struct, zeroifnull
from pyspark.sql.types import StructType

from casewright.operators.evaluation import accuracy, confusion_matrix, join_labels
from casewright.session import run_concurrently
from casewright.sources.workspace import Workspace

log = logging.getLogger(__name__)

LEDGER, CATALOG = "ledger", "model_catalog"
_SCHEMA = (
    "model_name string, algo_name string, n_cases long, n_correct long, accuracy double,"
    " n_trained long, in_sample boolean, refit_of string, entry_no long"
)


class EvaluationLedger:
    """The model evaluation history of a workspace.

    ``in_sample`` flags an accuracy measured on the model's training data. That estimate is
    optimistically biased, so ``best_model`` ignores it. The table is append-only, and
    ``entry_no`` increments with each append.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace

    def clear(self) -> None:
        """Create an empty ledger, replacing any existing one."""
        self._workspace.create(LEDGER, StructType.fromDDL(_SCHEMA))

    def append(self, entries_df: DataFrame) -> None:
        if not self._workspace.exists(LEDGER):
            self.clear()
        entry_no = self.read().agg(zeroifnull(F.max("entry_no")) + 1).scalar()
        self._workspace.append(LEDGER, entries_df.withColumn("entry_no", entry_no))

    def read(self) -> DataFrame:
        return self._workspace.read(LEDGER)

    def best_model(self) -> str:
        """Return the name of the most accurate model on held-out data. Ties go to the smallest name.

        Only the latest entry per model is considered. If the workspace has a catalog, the entry
        must still match it, which excludes models dropped or replaced since their evaluation.
        """
        latest_entry = max_by(struct("*"), "entry_no").alias("row")
        latest_df = self.read().groupBy("model_name").agg(latest_entry).select("row.*")
        if self._workspace.exists(CATALOG):
            catalog_df = self._workspace.read(CATALOG).withColumnRenamed(
                "algorithm", "algo_name"
            )
            conditions = [
                latest_df[name].eqNullSafe(catalog_df[name])
                for name in catalog_df.columns
            ]
            latest_df = latest_df.join(catalog_df, conditions, "left_semi")
        holdout_df = latest_df.where(~col("in_sample").eqNullSafe(True)).dropna(
            subset="accuracy"
        )
        best_entry = holdout_df.orderBy(desc("accuracy"), "model_name").first()
        if best_entry is None:
            raise LookupError("the ledger holds no accuracy on held-out rows")
        return best_entry.model_name


def evaluate_predictions(
    predictions_df: DataFrame,
    cases_df: DataFrame,
    catalog_df: DataFrame,
    id_col: str,
    target: str,
    workspace: Workspace,
) -> DataFrame:
    """Build ledger entries for the models in ``catalog_df`` that have rows in ``predictions_df``.

    Overwrites the ``confusion_matrices`` table. Models missing from the catalog have no
    algorithm to record, so they are written to the ``uncatalogued_models`` table instead.
    """
    matrix_df = confusion_matrix(join_labels(predictions_df, cases_df, id_col, target))
    algorithms_df = catalog_df.select("model_name", col("algorithm").alias("algo_name"))
    model_names_df = (
        predictions_df.select("model_name")
        .distinct()
        .join(algorithms_df, "model_name", "left")
    )

    def validate_models() -> DataFrame:
        models_df = workspace.replace("evaluated_models", model_names_df)
        uncatalogued_df = models_df.where(col("algo_name").isNull()).select(
            "model_name"
        )
        if n_uncatalogued := workspace.replace(
            "uncatalogued_models", uncatalogued_df
        ).count():
            location = workspace.location("uncatalogued_models")
            log.warning(
                "%d model(s) are missing from the catalog: see %s",
                n_uncatalogued,
                location,
            )
        return models_df.dropna(subset="algo_name")

    stored_matrix_df, models_df = run_concurrently(
        workspace.spark,
        lambda: workspace.replace("confusion_matrices", matrix_df),
        validate_models,
    )
    return models_df.join(accuracy(stored_matrix_df), "model_name", "left").fillna(
        0, ["n_cases", "n_correct"]
    )
