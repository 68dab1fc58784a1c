"""Jobs that evaluate stored predictions from earlier models against the passenger labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casewright.operators import evaluation
from casewright.operators.ledger import EvaluationLedger, evaluate_predictions
from casewright.operators.roc import roc_curves
from casewright.plans.passengers import CLASSES, ID, TARGET
from casewright.sources.tables import read_table
from casewright.sources.workspace import Workspace

THRESHOLD_PERCENTS = (50, 60, 70, 80, 90)


def evaluate_models_to_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each model's confusion matrix and record the catalogued models in a new ledger."""
    workspace = Workspace(spark, output)
    predictions, cases = _read_predictions_and_cases(spark, data_dir)
    catalog = read_table(spark, data_dir, "model_catalog")
    entries = evaluate_predictions(predictions, cases, catalog, ID, TARGET, workspace)
    ledger = EvaluationLedger(workspace)
    ledger.clear()
    ledger.append(entries)
    return ledger.read().select(entries.columns)


def confusion_matrix_per_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each model's confusion matrix as counts by actual and predicted class."""
    return Workspace(spark, output).replace(
        "confusion_matrices", _build_confusion_matrix(spark, data_dir)
    )


def confusion_report_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix in wide format, with row and column totals."""
    return evaluation.confusion_report(
        _build_confusion_matrix(spark, data_dir), CLASSES
    )


def accuracy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by accuracy and flag those that beat the majority-class baseline."""
    catalog = read_table(spark, data_dir, "model_catalog")
    return evaluation.leaderboard(_build_confusion_matrix(spark, data_dir), catalog)


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy by passenger class and sex, for error analysis."""
    segments = ["pclass", "sex"]
    return evaluation.accuracy(_read_outcomes(spark, data_dir, segments), segments)


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall per class."""
    return evaluation.precision_recall(_build_confusion_matrix(spark, data_dir))


def model_agreement_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of models agrees and how often only one of them is correct."""
    return evaluation.model_agreement(
        *_read_predictions_and_cases(spark, data_dir), ID, TARGET
    )


def threshold_coverage_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unscored case count and the accuracy on scored cases per probability threshold."""
    return evaluation.threshold_sweep(
        _read_outcomes(spark, data_dir), THRESHOLD_PERCENTS
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's probability calibration, as a check before applying thresholds."""
    return evaluation.calibration(_read_outcomes(spark, data_dir))


def roc_curve_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve and AUC, to compare models across all thresholds."""
    return roc_curves(_read_outcomes(spark, data_dir), *CLASSES)


def _read_predictions_and_cases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    predictions = read_table(spark, data_dir, "past_predictions")
    return predictions, read_table(spark, data_dir, "passengers")


def _read_outcomes(
    spark: SparkSession, data_dir: str, segments: Sequence[str] = ()
) -> DataFrame:
    return evaluation.join_labels(
        *_read_predictions_and_cases(spark, data_dir), ID, TARGET, segments
    )


def _build_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_read_outcomes(spark, data_dir))
