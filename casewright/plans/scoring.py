"""Jobs that score new passengers and validate, threshold and export per-class scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casewright.models.deployment import (
    PREDICTIONS,
    Export,
    export_predictions,
    store_scores,
)
from casewright.operators.scores import (
    THRESHOLD,
    filter_above_threshold,
    check_scores,
    select_top_predictions,
    find_unscored_ids,
)
from casewright.plans.passengers import (
    BAYES,
    CLASSES,
    EXPORT_HEADER,
    FINAL_FOREST,
    FOREST,
    ID,
    LOGISTIC,
    SURVIVAL,
    TARGET,
)
from casewright.plans.training import train_final_model, create_survival_experiment
from casewright.sources.delimited import export_csv, read_export
from casewright.sources.tables import read_table
from casewright.sources.workspace import Workspace


def apply_model_per_class(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score new passengers with the final forest and store a probability per case and class."""
    experiment = create_survival_experiment(spark, data_dir, output)
    train_final_model(experiment, FOREST)
    scores = store_scores(
        _read_new_cases(spark, data_dir), experiment.workspace, FINAL_FOREST
    )
    return scores.drop("is_likeliest")


def score_and_export_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score new passengers with the final forest, check coverage and export the predictions."""
    experiment = create_survival_experiment(spark, data_dir, output)
    train_final_model(experiment, FOREST)
    store_scores(_read_new_cases(spark, data_dir), experiment.workspace, FINAL_FOREST)
    return export_predictions(SURVIVAL, experiment.workspace, Export(EXPORT_HEADER))


def score_with_reloaded_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score new passengers with a logistic regression model before and after reloading it."""
    experiment = create_survival_experiment(spark, data_dir, output)
    original = train_final_model(experiment, LOGISTIC)
    reloaded = experiment.catalog.load(f"{LOGISTIC}_FULL")
    scored = original.probabilities(_read_new_cases(spark, data_dir), "before")
    probability_before = col("before")[1]
    probability_after = col("after")[1]
    return reloaded.probabilities(scored, "after").select(
        ID,
        (probability_after > THRESHOLD).cast("int").alias("predicted_value"),
        probability_before.alias("probability_before"),
        probability_after.alias("probability_after"),
    )


def naive_bayes_class_probabilities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the naive Bayes probability of class 1 for each new passenger."""
    model = train_final_model(
        create_survival_experiment(spark, data_dir, output), BAYES
    )
    scored = model.probabilities(_read_new_cases(spark, data_dir))
    return scored.select(ID, col("probabilities")[1].alias("probability_1"))


def most_likely_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's most likely class and its probability from the stored scores."""
    return select_top_predictions(_read_past_scores(spark, data_dir), [ID])


def threshold_and_export_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the ID and label of each stored score above 0.5, and return the exported records."""
    predictions = filter_above_threshold(_read_past_scores(spark, data_dir), ID, TARGET)
    export_dir = export_csv(
        predictions, Workspace(spark, output), PREDICTIONS, EXPORT_HEADER, single_file
    )
    return read_export(spark, export_dir, predictions.schema)


def unscored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List new passengers with no stored class probability above 0.5."""
    predictions = filter_above_threshold(_read_past_scores(spark, data_dir), ID, TARGET)
    return find_unscored_ids(_read_new_cases(spark, data_dir), predictions, ID)


def apply_result_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List IDs whose stored scores are missing, unexpected, incomplete or invalid probabilities."""
    return check_scores(
        _read_past_scores(spark, data_dir),
        _read_new_cases(spark, data_dir),
        ID,
        CLASSES,
    )


def _read_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_passengers")


def _read_past_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_scores")
