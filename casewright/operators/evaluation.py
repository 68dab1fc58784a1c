"""Evaluate predictions against labels for any number of models at once.

These functions share three schemas:

* *predictions*: ``model_name``, the case id, ``predicted_value`` and its ``probability``;
* *outcomes*: ``model_name, actual_target_value, predicted_target_value`` and ``n_cases``, the
  number of cases the row represents, plus any additional columns;
* a *confusion matrix*: outcomes aggregated to those four columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    grouping,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from casewright.functions.arithmetic import rounded_ratio, sum_if
from casewright.functions.binning import equal_width_bin
from casewright.functions.columns import column
from casewright.operators.scores import select_top_predictions

ACTUAL = "actual_target_value"
PREDICTED = "predicted_target_value"


def best_predictions(predictions_df: DataFrame, id_col: str) -> DataFrame:
    """Return the most probable prediction per model and case. Ties go to the smallest class."""
    return select_top_predictions(
        predictions_df, ["model_name", id_col], "predicted_value"
    )


def count_labels(
    cases_df: DataFrame, id_col: str, target: str, segments: Sequence[str] = ()
) -> DataFrame:
    """Count labelled cases as ``n_cases``, grouped by id, label and segments."""
    case_id, label = column(id_col), column(target)
    return (
        cases_df.where(case_id.isNotNull() & label.isNotNull())
        .groupBy(case_id, label.alias(ACTUAL), *map(column, segments))
        .agg(count("*").alias("n_cases"))
    )


def join_labels(
    predictions_df: DataFrame,
    cases_df: DataFrame,
    id_col: str,
    target: str,
    segments: Sequence[str] = (),
) -> DataFrame:
    """Build outcomes by joining each model's top prediction for a case to all of its labels.

    Both sides are pre-aggregated, so duplicate ids cause neither skew nor join fan-out. The
    outcomes keep the id, ``probability`` and the ``segments`` columns of ``cases_df``.
    """
    best_df = best_predictions(predictions_df, id_col).withColumnRenamed(
        "predicted_value", PREDICTED
    )
    return best_df.join(count_labels(cases_df, id_col, target, segments), id_col)


def as_outcomes(
    scored_df: DataFrame, model_name: str, target: str, weight_col: str | None = None
) -> DataFrame:
    """Convert rows containing both a label and one model's ``predicted_value`` to outcomes.

    If ``weight_col`` is set, it gives the number of cases each row represents.
    """
    return scored_df.select(
        lit(model_name).alias("model_name"),
        column(target).alias(ACTUAL),
        col("predicted_value").alias(PREDICTED),
        (column(weight_col) if weight_col else lit(1)).alias("n_cases"),
    )


def confusion_matrix(outcomes_df: DataFrame) -> DataFrame:
    """Count cases for each model and observed pair of actual and predicted class."""
    return outcomes_df.groupBy("model_name", ACTUAL, PREDICTED).agg(
        F.sum("n_cases").alias("n_cases")
    )


def confusion_report(matrix_df: DataFrame, classes: Sequence) -> DataFrame:
    """Pivot the matrix to ``pred_<class>`` and ``total`` per actual class, plus a 'TOTAL' row."""
    actual = when(grouping(ACTUAL) == 1, "TOTAL").otherwise(col(ACTUAL).cast("string"))
    predicted_counts = [
        F.sum(when(col(PREDICTED) == label, col("n_cases"))).alias(f"pred_{label}")
        for label in classes
    ]
    return (
        matrix_df.groupingSets(
            [["model_name", ACTUAL], ["model_name"]], "model_name", ACTUAL
        )
        .agg(actual.alias("actual"), *predicted_counts, F.sum("n_cases").alias("total"))
        .drop(ACTUAL)
    )


def accuracy(outcomes_df: DataFrame, segments: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_cases, n_correct, accuracy`` per model, or per model and segment."""
    return (
        outcomes_df.groupBy("model_name", *map(column, segments))
        .agg(
            F.sum("n_cases").alias("n_cases"),
            sum_if(_is_correct(), "n_cases").alias("n_correct"),
        )
        .withColumn("accuracy", try_divide("n_correct", "n_cases"))
    )


def with_accuracy_rank(models_df: DataFrame) -> DataFrame:
    """Add ``place``, the rank by descending ``accuracy``, then name. Expects one row per model."""
    rank_window = Window.orderBy(col("accuracy").desc_nulls_last(), "model_name")
    return models_df.withColumn("place", row_number().over(rank_window))


def leaderboard(
    matrix_df: DataFrame, catalog_df: DataFrame, decimals: int = 4
) -> DataFrame:
    """Rank models by accuracy and compare each with the majority-class baseline."""
    per_label_df = accuracy(matrix_df, [ACTUAL])
    n_cases = col("n_cases")
    n_correct = col("n_correct")
    n_majority = col("n_majority")
    per_model_df = per_label_df.groupBy("model_name").agg(
        F.sum(n_cases).alias("n_cases"),
        F.sum(n_correct).alias("n_correct"),
        F.max(n_cases).alias("n_majority"),
    )
    models_df = per_model_df.join(
        catalog_df.select("model_name", "algorithm"), "model_name", "left"
    )
    return with_accuracy_rank(
        models_df.withColumn("accuracy", n_correct / n_cases)
    ).select(
        "model_name",
        col("algorithm").alias("algo_name"),
        rounded_ratio(n_correct, n_cases, decimals).alias("accuracy"),
        rounded_ratio(n_majority, n_cases, decimals).alias("majority_share"),
        (n_correct > n_majority).alias("beats_majority"),
        "place",
    )


def precision_recall(matrix_df: DataFrame) -> DataFrame:
    """Compute counts, precision and recall per model for every actual or predicted class."""
    label = col("class_value")
    class_values = explode(array_distinct(array(ACTUAL, PREDICTED)))
    return (
        matrix_df.withColumn("class_value", class_values)
        .groupBy("model_name", label)
        .agg(
            sum_if(col(ACTUAL) == label, "n_cases").alias("n_actual"),
            sum_if(col(PREDICTED) == label, "n_cases").alias("n_predicted"),
            sum_if(_is_correct(), "n_cases").alias("n_correct"),
        )
        .withColumn("class_precision", try_divide("n_correct", "n_predicted"))
        .withColumn("class_recall", try_divide("n_correct", "n_actual"))
    )


def threshold_sweep(outcomes_df: DataFrame, threshold_pcts: Sequence[int]) -> DataFrame:
    """Compute case counts and accuracy per model and probability threshold.

    Accuracy covers only the cases strictly above the threshold. The rest count as unscored.
    """
    threshold_metrics = []
    for threshold_pct in threshold_pcts:
        above_threshold = col("probability") > threshold_pct / 100
        threshold_metrics.append(
            struct(
                lit(threshold_pct).alias("threshold_pct"),
                sum_if(above_threshold, "n_cases").alias("n_kept"),
                sum_if(~above_threshold, "n_cases").alias("n_unscored"),
                sum_if(above_threshold & _is_correct(), "n_cases").alias("n_correct"),
            )
        )
    return (
        outcomes_df.groupBy("model_name")
        .agg(array(threshold_metrics).alias("steps"))
        .select("model_name", inline("steps"))
        .withColumn("accuracy", try_divide("n_correct", "n_kept"))
    )


def calibration(outcomes_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare mean predicted probability with observed accuracy per model and probability bin.

    ``band`` is the 0-based index of an equal-width bin. ``gap`` is the mean probability minus the
    accuracy, and is near 0 in every bin for a well-calibrated model.
    """
    n_cases = F.sum("n_cases")
    probability = col("probability")
    return (
        outcomes_df.groupBy(
            "model_name", equal_width_bin(probability, 0.0, 1.0, n_bins).alias("band")
        )
        .agg(
            n_cases.alias("n_cases"),
            (F.sum(probability * col("n_cases")) / n_cases).alias("mean_probability"),
            (sum_if(_is_correct(), "n_cases") / n_cases).alias("accuracy"),
        )
        .withColumn("gap", col("mean_probability") - col("accuracy"))
    )


def model_agreement(
    predictions_df: DataFrame, cases_df: DataFrame, id_col: str, target: str
) -> DataFrame:
    """Count how often each pair of models agrees, or only one is correct, on cases both scored.

    To avoid a self-join, each case is reduced to an array with one prediction per model, and
    identical arrays are counted together. Only the distinct arrays are exploded into model pairs.
    """
    case_predictions = sort_array(collect_list(struct("model_name", "predicted_value")))
    pattern_counts_df = (
        best_predictions(predictions_df, id_col)
        .groupBy(column(id_col))
        .agg(case_predictions.alias("votes"))
        .join(count_labels(cases_df, id_col, target), id_col)
        .groupBy("votes", ACTUAL)
        .agg(F.sum("n_cases").alias("n_cases"))
    )
    remaining_predictions = F.slice("votes", col("index") + 2, size("votes"))
    pred_a = col("a.predicted_value")
    pred_b = col("b.predicted_value")
    actual = col(ACTUAL)
    return (
        pattern_counts_df.select("*", posexplode("votes").alias("index", "a"))
        .withColumn("b", explode(remaining_predictions))
        .groupBy(
            col("a.model_name").alias("model_a"), col("b.model_name").alias("model_b")
        )
        .agg(
            F.sum("n_cases").alias("n_cases"),
            sum_if(pred_a == pred_b, "n_cases").alias("n_agree"),
            sum_if((pred_a == actual) & (pred_b != actual), "n_cases").alias(
                "only_a_correct"
            ),
            sum_if((pred_a != actual) & (pred_b == actual), "n_cases").alias(
                "only_b_correct"
            ),
        )
    )


def _is_correct() -> Column:
    return col(ACTUAL) == col(PREDICTED)
