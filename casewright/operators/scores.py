"""Operations on per-class scores: rows with a case id, ``prediction`` and ``probability``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from casewright.functions.columns import column
from casewright.operators.copies import repeat_rows

THRESHOLD = 0.5
SUM_TOLERANCE = 1e-6


def prediction_sort_key(class_col: str) -> Column:
    """Return a key that sorts predictions by descending probability, then ascending class."""
    return struct(
        (-col("probability")).alias("doubt"), column(class_col).alias("label")
    )


def select_top_predictions(
    scores_df: DataFrame, keys: Sequence[str], class_col: str = "prediction"
) -> DataFrame:
    """Return the top ``predicted_value`` and its ``probability`` per key, ignoring rows with nulls."""
    group_cols = [column(name) for name in keys]
    non_null_df = scores_df.where(col("probability").isNotNull())
    for required_col in (*group_cols, column(class_col)):
        non_null_df = non_null_df.where(required_col.isNotNull())
    top_prediction = F.min(prediction_sort_key(class_col))
    return non_null_df.groupBy(group_cols).agg(
        top_prediction["label"].alias("predicted_value"),
        (-top_prediction["doubt"]).alias("probability"),
    )


def filter_above_threshold(
    scores_df: DataFrame, id_col: str, target_col: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the id and class (as ``target_col``) of every score strictly above ``threshold``."""
    filtered_df = scores_df.where(col("probability") > threshold)
    return filtered_df.select(column(id_col), col("prediction").alias(target_col))


def count_unscored_cases(
    cases_df: DataFrame, predictions_df: DataFrame, id_col: str
) -> DataFrame:
    """Return the case ids missing from ``predictions_df``, with ``n_rows``. Null ids never match.

    This anti join is implemented as a single aggregation, so a skewed id cannot overload a task.
    """
    case_id = column(id_col)
    is_case = col("is_case")
    scored_ids_df = predictions_df.where(case_id.isNotNull()).select(
        case_id, lit(False).alias("is_case")
    )
    return (
        scored_ids_df.union(cases_df.select(case_id, lit(True)))
        .groupBy(case_id)
        .agg(count("*").alias("n_rows"), bool_and(is_case).alias("uncovered"))
        .where("uncovered")
        .drop("uncovered")
    )


def find_unscored_ids(
    cases_df: DataFrame, predictions_df: DataFrame, id_col: str
) -> DataFrame:
    """Return the case ids missing from ``predictions_df``, once per occurrence in ``cases_df``."""
    return repeat_rows(count_unscored_cases(cases_df, predictions_df, id_col), "n_rows")


def check_scores(
    scores_df: DataFrame, cases_df: DataFrame, id_col: str, classes: Sequence
) -> DataFrame:
    """Return the ids whose scores fail validation, each with its first ``problem`` and ``n_scores``.

    * 'no_scores': the case has no score;
    * 'unknown_case': the id is not in ``cases_df``;
    * 'bad_classes': there is not exactly one score per class;
    * 'bad_probability': a probability is null or outside [0, 1], or they do not sum to 1.
    """
    case_id = column(id_col)
    probability = col("probability")
    is_case = col("is_case")
    tagged_scores_df = scores_df.select(
        case_id, "prediction", probability, lit(False).alias("is_case")
    )
    tagged_cases_df = cases_df.select(case_id, lit(True).alias("is_case"))
    combined_df = tagged_scores_df.unionByName(
        tagged_cases_df, allowMissingColumns=True
    )
    n_scores = count_if(~is_case)
    one_per_class = n_scores == len(classes)
    for label in classes:
        one_per_class &= count_if(col("prediction") == label) == 1
    all_in_range = count_if(probability.between(0, 1)) == len(classes)
    problem = (
        when(n_scores == 0, "no_scores")
        .when(~bool_or(is_case), "unknown_case")
        .when(~one_per_class, "bad_classes")
        .when(
            ~all_in_range | (F.abs(F.sum(probability) - 1) > SUM_TOLERANCE),
            "bad_probability",
        )
    )
    return (
        combined_df.where(case_id.isNotNull())
        .groupBy(case_id)
        .agg(problem.alias("problem"), n_scores.alias("n_scores"))
        .where(col("problem").isNotNull())
    )
