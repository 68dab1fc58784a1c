"""ROC curves and AUC for each model, evaluated at every score threshold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, rint, try_divide, when

from casewright.functions.arithmetic import sum_if
from casewright.operators.evaluation import ACTUAL, PREDICTED
from casewright.operators.joins import attach
from casewright.sources.workspace import stage

SCORE_PLACES = 9
# Scores are rounded, so each bucket holds at most 100,000 points.
_BUCKETS_PER_UNIT = 10_000


def roc_curves(
    outcomes_df: DataFrame, negative_label: int = 0, positive_label: int = 1
) -> DataFrame:
    """Return a ROC point per model and distinct score, numbered by descending score, with ``auc``.

    The score is the probability of ``positive_label``. ``true_positives`` and ``false_positives``
    count the cases of each label at or above that score. Each model's AUC gives ties half weight,
    and is null unless both labels occur. Other labels are ignored.

    Cumulative sums are computed within narrow score buckets and then across buckets, so no task
    holds an entire curve.
    """
    probability = col("probability")
    actual = col(ACTUAL)
    score = when(col(PREDICTED) == positive_label, probability).otherwise(
        1 - probability
    )
    points_df = stage(
        outcomes_df.where(actual.isin(negative_label, positive_label))
        .groupBy("model_name", F.round(score, SCORE_PLACES).alias("score"))
        .agg(
            lit(1).alias("n"),
            sum_if(actual == positive_label, "n_cases").alias("hits"),
            sum_if(actual == negative_label, "n_cases").alias("alarms"),
        )
        .withColumn("band", rint(col("score") * _BUCKETS_PER_UNIT))
    )
    count_cols = ("n", "hits", "alarms")
    bucket_keys = ["model_name", "band"]
    bucket_window = Window.partitionBy(bucket_keys).orderBy(desc("score"))
    points_df = points_df.withColumns(
        {f"{c}_so_far": F.sum(c).over(bucket_window) for c in count_cols}
    )

    model_window = Window.partitionBy("model_name")
    cumulative_window = model_window.orderBy(desc("band"))
    bucket_offsets = {
        f"{c}_before": F.sum(c).over(cumulative_window) - col(c) for c in count_cols
    }
    concordant_pairs = col("wins") + col("alarms").cast("double") * col("hits_before")
    n_pairs = F.sum("hits").over(model_window).cast("double") * F.sum("alarms").over(
        model_window
    )
    buckets_df = stage(
        points_df.withColumn("wins", expr("alarms * (hits_so_far - hits / 2)"))
        .groupBy(bucket_keys)
        .agg(*(F.sum(c).alias(c) for c in (*count_cols, "wins")))
        .withColumns(bucket_offsets)
        .withColumn(
            "auc", try_divide(F.sum(concordant_pairs).over(model_window), n_pairs)
        )
        .select(*bucket_keys, *bucket_offsets, "auc", col("n").alias("n_points"))
    )
    return attach(points_df, buckets_df, bucket_keys, "n_points").selectExpr(
        "model_name",
        "n_before + n_so_far AS point_no",
        "score",
        "hits_before + hits_so_far AS true_positives",
        "alarms_before + alarms_so_far AS false_positives",
        "auc",
    )
