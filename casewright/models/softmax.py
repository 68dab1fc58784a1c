"""Convert per-class logits to class probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, greatest


def with_softmax(df: DataFrame, logits: Sequence[Column], output_col: str) -> DataFrame:
    """Add an array column of softmax probabilities, subtracting the max logit to avoid overflow."""
    class_cols = [f"_class_{index}" for index in range(len(logits))]
    max_logit = greatest(*class_cols)
    exp_sum = sum(map(col, class_cols))
    return (
        df.withColumns(dict(zip(class_cols, logits)))
        .withColumns({name: exp(col(name) - max_logit) for name in class_cols})
        .withColumn(output_col, array([col(name) / exp_sum for name in class_cols]))
        .drop(*class_cols)
    )
