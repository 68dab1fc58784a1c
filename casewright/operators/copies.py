"""Expand aggregated rows back into duplicates.

Operators collapse duplicates into one row and a count before shuffling, so that a hot key cannot
overload a task. This module restores the duplicates without reintroducing the skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, when

COPIES_PER_BATCH = 10_000


def repeat_rows(
    df: DataFrame,
    count_col: str,
    batch: int = COPIES_PER_BATCH,
    copy_no: str | None = None,
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Rows with at most ``batch`` copies are exploded without a shuffle. The rest are first split into
    batches and repartitioned. If set, ``copy_no`` names an output column for the copy index.
    """
    count, offset = col(count_col), col("_done")
    # Set the partition count explicitly, or adaptive execution would coalesce these few small rows.
    batches_df = (
        df.where(count > batch)
        .withColumn(
            "_done", explode(sequence(lit(0), count - 1, lit(batch).cast("long")))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    unskewed_df = _explode_copies(df.where(count <= batch), count, lit(0))
    skewed_df = _explode_copies(
        batches_df, least(count - offset, lit(batch)), offset
    ).drop("_done")
    copies_df = unskewed_df.unionByName(skewed_df).drop(count_col)
    return (
        copies_df.withColumnRenamed("_copy", copy_no)
        if copy_no
        else copies_df.drop("_copy")
    )


def _explode_copies(df: DataFrame, count: Column, offset: Column) -> DataFrame:
    copy_indices = when(count > 0, sequence(offset.cast("long"), offset + count - 1))
    return df.withColumn("_copy", explode(copy_indices))
