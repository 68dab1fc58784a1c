"""Approximate text profiling in a single scan that shuffles only fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    spark_partition_id,
)

from casewright.functions.columns import TEXT, as_text, columns_of_kind
from casewright.operators.counts import unpivot, pad_groups

# Sketches are merged in two stages: within groups of this many partitions, then across groups.
PARTITIONS_PER_MERGE = 512
# Gives a relative standard error of 0.4% for distinct counts.
_HLL_LOG2_BUCKETS = 16
# Keeps the error in frequent-item counts below 0.1% of the column's value count.
_TRACKED_VALUES = 2_000


def sketch_text_profile(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    partitions_per_merge: int = PARTITIONS_PER_MERGE,
) -> DataFrame:
    """Approximate ``text_profile`` using a HyperLogLog sketch and a frequent-items sketch.

    If no value's frequency exceeds the sketch's error bound, the mode cannot be determined. The
    minimum value is then returned, with a count of 1.
    """
    columns = columns_of_kind(rows, TEXT) if columns is None else columns
    unpivoted_df = unpivot(
        rows, {name.lower(): as_text(name) for name in columns}
    ).dropna()
    top_k_sketch_sql = f"approx_top_k_accumulate(value, {_TRACKED_VALUES}) FILTER (WHERE value IS NOT NULL)"
    top_k_estimate_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(tracked, {_TRACKED_VALUES}), 1)"
    )
    summary_df = (
        pad_groups(unpivoted_df, "column_name", [name.lower() for name in columns])
        .withColumn("merge", floor(spark_partition_id() / partitions_per_merge))
        .groupBy("column_name", "merge")
        .agg(
            count("value").alias("n_values"),
            hll_sketch_agg("value", _HLL_LOG2_BUCKETS).alias("seen"),
            expr(top_k_sketch_sql).alias("tracked"),
            F.min("value").alias("smallest"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_union_agg("seen").alias("seen"),
            get(expr(top_k_estimate_sql), 0).alias("leader"),
            F.min("smallest").alias("smallest"),
        )
    )
    # The HLL sketch ignores the empty string, so add it back. If present, it is the minimum value.
    n_unique = hll_sketch_estimate("seen") + col("smallest").eqNullSafe("").cast("long")
    return summary_df.select(
        "column_name",
        "n_values",
        least(n_unique, "n_values").alias("n_unique"),
        coalesce("leader.item", "smallest").alias("top"),
        coalesce("leader.count", least("n_values", lit(1))).alias("freq"),
    )
