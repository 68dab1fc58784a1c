"""Table previews and global row numbering without a single-partition window."""

import json
from collections.abc import Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from casewright.functions.columns import column
from casewright.functions.literals import collection_literal

_SAMPLES_PER_RANGE = 100
_MIN_ROWS_PER_RANGE = 2_000
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def ascending(name: str) -> Column:
    """Return an ascending sort expression with nulls last."""
    return column(name).asc_nulls_last()


def descending(name: str) -> Column:
    """Return a descending sort expression with nulls first."""
    return column(name).desc_nulls_first()


def preview(df: DataFrame, key_col: str, n_rows: int = 5) -> DataFrame:
    """Return the rows with the lowest keys, breaking ties on the other columns for determinism."""
    other_cols = [name for name in df.columns if name != key_col]
    return df.orderBy([ascending(name) for name in (key_col, *other_cols)]).limit(
        n_rows
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    falling: Collection[str] = (),
    output_col: str = "row_no",
) -> DataFrame:
    """Sort a materialised table and add a 1-based row number.

    Columns named in ``falling`` sort in descending order. Null is treated as the largest value.

    Range bounds and sizes are computed first, so rows are shuffled once and numbered within their
    partition. Partition i holds range i, so output file names follow the sort order. The input
    partition id is the last sort key, which lets a long run of duplicate keys span several ranges.
    """
    sort_keys = [*order_by, "_origin"]
    tagged_df = df.withColumn("_origin", spark_partition_id())
    bounds = _sample_range_bounds(
        tagged_df.select([column(name) for name in sort_keys]), falling
    )
    ranged_df = _with_range_id(tagged_df, sort_keys, falling, bounds)
    counts_by_range = dict(ranged_df.groupBy("_range").count().collect())
    range_sizes = [
        counts_by_range.get(range_id, 0) for range_id in range(len(bounds) + 1)
    ]
    offsets = collection_literal(
        list(accumulate(range_sizes, initial=0)), "array<long>"
    )

    position = col("_position")
    range_id = col("_range")
    input_changed_error = raise_error("the rows changed while they were being numbered")
    checked_position = when(position <= offsets[range_id + 1], position).otherwise(
        input_changed_error
    )
    return (
        ranged_df.repartitionById(len(range_sizes), range_id)
        .sortWithinPartitions(_sort_columns(order_by, falling))
        .withColumn("_position", monotonically_increasing_id() % _ROWS_PER_PARTITION)
        .withColumn("_position", offsets[range_id] + position + 1)
        .select(checked_position.alias(output_col), *map(column, df.columns))
    )


def _sort_columns(names: Sequence[str], falling: Collection[str]) -> list[Column]:
    return [descending(name) if name in falling else ascending(name) for name in names]


def _sample_range_bounds(keys_df: DataFrame, falling: Collection[str]) -> list[dict]:
    """Return bounds for roughly equal ranges, from a sample that scales with the range count."""
    n_rows = keys_df.count()
    n_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(n_partitions, n_rows // _MIN_ROWS_PER_RANGE)
    if n_ranges < 2:
        return []
    sample_df = keys_df.sample(
        n_ranges * _SAMPLES_PER_RANGE / n_rows, seed=0
    ).repartition(1)
    sorted_df = sample_df.sortWithinPartitions(_sort_columns(keys_df.columns, falling))
    samples = sorted_df.select(to_json(struct("*"))).collect()
    return [
        json.loads(samples[len(samples) * i // n_ranges][0]) for i in range(1, n_ranges)
    ]


def _with_range_id(
    df: DataFrame,
    sort_keys: Sequence[str],
    falling: Collection[str],
    bounds: list[dict],
) -> DataFrame:
    """Add ``_range``, the number of bounds preceding each row, using an unrolled binary search."""
    key_ddl = (
        df.select([column(name) for name in sort_keys]).schema.toNullable().toDDL()
    )
    bounds_array = collection_literal(bounds, f"array<struct<{key_ddl}>>")
    df = df.withColumn("_range", lit(0))
    for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        bound = col("_bound")
        is_after_bound = lit(False)
        for name in reversed(sort_keys):
            left, right = column(name), bound[name]
            if name in falling:
                left, right = right, left
            is_greater = coalesce(left > right, left.isNull())
            is_after_bound = when(left.eqNullSafe(right), is_after_bound).otherwise(
                is_greater
            )
        df = df.withColumn(
            "_bound", get(bounds_array, col("_range") + step - 1)
        ).withColumn(
            "_range",
            col("_range") + when(bound.isNotNull() & is_after_bound, step).otherwise(0),
        )
    return df.drop("_bound")
