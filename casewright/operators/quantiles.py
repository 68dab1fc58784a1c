"""Exact quantiles and moments of numeric columns, without sorting or shuffling the table.

Spark's exact ``percentile`` collects all distinct values of a column in one task. Here the first
scan builds a histogram of narrow buckets, which gives each bucket's rank range. Only buckets around
a requested quantile are kept, and further scans split them until each holds one distinct value.
Tables of up to a hundred million rows usually take two scans, and a trillion rows take three. If a
small rank error is allowed, the first scan is usually enough.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exists,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from casewright.functions.columns import as_number
from casewright.functions.literals import collection_literal
from casewright.sources.tables import create_local_df

# Buckets up to this size are split by distinct value, and larger ones into equal-width sub-buckets.
MAX_SORTABLE_BUCKET_SIZE = 500_000
SUB_BUCKETS_PER_SPLIT = 16_384
# Initial buckets group values by their most significant bits. Finer buckets cost more to aggregate,
# and are worthwhile only if they meet the allowed rank error without a second scan.
_COARSE_BITS, _FINE_BITS = 9, 12


@dataclass(frozen=True)
class Distribution:
    """Summary statistics of a column's finite values. ``std`` is the sample standard deviation."""

    count: int
    mean: float | None
    std: float | None
    low: float | None
    high: float | None
    quantiles: tuple[float | None, ...]


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values from ``low`` to ``high``, starting at ``rank``."""

    series: int
    total: int
    rank: int
    size: int
    low: float
    high: float


_BUCKET_SCHEMA = "series int, total long, rank long, size long, low double, high double"


def compute_distributions(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
    sortable_cell: int = MAX_SORTABLE_BUCKET_SIZE,
) -> dict[str, Distribution]:
    """Summarise each column, interpolating quantile ``q`` at sorted position ``q * (n - 1)``.

    A quantile's rank is off by at most ``rank_error * n``, and the other statistics are always
    exact. Null, NaN and infinite values are ignored. ``df`` may be rescanned and must return the
    same values each time. Each scan collects at most two buckets per column and quantile.
    """
    if not probabilities or not all(0 <= q <= 1 for q in probabilities):
        raise ValueError(f"fractions must lie from 0 to 1: {list(probabilities)}")
    if not columns:
        return {}
    exploded = posexplode(array([as_number(name) for name in columns]))
    values_df = df.select(exploded.alias("series", "value")).where(
        col("value").isNotNull()
    )

    def is_converged(bucket: _Bucket) -> bool:
        return bucket.low == bucket.high or bucket.size <= rank_error * bucket.total

    bits = (
        _FINE_BITS
        if 2**-_FINE_BITS <= rank_error / 4 < 2**-_COARSE_BITS
        else _COARSE_BITS
    )
    initial_rows = _filter_quantile_buckets(
        _build_initial_buckets(values_df, bits), probabilities
    ).collect()
    buckets = [
        _Bucket(*(row[field] for field in _Bucket._fields)) for row in initial_rows
    ]
    while to_split := [bucket for bucket in buckets if not is_converged(bucket)]:
        sub_buckets = _filter_quantile_buckets(
            _split_buckets(values_df, to_split, sortable_cell), probabilities
        ).collect()
        buckets = [
            *filter(is_converged, buckets),
            *(_Bucket(*row) for row in sub_buckets),
        ]

    empty_distribution = Distribution(
        0, None, None, None, None, (None,) * len(probabilities)
    )
    distributions = dict.fromkeys(columns, empty_distribution)
    for column_index, row in {row.series: row for row in initial_rows}.items():
        column_buckets = [bucket for bucket in buckets if bucket.series == column_index]
        quantiles = tuple(
            _value_at(column_buckets, q * (row.total - 1)) for q in probabilities
        )
        distributions[columns[column_index]] = Distribution(
            row.total, row.mean, row.std, row.lowest, row.highest, quantiles
        )
    return distributions


def _bucket_aggregates() -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _round_to_bits(value: Column, bits: int) -> Column:
    """Round to ``bits`` significant bits (Veltkamp splitting), so buckets scale with magnitude."""
    clamped = least(greatest(value, lit(-1e290)), lit(1e290))
    scaled = clamped * (2.0 ** (53 - bits) + 1)
    return scaled - (scaled - clamped)


def _build_initial_buckets(values_df: DataFrame, bits: int) -> DataFrame:
    """Bucket all values and attach each column's moments, merged from the per-bucket moments."""
    buckets_df = values_df.groupBy("series", _round_to_bits(col("value"), bits)).agg(
        *_bucket_aggregates(),
        F.sum("value").alias("sum"),
        var_pop("value").alias("variance"),
    )
    column_window = Window.partitionBy("series")
    size = col("size")
    squared_deviations = size * (
        col("variance") + (col("sum") / size - col("mean")) ** 2
    )
    return buckets_df.withColumns(
        {
            "total": F.sum(size).over(column_window),
            "rank": F.sum(size).over(column_window.orderBy("low")) - size,
            "mean": F.sum("sum").over(column_window) / F.sum(size).over(column_window),
            "lowest": F.min("low").over(column_window),
            "highest": F.max("high").over(column_window),
        }
    ).withColumn(
        "std",
        sqrt(
            try_divide(F.sum(squared_deviations).over(column_window), col("total") - 1)
        ),
    )


def _split_buckets(
    values_df: DataFrame, buckets: list[_Bucket], sortable_cell: int
) -> DataFrame:
    """Split ``buckets`` into sub-buckets. Values outside them are filtered out during the scan."""
    parents_df = broadcast(
        create_local_df(values_df.sparkSession, buckets, _BUCKET_SCHEMA)
    )
    value = col("value")
    low = col("low")
    high = col("high")
    equal_width_index = floor((value - low) / (high - low) * SUB_BUCKETS_PER_SPLIT)
    sub_bucket_key = when(col("size") <= sortable_cell, value).otherwise(
        equal_width_index
    )
    sub_buckets_df = (
        values_df.join(parents_df, "series")
        .where(value.between(low, high))
        .groupBy(
            "series", "total", "rank", col("size").alias("expected"), sub_bucket_key
        )
        .agg(*_bucket_aggregates())
    )
    parent_window = Window.partitionBy("series", "rank")
    rank = col("rank") + F.sum("size").over(parent_window.orderBy("low")) - col("size")
    # Drop sub-buckets that don't sum to their parent's size, so the search fails instead of misranking.
    sizes_match = F.sum("size").over(parent_window) == col("expected")
    ranked_df = sub_buckets_df.withColumns({"rank": rank, "adds_up": sizes_match})
    return ranked_df.where("adds_up").select(*_Bucket._fields)


def _filter_quantile_buckets(
    buckets_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Keep the buckets that contain a value adjacent to a requested quantile position."""
    prev_rank = col("rank") - 1
    next_rank = col("rank") + col("size")
    max_rank = col("total") - 1
    probs_array = collection_literal(list(probabilities), "array<double>")
    return buckets_df.where(
        exists(
            probs_array,
            lambda q: (q * max_rank > prev_rank) & (q * max_rank < next_rank),
        )
    )


def _value_at(buckets: list[_Bucket], position: float) -> float:
    def value_at_rank(rank: int) -> float:
        for bucket in buckets:
            if bucket.rank <= rank < bucket.rank + bucket.size:
                return _interpolate(
                    bucket.low,
                    bucket.high,
                    (rank - bucket.rank) / max(bucket.size - 1, 1),
                )
        raise RuntimeError("the table changed while its quantiles were being computed")

    return _interpolate(
        value_at_rank(math.floor(position)),
        value_at_rank(math.ceil(position)),
        position % 1,
    )


def _interpolate(low: float, high: float, fraction: float) -> float:
    """Interpolate linearly without overflow, clamping to ``[low, high]`` against rounding error."""
    return min(max(low * (1 - fraction) + high * fraction, low), high)
