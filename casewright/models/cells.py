"""Feature binning for trees. A cell groups rows with identical bins, which no split can separate."""

import math
from collections.abc import Collection, Mapping, Sequence
from itertools import batched, pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    spark_partition_id,
    when,
)

from casewright.functions.columns import as_number
from casewright.functions.literals import collection_literal
from casewright.models.training_set import LABEL, WEIGHT, repartition_by_content
from casewright.sources.workspace import stage

Thresholds = Mapping[str, Sequence[float]]


def find_thresholds(
    weighted: DataFrame, columns: Sequence[str], max_bins: int
) -> Thresholds:
    """Find up to ``max_bins`` - 1 ascending thresholds per column, each midway between two values.

    Low-cardinality columns get one bin per value; others are split nearest to the exact weighted
    quantiles. Ranks are running totals within range partitions, so no task sorts a whole column.
    """
    stacked = weighted.select(
        posexplode(array(*columns)).alias("feature", "value"), WEIGHT
    )
    return find_thresholds_from_stacked(stacked, columns, max_bins)


def find_thresholds_from_stacked(
    stacked: DataFrame, columns: Sequence[str], max_bins: int
) -> Thresholds:
    """Find thresholds from weighted rows of ``feature`` (an index into ``columns``) and ``value``."""
    value_counts = stage(
        stacked.groupBy("feature", "value")
        .agg(F.sum(WEIGHT).alias(WEIGHT))
        .repartitionByRange("feature", "value")
        .withColumn("range", spark_partition_id())
    )
    feature_window = Window.partitionBy("feature")
    range_window = Window.partitionBy("feature", "range")
    range_stats = (
        value_counts.groupBy("feature", "range")
        .agg(F.sum(WEIGHT).alias("n_cases"), count("*").alias("n_values"))
        .withColumn(
            "before",
            F.sum("n_cases").over(feature_window.orderBy("range")) - col("n_cases"),
        )
        .withColumns(
            {name: F.sum(name).over(feature_window) for name in ("n_cases", "n_values")}
        )
    )
    rank = (
        col("before")
        + F.sum(WEIGHT).over(range_window.orderBy("value"))
        - col(WEIGHT) / 2
    )
    quantile = floor(rank * max_bins / col("n_cases"))
    bins = (
        value_counts.join(broadcast(range_stats), ["feature", "range"])
        .withColumn("bin", when(col("n_values") <= max_bins, rank).otherwise(quantile))
        .groupBy("feature", "bin")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    thresholds = {name: [] for name in columns}
    for lower, upper in pairwise(sorted(bins.collect())):
        if lower.feature == upper.feature:
            midpoint = lower.high / 2 + upper.low / 2
            thresholds[columns[lower.feature]].append(
                midpoint if midpoint < upper.low else lower.high
            )
    return thresholds


def with_bins(df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Replace each column in ``thresholds`` with its bin index: the number of thresholds exceeded."""
    bin_cols = {
        name: f"{name}_bin" for name, cut_points in thresholds.items() if cut_points
    }
    if bin_cols:
        # Bucketizer's lower bounds are inclusive, whereas a tree sends a value at its threshold left.
        lower_bounds = [
            [math.nextafter(value, math.inf) for value in thresholds[name]]
            for name in bin_cols
        ]
        df = Bucketizer(
            splitsArray=[[-math.inf, *bounds, math.inf] for bounds in lower_bounds],
            inputCols=list(bin_cols),
            outputCols=list(bin_cols.values()),
        ).transform(df)
    bin_indices = {name: col(bin_col).cast("int") for name, bin_col in bin_cols.items()}
    return df.withColumns(dict.fromkeys(thresholds, lit(0)) | bin_indices).drop(
        *bin_cols.values()
    )


def with_bin_representatives(
    df: DataFrame, splits: Sequence[Mapping[str, Collection[float]]]
) -> DataFrame:
    """Replace numeric values with one representative per bin, using the union of all ``splits``.

    Predictions from trees with these splits are unchanged, but many more rows become duplicates.
    Missing values stay missing, since each model imputes its own fill value.
    """
    temp_cols = {name: f"_number_{position}" for position, name in enumerate(splits[0])}
    thresholds = {
        temp_cols[name]: sorted({v for s in splits for v in s[name]})
        for name in temp_cols
    }
    representatives = {}
    for name, temp_col in temp_cols.items():
        above_max = math.nextafter(max(thresholds[temp_col], default=0.0), math.inf)
        representatives[name] = collection_literal(
            [*thresholds[temp_col], above_max], "array<double>"
        )[col(temp_col)]
    numeric_df = df.withColumns(
        {temp_col: as_number(name) for name, temp_col in temp_cols.items()}
    )
    return (
        with_bins(numeric_df, thresholds).withColumns(representatives).drop(*thresholds)
    )


def count_cells(weighted: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return one row per combination of bins and class index, with its total weight.

    Bin indices are bit-packed into as few longs as possible to keep the grouping key small.
    """
    bits_per_bin = max(
        1, *(len(cut_points).bit_length() for cut_points in thresholds.values())
    )
    packed_keys, unpacked_bins = [], []
    for key_index, names in enumerate(batched(thresholds, 63 // bits_per_bin)):
        key_col, shifts = f"_key_{key_index}", {
            name: bits_per_bin * i for i, name in enumerate(names)
        }
        packed_keys.append(
            sum(shiftleft(col(n).cast("long"), shifts[n]) for n in names).alias(key_col)
        )
        unpacked_bins += [
            (shiftright(key_col, shifts[n]) % (1 << bits_per_bin)).cast("int").alias(n)
            for n in names
        ]
    grouped = with_bins(weighted, thresholds).groupBy(*packed_keys, LABEL)
    cells = stage(
        grouped.agg(F.sum(WEIGHT).alias(WEIGHT)).select(*unpacked_bins, LABEL, WEIGHT)
    )
    return repartition_by_content(cells, cells.count())
