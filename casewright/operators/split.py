"""Deterministic train/holdout splitting based on a hash of the case ID."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from casewright.functions.columns import as_number, column, quote_identifier
from casewright.functions.hashing import hash_bucket
from casewright.operators.counts import pad_groups
from casewright.operators.crosstab import outcome_counts

BUILD = "build"
HOLDOUT = "holdout"
NEITHER = "neither"
FULL = "full"


@dataclass(frozen=True)
class HashSplit:
    """Hash IDs into ``buckets`` and assign the first ``build_buckets`` to the build (training) set.

    Unlike ``randomSplit``, the result is independent of row order and partitioning, and rows with
    the same ID always fall in the same split. Rows with a null ID belong to neither split.
    """

    id_col: str
    build_buckets: int = 61
    buckets: int = 100
    seed: int = 0

    def bucket(self) -> Column:
        return hash_bucket(column(self.id_col), self.buckets, self.seed)

    def bucket_sql(self) -> str:
        """Return the Spark SQL equivalent of ``bucket()``, for use in a persistent view."""
        digest = f"md5('{self.seed}:' || string({quote_identifier(self.id_col)}))"
        return f"bigint(conv(left({digest}, 8), 16, 10)) % {self.buckets}"

    def build(self, df: DataFrame) -> DataFrame:
        return df.where(self.bucket() < self.build_buckets)

    def holdout(self, df: DataFrame) -> DataFrame:
        return df.where(self.bucket() >= self.build_buckets)

    def assign(self, df: DataFrame) -> DataFrame:
        """Return all rows with ``bucket`` and ``split_name`` columns added."""
        bucket = col("bucket")
        split_name = when(bucket.isNull(), NEITHER).when(
            bucket < self.build_buckets, BUILD
        )
        return df.withColumn("bucket", self.bucket()).withColumn(
            "split_name", split_name.otherwise(HOLDOUT)
        )


def summarize_split_balance(
    df: DataFrame,
    split: HashSplit,
    target: str,
    classes: Sequence,
    measure_cols: Sequence[str],
) -> DataFrame:
    """Return row, distinct ID and outcome counts and ``mean_<measure>``, per split and overall.

    IDs are disjoint across splits, so even the distinct counts are additive and all four output
    rows can be derived from a single pre-aggregation by ID.
    """
    aggs = [
        count("*").alias("n_rows"),
        *outcome_counts(target, classes, zero_fill=True),
    ]
    for index, name in enumerate(measure_cols):
        value = as_number(name)
        aggs += [
            F.sum(value).alias(f"_sum_{index}"),
            count(value).alias(f"_count_{index}"),
        ]
    per_id = df.groupBy(column(split.id_col)).agg(*aggs)
    count_cols = ["n_rows", "n_ids", *per_id.columns[2 : 2 + len(classes)]]

    assigned = split.assign(per_id).withColumn(
        "n_ids", col("bucket").isNotNull().cast("long")
    )
    mean_exprs = [
        try_divide(F.sum(f"_sum_{index}"), F.sum(f"_count_{index}")).alias(
            f"mean_{name}"
        )
        for index, name in enumerate(measure_cols)
    ]
    return (
        pad_groups(assigned, "split_name", [BUILD, HOLDOUT, NEITHER])
        .withColumn("split_name", explode(array("split_name", lit(FULL))))
        .groupBy("split_name")
        .agg(
            *(zeroifnull(F.sum(column(name))).alias(name) for name in count_cols),
            *mean_exprs,
        )
    )
