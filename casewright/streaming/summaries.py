"""Streaming aggregations whose state stays small regardless of input volume.

No watermarks are used, so late data is always counted and never dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
)

from casewright.functions.columns import as_number
from casewright.operators.loading import load_count_aggregates
from casewright.sources.delimited import HEADER


def running_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute non-null and null counts, mean, sample stddev, min and max per numeric column."""
    profiles = []
    for name in columns:
        value = as_number(name)
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count(value).alias("n_values"),
                count_if(value.isNull()).alias("null_ct"),
                avg(value).alias("mean"),
                stddev_samp(value).alias("std"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
            )
        )
    return df.agg(array(profiles).alias("profiles")).select(inline("profiles"))


def daily_load_log(parsed_df: DataFrame) -> DataFrame:
    """Aggregate parsed lines into file and load counts per ``written_at`` date."""
    written_on = col("written_at").cast("date").alias("written_on")
    n_files = count_if(col("status") == HEADER).alias("n_files")
    return parsed_df.groupBy(written_on).agg(n_files, *load_count_aggregates())
