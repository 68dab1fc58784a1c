"""Text profiling for long values, where grouping by value would shuffle the whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from casewright.functions.columns import TEXT, as_text, columns_of_kind
from casewright.operators.counts import unpivot
from casewright.operators.profile import text_profile
from casewright.session import map_concurrently
from casewright.sources.tables import create_local_df
from casewright.sources.workspace import stage

BROADCAST_DIGESTS = 100_000
_PREFIX_CHARS = 24
_PROFILE_SCHEMA = (
    "column_name string, n_values long, n_unique long, top string, freq long"
)


def long_text_profile(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    broadcast_digests: int = BROADCAST_DIGESTS,
) -> DataFrame:
    """Compute the same result as ``text_profile`` without shuffling long values.

    Short values are grouped directly, and long ones by their prefix and the SHA-256 digest of the
    full value. The table is rescanned to retrieve the mode only if the mode is a long value.
    """
    columns = columns_of_kind(rows, TEXT) if columns is None else columns
    if not columns:
        return text_profile(rows, columns)
    unpivoted_df = unpivot(rows, {name: as_text(name) for name in columns}).dropna()
    group_keys = ["column_name", *_prefix_and_digest(col("value"))]
    counts_df = stage(unpivoted_df.groupBy(group_keys).agg(count("*").alias("freq")))
    mode_expr = F.min(
        struct(-col("freq"), "head", isnotnull("digest").alias("is_long"), "freq")
    )
    summary_df = counts_df.groupBy("column_name").agg(
        F.sum("freq"), count("*"), mode_expr
    )
    stats_by_column = {name: stats for name, *stats in summary_df.collect()}

    def profile_column(name: str) -> tuple:
        if name not in stats_by_column:
            return name.lower(), 0, 0, None, 0
        n_values, n_unique, mode_row = stats_by_column[name]
        mode_value = mode_row["head"]
        if mode_row["is_long"]:
            column_counts_df = counts_df.where(col("column_name") == name)
            mode_value = _break_mode_tie(
                rows.select(as_text(name)),
                column_counts_df,
                mode_row,
                broadcast_digests,
            )
        return name.lower(), n_values, n_unique, mode_value, mode_row["freq"]

    spark = rows.sparkSession
    return create_local_df(
        spark, map_concurrently(spark, profile_column, columns), _PROFILE_SCHEMA
    )


def _break_mode_tie(
    values_df: DataFrame, counts_df: DataFrame, mode_row: Row, batch_size: int
) -> str:
    """Return the smallest value with the same frequency and prefix as ``mode_row``.

    Each pass finds the minimum value for one broadcast batch of digests. Only smaller values
    remain candidates, which shrinks the candidate set by a factor of about ``batch_size``.
    """
    text = col("text")
    batch_size = max(batch_size, 1)
    texts_df = values_df.toDF("text").where(text.startswith(mode_row["head"]))
    texts_df = texts_df.select(text, *_prefix_and_digest(text))
    candidates_df = counts_df.where(
        (col("freq") == mode_row["freq"]) & (col("head") == mode_row["head"])
    )
    while True:
        batch_df = broadcast(
            candidates_df.select("digest").orderBy("digest").limit(batch_size)
        )
        (min_text,) = (
            texts_df.join(batch_df, "digest", "left_semi")
            .select(text)
            .orderBy(text)
            .first()
        )
        if candidates_df.count() <= batch_size:
            return min_text
        smaller_df = texts_df.where(text < min_text).select("digest").distinct()
        candidates_df = stage(candidates_df.join(smaller_df, "digest", "left_semi"))
        if candidates_df.isEmpty():
            return min_text


def _prefix_and_digest(text: Column) -> list[Column]:
    prefix = substring(text, 1, _PREFIX_CHARS)
    digest = when(text != prefix, unhex(sha2(text, 256)))
    return [prefix.alias("head"), digest.alias("digest")]
