"""Skew-tolerant many-to-one joins."""

import functools
import operator
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

BROADCAST_BYTES = 16 << 20
ROWS_PER_SALT = 10_000
_HOT_KEYS = 100_000


def attach(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    weight: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``table``, a materialized table with one row per key. The join is null-safe.

    The table is broadcast if its measured size is small enough. Otherwise both sides are shuffled.
    If keys may be skewed, set ``weight`` to the table column holding each key's row count in ``df``.
    Hot keys are then salted, and their table rows replicated for each salt. Hot keys missing from
    the table are left to adaptive execution.
    """
    if _can_broadcast(table):
        return _join(df, broadcast(table), join_keys, how)
    if weight is None:
        return _join(df, table, join_keys, how)
    salt_col = temp_column_name()
    n_salts_col = temp_column_name()
    hash_col = temp_column_name()
    total_rows = table.agg(F.sum(weight)).first()[0] or 0
    # At most _HOT_KEYS keys can exceed this threshold, which bounds the broadcast size.
    skew_threshold = max(ROWS_PER_SALT, total_rows // _HOT_KEYS)
    hot_key_groups = table.where(col(weight) > skew_threshold).groupBy(
        xxhash64(*join_keys).alias(hash_col)
    )
    hot_keys_df = hot_key_groups.agg(
        ceil(F.max(weight) / skew_threshold).alias(n_salts_col)
    )

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        side_df = side_df.withColumn(hash_col, xxhash64(*join_keys))
        return _join(side_df, broadcast(hot_keys_df), [hash_col], "left").drop(hash_col)

    n_salts = coalesce(n_salts_col, lit(1))
    salted_df = with_salt_count(df).withColumn(salt_col, spark_partition_id() % n_salts)
    replicated_df = with_salt_count(table).withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return _join(
        salted_df.drop(n_salts_col),
        replicated_df.drop(n_salts_col),
        [*join_keys, salt_col],
        how,
    ).drop(salt_col)


def temp_column_name() -> str:
    """Generate a random temporary column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().int % 10**12:012d}"


def _can_broadcast(table: DataFrame) -> bool:
    stored_bytes = int(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if stored_bytes > BROADCAST_BYTES:
        return False
    # Parquet compression ratios can be high, so also check the serialized size of the rows.
    serialized_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (serialized_bytes or 0) <= BROADCAST_BYTES


def _join(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: temp_column_name() for key in join_keys}
    predicates = (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    condition = functools.reduce(operator.and_, predicates)
    return df.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
