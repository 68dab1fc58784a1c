"""Readers for Parquet tables in a data directory, and helpers for small DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casewright.sources.files import FileSystemClient

# Spark's minimum file split size, and the smallest partition worth the overhead of a task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_PARTITION_BYTES = 128 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table_ignore_case(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, matching a user-supplied name case-insensitively."""
    entries = FileSystemClient(spark, data_dir).names_in(data_dir)
    matches = [entry for entry in entries if entry.lower() == f"{name.lower()}.parquet"]
    if len(matches) != 1:
        raise LookupError(
            f"expected one table called {name!r} in {data_dir}, found {len(matches)}"
        )
    return spark.read.parquet(f"{data_dir}/{matches[0]}")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a Parquet table as a stream that also picks up files added later."""
    # The file source requires a directory or a glob. The braces turn the name into a glob, so
    # single-file tables can be streamed too.
    return (
        spark.readStream.schema(read_table(spark, data_dir, name).schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``, or raise if there are more than ``limit``. Never truncates."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def repartition_small_table(df: DataFrame, least_gain: int = 2) -> DataFrame:
    """Repartition a small table that has too few input splits to use the available cores.

    Useful before expensive per-row work. Repartitions only if the task count would grow by more
    than a factor of ``least_gain``. Larger tables and streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_partitions = min(n_cores, size_bytes // _MIN_PARTITION_BYTES)
    n_splits = 1 + size_bytes // _MIN_SPLIT_BYTES
    return df.repartition(n_partitions) if n_partitions > least_gain * n_splits else df
