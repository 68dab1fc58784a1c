"""Test helpers for comparing DataFrames and computing expected results with DuckDB."""

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    actual = collect_sorted(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:10]}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the column names, types and rows of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types))
        assert_rows(df, result.fetchall())


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest output partition of ``df``."""
    partition_sizes = (
        df.withColumn("_partition", spark_partition_id()).groupBy("_partition").count()
    )
    return partition_sizes.agg(F.max("count")).first()[0]


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Measure ``rows_read`` from files and ``bytes_shuffled`` for jobs run in the context."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so rounding error cannot reorder otherwise distinct rows."""
    exact_key = [(v is None, 0 if v is None or _is_float(v) else v) for v in row]
    return exact_key, [float(f"{v:.9g}") if _is_float(v) else 0 for v in row]


def _is_float(value: object) -> bool:
    return isinstance(value, float)
