"""Helpers for creating a Spark session, running concurrent jobs and caching DataFrames."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    local_cores: int | None = None, driver_memory: str = "4g"
) -> SparkSession:
    """Return the session configured by spark-submit, or a local one if ``local_cores`` is set."""
    builder = (
        SparkSession.builder.appName("casewright")
        .config("spark.sql.session.timeZone", "UTC")
        # Models with many predictors can generate methods over the JVM's 8000-byte JIT limit.
        .config("spark.sql.codegen.hugeMethodLimit", 8000)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.driver.memory", driver_memory)
        )
    return builder.getOrCreate()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently, so that their Spark jobs share the cluster.

    Results preserve input order. The threads inherit the caller's job group and tags, so
    cancelling the caller cancels them. Exceptions propagate to the caller and cancel pending items.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
