"""Helpers for running Arrow and NumPy code inside Spark tasks with bounded memory."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import casewright
from casewright.sources.files import FileSystemClient
from casewright.sources.workspace import new_scratch_path

SLICE_BYTES = 3 << 20

BatchFunction = Callable[[pa.Array], pa.Array]

_CONTEXTS_WITH_PACKAGE: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def sliced_udf(
    spark: SparkSession,
    return_type: str,
    make_batch_fn: Callable[[], BatchFunction],
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build a single-column Arrow UDF that processes each batch in size-limited slices.

    Each task calls ``make_batch_fn`` once, then applies the returned function to every slice.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            make_batch_fn(),
            (chunk for batch in batches for chunk in iter_slices(batch, max_bytes)),
        )
        release_memory()

    # Mark as nondeterministic, or Spark inlines the UDF into filters on its result and runs it twice.
    return arrow_udf(run, return_type).asNondeterministic()


def release_memory() -> None:
    """Release unused Arrow memory. Reused Python workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized value gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from iter_slices(values[: len(values) // 2], max_bytes)
        yield from iter_slices(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    package_root = Path(casewright.__file__).parent
    # If the library runs from an archive, spark-submit has already distributed it.
    if sc in _CONTEXTS_WITH_PACKAGE or not package_root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_root.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_root.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = new_scratch_path(spark)
    fs = FileSystemClient(spark, scratch_dir)
    zip_path = f"{scratch_dir}/casewright-{uuid.uuid4().hex}.zip"
    fs.write_bytes(zip_path, buffer.getvalue())
    fs.remove_at_exit(scratch_dir)
    sc.addPyFile(fs.uri(zip_path))
    _CONTEXTS_WITH_PACKAGE.add(sc)
