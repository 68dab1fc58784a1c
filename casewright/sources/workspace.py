"""Versioned storage for a job's named tables, views, exports and models.

Data is never overwritten in place. A replacement is written to the next version directory, such as
``<root>/<name>/v000002``, and becomes current once committed. A failed job therefore leaves the
previous version readable, a table can be rebuilt from itself, and nothing is deleted.
Each name supports one writer at a time. A latest-version hint saves readers a directory listing.
"""

import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count, takewhile
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from casewright.functions.columns import column
from casewright.sources.files import FileSystemClient

_COMMIT_MARKER = "_PUBLISHED"
_LATEST_VERSION_FILE = "_LATEST"
_PARTITION_COL = "_part"
_VALID_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_]{0,99}")
_VERSION_PATTERN = re.compile(r"v[0-9]+")


def new_scratch_path(spark: SparkSession) -> str:
    """A new, unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="casewright-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/casewright/{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` via a scratch table that is deleted on application exit."""
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark)
    df.write.parquet(scratch_dir, mode="errorifexists")
    FileSystemClient(spark, scratch_dir).remove_at_exit(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


class Workspace:
    """Stores named results under ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)
        self._files = FileSystemClient(spark, self.root)

    @contextmanager
    def publishing(
        self, name: str, schema: StructType | None = None, details: dict | None = None
    ) -> Iterator[str]:
        """Yield a new version directory for ``name`` and commit it if the block succeeds.

        The directory exists and is empty. Pass ``schema`` if it will hold a Parquet table.
        ``details``, such as the table's ``subfolder``, are saved with their values at block exit.
        """
        path = self._next_folder(name)
        yield path
        metadata = {"schema": schema and schema.jsonValue(), **(details or {})}
        self._files.write_json(f"{path}/{_COMMIT_MARKER}", metadata)
        self._files.write_hint(
            f"{self._home(name)}/{_LATEST_VERSION_FILE}", _parse_version_number(path)
        )

    def create(self, name: str, schema: StructType | None = None) -> None:
        """Create or replace ``name`` as an empty table, or an empty directory without a schema."""
        with self.publishing(name, schema):
            pass

    def replace(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[str] = (),
        notes: dict | None = None,
    ) -> DataFrame:
        """Create or replace a table from ``df`` and return the stored table.

        Spark reads files in no fixed order, so ``order`` lists the columns that ``read`` sorts by,
        nulls last. ``notes`` are committed together with the data.
        """
        with self.publishing(
            name, df.schema, {"order": list(order), "notes": notes}
        ) as path:
            df.write.parquet(path, mode="append")
        return _sort_rows(self.spark.read.schema(df.schema).parquet(path), order)

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        notes: dict | None = None,
    ) -> None:
        """Atomically replace only the numbered partitions for which ``df`` has rows."""
        _, previous_metadata = self._current(self._home(name)) or (None, {})
        partition_versions = previous_metadata.get("parts", {})
        with self.publishing(
            name, df.schema, {"parts": partition_versions, "notes": notes}
        ) as path:
            partitioned_df = df.withColumn(_PARTITION_COL, partition_expr).repartition(
                _PARTITION_COL
            )
            partitioned_df.write.partitionBy(_PARTITION_COL).parquet(
                path, mode="append"
            )
            written = [
                entry
                for entry in self._files.names_in(path)
                if entry.startswith(_PARTITION_COL)
            ]
            partition_versions.update(
                dict.fromkeys(written, _parse_version_number(path))
            )

    def define_view(self, name: str, query: str) -> None:
        """Store a Spark SQL query as a view. The query references tables and views as ``{name}``.

        The view is evaluated on every read, in any session, so it always reflects current data.
        """
        self._evaluate(query, within=[name])
        with self.publishing(name, details={"view": query}):
            pass

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to an existing table. Columns match by name, and missing ones are null."""
        path, schema = self._table(name)
        unknown_cols = {c.lower() for c in df.columns} - {
            c.lower() for c in schema.names
        }
        if unknown_cols:
            raise ValueError(
                f"table {name} has no column {', '.join(sorted(unknown_cols))}"
            )
        df.to(schema.toNullable()).write.parquet(path, mode="append")

    def replace_where(self, name: str, condition: Column, df: DataFrame) -> DataFrame:
        """Replace the rows matching ``condition`` with ``df``, keeping all other rows."""
        if self.exists(name):
            df = df.unionByName(self.read(name).where(~condition.eqNullSafe(True)))
        return self.replace(name, df)

    def drop(self, name: str) -> None:
        """Soft-delete ``name`` by committing a tombstone. Does nothing if it does not exist."""
        if self.exists(name):
            with self.publishing(name, details={"dropped": True}):
                pass

    def exists(self, name: str) -> bool:
        return self._current(self._home(name)) is not None

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self._read(name, within=[])

    def read_parts(
        self, name: str, partition_ids: Iterable[int] | None = None
    ) -> DataFrame:
        """Read a table written by ``replace_parts``, scanning only ``partition_ids`` if given."""
        base_dir, (_, metadata) = self._home(name), self._require(name)
        versions = metadata["parts"]
        partitions = (
            versions
            if partition_ids is None
            else [f"{_PARTITION_COL}={i}" for i in partition_ids]
        )
        paths = [
            f"{_version_path(base_dir, versions[p])}/{p}"
            for p in partitions
            if p in versions
        ]
        schema = StructType.fromJson(metadata["schema"])
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def notes(self, name: str) -> dict:
        """Return the notes committed with the current version of ``name``, or an empty dict."""
        _, metadata = self._current(self._home(name)) or (None, {})
        return metadata.get("notes") or {}

    def location(self, name: str) -> str:
        """Return the directory of the current version of ``name``."""
        return self._require(name)[0]

    def register_views(self) -> list[str]:
        """Register each stored table and view as a Spark SQL temporary view of the same name."""
        names = []
        for name in filter(
            _VALID_NAME_PATTERN.fullmatch, self._files.names_in(self.root)
        ):
            _, metadata = self._current(self._home(name)) or (None, {})
            if metadata.get("schema") or metadata.get("view"):
                self.read(name).createOrReplaceTempView(name)
                names.append(name)
        return names

    def superseded(self) -> list[str]:
        """List replaced, dropped or uncommitted version directories for a retention job to delete.

        Call this only while no job is writing, since in-progress writes are also uncommitted.
        """
        stale_paths = []
        for entry in self._files.names_in(self.root):
            base_dir = f"{self.root}/{entry}"
            current, metadata = self._current(base_dir) or (None, {})
            in_use = {
                current,
                *(
                    _version_path(base_dir, v)
                    for v in metadata.get("parts", {}).values()
                ),
            }
            stale_paths += [
                path for path in self._folders(base_dir) if path not in in_use
            ]
        return stale_paths

    def _home(self, name: str) -> str:
        """Return a name's base directory. Names may come from data, so unsafe ones are hashed."""
        if not _VALID_NAME_PATTERN.fullmatch(name):
            name = "name-" + hashlib.sha256(name.encode()).hexdigest()
        return f"{self.root}/{name}"

    def _folders(self, base_dir: str) -> list[str]:
        """List all version directories under ``base_dir``, newest first."""
        versions = filter(_VERSION_PATTERN.fullmatch, self._files.names_in(base_dir))
        return [
            f"{base_dir}/{v}"
            for v in sorted(versions, key=lambda v: int(v[1:]), reverse=True)
        ]

    def _recent(self, base_dir: str) -> list[str]:
        """List version directories from newest to the hinted one, or all if the hint is invalid."""
        latest = self._files.read_hint(f"{base_dir}/{_LATEST_VERSION_FILE}")
        if latest is None or not self._files.exists(
            f"{_version_path(base_dir, latest)}/{_COMMIT_MARKER}"
        ):
            return self._folders(base_dir)
        candidate_paths = (
            _version_path(base_dir, version) for version in count(latest)
        )
        return list(takewhile(self._files.exists, candidate_paths))[::-1]

    def _next_folder(self, name: str) -> str:
        base_dir = self._home(name)
        existing = self._recent(base_dir)
        path = _version_path(
            base_dir, _parse_version_number(existing[0]) + 1 if existing else 1
        )
        self._files.make_folder(path)
        return path

    def _current(self, base_dir: str) -> tuple[str, dict] | None:
        for path in self._recent(base_dir):
            if self._files.exists(f"{path}/{_COMMIT_MARKER}"):
                metadata = self._files.read_json(f"{path}/{_COMMIT_MARKER}")
                return None if metadata.get("dropped") else (path, metadata)
        return None

    def _require(self, name: str) -> tuple[str, dict]:
        current = self._current(self._home(name))
        if current is None:
            raise LookupError(f"nothing is stored as {name!r} in {self.root}")
        return current

    def _table(self, name: str) -> tuple[str, StructType]:
        path, metadata = self._require(name)
        if not metadata["schema"] or "parts" in metadata:
            raise LookupError(f"{name!r} in {self.root} is not a plain table")
        return f"{path}/{metadata.get('subfolder', '')}", StructType.fromJson(
            metadata["schema"]
        )

    def _read(self, name: str, within: list[str]) -> DataFrame:
        if name in within:
            raise ValueError(f"view {name} would read itself")
        _, metadata = self._require(name)
        if "view" in metadata:
            return self._evaluate(metadata["view"], [*within, name])
        if "parts" in metadata:
            return self.read_parts(name)
        path, schema = self._table(name)
        return _sort_rows(
            self.spark.read.schema(schema).parquet(path), metadata.get("order", ())
        )

    def _evaluate(self, query: str, within: list[str]) -> DataFrame:
        dependencies = {name for _, name, _, _ in Formatter().parse(query) if name}
        return self.spark.sql(
            query, **{name: self._read(name, within) for name in dependencies}
        )


def _version_path(base_dir: str, version: int) -> str:
    return f"{base_dir}/v{version:06d}"


def _parse_version_number(path: str) -> int:
    return int(path.rpartition("/v")[2])


def _sort_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    return (
        df.orderBy([column(name).asc_nulls_last() for name in order]) if order else df
    )
