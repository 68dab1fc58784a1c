"""Small-file I/O on any Hadoop-compatible file system, such as HDFS or an object store."""

import json
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystemClient:
    """Lists directories and reads and writes small JSON files on the file system of ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def remove_at_exit(self, directory: str) -> None:
        """Mark a directory created by this application for deletion when the application exits."""
        self._system.deleteOnExit(self._path(directory))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, including scheme and authority."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def write_json(self, path: str, document: Any) -> None:
        self.write_bytes(path, json.dumps(document).encode())

    def write_hint(self, path: str, value: int) -> None:
        """Overwrite an integer hint file. This is not atomic, so readers must not rely on it."""
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(str(value).encode())
        finally:
            stream.close()

    def read_hint(self, path: str) -> int | None:
        """Return the value of a hint file, or None if it is missing or being overwritten."""
        try:
            return self.read_json(path) if self.exists(path) else None
        except (Py4JJavaError, ValueError):
            return None

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
