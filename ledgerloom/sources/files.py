"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def delete(self, directory: str) -> None:
        """Recursively delete a scratch directory that the caller has just created."""
        self._system.delete(self._path(directory), True)

    def read_json(self, path: str) -> object:
        """Parse a small JSON file. Return None if missing or malformed, e.g. by a partial write."""
        try:
            return json.loads(self.read_text(path)) if self.exists(path) else None
        except json.JSONDecodeError:
            return None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
