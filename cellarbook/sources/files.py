"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a Hadoop file system. Methods take paths relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_type(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _resolve(self, name: str):
        return self._path_type(self.path(name))

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._resolve(name))

    def matches(self, name: str, pattern: str) -> list[str]:
        """Return the relative paths of entries in directory ``name`` that match a glob pattern."""
        statuses = self._system.globStatus(self._resolve(f"{name}/{pattern}"))
        return [f"{name}/{status.getPath().getName()}" for status in statuses]

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        with closing(self._system.create(self._resolve(name), False)) as stream:
            stream.write(text.encode())

    def rename(self, name: str, new_name: str) -> None:
        self._system.rename(self._resolve(name), self._resolve(new_name))

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Use only on paths the caller created."""
        self._system.delete(self._resolve(name), True)
