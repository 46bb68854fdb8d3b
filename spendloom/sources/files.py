"""File utilities for any file system Spark is configured to use. None of them delete data."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

from spendloom.errors import MissingInputError


class HadoopFiles:
    """Wrapper around the Hadoop FileSystem API for local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def require(self, path: str) -> None:
        """Raise ``MissingInputError`` unless ``path`` exists or is a glob with at least one match."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path) and not fs.globStatus(hadoop_path):
            raise MissingInputError(f"Input not found: {path}")

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().getPath()

    def qualified(self, path: str) -> str:
        """Return ``path`` qualified with its scheme and host, so that it resolves identically on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob, or ``None`` if nothing matches."""
        fs, hadoop_path = self._locate(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[-1].getPath().toString() if matches else None

    def data_files(self, path: str) -> Iterator[str]:
        """Lazily yield the data files under ``path``, skipping hidden and metadata entries as Spark does."""
        fs, hadoop_path = self._locate(path)
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            entry = entries.next()
            if not entry.getPath().getName().startswith(("_", ".")):
                child = entry.getPath().toString()
                yield from self.data_files(child) if entry.isDirectory() else [child]

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> bool:
        """Rename ``source`` unless ``target`` exists, and return whether it was renamed."""
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        return not fs.exists(hadoop_path) and fs.rename(self._path(source), hadoop_path)

    def row_groups(self, parquet_file: str) -> int:
        """Return the number of row groups in a Parquet file, which is its maximum read parallelism."""
        parquet_hadoop = self._jvm.org.apache.parquet.hadoop
        input_file = parquet_hadoop.util.HadoopInputFile.fromPath(
            self._path(parquet_file), self._conf
        )
        reader = parquet_hadoop.ParquetFileReader.open(input_file)
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()
