"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path on HDFS, an object store or the local disk, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    @classmethod
    def of(cls, spark: SparkSession, path: PathLike) -> SharedPath:
        """Wrap a string, a ``pathlib`` path or another ``SharedPath``."""
        return cls(spark, str(path).rstrip("/"))

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def holds_data(self) -> bool:
        """Return whether this is a file, or a directory with an entry that Spark wouldn't skip as hidden."""
        return self.is_file() or bool(self._sorted_entries("[^_.]*"))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it doesn't exist."""
        return [entry.getPath().getName() for entry in self._sorted_entries()]

    def last_name(self) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        entries = self._sorted_entries()
        return entries[-1].getPath().getName() if len(entries) else None

    def _sorted_entries(self, pattern: str = "*"):
        return self._files.globStatus((self / pattern)._path) or []

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        parent_dir, _, name = self.uri.rpartition("/")
        temp_path = SharedPath(self.spark, f"{parent_dir}/.{name}.{uuid4().hex}")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path._path, self._path):
            raise FileExistsError(self.uri)


PathLike = str | os.PathLike | SharedPath
