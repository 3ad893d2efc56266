"""Versioned output storage with atomic commits.

Spark writes each change to a new subdirectory (a part). Only then is a numbered JSON commit record added to
``_commits``, listing the parts in that version. Readers use the latest commit, so a job that fails midway leaves
the previous version intact. Concurrent writers are not supported. This module never deletes data, as a slower
job may still be reading it; :meth:`CommittedFolder.superseded` lists what a retention policy may remove.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from shelfrank.concurrency import map_concurrently
from shelfrank.sources.paths import PathLike, SharedPath

Part = dict[str, Any]
CommitMetadata = Mapping[str, Any]


class NotCommittedError(FileNotFoundError):
    """Raised when a directory has no commits, because it is missing or its first write never finished."""


class CommittedFolder:
    """A directory whose contents are defined by its latest commit record."""

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        self.spark = spark
        self.path = SharedPath.of(spark, path)
        self._commits = self.path / "_commits"

    @property
    def version(self) -> int:
        """The latest commit number, or 0 if there are no commits."""
        stem = (self._commits.last_name() or "").removesuffix(".json")
        return int(stem) if stem.isdigit() else 0

    def exists(self) -> bool:
        """Return whether at least one commit exists."""
        return self.version > 0

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata of the latest commit, or an empty dict if there are no commits."""
        return self._record()["notes"] if self.exists() else {}

    def note(self, notes: CommitMetadata) -> None:
        """Commit new metadata without changing the data."""
        version = self.version
        self._commit(self._parts_of(version), notes, version)

    def superseded(self, keep_versions: int = 1) -> list[str]:
        """Return the subdirectories referenced only by commits older than the latest ``keep_versions``.

        They are safe to delete once no reader of those older versions is running. Unrelated files and in-progress
        writes are never listed, since no commit references them.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        dirs_by_version = [
            {part["folder"] for part in self._parts_of(i + 1)}
            for i in range(self.version)
        ]
        stale_dirs = (
            set()
            .union(*dirs_by_version[:-keep_versions])
            .difference(*dirs_by_version[-keep_versions:])
        )
        return [
            str(self.path / name) for name in self.path.names() if name in stale_dirs
        ]

    def _record(self, version: int | None = None) -> dict[str, Any]:
        version = version or self.version
        if not version:
            raise NotCommittedError(f"{self.path} holds no complete result")
        return json.loads((self._commits / f"{version:010d}.json").read_text())

    def _parts_of(self, version: int) -> list[Part]:
        return self._record(version)["parts"] if version else []

    def _commit(
        self,
        parts: Sequence[Part],
        notes: CommitMetadata | None,
        base_version: int | None = None,
    ) -> None:
        """Write the next commit record. Fails if another writer has committed since ``base_version``."""
        version = (self.version if base_version is None else base_version) + 1
        record = json.dumps({"parts": parts, "notes": notes or {}}, indent=1)
        (self._commits / f"{version:010d}.json").create_text(record)

    def _write_part(self, df: DataFrame, file_format: str = "parquet") -> Part:
        name = f"rows-{uuid4().hex}"
        part_dir = self.path / name
        df.write.format(file_format).save(str(part_dir))
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        return {
            "folder": name,
            "format": file_format,
            "schema": schema,
            "bytes": part_dir.size(),
        }

    def _read_part(self, part: Part) -> DataFrame:
        reader = self.spark.read.format(part["format"]).schema(part["schema"])
        return reader.load(str(self.path / part["folder"]))


class Bundle(CommittedFolder):
    """A set of named tables that must stay consistent with each other, such as the tables of a model."""

    def publish(
        self, tables: Mapping[str, DataFrame], notes: CommitMetadata | None = None
    ) -> None:
        """Replace all tables in one atomic commit."""
        parts = map_concurrently(self.spark, self._write_part, tables.values())
        self._commit(
            [{"name": name, **part} for name, part in zip(tables, parts)], notes
        )

    def read(self) -> tuple[dict[str, DataFrame], dict[str, Any]]:
        """Return the tables by name and the commit metadata, all from the same commit."""
        record = self._record()
        return {
            part["name"]: self._read_part(part) for part in record["parts"]
        }, record["notes"]


class StoredTable(CommittedFolder):
    """A table that supports overwrites, appends and, given a primary key, upserts.

    Appends and upserts write only their own rows. Once there are more than ``max_parts`` parts, the newest are
    compacted into one; an older, larger part is rewritten only when the newer ones together reach its size.

    Args:
        spark: The session used for reads.
        path: The table directory.
        key: Non-null primary key columns. Required only for upserts.
        file_format: Any Spark file format that supports the column types.
        max_parts: Maximum number of parts a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        key: Sequence[str] = (),
        file_format: str = "parquet",
        max_parts: int = 16,
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self.file_format = file_format
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        """Read a snapshot as of the latest commit. Later commits don't affect the returned DataFrame."""
        return self._rows(self._record()["parts"])

    def data_paths(self) -> list[str]:
        """Return the subdirectories that contain exactly the current rows, for readers without this library."""
        parts = self._record()["parts"]
        if any("key" in part for part in parts):
            raise ValueError(
                f"{self.path} has upserts, which only read() applies; overwrite it with read() first"
            )
        return [str(self.path / part["folder"]) for part in parts]

    def overwrite(
        self, df: DataFrame, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite the table and read it back."""
        self._commit([self._write_part(df, self.file_format)], notes)
        return self.read()

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows to a table that has no primary key."""
        if self.key:
            raise ValueError("a table with a key takes upserts, not appends")
        self._add(self._write_part(df, self.file_format), notes)

    def upsert(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Upsert the rows in ``df`` and delete the keys in ``deleted``. Keys must be unique across both."""
        if not self.key:
            raise ValueError("upserts need a key")
        changes_df = df.withColumn("_deleted", lit(False))
        if deleted is not None:
            tombstones_df = deleted.select(*self.key, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._add(self._write_changes(changes_df), notes)

    def _write_changes(self, changes_df: DataFrame) -> Part:
        return {**self._write_part(changes_df, self.file_format), "key": self.key}

    def _add(self, part: Part, notes: CommitMetadata | None) -> None:
        version = self.version
        parts = [*self._parts_of(version), part]
        delta_parts = parts if "key" in parts[0] else parts[1:]
        if any(delta_part.get("key") != part.get("key") for delta_part in delta_parts):
            raise ValueError(f"{self.path} was written with another key")
        if len(parts) > self.max_parts:
            parts = self._fold_newest(parts)
        self._commit(parts, notes, version)

    def _fold_newest(self, parts: list[Part]) -> list[Part]:
        sizes = [part["bytes"] for part in parts]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        if start > 0 and self.key:
            compacted_part = self._write_changes(self._last_changes(parts[start:]))
        else:
            compacted_part = self._write_part(
                self._rows(parts[start:]).hint("rebalance"), self.file_format
            )
        return [*parts[:start], compacted_part]

    def _rows(self, parts: Sequence[Part]) -> DataFrame:
        base_part, *delta_parts = parts
        base_df = _drop_deleted_rows(self._read_part(base_part))
        if not delta_parts or "key" not in delta_parts[0]:
            return reduce(
                DataFrame.unionByName, map(self._read_part, delta_parts), base_df
            )
        changes_df = self._last_changes(delta_parts)
        unchanged_df = base_df.join(changes_df, delta_parts[0]["key"], "left_anti")
        return _drop_deleted_rows(changes_df).unionByName(unchanged_df)

    def _last_changes(self, parts: Sequence[Part]) -> DataFrame:
        if len(parts) == 1:
            return self._read_part(parts[0])
        part_dfs = [
            self._read_part(part).withColumn("_part", lit(i))
            for i, part in enumerate(parts)
        ]
        dedup_window = Window.partitionBy(parts[0]["key"]).orderBy(desc("_part"))
        return (
            reduce(DataFrame.unionByName, part_dfs)
            .withColumn("_age", row_number().over(dedup_window))
            .filter("_age = 1")
            .drop("_part", "_age")
        )


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return (
        df.filter("NOT _deleted").drop("_deleted") if "_deleted" in df.columns else df
    )
