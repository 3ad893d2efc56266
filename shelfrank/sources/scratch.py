"""Materialize intermediate tables to shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.paths import PathLike, SharedPath


class _ScratchFolder(SharedPath):
    """A randomly named temporary directory created by this run. The only path type that supports deletion."""

    @classmethod
    def make(cls, spark: SparkSession) -> "_ScratchFolder":
        folder = cls(
            spark, str(get_shared_folder(spark) / f"shelfrank-scratch-{uuid4().hex}")
        )
        if (scoped_folders := _scratch_scope.get()) is not None:
            scoped_folders.append(folder)
        return folder

    def fill(self, frame: DataFrame) -> DataFrame:
        frame.write.parquet(self.uri)
        return self.spark.read.schema(frame.schema).parquet(self.uri)

    def discard(self) -> None:
        self._files.delete(self._path, True)


_scratch_scope: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return SharedPath.of(spark, checkpoint_dir)


def resolve_output_folder(
    spark: SparkSession, output_dir: PathLike | None
) -> SharedPath:
    """Return ``output_dir`` if given, otherwise a new path under the shared directory."""
    if output_dir is not None:
        return SharedPath.of(spark, output_dir)
    return get_shared_folder(spark) / f"shelfrank-output-{uuid4().hex}"


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it can be reused without recomputation.

    Downstream steps benefit from column pruning, and Spark plans their joins from the copy's actual size. The
    copy is read with ``spark`` if given, otherwise with the DataFrame's own session.
    """
    return _ScratchFolder.make(spark or frame.sparkSession).fill(frame)


class ScratchTable:
    """A replaceable materialized table, tied to the scratch scope in which this object was created."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._context = spark, copy_context()
        self._folder: _ScratchFolder | None = None

    def replace(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame``, then delete the previous contents. ``frame`` may depend on those contents."""
        folder = self._context.run(_ScratchFolder.make, self._spark)
        materialized_df = folder.fill(frame)
        if self._folder is not None:
            self._folder.discard()
        self._folder = folder
        return materialized_df


def apply_materialized_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result to truncate its lineage and deleting the previous one.

    ``checkpoint()`` would propagate Spark's size estimate from step to step, and every join multiplies it.
    """
    table = ScratchTable(df.sparkSession)
    for step in steps:
        df = table.replace(step(df))
    return df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Write or collect results before leaving it."""
    scoped_folders: list[_ScratchFolder] = []
    token = _scratch_scope.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scoped_folders:
            folder.discard()
