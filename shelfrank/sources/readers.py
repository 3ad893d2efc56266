"""Readers for source tables stored in files, a catalog or SQL databases."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.paths import PathLike, SharedPath
from shelfrank.sources.schemas import TABLE_SCHEMAS, check_schema, get_schema_ddl

# Reader options for formats without an embedded schema, set to fail fast on malformed records.
_UNTYPED_FORMAT_OPTIONS = {
    "csv": {"mode": "FAILFAST", "header": "true", "enforceSchema": "false"},
    "json": {"mode": "FAILFAST"},
}


class Source(ABC):
    """Base class for data sources that expose the source tables under their standard names."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the declared columns of ``table``, raising if any is missing or has the wrong type."""
        df = self.load(spark, table)
        check_schema(table, df.schema)
        return df.selectExpr(*TABLE_SCHEMAS[table])

    @abstractmethod
    def load(self, spark: SparkSession, table: str) -> DataFrame:
        """Load the raw table without schema validation."""

    @abstractmethod
    def has(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists."""

    def read_stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Read ``table`` as a streaming DataFrame."""
        raise NotImplementedError(f"{type(self).__name__} cannot stream {table}")


@dataclass(frozen=True)
class FileSource(Source):
    """A directory with one file or subdirectory named ``<table>.<format>`` per table.

    Attributes:
        folder: Path or URI of the directory.
        format: Any Spark file format.
        options: Reader options.
        max_bytes_per_batch: Maximum input size of a streaming micro-batch.
    """

    folder: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    max_bytes_per_batch: int = 8 << 30

    def _path(self, spark: SparkSession, table: str) -> SharedPath:
        return SharedPath.of(spark, self.folder) / f"{table}.{self.format}"

    @property
    def _options(self) -> dict[str, str]:
        return {**_UNTYPED_FORMAT_OPTIONS.get(self.format, {}), **self.options}

    def has(self, spark: SparkSession, table: str) -> bool:
        return self._path(spark, table).holds_data()

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.read.format(self.format).options(**self._options)
        if self.format in _UNTYPED_FORMAT_OPTIONS:
            reader = reader.schema(get_schema_ddl(table))
        return reader.load(str(self._path(spark, table)))

    def read_stream(self, spark: SparkSession, table: str) -> DataFrame:
        path = self._path(spark, table)
        if self.has(spark, table):
            check_schema(table, self.load(spark, table).schema)
        if path.is_file():
            # The file stream source accepts a directory or a glob pattern, but not a plain file path.
            path = SharedPath.of(spark, self.folder) / f"{{{table}}}.{self.format}"
        return (
            spark.readStream.format(self.format)
            .schema(get_schema_ddl(table))
            .options(maxBytesPerTrigger=self.max_bytes_per_batch, **self._options)
            .load(str(path))
        )


@dataclass(frozen=True)
class CatalogSource(Source):
    """The tables or views of one namespace in the Spark catalog."""

    namespace: str

    def has(self, spark: SparkSession, table: str) -> bool:
        return spark.catalog.tableExists(f"{self.namespace}.{table}")

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(f"{self.namespace}.{table}")

    def read_stream(self, spark: SparkSession, table: str) -> DataFrame:
        df = spark.readStream.table(f"{self.namespace}.{table}")
        check_schema(table, df.schema)
        return df.selectExpr(*TABLE_SCHEMAS[table])


@dataclass(frozen=True)
class JdbcSource(Source):
    """A SQL database read over JDBC, with predicate pushdown and column pruning.

    Attributes:
        url: The JDBC URL.
        tables: Spark JDBC options for each table in the database: ``dbtable`` (a table, or a subquery
            that renames its columns) and, for large tables, ``partitionColumn``, ``lowerBound``,
            ``upperBound`` and ``numPartitions``. Without those, a single task reads the whole table.
        options: Options shared by all tables, such as credentials.
    """

    url: str = field(repr=False)
    tables: Mapping[str, Mapping[str, str]]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, table: str) -> dict[str, str]:
        """Return the merged reader options for ``table``. Per-table options take precedence."""
        defaults = {
            "url": self.url,
            "dbtable": table,
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
        }
        return {**defaults, **self.options, **self.tables[table]}

    def has(self, spark: SparkSession, table: str) -> bool:
        return table in self.tables

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.format("jdbc").options(**self.reader_options(table)).load()


@dataclass(frozen=True)
class MixedSource(Source):
    """Reads each table from the first source that has it, e.g. when orders and clicks are in separate systems."""

    sources: tuple[Source, ...]

    def _holder(self, spark: SparkSession, table: str) -> Source:
        for source in self.sources:
            if source.has(spark, table):
                return source
        raise LookupError(f"no source has the table {table}")

    def has(self, spark: SparkSession, table: str) -> bool:
        return any(source.has(spark, table) for source in self.sources)

    def load(self, spark: SparkSession, table: str) -> DataFrame:
        return self._holder(spark, table).load(spark, table)

    def read_stream(self, spark: SparkSession, table: str) -> DataFrame:
        return self._holder(spark, table).read_stream(spark, table)


SourceLike = Source | PathLike


def as_source(source: SourceLike) -> Source:
    """Convert to a :class:`Source`, treating a plain path as a directory of Parquet tables."""
    return source if isinstance(source, Source) else FileSource(str(source))
