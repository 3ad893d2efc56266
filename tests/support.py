"""Helpers for building small DataFrames and comparing results."""

import tracemalloc
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from shelfrank.operators.scoring import Scorer, VectorTable
from shelfrank.sources.schemas import TABLE_SCHEMAS

PAIRS_SCHEMA = "user_id string, item_id string"
MODEL_ROWS_SCHEMA = "side string, feature string, factors array<float>, bias float"

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(records, schema: str) -> pa.Table:
    fields = [
        (name, ARROW_TYPES[dtype])
        for name, dtype in (column.split() for column in schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, record, strict=True)) for record in records], pa.schema(fields)
    )


def frame(spark, records, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_scorer(
    spark, user_vectors: dict, item_vectors: dict, width: int = 3
) -> Scorer:
    return Scorer(
        VectorTable(
            frame(spark, user_vectors.items(), "user_id string, vector array<double>"),
            "user_id",
            width,
        ),
        VectorTable(
            frame(spark, item_vectors.items(), "item_id string, vector array<double>"),
            "item_id",
            width,
        ),
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of plain tuples."""
    return sort_rows(df.collect())


def sort_rows(records) -> list[tuple]:
    """Sort records by their non-float columns, with nulls last."""
    records = [tuple(record) for record in records]
    float_indices = {
        i
        for record in records
        for i, value in enumerate(record)
        if isinstance(value, float)
    }
    return sorted(
        records,
        key=lambda record: [
            (v is None, v) for i, v in enumerate(record) if i not in float_indices
        ],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point columns."""
    actual = sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def run_sql(source_dir, sql: str):
    """Execute ``sql`` in DuckDB against the source tables in ``source_dir`` and return the result for fetching."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(source_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection.execute(sql)


def fetch_sql_rows(source_dir, sql: str) -> list[tuple]:
    return run_sql(source_dir, sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. ``explain`` prints it to stdout, which can't be captured from concurrent threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total number of shuffle records written by an already collected DataFrame."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(collected_df._jdf.queryExecution().executedPlan())


def measure_peak_memory(func, *args) -> tuple:
    """Call ``func`` and return its result and the peak bytes allocated by Python and NumPy during the call."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def count_by(records, column_index: int = 0) -> Counter:
    return Counter(record[column_index] for record in records)


class Stop(Exception):
    """Raised to simulate a killed job."""


def stop_at_call(
    monkeypatch,
    target,
    method_name: str,
    predicate=lambda *_: True,
    after: bool = False,
) -> None:
    """Patch a method to raise :class:`Stop` before (or after) calls whose positional arguments satisfy ``predicate``."""
    original = getattr(target, method_name)

    def wrapper(*args, **kwargs):
        if not predicate(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    monkeypatch.setattr(target, method_name, wrapper)
