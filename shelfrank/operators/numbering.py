"""Scalable row numbering that never moves a whole table, or a whole large group, into a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfrank.operators.joins import null_safe_join
from shelfrank.sources.scratch import materialize

MAX_WINDOW_ROWS = 100_000

# monotonically_increasing_id() stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its row count."""

    rows: DataFrame
    n_rows: int


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> NumberedRows:
    """Assign consecutive row numbers from ``start``, ascending by ``order_by``, which should be a unique key.

    The rows are range-partitioned, sorted and materialized, which fixes the sampled partition boundaries. A row's
    number is its offset within its partition plus the sizes of the preceding partitions; only those sizes are
    collected to the driver.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn(
            "_place", monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    n_partitions = max(partition_sizes, default=-1) + 1
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(n_partitions)), initial=start
        )
    )
    partition_offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[
        col("_range")
    ]
    numbered_df = partitioned_df.withColumn(
        output_col, partition_offset + col("_place")
    ).drop("_range", "_place")
    return NumberedRows(numbered_df, offsets[-1] - start)


def rank_within_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    max_window_rows: int | None = None,
) -> DataFrame:
    """Add ``position`` (zero-based, ascending by ``order_by``) and ``group_size`` within each ``group_by`` group.

    Groups of up to ``max_window_rows`` rows use a window function. Larger groups use a distributed sort instead,
    with the same result. A null key forms its own group. ``df`` is read more than once.
    """
    threshold = max_window_rows or MAX_WINDOW_ROWS
    large_groups = (
        df.groupBy(*group_by)
        .agg(count("*").alias("group_size"))
        .filter(col("group_size") > threshold)
    )
    if large_groups.isEmpty():
        return _rank_in_windows(df, group_by, order_by)
    large_groups = materialize(large_groups.select(*group_by))
    small_ranked = _rank_in_windows(
        null_safe_join(df, large_groups, group_by, "left_anti"), group_by, order_by
    )
    return small_ranked.unionByName(
        _rank_large_groups(
            null_safe_join(df, large_groups, group_by, "left_semi"), group_by, order_by
        )
    )


def _rank_in_windows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = row_number().over(window).cast("long") - 1
    return df.withColumns(
        {"position": position, "group_size": count("*").over(unbounded_window)}
    )


def _rank_large_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    numbered_df = number_rows(df, [*group_by, *order_by], "_number").rows
    group_stats = numbered_df.groupBy(*group_by).agg(
        F.min("_number").alias("_first"), count("*").alias("group_size")
    )
    return (
        null_safe_join(numbered_df, materialize(group_stats), group_by, "inner")
        .withColumn("position", col("_number") - col("_first"))
        .drop("_number", "_first")
    )
