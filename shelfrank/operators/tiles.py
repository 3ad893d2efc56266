"""Block-partition work on a user-item matrix into tiles, using ordinary Spark shuffles.

IDs are hashed into row blocks and column blocks, and a tile is the intersection of one of each. Blocks have a
bounded size and grow in number with the data, so neither side is broadcast and no task holds a whole side. A
very active user is spread over all column blocks, and a very popular item over all row blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, explode, least, lit, sequence

from shelfrank.functions.sampling import bucket

TileKernel = Callable[[pa.Table, pa.Table], pa.Table]

MAX_TASKS = 100_000
MAX_FAN_OUT = 32


def count_blocks(n_rows: int, block_size: int) -> int:
    """Return the number of blocks of ``block_size`` needed to hold ``n_rows``, at least one."""
    return max(1, -(-n_rows // block_size))


@dataclass(frozen=True)
class TileGrid:
    """A grid of ``rows`` by ``columns`` tiles. ``seed`` controls how IDs are hashed to blocks."""

    rows: int
    columns: int
    seed: int = 0

    @property
    def n_tiles(self) -> int:
        """The number of tiles."""
        return self.rows * self.columns

    def row_of(self, *keys: str) -> Column:
        """Return the row block index for the given key columns."""
        return bucket(self.rows, self.seed, lit("row"), *keys)

    def column_of(self, *keys: str) -> Column:
        """Return the column block index for the given key columns."""
        return bucket(self.columns, self.seed, lit("column"), *keys)

    def tile(self, row_block: Column, column_block: Column) -> Column:
        """Return the tile ID for a row block and a column block."""
        return (row_block * self.columns + column_block).alias("tile")

    def along_row(self, df: DataFrame, *keys: str) -> DataFrame:
        """Replicate each record to every ``tile`` of its row block."""
        return self._copy(
            df, self.row_of(*keys) * self.columns, stride=1, n_copies=self.columns
        )

    def along_column(self, df: DataFrame, *keys: str) -> DataFrame:
        """Replicate each record to every ``tile`` of its column block."""
        return self._copy(
            df, self.column_of(*keys), stride=self.columns, n_copies=self.rows
        )

    def _copy(
        self, df: DataFrame, first_tile: Column, stride: int, n_copies: int
    ) -> DataFrame:
        last_tile = first_tile + (n_copies - 1) * stride
        if n_copies > MAX_FAN_OUT:
            # Fan out in two stages so that the few tasks reading the input don't have to write every copy.
            chunk_starts = explode(
                sequence(first_tile, last_tile, lit(stride * MAX_FAN_OUT))
            )
            n_partitions = min(count_blocks(self.n_tiles, MAX_FAN_OUT), MAX_TASKS)
            df = df.withColumn("_relay", chunk_starts).repartition(
                n_partitions, "_relay"
            )
            first_tile = col("_relay")
            last_tile = least(last_tile, col("_relay") + (MAX_FAN_OUT - 1) * stride)
        return df.withColumn(
            "tile", explode(sequence(first_tile, last_tile, lit(stride)))
        ).drop("_relay")


def per_tile(
    left: DataFrame, right: DataFrame, n_tasks: int, kernel: TileKernel, schema: str
) -> DataFrame:
    """Cogroup both sides by ``tile`` and apply ``kernel`` to each group. Tiles with an empty side produce no rows.

    Tiles are assigned to tasks round-robin. Hash partitioning would leave some tasks idle and give others several
    tiles, and size-based coalescing would ignore that a tile is small in bytes but expensive to compute.
    """

    def apply_kernel(left_table, right_table):
        result = (
            kernel(left_table, right_table)
            if left_table.num_rows and right_table.num_rows
            else pa.table({})
        )
        # Workers are reused, and memory retained by Arrow's pool would be unavailable to NumPy in the next step.
        pa.default_memory_pool().release_unused()
        return result

    def group_by_tile(df: DataFrame) -> GroupedData:
        # toDF assigns new expression IDs to the columns, which cogroup needs if both sides come from one table.
        return (
            df.toDF(*df.columns)
            .repartitionById(min(n_tasks, MAX_TASKS), "tile")
            .groupBy("tile")
        )

    return (
        group_by_tile(left)
        .cogroup(group_by_tile(right))
        .applyInArrow(apply_kernel, schema)
    )
