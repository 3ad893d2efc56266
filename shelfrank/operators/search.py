"""Approximate top-k search with an inverted file (IVF) index, for catalogs too large to score exhaustively.

Candidates are clustered into cells, and each query probes only the cells with the highest-scoring centroids.
The search depth is calibrated against exact results for a sample of queries. The returned scores are exact;
only the candidate selection is approximate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    percentile,
    row_number,
    sqrt,
)

from shelfrank.functions.sampling import bucket, seeded_hash
from shelfrank.functions.vectors import divided, dot, vector_sum
from shelfrank.kernels.cells import nearest_cell, promising_cells
from shelfrank.kernels.columns import to_matrix
from shelfrank.kernels.scoring import best_candidates
from shelfrank.operators.scoring import (
    Scorer,
    VectorTable,
    explode_shortlists,
    merge_shortlists,
    shortlist_schema,
    top_candidates,
)
from shelfrank.operators.tiles import per_tile
from shelfrank.sources.scratch import materialize

VECTORS_PER_CELL_BLOCK = 65_536

_CLUSTERING_PASSES = 2
_PROBES_PER_TASK = 500_000


@dataclass(frozen=True)
class IndexLimits:
    """Size limits for the index and its calibration. Neither limit drops any query or candidate.

    Attributes:
        max_cells: Cap on the number of cells, which is otherwise the square root of the candidate count. Beyond
            it, the cells grow instead. It bounds the centroids and counts, the only data collected to the driver.
        calibration_queries: The number of queries that are also searched exactly to calibrate the search depth.
    """

    max_cells: int = 4096
    calibration_queries: int = 1000


def approximate_top_items(
    scorer: Scorer,
    n: int,
    recall: float = 0.97,
    seed: int = 0,
    sizes: IndexLimits = IndexLimits(),
) -> DataFrame:
    """Approximate :meth:`Scorer.top_items`, targeting the given ``recall`` of the exact top items."""
    ranked_df = approximate_top_candidates(
        scorer.users, scorer.items, n, recall, seed, sizes
    )
    return ranked_df.toDF("user_id", "item_rank", "item_id", "score")


def find_similar_items(
    items: DataFrame,
    width: int,
    n: int,
    recall: float = 0.97,
    seed: int = 0,
    sizes: IndexLimits = IndexLimits(),
) -> DataFrame:
    """Return ``(item_id, item_rank, similar_item_id, cosine)``: approximate nearest neighbours by cosine similarity.

    Args:
        items: ``(item_id, factors)``. Items with all-zero factors can't be normalized and are dropped.
        width: The length of ``factors``.
        n: The number of neighbours per item, excluding the item itself.
        recall: The target fraction of true neighbours to find.
        seed: The seed for clustering and for the calibration sample.
        sizes: Limits on the number of cells and calibration queries.
    """
    normalized_df = (
        materialize(items.select("item_id", "factors"))
        .withColumn("norm", sqrt(dot("factors", "factors", width)))
        .filter("norm > 0")
        .select("item_id", divided("factors", "norm", width).alias("vector"))
    )
    vectors = VectorTable(materialize(normalized_df), "item_id", width)
    matches = approximate_top_candidates(vectors, vectors, n + 1, recall, seed, sizes)
    new_rank = row_number().over(Window.partitionBy("query").orderBy("rank"))
    neighbours = (
        matches.filter("query != candidate")
        .withColumn("rank", new_rank)
        .filter(col("rank") <= n)
    )
    return neighbours.toDF("item_id", "item_rank", "similar_item_id", "cosine")


def approximate_top_candidates(
    queries: VectorTable,
    candidates: VectorTable,
    k: int,
    recall: float,
    seed: int,
    sizes: IndexLimits = IndexLimits(),
) -> DataFrame:
    """Return ``(query, rank, candidate, score)``: ``k`` distinct candidates per query, or all if there are fewer."""
    candidates = candidates.first_twins(k)
    if candidates.size <= k:
        return top_candidates(queries, candidates, k)
    index = _IvfIndex.cluster(candidates, sizes.max_cells, seed)
    sample_queries = replace(
        queries,
        frame=materialize(
            _sample_vectors(queries, sizes.calibration_queries, seed + 1)
        ),
    )
    depth = max(
        k,
        index.depth_needed(
            sample_queries, top_candidates(sample_queries, candidates, k), recall
        ),
    )
    return explode_shortlists(
        merge_shortlists(
            index.search(queries, depth, k, shortlist_schema(queries, candidates)), k
        )
    )


def _sample_vectors(vectors: VectorTable, size: int, seed: int) -> DataFrame:
    """Sample the vectors with the lowest key hashes, prefiltering so that partitions don't each send ``size`` rows."""
    key_hash = seeded_hash(seed, vectors.key)
    fraction = (2 * size + 100) / max(vectors.size, 1)
    return (
        vectors.frame.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, vectors.key)
        .limit(size)
    )


@dataclass(frozen=True)
class _IvfIndex:
    """An IVF index: candidates with their assigned cell, plus each cell's centroid and size."""

    members: DataFrame
    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def cluster(cls, candidates: VectorTable, max_cells: int, seed: int) -> _IvfIndex:
        """Build the index with a few k-means iterations, initialized from a partitioning-independent sample."""
        candidates_df = candidates.named("candidate")
        schema = f"candidate {candidates.key_type}, vector array<double>, cell int"
        n_cells = min(math.isqrt(candidates.size), max_cells)
        centroids = to_matrix(
            _sample_vectors(candidates, n_cells, seed).toArrow()["vector"]
        )
        for _ in range(_CLUSTERING_PASSES):
            cell_totals = (
                candidates_df.mapInArrow(
                    partial(nearest_cell, centres=centroids), schema
                )
                .groupBy("cell")
                .agg(
                    vector_sum("vector", candidates.width).alias("total"),
                    count("*").alias("size"),
                )
                .toArrow()
                .sort_by("cell")
            )
            # Round to single precision to mask floating-point differences caused by summation order.
            centroids = (
                to_matrix(cell_totals["total"])
                / cell_totals["size"].to_numpy()[:, None]
            ).astype(np.float32)
        assignments = materialize(
            candidates_df.mapInArrow(partial(nearest_cell, centres=centroids), schema)
        )
        return cls(assignments, centroids, _count_per_cell(assignments, len(centroids)))

    def _with_cells(self, queries: VectorTable, depth: int) -> DataFrame:
        kernel = partial(
            promising_cells, centres=self.centres, sizes=self.sizes, depth=depth
        )
        schema = f"query {queries.key_type}, vector array<double>, cells array<int>"
        return queries.named("query").mapInArrow(kernel, schema)

    def depth_needed(
        self, sample_queries: VectorTable, ground_truth: DataFrame, recall: float
    ) -> int:
        """Return how many candidates each query must scan for the sample to reach the target ``recall``."""
        truth_with_cells = (
            ground_truth.join(self.members.select("candidate", "cell"), "candidate")
            .join(
                self._with_cells(sample_queries, int(self.sizes.sum())).drop("vector"),
                "query",
            )
            .withColumn(
                "sizes", expr(f"array({', '.join(f'{size}L' for size in self.sizes)})")
            )
        )
        preceding_cells_sql = "slice(cells, 1, int(array_position(cells, cell)) - 1)"
        n_preceding_candidates = expr(
            f"aggregate({preceding_cells_sql}, 0L, (total, earlier) -> total + sizes[earlier])"
        )
        return (
            math.ceil(
                truth_with_cells.agg(
                    percentile(n_preceding_candidates, recall)
                ).first()[0]
                or 0
            )
            + 1
        )

    def search(
        self, queries: VectorTable, depth: int, k: int, schema: str
    ) -> DataFrame:
        """Return top-``k`` shortlists for each cell that a query probes.

        To handle skew, each cell has its own grid, so large or frequently probed cells are split into several tiles.
        """
        spark = self.members.sparkSession
        query_cells = materialize(self._with_cells(queries, depth))
        probes = query_cells.select("query", "vector", explode("cells").alias("cell"))
        probe_counts = _count_per_cell(probes, len(self.centres))
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            int(probe_counts.sum()) // _PROBES_PER_TASK,
        )
        queries_per_tile = min(
            VECTORS_PER_CELL_BLOCK, probe_counts.sum() // (2 * n_tasks) + 1
        )
        row_blocks = 1 + probe_counts // queries_per_tile
        column_blocks = 1 + self.sizes // VECTORS_PER_CELL_BLOCK
        end_offsets = np.cumsum(row_blocks * column_blocks)
        grids = {
            "cell": np.arange(len(end_offsets)),
            "first": end_offsets - row_blocks * column_blocks,
            "rows": row_blocks,
            "columns": column_blocks,
        }
        layout = broadcast(
            spark.createDataFrame(
                pa.table({name: values.astype("i4") for name, values in grids.items()})
            )
        )
        left = (
            probes.join(layout, "cell")
            .withColumn(
                "first", col("first") + bucket(col("rows"), 0, "query") * col("columns")
            )
            .selectExpr(
                "query",
                "vector",
                "explode(sequence(first, first + columns - 1)) AS tile",
            )
        )
        right = (
            self.members.join(layout, "cell")
            .withColumn("first", col("first") + bucket(col("columns"), 0, "candidate"))
            .withColumn("last", expr("first + (rows - 1) * columns"))
            .selectExpr(
                "candidate", "vector", "explode(sequence(first, last, columns)) AS tile"
            )
        )
        return per_tile(
            left,
            right,
            min(int(end_offsets[-1]), n_tasks),
            partial(best_candidates, k=k),
            schema,
        )


def _count_per_cell(rows: DataFrame, n_cells: int) -> np.ndarray:
    counts = rows.groupBy("cell").count().toArrow()
    sizes = np.zeros(n_cells, np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return sizes
