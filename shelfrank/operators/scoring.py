"""Exact user-item scoring.

Aggregations over a user's scores for all items are reduced within each tile (see :mod:`shelfrank.operators.tiles`),
so that only vectors and small partial results are shuffled, never the user-item pairs.

Items with identical features have identical vectors. The share of duplicates grows with the catalog, so vectors
are deduplicated before scoring once they exceed one block. This does not affect the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfrank.functions.sampling import bucket
from shelfrank.functions.vectors import dot
from shelfrank.kernels import scoring as kernels
from shelfrank.operators.joins import skew_join
from shelfrank.operators.tiles import TileGrid, count_blocks, per_tile
from shelfrank.sources.scratch import materialize

VECTORS_PER_BLOCK = 131_072
_MIN_QUERIES_PER_TASK = 64

# Approximate maximum number of keys per deduplicated row, and the keys a block may hold per vector of capacity.
_TWINS_PER_BUNDLE = 64
_KEYS_PER_VECTOR = 4


@dataclass(frozen=True)
class VectorTable:
    """A table with one ``vector`` of ``width`` doubles per ``key`` value. ``frame`` should be cheap to re-read."""

    frame: DataFrame
    key: str
    width: int

    @cached_property
    def size(self) -> int:
        """The number of vectors."""
        return self.frame.count()

    @property
    def key_type(self) -> str:
        """The SQL type of the key."""
        return self.frame.schema[self.key].dataType.simpleString()

    def typed_key(self, name: str) -> Column:
        """Cast another table's key column to this table's key type, so that it hashes to the same block."""
        return col(self.key).cast(self.key_type).alias(name)

    def named(self, key: str, vector: str = "vector") -> DataFrame:
        """Select the key and vector columns under the given aliases."""
        return self.frame.selectExpr(f"{self.key} AS {key}", f"vector AS {vector}")

    def only(self, keys: DataFrame) -> VectorTable:
        """Filter to the vectors whose key appears in ``keys``."""
        distinct_keys = keys.select(self.key).distinct()
        return replace(
            self,
            frame=materialize(self.frame.join(distinct_keys, self.key, "left_semi")),
        )

    def first_twins(self, k: int) -> VectorTable:
        """Keep the ``k`` smallest keys per distinct vector; the other duplicates can't be in any query's top ``k``."""
        duplicate_rank = row_number().over(
            Window.partitionBy(xxhash64("vector"), "vector").orderBy(self.key)
        )
        pruned_df = (
            self.frame.withColumn("_twin", duplicate_rank)
            .filter(col("_twin") <= k)
            .drop("_twin")
        )
        return replace(self, frame=materialize(pruned_df))

    def bundles(self) -> DataFrame:
        """Group keys by vector into ``(bundle, vector, twins)``. Large groups are salted into several bundles."""
        hashed_df = self.frame.select(
            self.key, "vector", xxhash64("vector").alias("_hash")
        )
        large_groups = (
            hashed_df.groupBy("_hash").count().filter(col("count") > _TWINS_PER_BUNDLE)
        )
        salt = bucket(ceil(coalesce("count", lit(1)) / _TWINS_PER_BUNDLE), 0, self.key)
        return materialize(
            skew_join(hashed_df, large_groups, "_hash", "left")
            .groupBy(xxhash64("_hash", salt).alias("bundle"), "vector")
            .agg(collect_list(struct(self.key))[self.key].alias("twins"))
        )

    @cached_property
    def for_counting(self) -> VectorTable:
        """The table for aggregations that ignore keys: deduplicated with a ``copies`` count if it exceeds one block."""
        if self.size <= VECTORS_PER_BLOCK:
            return self
        vector_counts = self.frame.groupBy("vector").agg(count("*").alias("copies"))
        return replace(
            self,
            frame=materialize(vector_counts.withColumn(self.key, xxhash64("vector"))),
        )


def plan_scoring_grid(
    spark: SparkSession, n_queries: int, n_candidates: int
) -> TileGrid:
    """Choose a grid that respects the block size, needs the fewest task waves and uses every core in each wave."""
    row_blocks = count_blocks(n_queries, VECTORS_PER_BLOCK)
    column_blocks = count_blocks(n_candidates, VECTORS_PER_BLOCK)
    n_cores = spark.sparkContext.defaultParallelism
    full_wave_row_blocks = (
        count_blocks(row_blocks * column_blocks, n_cores) * n_cores // column_blocks
    )
    target_row_blocks = min(
        full_wave_row_blocks, count_blocks(n_queries, _MIN_QUERIES_PER_TASK)
    )
    return TileGrid(max(row_blocks, target_row_blocks), column_blocks)


def shortlist_schema(queries: VectorTable, candidates: VectorTable) -> str:
    """Return the DDL schema of a tile's top-k output."""
    return f"query {queries.key_type}, best array<struct<negated: double, candidate: {candidates.key_type}>>"


def merge_shortlists(shortlists: DataFrame, k: int) -> DataFrame:
    """Merge the per-tile shortlists into one top-``k`` list per query. Ties go to the smaller candidate key."""
    return shortlists.groupBy("query").agg(
        expr(f"slice(sort_array(flatten(collect_list(best))), 1, {k}) AS best")
    )


def explode_shortlists(shortlists: DataFrame) -> DataFrame:
    """Explode one shortlist per query into ``(query, rank, candidate, score)`` rows."""
    exploded_df = shortlists.selectExpr("query", "posexplode(best) AS (place, entry)")
    return exploded_df.selectExpr(
        "query", "place + 1 AS rank", "entry.candidate", "0 - entry.negated AS score"
    )


@dataclass(frozen=True)
class Exclusion:
    """Candidates to exclude from the results of specific queries.

    Attributes:
        pairs: Distinct (query key, candidate key) pairs, or (group, candidate key) pairs if ``group`` is set.
        members: Distinct (group, query key) pairs. A group's exclusions apply to all its members.
        group: The name of the group column in both tables.
    """

    pairs: DataFrame
    members: DataFrame | None = None
    group: str | None = None

    def per_tile(
        self,
        grid: TileGrid,
        queries: VectorTable,
        candidates: VectorTable,
        bundles: DataFrame | None,
    ) -> DataFrame:
        """Return ``(tile, banned_for, banned)``: query and candidate keys whose cross product is excluded.

        Each array is limited to one block, and the cross product is only expanded within the tile. If candidates
        are grouped into ``bundles``, exclusions are routed to the column block of the candidate's bundle.
        """
        owner_key = (
            queries.typed_key("query") if self.group is None else col(self.group)
        )
        pairs = self.pairs.select(owner_key, candidates.typed_key("candidate"))
        column_block = grid.column_of("candidate")
        if bundles is not None:
            bundle_lookup = bundles.selectExpr(
                "explode(twins) AS candidate", "bundle AS _bundle"
            )
            pairs = skew_join(pairs, bundle_lookup, "candidate")
            column_block = grid.column_of("_bundle")
        excluded_candidates = pairs.groupBy(
            self.group or "query", column_block.alias("column")
        ).agg(collect_list("candidate").alias("banned"))
        if self.group is None:
            exclusions = excluded_candidates.withColumns(
                {"row": grid.row_of("query"), "banned_for": array("query")}
            )
        else:
            group_queries = (
                self.members.select(self.group, queries.typed_key("query"))
                .groupBy(self.group, grid.row_of("query").alias("row"))
                .agg(collect_list("query").alias("banned_for"))
            )
            exclusions = skew_join(excluded_candidates, group_queries, self.group)
        return exclusions.select(
            grid.tile(col("row"), col("column")), "banned_for", "banned"
        )


def top_candidates(
    queries: VectorTable,
    candidates: VectorTable,
    k: int,
    exclusions: Sequence[Exclusion] = (),
) -> DataFrame:
    """Return ``(query, rank, candidate, score)``: each query's exact top ``k`` candidates by dot product.

    Exclusions are applied before the top-k selection, regardless of how many a query has.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if candidates.size > VECTORS_PER_BLOCK and not exclusions:
        candidates = candidates.first_twins(k)
    # Exclusions can promote any duplicate into the top k, so keep all keys but score each bundle only once.
    bundles = (
        candidates.bundles()
        if candidates.size > VECTORS_PER_BLOCK and exclusions
        else None
    )
    effective_size = (
        candidates.size
        if bundles is None
        else max(bundles.count(), candidates.size // _KEYS_PER_VECTOR)
    )
    grid = plan_scoring_grid(queries.frame.sparkSession, queries.size, effective_size)
    left = grid.along_row(queries.named("query"), "query")
    for exclusion in exclusions:
        left = left.unionByName(
            exclusion.per_tile(grid, queries, candidates, bundles),
            allowMissingColumns=True,
        )
    if bundles is None:
        right = grid.along_column(candidates.named("candidate"), "candidate")
    else:
        right = grid.along_column(bundles, "bundle").drop("bundle")
    kernel = partial(kernels.best_candidates, k=k)
    shortlists = per_tile(
        left, right, grid.n_tiles, kernel, shortlist_schema(queries, candidates)
    )
    return explode_shortlists(
        shortlists if grid.columns == 1 else merge_shortlists(shortlists, k)
    )


@dataclass(frozen=True)
class Scorer:
    """Scores user-item pairs as the dot product of a model's user and item vectors."""

    users: VectorTable
    items: VectorTable

    def for_users(self, users: DataFrame) -> Scorer:
        """Return a scorer restricted to the users in ``users``."""
        return replace(self, users=self.users.only(users))

    def score_pairs(self, pairs: DataFrame) -> DataFrame:
        """Add ``score`` to each user-item pair; null if the user or item is unknown to the model."""
        with_item_vectors = skew_join(
            pairs, self.items.named("item_id", "_item"), "item_id", "left"
        )
        with_vectors = skew_join(
            with_item_vectors, self.users.named("user_id", "_user"), "user_id", "left"
        )
        return with_vectors.select(
            *pairs.columns, dot("_user", "_item", self.users.width).alias("score")
        )

    def top_items(self, n: int, exclusions: Sequence[Exclusion] = ()) -> DataFrame:
        """Return ``(user_id, item_rank, item_id, score)``: each user's top ``n`` items after exclusions."""
        ranked_df = top_candidates(self.users, self.items, n, exclusions)
        return ranked_df.toDF(self.users.key, "item_rank", "item_id", "score")

    def top_users(self, n: int) -> DataFrame:
        """Return ``(item_id, user_rank, user_id, score)``: each item's top ``n`` users."""
        return top_candidates(self.items, self.users, n).toDF(
            "item_id", "user_rank", "user_id", "score"
        )

    def profile(self, threshold: float) -> DataFrame:
        """Summarize each user's scores over all items: count, min, max, mean, ``n_above`` and ``n_at_max``."""
        items = self.items.for_counting
        grid = plan_scoring_grid(items.frame.sparkSession, self.users.size, items.size)
        partial_stats = per_tile(
            grid.along_row(self.users.named("query"), "query"),
            grid.along_column(items.frame, "item_id").drop("item_id"),
            grid.n_tiles,
            partial(kernels.score_summary, threshold=threshold),
            f"query {self.users.key_type}, lowest double, highest double, total double,"
            " n_above bigint, n_at_highest bigint",
        )
        if self.items.size == 0:
            partial_stats = self.users.named("query").join(
                partial_stats, "query", "left"
            )
        has_max_score = col("highest") == F.max("highest").over(
            Window.partitionBy("query")
        )
        return (
            partial_stats.withColumn(
                "n_at_max", when(has_max_score, col("n_at_highest")).otherwise(0)
            )
            .groupBy(col("query").alias("user_id"))
            .agg(
                lit(self.items.size).cast("long").alias("n_items"),
                F.min("lowest").alias("min_score"),
                F.max("highest").alias("max_score"),
                try_divide(F.sum("total"), lit(self.items.size)).alias("mean_score"),
                coalesce(F.sum("n_above"), lit(0)).alias("n_above"),
                F.sum("n_at_max").alias("n_at_max"),
            )
        )
