"""Training sharding: partition users into tiles, sample negatives, and group epochs into passes between merges."""

from collections.abc import Iterator
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from shelfrank.concurrency import map_concurrently
from shelfrank.functions.sampling import bucket
from shelfrank.kernels.warp import pack, pack_lots
from shelfrank.operators.joins import skew_join
from shelfrank.operators.tiles import count_blocks, per_tile
from shelfrank.sources.scratch import materialize
from shelfrank.training.model import Design

# During training, a weight row's side and feature are concatenated into a single key.
ROW_KEY_SQL = "concat(side, ':', feature) AS key"

_PACK_SCHEMA = (
    "tile int, entities array<string>, users array<int>, items array<int>, link_owners array<int>,"
    " link_keys array<int>, link_weights array<float>, keys array<string>"
)
_MIN_PAIRS_PER_TASK = 4096
_PASS_GROWTH_FACTOR = 3
_CHUNKS_PER_TILE = 4

# A user who would make up more than this share of a tile's pairs is salted across several tiles.
_MAX_USER_SHARE = 1 / 8


@dataclass(frozen=True)
class Sharding:
    """Tile and pass sizes. They depend only on the data, so cluster size doesn't affect the model.

    Attributes:
        pairs_per_tile: The upper bound on the average number of pairs and user features per tile.
        rivals_per_tile: The approximate number of negative candidates per tile and pass, sampled from all items.
        features_per_user: The approximate limit on one user's features per tile. Users with more are salted.
        min_tiles: The parallelism on small data, provided tiles stay large enough to justify the task overhead.
        first_pass: Epochs before the first merge, which must come early to align latent dimensions across tiles.
        longest_pass: The maximum pass length in epochs. Passes triple in length up to this limit.
    """

    pairs_per_tile: int = 500_000
    rivals_per_tile: int = 131_072
    features_per_user: int = 8192
    min_tiles: int = 8
    first_pass: int = 2
    longest_pass: int = 40

    def n_tiles(self, n_pairs: int, n_user_features: int = 0) -> int:
        """Return the number of tiles for a training set of the given size."""
        min_parallelism = min(self.min_tiles, 2 + n_pairs // _MIN_PAIRS_PER_TASK)
        return max(
            min_parallelism,
            count_blocks(n_pairs + n_user_features, self.pairs_per_tile),
        )

    def tiles_per_rival(self, n_tiles: int, n_items: int) -> int:
        """Return the number of tiles each item is replicated to as a negative candidate in one pass."""
        return min(
            n_tiles, count_blocks(n_tiles * self.rivals_per_tile, max(n_items, 1))
        )

    def passes(self, n_epochs: int) -> Iterator[range]:
        """Yield the range of epochs before each merge. A short remainder is added to the previous pass."""
        start, pass_length = 0, self.first_pass
        while start < n_epochs:
            end = (
                start + pass_length
                if n_epochs - start > 1.5 * pass_length
                else n_epochs
            )
            yield range(start, end)
            start = end
            pass_length = min(_PASS_GROWTH_FACTOR * pass_length, self.longest_pass)


class TrainingTiles:
    """Training pairs partitioned into tiles by user once, plus the negative candidates sampled for each pass.

    Skewed users, who have very many pairs or features, are salted: each of their tiles gets a subset of both.

    Attributes:
        wide_links: ``(user, key, weight)`` for all features of users whose features are split across tiles, if any.
        seats: ``(user_id, user, tile, part, n_parts)``: each skewed user's tiles, and the feature partition of each.
    """

    def __init__(
        self, train: DataFrame, items: DataFrame, design: Design, sharding: Sharding
    ) -> None:
        self._train = train.select("user_id", "item_id")
        self._items = items
        self._design = design
        self.n_pairs = train.count()
        self.n_items = items.count()
        n_user_features = (
            0 if design.user_features is None else design.user_features.count()
        )
        self.n_tiles = sharding.n_tiles(self.n_pairs, n_user_features)
        self._tiles_per_rival = sharding.tiles_per_rival(self.n_tiles, self.n_items)

        skewed_users_df = materialize(self._spread_users(sharding.features_per_user))
        self._pairs, self._spread_pairs = self._dealt_pairs(
            skewed_users_df, "left"
        ), self._dealt_pairs(skewed_users_df, "inner")
        self.seats = _assign_feature_tiles(self._spread_pairs)
        self.wide_links: DataFrame | None = None
        if (
            n_user_features
            and not (wide_users_df := skewed_users_df.filter("n_parts > 1")).isEmpty()
        ):
            self.seats = materialize(self.seats)
            self.wide_links = materialize(
                design.link_users(wide_users_df.select("user_id")).select(
                    _build_entity_key("user"), *_build_link_columns()
                )
            )
        self._packs: dict[tuple[int, ...] | None, DataFrame] = {}
        self._packing = Lock()

    def packs(self, seed: int, first_epoch: int) -> DataFrame:
        """Return two packed rows per tile for the pass starting at ``first_epoch``: pairs and negative candidates."""
        # If every item is replicated to every tile, all samples are identical and can share one cache entry.
        sample_key = (
            (seed, first_epoch) if self._tiles_per_rival < self.n_tiles else (0, 0)
        )

        def build_pack(cache_key: tuple[int, ...] | None) -> DataFrame:
            rows_df, links_df = (
                self._pairs_and_links()
                if cache_key is None
                else self._rivals_and_links(*cache_key)
            )
            packed_df = per_tile(
                rows_df,
                links_df,
                self.n_tiles,
                pack if cache_key is None else pack_lots,
                _PACK_SCHEMA,
            )
            return materialize(
                packed_df.withColumn("rivals", lit(cache_key is not None))
            )

        with self._packing:
            missing_keys = [
                cache_key
                for cache_key in (None, sample_key)
                if cache_key not in self._packs
            ]
            self._packs.update(
                zip(
                    missing_keys,
                    map_concurrently(
                        self._train.sparkSession, build_pack, missing_keys
                    ),
                )
            )
            return self._packs[None].union(self._packs[sample_key])

    def rivals(self, seed: int, first_epoch: int) -> DataFrame:
        """Sample negative candidates as ``(tile, item_id)``, uniformly and independently of each tile's pairs."""
        return self._scattered(self._drawn(self._items, seed, first_epoch))

    def _drawn(self, items_df: DataFrame, seed: int, first_epoch: int) -> DataFrame:
        """Add the first ``tile`` in which the item is a negative candidate."""
        first_tile = bucket(
            self.n_tiles, seed, lit(first_epoch), col("item_id").cast("string")
        )
        return items_df.withColumn("tile", first_tile)

    def _scattered(self, df: DataFrame) -> DataFrame:
        """Replicate rows from their first tile to the following ones."""
        target_tiles = explode(
            sequence("tile", col("tile") + (self._tiles_per_rival - 1))
        )
        return df.withColumn("tile", target_tiles).withColumn(
            "tile", col("tile") % self.n_tiles
        )

    def _spread_users(self, features_per_user: int) -> DataFrame:
        """Find skewed users, with their tile count (``spread``), ``copies`` per pair and feature partition count."""
        user_records_df = self._train.selectExpr("user_id", "true AS is_pair")
        if self._design.user_features is not None:
            user_records_df = user_records_df.union(
                self._design.user_features.selectExpr("user_id", "false")
            )
        n_pairs = count_if("is_pair")
        n_parts = ceil(count_if(~col("is_pair")) / features_per_user)
        max_user_pairs = (
            max(_MIN_PAIRS_PER_TASK, self.n_pairs / self.n_tiles) * _MAX_USER_SHARE
        )
        n_user_tiles = least(
            greatest(ceil(n_pairs / max_user_pairs), n_parts), lit(self.n_tiles)
        ).cast("int")
        return (
            user_records_df.groupBy("user_id")
            .agg(
                n_user_tiles.alias("spread"),
                n_pairs.alias("n_pairs"),
                n_parts.alias("n_parts"),
            )
            .filter("spread > 1 AND n_pairs > 0")
            .selectExpr(
                "user_id", "spread", "int(ceil(spread / n_pairs)) AS copies", "n_parts"
            )
        )

    def _dealt_pairs(self, skewed_users_df: DataFrame, how: str) -> DataFrame:
        """Assign each pair a ``tile``. Pairs are replicated only for users with fewer pairs than tiles."""
        n_user_tiles = coalesce("spread", lit(1))
        n_copies = coalesce("copies", lit(1))
        salt = (bucket(n_user_tiles, 0, "item_id") + col("copy")) % n_user_tiles
        return (
            skew_join(self._train, skewed_users_df, "user_id", how)
            .withColumn("copy", explode(sequence(lit(0), n_copies - 1)))
            .withColumn(
                "tile",
                (bucket(self.n_tiles, 0, lit("row"), "user_id") + salt) % self.n_tiles,
            )
        )

    def _pairs_and_links(self) -> tuple[DataFrame, DataFrame]:
        pairs_df, design = self._pairs, self._design
        narrow_users_df = (
            pairs_df.filter("NOT (n_parts > 1) <=> true")
            .select("tile", "user_id")
            .distinct()
        )
        user_links_df = design.link_users(narrow_users_df).select(
            "tile", _build_entity_key("user", "entity"), *_build_link_columns()
        )
        if self.wide_links is not None:
            partitioned_links_df = skew_join(
                self.wide_links, self.seats.select("user", "n_parts").distinct(), "user"
            )
            partitioned_links_df = partitioned_links_df.withColumn(
                "part", bucket(col("n_parts"), 0, "key")
            ).drop("n_parts")
            tiled_links_df = skew_join(
                partitioned_links_df, self.seats, ["user", "part"]
            )
            user_links_df = user_links_df.union(
                tiled_links_df.select("tile", "user", "key", "weight")
            )
        item_links_df = design.link_items(pairs_df.select("tile", "item_id").distinct())
        links_df = user_links_df.union(
            item_links_df.select(
                "tile", _build_entity_key("item", "entity"), *_build_link_columns()
            )
        )
        return (
            pairs_df.select(
                "tile", _build_entity_key("user"), _build_entity_key("item")
            ),
            links_df,
        )

    def _rivals_and_links(
        self, seed: int, first_epoch: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return each tile's negative candidates and their feature links.

        A candidate appears once with a null user, and once per skewed user of the tile who has it as a positive in
        any tile. Items with the same first tile share all their tiles, so they are replicated in chunks, not by row.
        """
        candidate_pairs_df = skew_join(
            self.rivals(seed, first_epoch), self.seats.select("tile", "user_id"), "tile"
        )
        positives_df = skew_join(
            candidate_pairs_df,
            self._spread_pairs.select("user_id", "item_id"),
            ["user_id", "item_id"],
            "left_semi",
        )
        null_user = lit(None).cast("string").alias("user")
        negatives_df = _chunk_by_tile(
            self._drawn(self._items, seed, first_epoch),
            null_user,
            _build_entity_key("item"),
        )
        links_df = self._drawn(self._design.link_items(self._items), seed, first_epoch)
        return (
            _chunk_by_tile(
                positives_df, _build_entity_key("user"), _build_entity_key("item")
            ).union(self._scattered(negatives_df)),
            self._scattered(
                _chunk_by_tile(
                    links_df,
                    _build_entity_key("item", "entity"),
                    *_build_link_columns(),
                )
            ),
        )


def _chunk_by_tile(df: DataFrame, *columns: Column) -> DataFrame:
    """Collect each tile's records into a few arrays, returned as ``(tile, lot)``."""
    grouped = df.groupBy("tile", bucket(_CHUNKS_PER_TILE, 0, "item_id"))
    return grouped.agg(collect_list(struct(*columns)).alias("lot")).select(
        "tile", "lot"
    )


def _assign_feature_tiles(skewed_pairs_df: DataFrame) -> DataFrame:
    """Assign a user's feature partitions only to tiles that hold their pairs, so that every feature is trained."""
    user_window = Window.partitionBy("user_id")
    n_parts = greatest(least("n_parts", count("*").over(user_window)), lit(1))
    return (
        skewed_pairs_df.select("user_id", "tile", "n_parts")
        .distinct()
        .withColumn("n_parts", n_parts)
        .select(
            "*",
            _build_entity_key("user"),
            (row_number().over(user_window.orderBy("tile")) % col("n_parts")).alias(
                "part"
            ),
        )
    )


def _build_entity_key(entity_type: str, alias: str | None = None) -> Column:
    """Prefix the id with the entity type's initial so that user and item keys never collide."""
    return concat(lit(entity_type[0]), col(f"{entity_type}_id").cast("string")).alias(
        alias or entity_type
    )


def _build_link_columns() -> list[Column]:
    return [expr(ROW_KEY_SQL), col("weight").cast("float").alias("weight")]
