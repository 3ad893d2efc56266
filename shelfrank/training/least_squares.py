"""A cheaper baseline for the ranking model: implicit alternating least squares (Hu, Koren and Volinsky, 2008).

The normal equations of a user or an item are a sum over its pairs. They are computed as partial sums of bounded size
and then merged, so no task ever holds all pairs of a skewed key such as a purchasing bot or a best seller.

The pairs are partitioned into tiles once per side. In each iteration a tile receives the factors it needs from the
opposite side once, compressed and without ids, regardless of how many of its pairs use them.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, count, expr, lit, posexplode

from shelfrank.concurrency import map_concurrently
from shelfrank.functions.sampling import bucket
from shelfrank.kernels import equations
from shelfrank.kernels.equations import QUANTIZATION_STEP
from shelfrank.operators.joins import skew_join
from shelfrank.operators.tiles import MAX_TASKS, count_blocks, per_tile
from shelfrank.sources.scratch import ScratchTable, materialize
from shelfrank.training.model import FactorModel

_OPPOSITE_SIDE = {"user": "item", "item": "user"}
_BLOCK_SCHEMA = "tile int, routes binary, factors binary, gram array<double>"
_MIN_PAIRS_PER_TASK = 16_384


def fit_least_squares(
    train: DataFrame,
    n_components: int = 20,
    iterations: int = 10,
    penalty: float = 0.05,
    seed: int = 0,
    pairs_per_part: int = 100_000,
    pairs_per_tile: int = 3_000_000,
) -> FactorModel:
    """Fit preference 1 with confidence ``1 + weight`` for the training pairs, and 0 with confidence 1 elsewhere.

    Only users and items that have a training pair get a row, whose L2 penalty is ``penalty`` per pair. All biases are
    zero. ``pairs_per_part`` limits how many pairs of one user or item are processed together, and ``pairs_per_tile``
    limits the average number of pairs per task. Neither affects the fitted model.
    """
    if iterations < 1 or penalty <= 0:
        raise ValueError("iterations and penalty must be positive")
    n_pairs = train.count()
    n_cores = train.sparkSession.sparkContext.defaultParallelism
    n_tiles = max(
        count_blocks(n_pairs, pairs_per_tile),
        min(n_cores, count_blocks(n_pairs, _MIN_PAIRS_PER_TASK)),
    )
    tiled_pairs_df = _assign_tiles(train, n_tiles, pairs_per_part)
    users, items = map_concurrently(
        train.sparkSession,
        lambda side: _Side(tiled_pairs_df, side, n_tiles, n_components),
        _OPPOSITE_SIDE,
    )

    uniform_sql = f"xxhash64({seed}L, id, j) / pow(2, 63) / sqrt({n_components})"
    initial_factors_sql = f"transform(sequence(1, {n_components}), j -> float(rint({uniform_sql} / {QUANTIZATION_STEP!r}D) * {QUANTIZATION_STEP!r}D))"
    items.start_from(initial_factors_sql)
    for _ in range(iterations):
        users.respond_to(items, penalty)
        items.respond_to(users, penalty)

    params = {
        "loss": "least_squares",
        "iterations": iterations,
        "penalty": penalty,
        "seed": seed,
    }
    return FactorModel(users.rows().union(items.rows()), n_components, params=params)


def _assign_tiles(train: DataFrame, n_tiles: int, pairs_per_part: int) -> DataFrame:
    """Add, for each side, the id's ``home`` tile, whether the id is salted (``divided``), and the pair's ``tile``."""
    pairs_df = train.selectExpr("user_id", "item_id", "double(weight) AS weight")
    for side, other_side in _OPPOSITE_SIDE.items():
        key = f"{side}_id"
        skewed_keys_df = (
            train.groupBy(key)
            .agg(ceil(count("*") / pairs_per_part).alias("n_parts"))
            .filter("n_parts > 1")
        )
        home_tile = bucket(n_tiles, 0, key)
        salt = bucket(coalesce("n_parts", lit(1)), 0, f"{other_side}_id")
        tile_cols = {
            "home": home_tile,
            "divided": col("n_parts").isNotNull(),
            "tile": (home_tile + salt) % n_tiles,
        }
        pairs_df = skew_join(pairs_df, materialize(skewed_keys_df), key, "left")
        pairs_df = pairs_df.withColumns(
            {f"{side}_{name}": column for name, column in tile_cols.items()}
        ).drop("n_parts")
    return pairs_df


class _Side:
    """ALS state for the user or item side: its tiled pairs, and its current factors in ``blocks``."""

    def __init__(
        self, tiled_pairs_df: DataFrame, side: str, n_tiles: int, length: int
    ) -> None:
        self._side = side
        self._n_tiles = n_tiles
        self._length = length
        self._id_type = dict(tiled_pairs_df.dtypes)[f"{side}_id"]
        self._table = ScratchTable(tiled_pairs_df.sparkSession)
        self.blocks: DataFrame | None = None
        other_side = _OPPOSITE_SIDE[side]
        ids_field = f"ids array<{self._id_type}>"
        side_cols = [
            f"{side}_{name} AS {name}" for name in ("id", "divided", "home", "tile")
        ]
        self._pairs = self._packed(
            tiled_pairs_df.selectExpr(
                *side_cols,
                f"{other_side}_id AS partner",
                f"{other_side}_home AS partner_home",
                "weight",
            ),
            equations.pack_pairs,
            f"tile int, sizes binary, partners binary, weights binary, divided array<int>, {ids_field}, homes array<int>",
        )
        self._homes = self._packed(
            tiled_pairs_df.selectExpr(
                *side_cols[:2], f"{side}_home AS tile", f"{other_side}_tile AS reader"
            ).distinct(),
            equations.pack_routes,
            f"tile int, {ids_field}, divided array<int>, routes binary",
        )

    def _packed(self, df: DataFrame, pack_fn: Callable, schema: str) -> DataFrame:
        grouped = df.repartitionById(min(self._n_tiles, MAX_TASKS), "tile").groupBy(
            "tile"
        )
        return materialize(grouped.applyInArrow(pack_fn, schema))

    def start_from(self, factors_sql: str) -> None:
        """Initialize the factors from a SQL expression over ``id``."""
        factors_df = self._homes.selectExpr("tile", "explode(ids) AS id").withColumn(
            "factors", expr(factors_sql)
        )
        blocks_df = per_tile(
            self._homes.drop("ids"),
            factors_df,
            self._n_tiles,
            equations.to_block,
            _BLOCK_SCHEMA,
        )
        self.blocks = self._table.replace(blocks_df)

    def respond_to(self, fixed_side: "_Side", penalty: float) -> None:
        """Solve for this side's factors while holding the other side's fixed."""
        gram = np.zeros((self._length, self._length))
        for flat_index, value in (
            fixed_side.blocks.select(posexplode("gram"))
            .groupBy("pos")
            .sum("col")
            .collect()
        ):
            gram.flat[flat_index] = value
        send_factors = partial(equations.send, length=self._length)
        solve_tile = partial(equations.solve_tile, gram=gram, penalty=penalty)
        finish_block = partial(equations.finish_block, gram=gram, penalty=penalty)
        messages_df = fixed_side.blocks.drop("gram").mapInArrow(
            send_factors, "tile int, sender int, factors binary"
        )
        schema = f"tile int, factors binary, id {self._id_type}, n_pairs int, terms array<double>"
        results_df = per_tile(
            self._pairs, messages_df, self._n_tiles, solve_tile, schema
        )
        self.blocks = self._table.replace(
            per_tile(
                self._homes.drop("ids"),
                results_df,
                self._n_tiles,
                finish_block,
                _BLOCK_SCHEMA,
            )
        )

    def rows(self) -> DataFrame:
        """Return the current factors as model rows."""
        ids_df = self._homes.select("tile", "ids")
        blocks_df = self.blocks.select("tile", "factors")
        factors_df = per_tile(
            ids_df,
            blocks_df,
            self._n_tiles,
            equations.from_block,
            f"id {self._id_type}, factors array<float>",
        )
        return materialize(
            factors_df.selectExpr(
                f"'{self._side}' AS side",
                "string(id) AS feature",
                "factors",
                "0F AS bias",
            )
        )
