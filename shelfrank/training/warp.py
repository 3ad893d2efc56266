"""Train the ranking model with both the interactions and the weights distributed in Spark.

The training pairs are partitioned into tiles by user, once (see :mod:`shelfrank.training.sharding`). In each pass:

1. Each tile gets a new uniform sample of the whole catalog as its candidate pool for negative sampling.
2. A join sends each tile the weight rows of its users, their items and its negative candidates.
3. Each tile trains on its pairs for several epochs and reports the weight delta of each row.
4. An aggregation merges the updates per row.

Negative sampling is therefore uniform over all items, regardless of catalog size. No weights are broadcast or
collected, so the model may be as large as the data.

Summing the deltas would be correct for rare rows but overshoot for rows that every tile trains to convergence, while
averaging them would undertrain the rare ones. The merge ``sum((1 + convergence) * delta) / (1 + sum(convergence))``
is the sum in the first case and a weighted mean in the second; compare the Bayesian committee machine (Tresp, 2000).
"""

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame

from shelfrank.functions.vectors import vector_sum
from shelfrank.kernels.warp import QUANTIZATION_STEP, LocalPassConfig, train_tile
from shelfrank.operators.joins import skew_join
from shelfrank.operators.tiles import per_tile
from shelfrank.sources.scratch import apply_materialized_steps
from shelfrank.training.model import ROW_KEY, Design, FactorModel
from shelfrank.training.params import Params
from shelfrank.training.sharding import ROW_KEY_SQL, Sharding, TrainingTiles

_INITIAL_SQUARED_GRADIENTS = "array(1D, 1D)"
_REPORT_SCHEMA = "tile int, key string, report array<double>, paused array<double>"


class WarpTrainer:
    """Fits any number of models to one training set, from one or more threads, reusing the partitioned tiles.

    Args:
        train: Distinct ``(user_id, item_id)`` pairs, treated as binary implicit feedback.
        users: The distinct users to learn vectors for, including all in ``train``.
        items: The distinct items to rank, including all in ``train``.
        design: The user and item features. By default both are represented by id only.
        sharding: How to partition the work.

    All inputs are read more than once, so they should be persisted or materialized.
    """

    def __init__(
        self,
        train: DataFrame,
        users: DataFrame,
        items: DataFrame,
        design: Design | None = None,
        sharding: Sharding | None = None,
    ) -> None:
        self.train = train
        self.users = users.select("user_id")
        self.items = items.select("item_id")
        self.design = design or Design()
        self.sharding = sharding or Sharding()
        self.tiles = TrainingTiles(train, self.items, self.design, self.sharding)
        self.n_pairs, self.n_items = self.tiles.n_pairs, self.tiles.n_items

    def fit(
        self,
        params: Params,
        seed: int = 0,
        start: FactorModel | None = None,
        train_items: bool = True,
    ) -> FactorModel:
        """Train for ``params.epochs`` epochs. The same data and seed give the same model, regardless of partitioning.

        Args:
            params: The training hyperparameters.
            seed: The random seed for vector initialization and all sampling.
            start: A model to warm-start from. Rows missing from it are initialized; rows found only in it are kept.
            train_items: If false, item weights are frozen and only user weights are updated.
        """

        def run_pass(state: DataFrame, epochs: range) -> DataFrame:
            plan = LocalPassConfig(
                epochs,
                params.learning_rate,
                params.alpha,
                seed,
                self.n_items,
                train_items,
            )
            return self.merge(
                state, self.reports(state, params, plan, epochs.start), params
            )

        steps = (
            partial(run_pass, epochs=epochs)
            for epochs in self.sharding.passes(params.epochs)
        )
        return self.model(
            apply_materialized_steps(self.initial_state(params, seed, start), steps),
            params,
            seed,
        )

    def row_keys(self) -> DataFrame:
        """Return the distinct ``(side, feature)`` keys of all weight rows that the users and items reference."""
        user_links = self.design.link_users(self.users)
        item_links = self.design.link_items(self.items)
        return user_links.select(ROW_KEY).union(item_links.select(ROW_KEY)).distinct()

    def initial_state(
        self, params: Params, seed: int, start: FactorModel | None = None
    ) -> DataFrame:
        """Return the initial ``(key, values, squares)`` state. New rows get small random vectors and zero biases."""
        dim = params.no_components
        uniform_sql = f"xxhash64({seed}L, key, j) / pow(2, 64) / {dim}"
        init_sql = f"transform(sequence(0, {dim}), j -> {_quantize_sql(f'if(j < {dim}, {uniform_sql}, 0)')})"
        keys = self.row_keys().selectExpr(ROW_KEY_SQL)
        if start is None:
            return keys.selectExpr(
                "key",
                f"{init_sql} AS values",
                f"{_INITIAL_SQUARED_GRADIENTS} AS squares",
            )
        if start.n_components != dim and not start.rows.isEmpty():
            raise ValueError(
                f"can't go on with {dim} components from a model with {start.n_components}"
            )
        squares_sql = (
            "squares"
            if "squares" in start.rows.columns
            else f"{_INITIAL_SQUARED_GRADIENTS} AS squares"
        )
        saved_state = start.rows.selectExpr(
            ROW_KEY_SQL, "array_append(factors, bias) AS values", squares_sql
        )
        return keys.join(saved_state, "key", "full").selectExpr(
            "key",
            f"ifnull(values, {init_sql}) AS values",
            f"ifnull(squares, {_INITIAL_SQUARED_GRADIENTS}) AS squares",
        )

    def reports(
        self,
        state: DataFrame,
        params: Params,
        plan: LocalPassConfig,
        first_epoch: int,
        paused: DataFrame | None = None,
    ) -> DataFrame:
        """Return per-tile updates after the plan's epochs, in the pass that began from ``state`` at ``first_epoch``.

        To resume an interrupted pass, provide the reports from its earlier epochs as ``paused``.
        """
        packs = self.tiles.packs(plan.seed, first_epoch)
        # Without this filter, the join and the merge would filter the state differently and couldn't reuse its shuffle.
        state = state.filter("key IS NOT NULL")
        rows = packs.selectExpr(
            "tile", "explode(keys) AS key", "'weight' AS kind"
        ).join(state.hint("merge"), "key")
        if self.tiles.wide_links is not None:
            weighted_sum = (
                vector_sum("values", params.no_components + 1, "weight")
                .cast("array<float>")
                .alias("values")
            )
            user_totals = (
                skew_join(self.tiles.wide_links, state, "key")
                .groupBy("user")
                .agg(weighted_sum)
            )
            tile_totals = self.tiles.seats.join(user_totals, "user")
            tile_totals = tile_totals.selectExpr(
                "tile", "user AS key", "'total' AS kind", "values"
            )
            rows = rows.unionByName(tile_totals, allowMissingColumns=True)
        if paused is not None:
            checkpoint_rows = paused.selectExpr(
                "tile", "key", "'paused' AS kind", "paused"
            )
            rows = rows.unionByName(checkpoint_rows, allowMissingColumns=True)
        return per_tile(
            packs,
            rows,
            self.tiles.n_tiles,
            partial(train_tile, plan=plan),
            _REPORT_SCHEMA,
        )

    def merge(self, state: DataFrame, reports: DataFrame, params: Params) -> DataFrame:
        """Apply the per-tile updates to the state. Materialize or persist the result before training further."""
        state = state.filter("key IS NOT NULL")
        # Report array layout: the bias delta's index, then the offsets of the convergence and squared-gradient terms.
        bias_index = params.no_components
        convergence_offset = bias_index + 1
        squares_offset = bias_index + 3
        report_length = bias_index + 5
        totals = reports.groupBy("key").agg(
            vector_sum("report", report_length).alias("total")
        )
        merged_sql = _quantize_sql(
            f"value + total[j] / (1 + total[{convergence_offset} + int(j = {bias_index})])"
        )
        return state.join(totals.hint("merge"), "key", "left").selectExpr(
            "key",
            f"if(total IS NULL, values, transform(values, (value, j) -> {merged_sql})) AS values",
            f"transform(squares, (square, j) -> square + ifnull(total[{squares_offset} + j], 0)) AS squares",
        )

    def model(self, state: DataFrame, params: Params, seed: int) -> FactorModel:
        """Convert a training state to a ``FactorModel``."""
        dim = params.no_components
        rows = state.selectExpr(
            "substring_index(key, ':', 1) AS side",
            "substring(key, instr(key, ':') + 1) AS feature",
            f"slice(values, 1, {dim}) AS factors",
            f"element_at(values, {dim + 1}) AS bias",
            "squares",
        )
        return FactorModel(
            rows, dim, self.design, {"loss": "warp", **asdict(params), "seed": seed}
        )


def _quantize_sql(expr: str) -> str:
    """Return SQL that rounds to the nearest multiple of ``QUANTIZATION_STEP``, which keeps scores and ties exact."""
    return f"float(rint(({expr}) / {QUANTIZATION_STEP!r}D) * {QUANTIZATION_STEP!r}D)"


def fold_in_users(
    model: FactorModel,
    pairs: DataFrame,
    items: DataFrame,
    params: Params,
    seed: int = 0,
    sharding: Sharding = Sharding(),
) -> DataFrame:
    """Return model rows for the users in ``pairs``, trained against frozen item vectors."""
    if model.design.user_features is not None:
        raise ValueError(
            "users who are described by features need no rows of their own"
        )
    frozen_items = model.item_factors(items).selectExpr(
        "'item' AS side",
        "string(item_id) AS feature",
        "cast(factors AS array<float>)",
        "float(bias) AS bias",
    )
    # Users are independent of each other here, so there is no need to synchronize early with short passes.
    sharding = replace(sharding, first_pass=sharding.longest_pass)
    trainer = WarpTrainer(
        pairs, pairs.select("user_id").distinct(), items, sharding=sharding
    )
    fitted = trainer.fit(
        params,
        seed,
        start=FactorModel(frozen_items, model.n_components),
        train_items=False,
    )
    return fitted.rows.filter("side = 'user'")
