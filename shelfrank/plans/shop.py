"""Shared definitions of the derived tables used across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from shelfrank.concurrency import run_concurrently
from shelfrank.operators import catalog, clicks, facets, orders, recommend, splits
from shelfrank.operators.joins import broadcast_if_small, skew_join
from shelfrank.operators.scoring import Exclusion, Scorer
from shelfrank.settings import DEFAULT_SETTINGS, Settings
from shelfrank.sources.paths import PathLike
from shelfrank.sources.readers import SourceLike, as_source
from shelfrank.sources.schemas import get_schema_ddl
from shelfrank.sources.scratch import materialize
from shelfrank.sources.store import StoredTable
from shelfrank.training.model import Design, FactorModel
from shelfrank.training.params import Params, get_latest_params
from shelfrank.training.warp import WarpTrainer

SNAPSHOTS = (
    "items",
    "excluded_items",
    "item_lookup",
    "clicks",
    "recent_orders",
    "facet_counts",
)


class Holdout:
    """Materialized interactions with a ``split`` column, plus their train, test, user and item views."""

    def __init__(self, pairs: DataFrame) -> None:
        self.pairs = materialize(pairs)
        self.train = self.pairs.filter("split = 'train'")
        self.test = self.pairs.filter("split = 'test'")
        self.users = self.pairs.select("user_id").distinct()
        self.items = self.pairs.select("item_id").distinct()

    def trainer(self, design: Design | None = None) -> WarpTrainer:
        """Build a trainer that fits only the train pairs, but ranks all items for all users."""
        return WarpTrainer(self.train, self.users, materialize(self.items), design)


class ShopContext:
    """One company's data for a single job run. Tables are read and derived lazily.

    Args:
        spark: The Spark session.
        source: The location of the source tables.
        settings: The company, the run time, and any stored model or snapshots to use.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: SourceLike,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.spark = spark
        self.source = as_source(source)
        self.settings = settings.pinned()
        self._tables: dict[str, DataFrame] = {}
        self._has_snapshots = settings.snapshot_dir is not None
        self._excluded_ids: DataFrame | None = None
        self._excluding = Lock()

    def with_snapshots(self, snapshot_dir: PathLike | None) -> ShopContext:
        """Return a new context that reads the snapshots in ``snapshot_dir``, or the sources directly if it is None."""
        return ShopContext(
            self.spark,
            self.source,
            replace(self.settings, snapshot_dir=snapshot_dir and str(snapshot_dir)),
        )

    def table(self, name: str) -> DataFrame:
        """Read a source table, validated against its declared schema."""
        if name not in self._tables:
            self._tables[name] = self.source.read(self.spark, name)
        return self._tables[name]

    def table_so_far(self, name: str) -> DataFrame:
        """Read a source table, or return an empty DataFrame with its schema if it does not exist yet."""
        if self.source.has(self.spark, name):
            return self.table(name)
        return self.spark.createDataFrame([], get_schema_ddl(name))

    def own(self, name: str) -> DataFrame:
        """Read a source table, filtered to the configured company."""
        return self.table(name).filter(col("company") == self.settings.company)

    def own_stream(self, name: str) -> DataFrame:
        """Read a source table as a stream, filtered to the configured company."""
        return self.source.read_stream(self.spark, name).filter(
            col("company") == self.settings.company
        )

    def snapshot(self, name: str) -> DataFrame:
        """Read one of the :data:`SNAPSHOTS` from ``settings.snapshot_dir`` if set, else derive it from the sources."""
        if self._has_snapshots:
            return StoredTable(
                self.spark, f"{self.settings.snapshot_dir}/{name}"
            ).read()
        match name:
            case "items":
                return catalog.get_eligible_items(
                    self.own("item_catalog"), self.excluded_ids
                )
            case "excluded_items":
                return catalog.excluded_items(self.own("item_catalog"))
            case "item_lookup":
                return catalog.get_item_descriptions(self.own("item_catalog"))
            case "clicks":
                return clicks.select_click_history(self.own("search_clicks"))
            case "recent_orders":
                return orders.join_lines_to_contacts(
                    self.recent_lines, self.table("customer_contacts")
                )
            case "facet_counts":
                return facets.facet_counts(self.own("facet_clicks"))
        raise KeyError(f"there is no snapshot {name!r}")

    @property
    def excluded_ids(self) -> DataFrame:
        """The distinct, non-null ids of the items excluded from training, computed once and shared across threads."""
        with self._excluding:
            if self._excluded_ids is None:
                item_ids = materialize(
                    catalog.excluded_ids(self.snapshot("excluded_items"))
                )
                self._excluded_ids = broadcast_if_small(item_ids)
            return self._excluded_ids

    @cached_property
    def lookup(self) -> DataFrame:
        """The item lookup table, with one description per displayable item."""
        return catalog.item_lookup(self.snapshot("item_lookup"))

    @cached_property
    def item_features(self) -> DataFrame:
        """The feature tokens of all eligible items, clicked or not."""
        return catalog.item_features(self.snapshot("items"))

    @cached_property
    def hybrid_design(self) -> Design:
        """The feature design of the main model, which represents users by id and items by their features."""
        return Design(item_features=materialize(self.item_features))

    @cached_property
    def filter_profiles(self) -> DataFrame:
        """The search-filter features of all users, whether or not they clicked an item."""
        if self._has_snapshots:
            return facets.user_features(self.snapshot("facet_counts"))
        return facets.filter_profiles(self.own("facet_clicks"))

    def user_features(self, users: DataFrame) -> DataFrame:
        """Return the search-filter features of the given distinct users."""
        return skew_join(self.filter_profiles, users, "user_id", "left_semi")

    @cached_property
    def interactions(self) -> DataFrame:
        """The weighted user-item interactions."""
        return clicks.interactions(self.snapshot("clicks"), self.excluded_ids)

    @cached_property
    def pairs(self) -> DataFrame:
        """The user-item pairs in the interactions, with only their ``first_date``."""
        return clicks.get_first_click_dates(self.snapshot("clicks"), self.excluded_ids)

    @cached_property
    def users(self) -> DataFrame:
        """The users in the interactions."""
        return clicks.clicking_users(self.snapshot("clicks"), self.excluded_ids)

    @cached_property
    def items(self) -> DataFrame:
        """The items in the interactions, with the date of their first click."""
        return clicks.clicked_items(self.snapshot("clicks"), self.excluded_ids)

    @cached_property
    def holdout(self) -> Holdout:
        """The standard train/test split, without weights."""
        return Holdout(
            splits.holdout_tail(materialize(self.pairs), self.settings.test_fraction)
        )

    @cached_property
    def hybrid_trainer(self) -> WarpTrainer:
        """A trainer for the main model on the standard split. Click and catalog inputs are prepared concurrently."""
        holdout, design = run_concurrently(
            self.spark, lambda: self.holdout, lambda: self.hybrid_design
        )
        return holdout.trainer(design)

    @cached_property
    def weighted_split(self) -> DataFrame:
        """The standard train/test split as ``(user_id, item_id, weight, split)``."""
        split = splits.holdout_tail(
            materialize(self.interactions.drop("last_date")),
            self.settings.test_fraction,
        )
        return split.select("user_id", "item_id", "weight", "split")

    @cached_property
    def recent_lines(self) -> DataFrame:
        """The order lines within the recent-order window. May contain duplicates."""
        if self._has_snapshots:
            return self.snapshot("recent_orders").drop("user_id")
        return orders.filter_placed_between(
            self.own("order_lines"), self.settings.orders_after
        )

    @cached_property
    def members(self) -> DataFrame:
        """The mapping between users and customer accounts."""
        return orders.get_account_members(self.table("customer_contacts"))

    @cached_property
    def ordering_members(self) -> DataFrame:
        """The :attr:`members` of accounts with recent order lines. May include other accounts too."""
        return (
            orders.get_account_members(self.snapshot("recent_orders"))
            if self._has_snapshots
            else self.members
        )

    @cached_property
    def order_ban(self) -> Exclusion:
        """The exclusion that filters out an account's recently ordered items for all of its users."""
        return Exclusion(
            orders.get_account_items(self.recent_lines),
            self.ordering_members,
            "customer_id",
        )

    @cached_property
    def tuned_params(self) -> DataFrame:
        """The saved hyperparameter search results. Empty if the table does not exist."""
        return self.table_so_far("tuned_params")

    @cached_property
    def params(self) -> Params:
        """The most recently saved hyperparameters, regardless of age."""
        return get_latest_params(self.tuned_params)

    @cached_property
    def saved_model(self) -> FactorModel:
        """The production model, loaded from ``settings.model_dir`` if set, else from the two saved factor tables."""
        if self.settings.model_dir is not None:
            return FactorModel.load(self.spark, self.settings.model_dir)
        factor_tables = self.table("saved_user_factors"), self.table(
            "saved_feature_factors"
        )
        return FactorModel.from_tables(*factor_tables, self.item_features)

    @cached_property
    def saved_item_model(self) -> FactorModel:
        """The production model, for jobs that do not need to read the user factors."""
        if self.settings.model_dir is not None:
            return self.saved_model
        return FactorModel.from_tables(
            None, self.table("saved_feature_factors"), self.item_features
        )

    @cached_property
    def known_users(self) -> DataFrame:
        """The users that have factors in the production model."""
        return self.saved_model.user_factors().select("user_id")

    @cached_property
    def scorer(self) -> Scorer:
        """The production model's scorer, covering all known users and all items in the interactions."""
        return self.saved_model.scorer(items=self.items.select("item_id"))

    @cached_property
    def holdout_scorer(self) -> Scorer:
        """Equivalent to :attr:`scorer`, but avoids a second scan of the clicks in jobs that already compute the split."""
        return self.saved_model.scorer(items=self.holdout.items)

    def showable(
        self, top_items: DataFrame, order_lines: DataFrame | None = None
    ) -> DataFrame:
        """Drop items missing from the lookup or ordered by the user's accounts. ``top_items`` is read twice.

        ``order_lines`` holds the orders to exclude, and defaults to the recent order lines.
        """
        order_lines, members = (
            (self.recent_lines, self.ordering_members)
            if order_lines is None
            else (order_lines, self.members)
        )
        return recommend.showable(
            top_items,
            orders.join_orders_to_pairs(
                orders.get_account_items(order_lines), members, top_items
            ),
            self.lookup,
        )

    def named_users(self, user_ids: Sequence[str] | None) -> DataFrame | None:
        """Convert ``user_ids`` to a DataFrame of distinct ``user_id`` values. None means all users and returns None."""
        if user_ids is None:
            return None
        return self.spark.range(1).select(
            explode(lit(sorted(set(user_ids))).cast("array<string>")).alias("user_id")
        )

    def recommendations(self, n: int, users: DataFrame | None = None) -> DataFrame:
        """Return each known user's top ``n`` items, filtered by :meth:`showable` and optionally limited to ``users``."""
        scorer = self.scorer if users is None else self.scorer.for_users(users)
        return self.showable(materialize(scorer.top_items(n)))

    def lists(self, n: int, users: DataFrame | None = None) -> DataFrame:
        """Return the :meth:`recommendations` as ``(user_id, items)`` per known user, optionally limited to ``users``."""
        scorer = self.scorer if users is None else self.scorer.for_users(users)
        recommendations = self.showable(materialize(scorer.top_items(n)))
        return recommend.collect_item_lists(
            recommendations, scorer.users.frame.select("user_id")
        )
