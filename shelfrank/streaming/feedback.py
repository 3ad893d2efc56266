"""Streaming jobs that incrementally update the model's inputs."""

from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from shelfrank.functions.times import timestamp_ntz_lit
from shelfrank.operators import catalog, clicks, facets, orders
from shelfrank.operators.clicks import PAIR_KEY
from shelfrank.operators.joins import bloom_prefilter, skew_join
from shelfrank.plans.shop import ShopContext
from shelfrank.settings import DEFAULT_SETTINGS, Settings
from shelfrank.sources import SourceLike, StoredTable
from shelfrank.sources.paths import PathLike, SharedPath
from shelfrank.sources.scratch import materialize, resolve_output_folder, scratch_scope
from shelfrank.streaming.runner import (
    Calendar,
    for_each_batch,
    upsert_stream_aggregates,
    create_empty_batch,
)


def stream_interactions(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update the interactions from the click stream. The state of each user-item pair is its set of click dates."""
    shop = ShopContext(spark, source, settings)
    totals_df = clicks.collect_click_dates(shop.own_stream("search_clicks")).select(
        *PAIR_KEY, *clicks.date_summary_columns()
    )
    table = StoredTable(
        spark,
        resolve_output_folder(spark, output_dir) / "live_interactions",
        key=PAIR_KEY,
    )
    excluded_ids = shop.excluded_ids
    return upsert_stream_aggregates(
        totals_df,
        table,
        poll_seconds,
        lambda df: catalog.drop_excluded_items(df, excluded_ids),
    )


def stream_facet_counts(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each user's search-filter profile from the facet click stream."""
    profiles_df = facets.filter_profiles(
        ShopContext(spark, source, settings).own_stream("facet_clicks")
    )
    table = StoredTable(
        spark,
        resolve_output_folder(spark, output_dir) / "live_profiles",
        key=["user_id", "feature"],
    )
    return upsert_stream_aggregates(profiles_df, table, poll_seconds)


def stream_recent_orders(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each user's recently ordered items from the order line stream.

    Orders expire as ``now`` advances, either between calls or, while polling, at each midnight. The resulting table
    matches a full recomputation.
    """
    shop = ShopContext(spark, source, settings)
    calendar = Calendar.of(settings, poll_seconds)
    cache = _OrderCache(
        resolve_output_folder(spark, output_dir), materialize(shop.members), calendar
    )
    lines_df = shop.own_stream("order_lines").select(
        "customer_id", "item_id", "order_id", "ordered_at"
    )

    def expire_orders() -> None:
        if cache.is_outdated():
            cache.update(create_empty_batch(lines_df))

    return for_each_batch(
        lines_df,
        lambda batch: cache.update(batch.rows),
        cache.table,
        poll_seconds,
        on_poll=expire_orders,
    )


class _OrderCache:
    """Maintains the recent orders per account and the derived ``table`` of aggregates per user and item.

    Every step takes maxima or distinct counts, so updates are idempotent and safe to replay after a restart.
    """

    def __init__(
        self, folder: SharedPath, members_df: DataFrame, calendar: Calendar
    ) -> None:
        self.table = StoredTable(
            folder.spark, folder / "live_ordered_items", key=PAIR_KEY
        )
        self._orders = StoredTable(folder.spark, folder / "live_account_orders")
        self._members = members_df
        self._calendar = calendar
        self._updating = Lock()

    def is_outdated(self) -> bool:
        """Return whether the stored orders were filtered with a cutoff other than today's."""
        return self._stored_edge() not in (None, self._calendar.today().orders_after)

    def _stored_edge(self) -> datetime | None:
        return (
            datetime.fromisoformat(self._orders.notes["orders_after"])
            if self._orders.exists()
            else None
        )

    def update(self, lines_df: DataFrame) -> None:
        """Ingest order lines and expire old orders, recomputing only the affected user-item pairs."""
        with self._updating, scratch_scope():
            cutoff = self._calendar.today().orders_after
            stored_cutoff = self._stored_edge() or cutoff
            if stored_cutoff > cutoff:
                raise ValueError(
                    f"orders up to {stored_cutoff} have already expired, so now can't move back"
                )
            changed_df = materialize(
                orders.get_account_orders(
                    orders.filter_placed_between(lines_df, cutoff)
                )
            )
            self._orders.append(changed_df, {"orders_after": stored_cutoff.isoformat()})
            recent_orders_df = orders.filter_placed_between(self._orders.read(), cutoff)
            if stored_cutoff < cutoff:
                changed_df = changed_df.unionByName(
                    self._orders.read().filter(
                        col("ordered_at") <= timestamp_ntz_lit(cutoff)
                    )
                )
            self._recount(orders.get_account_items(changed_df), recent_orders_df)
            if stored_cutoff < cutoff:
                self._orders.overwrite(
                    orders.get_account_orders(recent_orders_df),
                    {"orders_after": cutoff.isoformat()},
                )

    def _recount(
        self, account_items_df: DataFrame, recent_orders_df: DataFrame
    ) -> None:
        pairs_df = materialize(
            skew_join(account_items_df, self._members, "customer_id")
            .select(PAIR_KEY)
            .distinct()
        )
        candidate_orders_df = bloom_prefilter(
            recent_orders_df,
            skew_join(pairs_df, self._members, "user_id").select(
                "customer_id", "item_id"
            ),
        )
        totals_df = materialize(
            orders.join_orders_to_pairs(candidate_orders_df, self._members, pairs_df)
            .groupBy(PAIR_KEY)
            .agg(
                F.max("ordered_at").alias("last_ordered_at"),
                count_distinct("order_id").alias("n_orders"),
            )
        )
        self.table.upsert(
            totals_df, deleted=pairs_df.join(totals_df, PAIR_KEY, "left_anti")
        )
