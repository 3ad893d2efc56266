"""Change detection: compare a stored table with incoming data and return only the changed rows."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    coalesce,
    col,
    lit,
    size,
    sort_array,
    when,
)

from shelfrank.functions.times import timestamp_ntz_lit
from shelfrank.operators.clicks import PAIR_KEY
from shelfrank.operators.joins import bloom_prefilter


def compute_interaction_changes(
    stored: DataFrame, increment: DataFrame, now: datetime
) -> DataFrame:
    """Return the rows to upsert: user-item pairs in ``increment`` that add a new date, with their merged ``dates``.

    ``inserted_at`` and ``updated_at`` record when a merge first inserted and last updated the pair. ``stored`` is
    prefiltered to the increment's pairs before the shuffle. ``increment`` is read twice.
    """
    existing = bloom_prefilter(stored, increment.select(PAIR_KEY)).select(
        *PAIR_KEY, col("dates").alias("old_dates"), "inserted_at"
    )
    is_new = col("old_dates").isNull()
    merged_dates = when(is_new, col("dates")).otherwise(
        sort_array(array_union("old_dates", "dates"))
    )
    return (
        increment.join(existing, PAIR_KEY, "left")
        .withColumn("dates", merged_dates)
        .filter(is_new | (size("dates") > size("old_dates")))
        .select(
            *PAIR_KEY,
            "dates",
            when(is_new, timestamp_ntz_lit(now))
            .otherwise(col("inserted_at"))
            .alias("inserted_at"),
            timestamp_ntz_lit(now).alias("updated_at"),
        )
    )


def compute_order_cache_changes(
    cache: DataFrame, new_orders: DataFrame, expiry_cutoff: datetime
) -> DataFrame:
    """Return the user-item pairs that are ``inserted``, ``updated`` or ``expired`` by an order cache refresh.

    Both tables have columns ``(user_id, item_id, last_ordered_at)``. Pairs last ordered at or before
    ``expiry_cutoff`` expire.
    """
    cached_ts = col("old")
    latest_ts = col("last_ordered_at")
    change_type = (
        when(
            latest_ts <= timestamp_ntz_lit(expiry_cutoff),
            when(cached_ts.isNotNull(), "expired"),
        )
        .when(cached_ts.isNull(), "inserted")
        .when(latest_ts > cached_ts, "updated")
    )
    return (
        cache.select(*PAIR_KEY, "last_ordered_at", latest_ts.alias("old"))
        .unionByName(new_orders, allowMissingColumns=True)
        .groupBy(PAIR_KEY)
        .agg(F.max(latest_ts).alias("last_ordered_at"), F.max(cached_ts).alias("old"))
        .select(*PAIR_KEY, latest_ts, change_type.alias("change"))
        .filter("change IS NOT NULL")
    )


def compute_list_changes(
    stored: DataFrame, current: DataFrame, today: date
) -> DataFrame:
    """Return the new or changed item lists in ``current``, with ``n_added``, ``n_removed`` and ``updated_on``."""
    previous_items = coalesce("old_items", F.slice("items", 1, 0))
    return (
        current.join(
            stored.selectExpr("user_id", "items AS old_items"), "user_id", "left"
        )
        .filter("NOT items <=> old_items")
        .select(
            "user_id",
            "items",
            size(array_except("items", previous_items)).alias("n_added"),
            size(array_except(previous_items, "items")).alias("n_removed"),
            lit(today).alias("updated_on"),
        )
    )
