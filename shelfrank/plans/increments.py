"""Incremental jobs that update a stored table by writing only the changed rows.

If the table does not exist in the output folder, each job first bootstraps it as of the previous period. Updates
are idempotent: applying the same one again leaves the table's rows unchanged.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from shelfrank.concurrency import map_concurrently
from shelfrank.functions.times import timestamp_ntz_lit
from shelfrank.operators import changes, clicks, matrices, orders, recommend
from shelfrank.operators.catalog import drop_excluded_items
from shelfrank.operators.clicks import PAIR_KEY
from shelfrank.operators.joins import broadcast_if_small
from shelfrank.operators.numbering import number_rows
from shelfrank.plans.shop import ShopContext
from shelfrank.settings import DEFAULT_SETTINGS, Settings
from shelfrank.sources import SourceLike, StoredTable
from shelfrank.sources.paths import PathLike
from shelfrank.sources.scratch import materialize, resolve_output_folder

_NEVER = "cast(NULL AS timestamp_ntz)"


def _build_as_of_metadata(as_of: datetime) -> dict[str, str]:
    """Build the table metadata recording that all data before ``as_of`` has been processed."""
    return {"as_of": as_of.isoformat()}


def _get_stored_as_of(table: StoredTable) -> datetime:
    return datetime.fromisoformat(table.notes["as_of"])


def merge_click_increment(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 7,
) -> DataFrame:
    """Merge recently loaded clicks into the stored interactions, without rereading older loads.

    The table stores each pair's click dates, so late-arriving and duplicate rows never count a day twice. The
    lookback window is ``days`` days, extended to the last merge if runs were missed.
    """
    settings = settings.pinned()
    shop = ShopContext(spark, source, settings)
    now = settings.now
    since = settings.days_ago(days)

    def read_click_dates(condition: Column) -> DataFrame:
        return drop_excluded_items(
            clicks.collect_click_dates(shop.own("search_clicks").filter(condition)),
            shop.excluded_ids,
        )

    table = StoredTable(
        spark, resolve_output_folder(spark, output_dir) / "interactions", key=PAIR_KEY
    )
    if not table.exists():
        history = read_click_dates(col("loaded_at") < timestamp_ntz_lit(since))
        initial_rows = history.selectExpr(
            "*", f"{_NEVER} AS inserted_at", f"{_NEVER} AS updated_at"
        )
        table.overwrite(initial_rows, _build_as_of_metadata(since))

    increment = materialize(
        read_click_dates(
            col("loaded_at") >= timestamp_ntz_lit(min(since, _get_stored_as_of(table)))
        )
    )
    table.upsert(
        changes.compute_interaction_changes(table.read(), increment, now),
        notes=_build_as_of_metadata(now),
    )
    change_type = (
        when(col("inserted_at") == timestamp_ntz_lit(now), "inserted")
        .when(col("updated_at") == timestamp_ntz_lit(now), "updated")
        .otherwise("unchanged")
    )
    return table.read().select(
        *PAIR_KEY, *clicks.date_summary_columns(), change_type.alias("change")
    )


def extend_indexes(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 31,
) -> DataFrame:
    """Append new users and items to the stored index tables, keeping existing indices and matrices valid.

    Missing index tables are bootstrapped from the clicks loaded more than ``days`` days ago. An incremental run reads
    the loads of the last ``days`` days, or since the last run if runs were missed. Older loads are reread only when
    a previously excluded item is no longer excluded by the catalog.
    """
    settings = settings.pinned()
    shop = ShopContext(spark, source, settings)
    folder = resolve_output_folder(spark, output_dir)
    since = settings.days_ago(days)
    search_clicks = shop.own("search_clicks")
    excluded_ids = shop.excluded_ids
    is_recent = col("loaded_at") >= timestamp_ntz_lit(since)
    exclusions_table = StoredTable(spark, folder / "unindexed_items", key=["item_id"])
    unindexed_clicks = (
        _get_unindexed_clicks(search_clicks, excluded_ids, exclusions_table, since)
        if exclusions_table.exists()
        else search_clicks
    )
    index_specs = {
        "user": (clicks.clicking_users, matrices.USER_ORDER),
        "item": (clicks.clicked_items, matrices.ITEM_ORDER),
    }

    def extend_index(entity_type: str) -> DataFrame:
        (get_entities, order_by), id_col, index_col = (
            index_specs[entity_type],
            f"{entity_type}_id",
            f"{entity_type}_idx",
        )
        table = StoredTable(spark, folder / f"{entity_type}_index")
        new_clicks = unindexed_clicks
        if not table.exists():
            initial_index = number_rows(
                get_entities(search_clicks.filter(~is_recent), excluded_ids),
                order_by,
                index_col,
            ).rows
            table.overwrite(initial_index.withColumn("added_at", expr(_NEVER)))
            new_clicks = search_clicks.filter(is_recent)
        new_entries = matrices.build_new_index_entries(
            table.read(),
            get_entities(new_clicks, excluded_ids),
            id_col,
            index_col,
            order_by,
        )
        table.append(
            new_entries.withColumn("added_at", timestamp_ntz_lit(settings.now))
        )
        is_new = col("added_at").eqNullSafe(timestamp_ntz_lit(settings.now))
        return (
            table.read()
            .select(lit(entity_type), id_col, index_col, is_new)
            .toDF("side", "entity_id", "idx", "is_new")
        )

    user_index, item_index = map_concurrently(spark, extend_index, index_specs)
    _record_exclusions(
        exclusions_table, excluded_ids.select("item_id").dropna(), settings.now
    )
    return user_index.union(item_index)


def _get_unindexed_clicks(
    search_clicks: DataFrame,
    excluded_ids: DataFrame,
    exclusions_table: StoredTable,
    since: datetime,
) -> DataFrame:
    """Return the clicks that may contain new ids: recent loads, plus older clicks on items no longer excluded."""
    is_recent = col("loaded_at") >= timestamp_ntz_lit(
        min(since, _get_stored_as_of(exclusions_table))
    )
    newly_eligible_ids = drop_excluded_items(exclusions_table.read(), excluded_ids)
    if newly_eligible_ids.isEmpty():
        return search_clicks.filter(is_recent)
    backfill_clicks = search_clicks.filter(~is_recent).join(
        broadcast_if_small(newly_eligible_ids), "item_id", "left_semi"
    )
    return search_clicks.filter(is_recent).unionByName(backfill_clicks)


def _record_exclusions(
    exclusions_table: StoredTable, excluded_ids: DataFrame, now: datetime
) -> None:
    """Store the high-water mark of both indexes and the items they exclude. A failure before this loses no data."""
    if exclusions_table.exists():
        previous_ids = exclusions_table.read()
        added_ids = excluded_ids.join(previous_ids, "item_id", "left_anti")
        exclusions_table.upsert(
            added_ids,
            deleted=drop_excluded_items(previous_ids, excluded_ids),
            notes=_build_as_of_metadata(now),
        )
    else:
        exclusions_table.overwrite(excluded_ids, _build_as_of_metadata(now))


def roll_recent_orders(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Advance the rolling cache of recently ordered items to now, and return each pair with its change type.

    Only order lines dated since the last run are read. Backdated lines require
    ``stream_recent_orders`` or a full extract.
    """
    settings = settings.pinned()
    shop = ShopContext(spark, source, settings)
    folder = resolve_output_folder(spark, output_dir)
    now = settings.now
    order_lines = shop.own("order_lines")
    cache = StoredTable(spark, folder / "ordered_items", key=PAIR_KEY)
    changes_table = StoredTable(spark, folder / "ordered_item_changes")
    if not cache.exists():
        yesterday = settings.days_ago(1)
        initial_lines = orders.filter_placed_between(
            order_lines, settings.days_ago(settings.order_days + 1), yesterday
        )
        cache.overwrite(
            orders.get_user_ordered_items(initial_lines, shop.members),
            _build_as_of_metadata(yesterday),
        )

    cache_as_of = _get_stored_as_of(cache)
    if cache_as_of > now:
        raise ValueError(
            f"the cache already stands at {cache_as_of}, which is after {now}"
        )
    if cache_as_of < now:
        increment = orders.get_user_ordered_items(
            order_lines.filter(col("ordered_at") >= timestamp_ntz_lit(cache_as_of)),
            shop.members,
        )
        changed = changes_table.overwrite(
            changes.compute_order_cache_changes(
                cache.read(), increment, settings.orders_after
            )
        )
        upserts = changed.filter("change != 'expired'")
        expired = changed.filter("change = 'expired'")
        cache.upsert(
            upserts.drop("change"), deleted=expired, notes=_build_as_of_metadata(now)
        )
    unchanged = (
        cache.read()
        .join(changes_table.read(), PAIR_KEY, "left_anti")
        .withColumn("change", lit("unchanged"))
    )
    return changes_table.read().unionByName(unchanged)


def upsert_recommendation_lists(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 7,
) -> DataFrame:
    """Refresh the stored lists against today's recent orders, upserting only the users whose list changed.

    A missing table is bootstrapped using the orders that were recent ``days`` days ago. Users who are no longer
    in the model are deleted.
    """
    settings = settings.pinned()
    shop = ShopContext(spark, source, settings)
    top_items = materialize(shop.scorer.top_items(settings.list_length))
    table = StoredTable(
        spark, resolve_output_folder(spark, output_dir) / "lists", key=["user_id"]
    )
    if not table.exists():
        as_of = settings.days_ago(days)
        order_lines = orders.filter_placed_between(
            shop.own("order_lines"), as_of - timedelta(days=settings.order_days), as_of
        )
        initial_lists = recommend.collect_item_lists(
            shop.showable(top_items, order_lines), shop.known_users
        )
        audit_columns = {
            "n_added": lit(0),
            "n_removed": lit(0),
            "updated_on": lit(as_of.date()),
        }
        table.overwrite(initial_lists.withColumns(audit_columns))

    stored = table.read()
    current = recommend.collect_item_lists(shop.showable(top_items), shop.known_users)
    removed_users = stored.join(shop.known_users, "user_id", "left_anti")
    table.upsert(
        changes.compute_list_changes(stored, current, settings.now.date()),
        deleted=removed_users,
    )
    return table.read()
