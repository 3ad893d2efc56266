"""Jobs that generate recommendations and serve recommendation requests."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit

from shelfrank.concurrency import run_concurrently
from shelfrank.functions.documents import list_document, parse_list_document
from shelfrank.operators import catalog, clicks, history, orders, recommend, requests
from shelfrank.operators.clicks import PAIR_KEY
from shelfrank.operators.joins import skew_join
from shelfrank.operators.scoring import Exclusion
from shelfrank.plans.shop import ShopContext
from shelfrank.settings import DEFAULT_SETTINGS, Settings
from shelfrank.sources import SourceLike, StoredTable
from shelfrank.sources.paths import PathLike
from shelfrank.sources.scratch import materialize, resolve_output_folder

RECOMMENDATION_COLUMNS = ["user_id", "item_rank", "item_id", "description", "score"]


def recommend_all_users(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    users: Sequence[str] | None = None,
) -> DataFrame:
    """Store each known user's top items, excluding their account's recent orders and items missing from the lookup.

    Filters are applied after the top-N limit, so ranks can have gaps and a list can be short. If ``users`` is given,
    only those users are scored.
    """
    shop = ShopContext(spark, source, settings)
    recommendations = shop.recommendations(
        settings.list_length, shop.named_users(users)
    )
    table = StoredTable(
        spark, resolve_output_folder(spark, output_dir) / "recommendations"
    )
    return table.overwrite(recommendations.select(RECOMMENDATION_COLUMNS))


def recommend_backfill(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a full list per known user by dropping recent orders and items not in the lookup before ranking."""
    shop = ShopContext(spark, source, settings)
    ranked = recommend.recommend_prefiltered(
        shop.scorer, [shop.order_ban], shop.lookup, settings.list_length
    )
    return skew_join(ranked, shop.lookup, "item_id").select(RECOMMENDATION_COLUMNS)


def recommend_unseen(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a full list per known user, excluding items they have clicked or recently ordered."""
    shop = ShopContext(spark, source, settings)
    clicked_pairs = materialize(shop.pairs.select(PAIR_KEY))
    scorer = shop.saved_model.scorer(items=clicked_pairs.select("item_id").distinct())
    return recommend.recommend_prefiltered(
        scorer,
        [Exclusion(clicked_pairs), shop.order_ban],
        shop.lookup,
        settings.list_length,
    )


def recommend_popular(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend the most clicked items to every user, excluding recent orders. The fallback when there is no model."""
    shop = ShopContext(spark, source, settings)
    pairs = materialize(shop.interactions.select(*PAIR_KEY, "weight"))
    popular_items = recommend.recommend_most_popular(
        pairs, pairs.select("user_id").distinct(), settings.list_length
    )
    return shop.showable(popular_items).select(
        "user_id", "item_rank", "item_id", "description", "popularity"
    )


def recommend_per_customer(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend items per customer account, ranked by the mean score across its known users."""
    shop = ShopContext(spark, source, settings)
    ranked = recommend.recommend_for_accounts(
        shop.scorer, shop.members, settings.list_length
    )
    filtered = recommend.showable(
        ranked, orders.get_account_items(shop.recent_lines), shop.lookup, "customer_id"
    )
    return filtered.select("customer_id", "item_rank", "item_id", "score", "n_users")


def publish_recommendation_lists(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one JSON line per known user, like ``{"u":["a","b"]}``, and return the lists read back from storage.

    Each run writes a new subfolder of ``list_documents``. The serving layer can locate the current one with
    ``StoredTable.data_paths()`` or ``python -m shelfrank folders``.
    """
    lists = ShopContext(spark, source, settings).lists(settings.list_length)
    table = StoredTable(
        spark,
        resolve_output_folder(spark, output_dir) / "list_documents",
        file_format="text",
    )
    stored = table.overwrite(
        lists.select(list_document(col("user_id"), col("items")).alias("document"))
    )
    map_entries = explode(parse_list_document(col("document"))).alias(
        "user_id", "items"
    )
    return stored.select(map_entries, "document").selectExpr(
        "user_id", "size(items) AS n_items", "items", "document"
    )


def answer_requests(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Deduplicate the logged JSON requests, store a response for each, and log bad requests with their bodies."""
    shop = ShopContext(spark, source, settings)
    folder = resolve_output_folder(spark, output_dir)
    distinct_requests = requests.parse(shop.table("predict_requests")).distinct()
    parsed_requests, _ = run_concurrently(
        spark, lambda: materialize(distinct_requests), lambda: shop.scorer
    )
    responses = requests.answer(
        parsed_requests, shop.lists(settings.answer_length, users=parsed_requests)
    )
    StoredTable(spark, folder / "bad_requests").overwrite(
        requests.error_log(parsed_requests)
    )
    columns = ["request_id", "user_id", "status", "items", "response"]
    return StoredTable(spark, folder / "answers").overwrite(responses.select(columns))


def replay_requests(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay the logged requests, using only the orders known as of each request's timestamp."""
    shop = ShopContext(spark, source, settings)
    top_items = materialize(
        skew_join(
            shop.scorer.top_items(settings.answer_length),
            shop.lookup,
            "item_id",
            "left_semi",
        )
    )
    order_lines = (
        shop.own("order_lines")
        .filter("ordered_at IS NOT NULL")
        .select("customer_id", "item_id", "ordered_at")
    )
    return requests.replay(
        requests.parse(shop.table("predict_requests")).drop("body").distinct(),
        recommend.collect_item_lists(top_items, shop.known_users),
        orders.join_orders_to_pairs(order_lines.distinct(), shop.members, top_items),
        timedelta(days=settings.order_days),
    )


def dropped_candidates(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top items that are filtered out of each user's list, with the reason."""
    shop = ShopContext(spark, source, settings)
    top_items = materialize(shop.scorer.top_items(settings.list_length))
    recent_orders = shop.recent_lines.select(
        "customer_id", "item_id", "order_id"
    ).distinct()
    order_counts = (
        orders.join_orders_to_pairs(recent_orders, shop.ordering_members, top_items)
        .groupBy(PAIR_KEY)
        .agg(count_distinct("order_id").alias("n_orders"))
    )
    return recommend.get_suppressed_recommendations(
        top_items, order_counts, shop.lookup
    )


def review_recommendations(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    users: Sequence[str] | None = None,
) -> DataFrame:
    """Compare clicked and recommended item descriptions for each known user, optionally limited to ``users``."""
    shop = ShopContext(spark, source, settings)
    requested_users = shop.named_users(users)
    target_users = (
        shop.known_users
        if requested_users is None
        else requested_users.join(shop.known_users, "user_id", "left_semi")
    )
    user_clicks = shop.snapshot("clicks").filter(
        lit(True) if users is None else col("user_id").isin(list(users))
    )
    seen_descriptions = recommend.get_seen_descriptions(
        user_clicks, shop.snapshot("item_lookup")
    )
    return recommend.compare_seen_and_recommended(
        skew_join(seen_descriptions, target_users, "user_id", "left_semi"),
        shop.recommendations(settings.list_length, requested_users),
    )


def rebuild_list_history(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Rebuild a period's daily lists as of the start of each day, and store each entry's validity interval.

    A day's list ranks the items whose clicks had been loaded by then, excluding the orders recent at that time. An
    entry is valid over ``[valid_from, valid_to)``, and ``n_orders`` counts the orders placed in that interval.
    ``last_day`` defaults to yesterday, and ``first_day`` to the first of ``last_day``'s month.
    """
    shop = ShopContext(spark, source, settings)
    last_day = last_day or settings.days_ago(1).date()
    period = history.Period(first_day or last_day.replace(day=1), last_day)
    first_load_times = (
        clicks.filter_complete_clicks(shop.own("search_clicks"))
        .groupBy("item_id")
        .agg(F.min("loaded_at").alias("at"))
    )
    item_start_days = catalog.drop_excluded_items(
        first_load_times, shop.excluded_ids
    ).withColumn("day", period.day_after(col("at")))
    item_start_days = materialize(
        item_start_days.filter(col("day") < period.n_days).select("item_id", "day")
    )

    scorer = shop.saved_model.scorer(items=item_start_days.select("item_id"))
    candidates = materialize(
        history.contenders(scorer, item_start_days, settings.list_length)
    )
    order_lines = shop.own("order_lines")
    members = shop.members
    exclusions = history.order_bans(
        order_lines, members, candidates, period, settings.order_days
    )
    entries = materialize(
        history.standing_entries(
            candidates, exclusions, shop.lookup, period, settings.list_length
        )
    )
    table = StoredTable(
        spark, resolve_output_folder(spark, output_dir) / "list_history"
    )
    return table.overwrite(history.with_orders(entries, order_lines, members, period))


def seen_items(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distinct descriptions of the items each user clicked, including users unknown to the model."""
    shop = ShopContext(spark, source, settings)
    return recommend.get_seen_descriptions(
        shop.snapshot("clicks"), shop.snapshot("item_lookup")
    )


def explain_recommendations(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each recommendation with the item feature (category or attribute) that contributes most to its score."""
    shop = ShopContext(spark, source, settings)
    model = shop.saved_model
    recommendations = materialize(
        shop.recommendations(settings.list_length).drop("description")
    )
    explained = recommend.add_top_contributing_feature(
        recommendations, model.user_factors(), model.item_terms(), model.n_components
    )
    return explained.select(
        "user_id", "item_rank", "item_id", "score", "feature", "contribution"
    )
