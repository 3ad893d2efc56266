"""Streaming queries that answer requests and monitor the service.

The serving queries pick up a new model in ``Settings.model_dir`` and new snapshots in ``Settings.snapshot_dir`` on
their next micro-batch; see :mod:`shelfrank.streaming.lists`.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.times import time_bucket
from shelfrank.operators import requests
from shelfrank.operators.clicks import PAIR_KEY
from shelfrank.operators.joins import bloom_prefilter, skew_join
from shelfrank.plans.shop import ShopContext
from shelfrank.settings import DEFAULT_SETTINGS, Settings
from shelfrank.sources import SourceLike, StoredTable
from shelfrank.sources.paths import PathLike
from shelfrank.sources.scratch import materialize, resolve_output_folder
from shelfrank.streaming.lists import LiveRecommendationLists
from shelfrank.streaming.runner import MicroBatch, for_each_batch, start_batch_query


def _read_parsed_requests(shop: ShopContext) -> DataFrame:
    return requests.parse(shop.source.read_stream(shop.spark, "predict_requests"))


def _deduplicate_requests(
    requests_df: DataFrame, processed_table: StoredTable
) -> DataFrame:
    """Return the distinct requests whose id is not yet in ``processed_table``.

    Unlike built-in streaming deduplication, this drops duplicates before the shuffle and keeps no state in memory.
    """
    distinct_df = materialize(requests_df.distinct())
    if not processed_table.exists():
        return distinct_df
    min_id, max_id = distinct_df.agg(F.min("request_id"), F.max("request_id")).first()
    seen_ids_df = (
        processed_table.read()
        .select("request_id")
        .filter(col("request_id").between(min_id, max_id))
    )
    return materialize(
        distinct_df.join(
            bloom_prefilter(seen_ids_df, distinct_df.select("request_id")),
            "request_id",
            "left_anti",
        )
    )


def stream_answer_requests(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate incoming requests, answer each one once, and log the bad requests."""
    shop = ShopContext(spark, source, settings)
    folder = resolve_output_folder(spark, output_dir)
    lists = LiveRecommendationLists(shop, poll_seconds)
    answers_table = StoredTable(spark, folder / "live_answers")
    errors_table = StoredTable(spark, folder / "live_bad_requests")

    def process_batch(batch: MicroBatch) -> None:
        new_requests_df = _deduplicate_requests(batch.rows, answers_table)
        batch.append(errors_table, requests.error_log(new_requests_df))
        answers_df = requests.answer(new_requests_df, lists.current().lists)
        batch.append(
            answers_table,
            answers_df.select("request_id", "user_id", "status", "response"),
        )

    return for_each_batch(
        _read_parsed_requests(shop), process_batch, answers_table, poll_seconds
    )


def stream_served_lists(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Serve each request once using the latest published model and order cache, and log the served items."""
    shop = ShopContext(spark, source, settings)
    log = StoredTable(spark, resolve_output_folder(spark, output_dir) / "served_lists")
    process_batch = partial(
        _serve_batch, LiveRecommendationLists(shop, poll_seconds), log
    )
    return for_each_batch(_read_parsed_requests(shop), process_batch, log, poll_seconds)


def start_serving(
    request_stream: DataFrame,
    shop: ShopContext,
    log: StoredTable,
    poll_seconds: int = 0,
) -> StreamingQuery:
    """Serve any request stream as :func:`stream_served_lists` does, until the returned query is stopped."""
    process_batch = partial(
        _serve_batch, LiveRecommendationLists(shop, poll_seconds), log
    )
    return start_batch_query(
        requests.parse(request_stream), process_batch, log, poll_seconds
    )


def _serve_batch(
    lists: LiveRecommendationLists, log: StoredTable, batch: MicroBatch
) -> None:
    snapshot = lists.current()
    answers_df = requests.answer(
        _deduplicate_requests(batch.rows.drop("body"), log), snapshot.lists
    )
    version_cols = {
        "model_version": lit(snapshot.model_version),
        "orders_version": lit(snapshot.orders_version),
    }
    batch.append(
        log,
        answers_df.select(
            "request_id", "received_at", "user_id", "status", "items"
        ).withColumns(version_cols),
    )


def stream_request_health(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count requests, bad requests, unknown users and empty answers for each clock hour."""
    shop = ShopContext(spark, source, settings)
    folder = resolve_output_folder(spark, output_dir)
    lists = LiveRecommendationLists(shop, poll_seconds)
    processed_table = StoredTable(spark, folder / "counted_requests")
    health_table = StoredTable(spark, folder / "request_health", key=["hour_start"])

    def process_batch(batch: MicroBatch) -> None:
        new_requests_df = _deduplicate_requests(batch.rows, processed_table)
        hourly_df = requests.hourly_health(new_requests_df, lists.current().lists)
        if health_table.exists():
            hourly_df = materialize(hourly_df)
            sum_cols = [F.sum(name).alias(name) for name in hourly_df.columns[1:]]
            existing_df = health_table.read().join(hourly_df, "hour_start", "left_semi")
            hourly_df = (
                hourly_df.unionByName(existing_df).groupBy("hour_start").agg(*sum_cols)
            )
        batch.upsert(health_table, hourly_df)
        batch.append(processed_table, new_requests_df.select("request_id"))

    return for_each_batch(
        _read_parsed_requests(shop).drop("body"),
        process_batch,
        health_table,
        poll_seconds,
    )


def stream_request_conversions(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    poll_seconds: int | None = None,
    hours: int = 72,
) -> DataFrame:
    """Match requests with orders to find the top items that were ordered within ``hours`` hours after a request.

    A stream-stream join would pair every request of a highly active user with each of their orders. Instead, both
    streams go to one event log, and each batch recomputes an as-of join for only the affected users and periods.
    """
    shop = ShopContext(spark, source, settings)
    folder = resolve_output_folder(spark, output_dir)
    horizon = timedelta(hours=hours)
    top_items_df = materialize(
        shop.scorer.top_items(settings.answer_length).drop("score")
    )
    log = StoredTable(spark, folder / f"conversion_events_{hours}h")
    conversions_table = StoredTable(
        spark, folder / f"conversions_{hours}h", key=["request_id", "item_id"]
    )
    request_cols = ["request_id", "user_id", "received_at"]
    order_cols = ["customer_id", "item_id", "ordered_at"]
    tracked_items_df = materialize(
        skew_join(shop.members, top_items_df.select(PAIR_KEY), "user_id")
    )
    order_join_keys = ["customer_id", "item_id"]

    def process_batch(batch: MicroBatch) -> None:
        order_lines_df = batch.rows.select(order_cols).dropna()
        orders_df = skew_join(
            order_lines_df,
            bloom_prefilter(tracked_items_df, order_lines_df.select(order_join_keys)),
            order_join_keys,
        ).drop("customer_id")
        events_df = (
            batch.rows.select(request_cols)
            .dropna()
            .unionByName(orders_df, allowMissingColumns=True)
            .distinct()
        )
        new_events_df = materialize(
            events_df.withColumn(
                "period", time_bucket(coalesce("received_at", "ordered_at"), horizon)
            )
        )
        batch.append(log, new_events_df.sortWithinPartitions("period"))
        conversions_df = skew_join(
            _rematch_affected_requests(log.read(), new_events_df, horizon),
            bloom_prefilter(top_items_df, new_events_df.select("user_id")),
            PAIR_KEY,
        )
        batch.upsert(
            conversions_table,
            conversions_df.select(
                "request_id", "item_id", "user_id", "item_rank", "first_ordered_at"
            ),
        )

    order_stream = shop.own_stream("order_lines").select(order_cols)
    event_stream = (
        _read_parsed_requests(shop)
        .select(request_cols)
        .unionByName(order_stream, allowMissingColumns=True)
    )
    return for_each_batch(event_stream, process_batch, conversions_table, poll_seconds)


def _rematch_affected_requests(
    log: DataFrame, new_events_df: DataFrame, horizon: timedelta
) -> DataFrame:
    """Match the logged requests that ``new_events_df`` can affect with the logged orders."""
    window_events_df = materialize(_get_events_in_window(log, new_events_df))
    # An order can match requests from its own period and the previous one.
    request_period = expr(
        "explode(sequence(period - int(ordered_at IS NOT NULL), period))"
    ).alias("period")
    join_keys = ["user_id", "period"]
    orders_df = window_events_df.filter("ordered_at IS NOT NULL")
    affected_items_df = (
        orders_df.select(*PAIR_KEY, request_period)
        .distinct()
        .join(new_events_df.select("user_id", request_period).distinct(), join_keys)
    )
    candidates_df = skew_join(
        window_events_df.filter("request_id IS NOT NULL").select(
            "request_id", "received_at", *join_keys
        ),
        affected_items_df,
        join_keys,
    )
    return requests.first_order_after(
        materialize(candidates_df.distinct()), orders_df, horizon
    )


def _get_events_in_window(log: DataFrame, new_events_df: DataFrame) -> DataFrame:
    """Return logged events within one period of a new event for the same user, without shuffling the log."""
    user_periods_df = new_events_df.select(
        "user_id", expr("explode(sequence(period - 1, period + 1))").alias("period")
    )
    # The collect is bounded by the number of calendar periods. A literal list lets the scan skip other periods.
    periods = [
        row.period for row in user_periods_df.select("period").distinct().collect()
    ]
    return bloom_prefilter(log.filter(col("period").isin(periods)), user_periods_df)
