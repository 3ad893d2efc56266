"""Convert search result clicks into implicit feedback."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    sort_array,
    spark_partition_id,
    when,
)

from shelfrank.operators.catalog import drop_excluded_items

PAIR_KEY = ["user_id", "item_id"]
INCOMPLETE_OUTCOMES = ("no_user", "no_item", "no_date")


def select_click_history(clicks: DataFrame) -> DataFrame:
    """Select the click log columns used for training, without cleaning them."""
    return clicks.select("user_id", "item_id", "n_clicks", "click_date")


def sort_by_date(clicks: DataFrame) -> DataFrame:
    """Sort globally by date to enable file skipping when the output is read.

    The input partition id is the secondary sort key. It lets a large day span multiple partitions, even if its
    rows are identical, and is stable across task retries.
    """
    return (
        clicks.withColumn("_split", spark_partition_id())
        .orderBy("click_date", "_split")
        .drop("_split")
    )


def filter_complete_clicks(clicks: DataFrame) -> DataFrame:
    """Keep clicks with a non-null user, item and date."""
    return clicks.filter(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND click_date IS NOT NULL"
    )


def aggregate_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Sum ``n_clicks`` per date, user and item, defaulting to 0 if all counts are null."""
    return (
        filter_complete_clicks(clicks)
        .groupBy("click_date", *PAIR_KEY)
        .agg(coalesce(F.sum("n_clicks"), lit(0)).alias("n_clicks"))
    )


def interactions(clicks: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, weight, first_date, last_date)``, where weight is the number of days with a click."""
    pairs = (
        filter_complete_clicks(clicks)
        .select(*PAIR_KEY, "click_date")
        .distinct()
        .groupBy(PAIR_KEY)
        .agg(
            count("*").alias("weight"),
            F.min("click_date").alias("first_date"),
            F.max("click_date").alias("last_date"),
        )
    )
    return drop_excluded_items(pairs, excluded)


def get_first_click_dates(clicks: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, first_date)`` per interaction, saving a shuffle when weights are not needed."""
    pairs = (
        filter_complete_clicks(clicks)
        .groupBy(PAIR_KEY)
        .agg(F.min("click_date").alias("first_date"))
    )
    return drop_excluded_items(pairs, excluded)


def clicked_items(clicks: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return ``(item_id, first_date)`` for items with interactions, without building user-item pairs."""
    items = (
        filter_complete_clicks(clicks)
        .groupBy("item_id")
        .agg(F.min("click_date").alias("first_date"))
    )
    return drop_excluded_items(items, excluded)


def clicking_users(clicks: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the distinct users with interactions, without building user-item pairs."""
    return (
        drop_excluded_items(filter_complete_clicks(clicks), excluded)
        .select("user_id")
        .distinct()
    )


def collect_click_dates(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks into ``(user_id, item_id, dates)`` for incremental merging, without applying exclusions.

    ``dates`` is a set, so its size is bounded by the number of days rather than clicks. Supports streaming input.
    """
    return (
        filter_complete_clicks(clicks)
        .groupBy(PAIR_KEY)
        .agg(sort_array(collect_set("click_date")).alias("dates"))
    )


def date_summary_columns() -> list[Column]:
    """Return expressions that derive an interaction's ``weight``, ``first_date`` and ``last_date`` from ``dates``."""
    return [
        size("dates").cast("long").alias("weight"),
        array_min("dates").alias("first_date"),
        array_max("dates").alias("last_date"),
    ]


def add_validation_outcome(raw_clicks: DataFrame, company: int) -> DataFrame:
    """Add an ``outcome`` column with the first row-level validation failure, or null if the row is valid."""
    outcome = (
        when(~col("company").eqNullSafe(company), "other_company")
        .when(col("user_id").isNull(), "no_user")
        .when(col("item_id").isNull(), "no_item")
        .when(col("click_date").isNull(), "no_date")
    )
    return raw_clicks.withColumn("outcome", outcome)


def count_outcomes(validated_clicks: DataFrame, excluded: DataFrame) -> DataFrame:
    """Count total and late-arriving rows per load date and outcome.

    Args:
        validated_clicks: The output of :func:`add_validation_outcome`.
        excluded: Distinct ``item_id`` values of the excluded items.
    """
    load_date = col("loaded_at").cast("date")
    item_counts = validated_clicks.groupBy(
        load_date.alias("load_date"),
        "outcome",
        when(col("outcome").isNull(), col("item_id")).alias("item_id"),
    ).agg(
        count("*").alias("n_rows"),
        count_if(col("click_date") < load_date).alias("n_late"),
    )
    return (
        item_counts.join(
            excluded.withColumn("exclusion", lit("excluded_item")), "item_id", "left"
        )
        .groupBy(
            "load_date", coalesce("outcome", "exclusion", lit("used")).alias("outcome")
        )
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"))
    )
