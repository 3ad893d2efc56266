"""Derive items, exclusions, descriptions and features from one company's product catalog.

A catalog row is *complete* if it has all three attribute groups and *bare* if it has none. Partially populated rows
are ignored and do not cause their item to be excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
    upper,
    when,
)

from shelfrank.functions.sampling import seeded_hash
from shelfrank.functions.tokens import feature_token
from shelfrank.operators.joins import skew_join
from shelfrank.sources.schemas import ATTRIBUTE_COLUMNS, ATTRIBUTE_SLOTS, GROUP_COLUMNS


def _has_all_groups() -> Column:
    return expr(" AND ".join(f"{group} IS NOT NULL" for group in GROUP_COLUMNS))


def _has_no_groups() -> Column:
    return expr(" AND ".join(f"{group} IS NULL" for group in GROUP_COLUMNS))


def excluded_items(catalog: DataFrame) -> DataFrame:
    """Return distinct ``(item_id, category)`` of rows with no attribute groups, which are excluded from training."""
    return catalog.filter(_has_no_groups()).select("item_id", "category").distinct()


def excluded_ids(excluded: DataFrame) -> DataFrame:
    """Return the distinct, non-null item ids from the output of :func:`excluded_items`."""
    return excluded.filter("item_id IS NOT NULL").select("item_id").distinct()


def drop_excluded_items(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows of excluded items. Rows with a null ``item_id`` are kept."""
    return skew_join(df, excluded, "item_id", "left_anti").selectExpr(*df.columns)


def get_eligible_items(catalog: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the id, category and attribute columns of complete rows whose item is not excluded."""
    complete_rows = catalog.filter(_has_all_groups()).selectExpr(
        "item_id", "category", *ATTRIBUTE_COLUMNS
    )
    return drop_excluded_items(complete_rows, excluded)


def get_item_descriptions(catalog: DataFrame) -> DataFrame:
    """Return ``(item_id, description)`` for every complete row, including those of excluded items."""
    return catalog.filter(_has_all_groups()).select("item_id", "description")


def item_lookup(descriptions: DataFrame) -> DataFrame:
    """Return each item's lexicographically smallest description and its distinct count, ``n_descriptions``."""
    return (
        descriptions.filter("item_id IS NOT NULL")
        .distinct()
        .groupBy("item_id")
        .agg(
            F.min("description").alias("description"),
            count("description").alias("n_descriptions"),
        )
    )


def item_features(items: DataFrame) -> DataFrame:
    """Return distinct ``(item_id, feature, weight)`` rows, with the category and attributes as tokens of weight 1."""
    tokens = array(
        upper("category"),
        *(feature_token(name, value) for name, value in ATTRIBUTE_SLOTS),
    )
    return (
        items.filter("item_id IS NOT NULL")
        .select("item_id", explode(tokens).alias("feature"))
        .filter("feature IS NOT NULL")
        .distinct()
        .withColumn("weight", lit(1).cast("long"))
    )


def find_tied_item_groups(features: DataFrame) -> DataFrame:
    """Find items with identical feature sets, which a content-based model cannot distinguish.

    Sets are compared by size and a 192-bit fingerprint that supports partial aggregation, so neither an item's
    features nor a group's items need to be collected in a single task.
    """
    fingerprint = struct(*(bit_xor(seeded_hash(seed, "feature")) for seed in range(3)))
    feature_sets = features.groupBy("item_id").agg(
        fingerprint.alias("fingerprint"), count("*").alias("n_features")
    )
    groups = (
        feature_sets.groupBy("fingerprint", "n_features")
        .agg(F.min("item_id").alias("group_item_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return skew_join(feature_sets, groups, ["fingerprint", "n_features"]).select(
        "item_id", "group_item_id", "group_size", "n_features"
    )


def find_catalog_gaps(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find clicked items that are ``excluded``, ``incomplete`` or ``not_in_catalog``.

    Each item is returned with its distinct user count and last click date.
    """
    click_stats = clicks.groupBy("item_id").agg(
        count_distinct("user_id").alias("n_users"),
        F.max("click_date").alias("last_date"),
    )
    catalog_status = catalog.groupBy("item_id").agg(
        bool_or(_has_no_groups()).alias("bare"),
        bool_or(_has_all_groups()).alias("full"),
    )
    gap_reason = (
        when(col("bare").isNull(), "not_in_catalog")
        .when(col("bare"), "excluded")
        .when(~col("full"), "incomplete")
    )
    return (
        click_stats.join(catalog_status, "item_id", "left")
        .select("item_id", gap_reason.alias("gap"), "n_users", "last_date")
        .filter("gap IS NOT NULL")
    )
