"""Jobs that build the training datasets: implicit feedback, features, index mappings and matrices."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from shelfrank.concurrency import map_concurrently
from shelfrank.operators import catalog, clicks, matrices, purchases
from shelfrank.operators.joins import skew_join
from shelfrank.operators.splits import holdout_size
from shelfrank.plans.shop import ShopContext
from shelfrank.settings import DEFAULT_SETTINGS, Settings
from shelfrank.sources import Bundle, SourceLike
from shelfrank.sources.paths import PathLike
from shelfrank.sources.scratch import materialize, resolve_output_folder


def excluded_items(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the items excluded from training because they have a catalog row with no attribute group."""
    return ShopContext(spark, source, settings).snapshot("excluded_items")


def item_lookup(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one description per item with all attribute groups set, for display in recommendations."""
    return ShopContext(spark, source, settings).lookup


def daily_clicks(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum clicks by user, item and day."""
    return clicks.aggregate_daily_clicks(
        ShopContext(spark, source, settings).snapshot("clicks")
    )


def interactions(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build implicit feedback: the number of distinct days on which each user clicked each non-excluded item."""
    return ShopContext(spark, source, settings).interactions


def item_features(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert each item's category and attributes into feature tokens."""
    return ShopContext(spark, source, settings).item_features


def user_features(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build features from search filter usage counts for each user with interactions."""
    shop = ShopContext(spark, source, settings)
    return shop.user_features(shop.users)


def purchase_interactions(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build implicit feedback from retail purchases net of returns, with each product's description."""
    retail_lines = ShopContext(spark, source, settings).table("retail_lines")
    lookup = catalog.item_lookup(purchases.get_product_descriptions(retail_lines))
    enriched = skew_join(
        purchases.build_purchase_interactions(retail_lines), lookup, "item_id"
    )
    return enriched.select("user_id", "item_id", "weight", "description")


def user_index(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign a zero-based index to each user with interactions, ordered by user ID."""
    return matrices.build_user_index(ShopContext(spark, source, settings).users)


def item_index(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign a zero-based index to each item with interactions, ordered by first click date across all users."""
    return matrices.build_item_index(ShopContext(spark, source, settings).items)


def interaction_matrix(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the interaction matrix in coordinate (COO) format, with its user and item index mappings."""
    pairs = materialize(ShopContext(spark, source, settings).interactions)
    users = matrices.build_user_index(pairs.select("user_id").distinct())
    items = matrices.build_item_index(
        pairs.groupBy("item_id").agg(F.min("first_date").alias("first_date"))
    )
    bundle = Bundle(
        spark, resolve_output_folder(spark, output_dir) / "interaction_matrix"
    )
    bundle.publish(
        {
            "cells": matrices.build_interaction_matrix(pairs, users, items),
            "users": users,
            "items": items,
        }
    )
    tables, _ = bundle.read()
    return tables["cells"]


def feature_matrices(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the item and user feature matrices and their vocabularies, using the interaction matrix's indices."""
    shop = ShopContext(spark, source, settings)

    def build_feature_tables(side: str) -> dict[str, DataFrame]:
        index = (
            matrices.build_item_index(shop.items)
            if side == "item"
            else matrices.build_user_index(shop.users)
        )
        features = shop.item_features if side == "item" else shop.user_features(index)
        cells, vocabulary = matrices.build_feature_matrix(
            features, index, f"{side}_id", f"{side}_idx"
        )
        return {
            f"{side}_cells": cells.select(lit(side).alias("side"), "*"),
            f"{side}_features": vocabulary,
        }

    item_tables, user_tables = map_concurrently(
        spark, build_feature_tables, ["item", "user"]
    )
    bundle = Bundle(
        spark, resolve_output_folder(spark, output_dir) / "feature_matrices"
    )
    bundle.publish(item_tables | user_tables)
    tables, _ = bundle.read()
    return tables["item_cells"].union(tables["user_cells"])


def matrix_shapes(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the shape and density of the interaction, train, test and feature matrices.

    Train and test sizes are derived from per-user item counts, which avoids computing the split.
    """
    shop = ShopContext(spark, source, settings)
    user_counts = materialize(shop.pairs.groupBy("user_id").agg(count("*").alias("n")))
    n_items = lit(shop.items.count())
    n_test = holdout_size(col("n"), settings.test_fraction, "test")
    n_features = count_distinct("feature")
    n_nonzero = count_if(col("weight") > 0)
    shapes = [
        matrices.shape("interactions", user_counts, count("*"), n_items, F.sum("n")),
        matrices.shape(
            "train", user_counts, count("*"), n_items, F.sum(col("n") - n_test)
        ),
        matrices.shape("test", user_counts, count("*"), n_items, F.sum(n_test)),
        matrices.shape(
            "item_features",
            shop.item_features,
            count_distinct("item_id"),
            n_features,
            n_nonzero,
        ),
        matrices.shape(
            "user_features",
            shop.user_features(user_counts),
            lit(user_counts.count()),
            n_features,
            n_nonzero,
        ),
    ]
    return reduce(DataFrame.union, shapes)
