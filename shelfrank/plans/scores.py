"""Jobs that score with the production model, before any business filters are applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit

from shelfrank.operators import search
from shelfrank.operators.metrics import SCORE_THRESHOLD
from shelfrank.plans.shop import ShopContext
from shelfrank.settings import DEFAULT_SETTINGS, Settings
from shelfrank.sources import SourceLike


def item_vectors(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each clicked or catalog item's vector and bias by summing over its features known to the model."""
    shop = ShopContext(spark, source, settings)
    items = (
        shop.items.select("item_id", lit(True).alias("interacted"))
        .union(shop.item_features.select("item_id", lit(False)))
        .groupBy("item_id")
        .agg(bool_or("interacted").alias("interacted"))
    )
    return shop.saved_item_model.item_factors(items)


def top_items(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each known user's top-scoring items among all clicked items, breaking ties by ascending item id."""
    return ShopContext(spark, source, settings).scorer.top_items(settings.list_length)


def score_holdout_pairs(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score every train and test pair of the standard split; the score is null for unknown users."""
    shop = ShopContext(spark, source, settings)
    labelled_pairs = shop.holdout.pairs.selectExpr(
        "user_id", "item_id", "split", "int(split = 'test') AS label"
    )
    return shop.holdout_scorer.score_pairs(labelled_pairs)


def score_profile(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each user's score distribution over all items, including the count above the threshold of 1."""
    profile = ShopContext(spark, source, settings).scorer.profile(SCORE_THRESHOLD)
    return profile.withColumnRenamed("n_above", "n_above_one")


def cold_item_audience(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top-scoring users for each cold-start item (one with no clicks), using only its features."""
    shop = ShopContext(spark, source, settings)
    items_with_features = (
        shop.saved_model.item_factors().filter("n_known > 0").select("item_id")
    )
    cold_items = items_with_features.join(shop.items, "item_id", "left_anti")
    return shop.saved_model.scorer(items=cold_items).top_users(settings.list_length)


def approx_top_items(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each user's approximate top items, scoring only a small subset of the catalog per user."""
    scorer = ShopContext(spark, source, settings).scorer
    return search.approximate_top_items(
        scorer, settings.list_length, seed=settings.seed
    )


def approx_similar_items(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find substitutes for each item: its approximate nearest neighbours by cosine similarity."""
    model = ShopContext(spark, source, settings).saved_item_model
    return search.find_similar_items(
        model.item_factors(),
        model.n_components,
        settings.list_length,
        seed=settings.seed,
    )
