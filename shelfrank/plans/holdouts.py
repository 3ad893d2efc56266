"""Jobs that split the feedback data into training and evaluation sets.

The percentages below are defaults, set by ``Settings.test_fraction`` for holdout jobs and by an argument for the rest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.operators import clicks, splits
from shelfrank.plans.shop import ShopContext
from shelfrank.settings import DEFAULT_SETTINGS, Settings
from shelfrank.sources import SourceLike
from shelfrank.sources.scratch import materialize


def holdout_tail(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the standard split, which holds out the newest 10% of each user's items.

    Items are ordered by first click date across all users. Users with fewer than ten items are held out entirely.
    """
    return ShopContext(spark, source, settings).weighted_split


def holdout_recent(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Hold out each user's most recently clicked 10% of items. Users with fewer than ten items are train-only."""
    split_pairs = splits.holdout_recent(
        materialize(ShopContext(spark, source, settings).interactions),
        settings.test_fraction,
    )
    return split_pairs.select("user_id", "item_id", "weight", "last_date", "split")


def holdout_random(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Hold out a random 10% of each user's items. The split is deterministic for a given seed."""
    pairs = materialize(ShopContext(spark, source, settings).interactions)
    split_pairs = splits.holdout_random(
        pairs, settings.test_fraction, seed=settings.seed
    )
    return split_pairs.select("user_id", "item_id", "weight", "n_test", "split")


def holdout_users(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the users in the standard split's test set and flag those with no training data."""
    totals = splits.compute_split_totals(
        ShopContext(spark, source, settings).weighted_split, "user_id"
    )
    return totals.filter("n_test > 0").withColumn("untrained", col("n_train") == 0)


def split_by_time(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    train_fraction: float = 0.8,
) -> DataFrame:
    """Split the daily clicks chronologically: the first 80% for training and the last 20% for validation."""
    daily_clicks = clicks.aggregate_daily_clicks(
        ShopContext(spark, source, settings).snapshot("clicks")
    )
    return splits.split_in_order(
        daily_clicks, ["click_date", "user_id", "item_id"], train_fraction
    )


def split_stratified(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    fraction: float = 0.2,
) -> DataFrame:
    """Randomly split the raw click rows 80/20, stratified by user."""
    click_history = ShopContext(spark, source, settings).snapshot("clicks")
    return splits.split_stratified(click_history, "user_id", fraction, settings.seed)


def split_masked(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    fraction: float = 0.01,
) -> DataFrame:
    """Mask a random 1% of interactions in the train set. The test set keeps all interactions, binarized to 1."""
    pairs = ShopContext(spark, source, settings).interactions.select(
        "user_id", "item_id", "weight"
    )
    return splits.split_masked(materialize(pairs), fraction, settings.seed)
