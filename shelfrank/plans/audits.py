"""Audit jobs that report data quality issues affecting the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.operators import catalog, clicks, metrics, requests
from shelfrank.plans.shop import ShopContext
from shelfrank.settings import DEFAULT_SETTINGS, Settings
from shelfrank.sources import SourceLike, StoredTable
from shelfrank.sources.paths import PathLike
from shelfrank.sources.scratch import materialize, resolve_output_folder


def click_audit(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count all loaded clicks by load date and validation outcome, and quarantine those missing a user, item or date."""
    shop = ShopContext(spark, source, settings)
    validated_clicks = clicks.add_validation_outcome(
        shop.table("search_clicks"), settings.company
    )
    quarantine_table = StoredTable(
        spark, resolve_output_folder(spark, output_dir) / "click_quarantine"
    )
    quarantine_table.overwrite(
        validated_clicks.filter(col("outcome").isin(*clicks.INCOMPLETE_OUTCOMES))
    )
    return clicks.count_outcomes(validated_clicks, shop.excluded_ids)


def catalog_gaps(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List clicked items that can't be recommended because their catalog entry is empty, incomplete or missing."""
    shop = ShopContext(spark, source, settings)
    return catalog.find_catalog_gaps(
        clicks.filter_complete_clicks(shop.own("search_clicks")),
        shop.own("item_catalog"),
    )


def tied_item_groups(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find groups of items that the model can't distinguish because their features are identical."""
    return catalog.find_tied_item_groups(
        ShopContext(spark, source, settings).item_features
    )


def approx_feature_reach(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct users per item feature, to identify features with low support."""
    shop = ShopContext(spark, source, settings)
    return metrics.estimate_feature_reach(shop.pairs, shop.item_features)


def unknown_requesters(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List users who request recommendations but are unknown to the model, with the signals available for each.

    Use ``fold_in_new_users`` for those with ``clicks``, and ``cold_user_recommendations`` for those with ``filters``.
    """
    shop = ShopContext(spark, source, settings)
    parsed_requests = materialize(
        requests.parse(shop.table("predict_requests")).drop("body")
    )
    users_with_filters = (
        shop.filter_profiles.filter("weight > 0").select("user_id").distinct()
    )
    return requests.unserved_users(
        parsed_requests, shop.known_users, shop.users, users_with_filters
    )
