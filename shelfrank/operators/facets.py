"""Build user features from search facet selections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfrank.functions.tokens import feature_token


def _extract_facet_choices(facet_clicks: DataFrame) -> DataFrame:
    selections = facet_clicks.filter("facet IS NOT NULL AND choice IS NOT NULL")
    return selections.withColumn("feature", feature_token("facet", "choice"))


def facet_counts(facet_clicks: DataFrame) -> DataFrame:
    """Return ``(user_id, category_id, feature, n_records)``, counting records with a non-null ``n_clicks``."""
    return (
        _extract_facet_choices(facet_clicks)
        .groupBy("user_id", "category_id", "feature")
        .agg(count("n_clicks").alias("n_records"))
    )


def user_features(counts: DataFrame) -> DataFrame:
    """Sum facet counts across categories into ``(user_id, feature, weight)``, without scaling."""
    return (
        counts.filter("user_id IS NOT NULL")
        .groupBy("user_id", "feature")
        .agg(F.sum("n_records").alias("weight"))
    )


def filter_profiles(facet_clicks: DataFrame) -> DataFrame:
    """Combine :func:`facet_counts` and :func:`user_features` in a single aggregation. Supports streaming input."""
    return (
        _extract_facet_choices(facet_clicks)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", "feature")
        .agg(count("n_clicks").alias("weight"))
    )
