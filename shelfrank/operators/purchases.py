"""Implicit feedback from retail purchases and returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit


def build_purchase_interactions(purchase_lines: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, weight)`` with the net quantity as the weight.

    A fully returned purchase still signals interest and gets weight 1. Pairs with more returns than
    purchases are dropped.
    """
    return (
        purchase_lines.filter("user_id IS NOT NULL AND item_id IS NOT NULL")
        .groupBy("user_id", "item_id")
        .agg(coalesce(F.sum("quantity"), lit(0)).alias("net"))
        .filter("net >= 0")
        .select("user_id", "item_id", greatest("net", lit(1)).alias("weight"))
    )


def get_product_descriptions(purchase_lines: DataFrame) -> DataFrame:
    """Return the distinct ``(item_id, description)`` pairs."""
    return purchase_lines.select("item_id", "description").distinct()
