"""Build, filter and explain recommendations from ranked items.

Throughout this module, ``recent_orders`` holds the distinct recently ordered pairs, and ``item_lookup`` holds one
``description`` per item that is eligible for display.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from shelfrank.functions.vectors import dot, vector_sum
from shelfrank.operators.clicks import PAIR_KEY
from shelfrank.operators.joins import skew_join
from shelfrank.operators.scoring import Exclusion, Scorer, VectorTable
from shelfrank.sources.scratch import materialize


def showable(
    ranked_items: DataFrame,
    recent_orders: DataFrame,
    item_lookup: DataFrame,
    owner_col: str = "user_id",
) -> DataFrame:
    """Drop items that were recently ordered or are not in the lookup, and add descriptions. Ranks keep their gaps."""
    not_recently_ordered = ranked_items.join(
        recent_orders, [owner_col, "item_id"], "left_anti"
    )
    return skew_join(
        not_recently_ordered, item_lookup.select("item_id", "description"), "item_id"
    )


def recommend_prefiltered(
    scorer: Scorer, exclusions: Sequence[Exclusion], item_lookup: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` items, filtering before ranking so that lists are full and ranks have no gaps."""
    return Scorer(scorer.users, scorer.items.only(item_lookup)).top_items(n, exclusions)


def recommend_most_popular(
    interactions: DataFrame, users: DataFrame, n: int
) -> DataFrame:
    """Return ``(user_id, item_rank, item_id, popularity)``: the top ``n`` items by total weight, for every user."""
    popular_items = (
        interactions.groupBy("item_id")
        .agg((-F.sum("weight")).alias("negated"))
        .orderBy("negated", "item_id")
        .limit(n)
        .agg(sort_array(collect_list(struct("negated", "item_id"))).alias("chart"))
    )
    return (
        users.select("user_id", materialize(popular_items).scalar().alias("chart"))
        .select("user_id", posexplode("chart").alias("place", "entry"))
        .selectExpr(
            "user_id",
            "place + 1 AS item_rank",
            "entry.item_id",
            "-entry.negated AS popularity",
        )
    )


def recommend_for_accounts(scorer: Scorer, members: DataFrame, n: int) -> DataFrame:
    """Return ``(customer_id, item_rank, item_id, score, n_users)``: each account's top items by mean member score.

    Scores are linear in the user vector, so each account is scored once, using the sum of its members' vectors.
    Dividing only after ranking keeps ties exact.
    """
    width = scorer.users.width
    account_vectors = materialize(
        skew_join(members, scorer.users.frame, "user_id")
        .groupBy("customer_id")
        .agg(vector_sum("vector", width).alias("vector"), count("*").alias("n_users"))
    )
    return (
        Scorer(VectorTable(account_vectors, "customer_id", width), scorer.items)
        .top_items(n)
        .join(account_vectors.select("customer_id", "n_users"), "customer_id")
        .withColumn("score", col("score") / col("n_users"))
    )


def get_suppressed_recommendations(
    top_items: DataFrame, order_counts: DataFrame, item_lookup: DataFrame
) -> DataFrame:
    """Return the rows of ``top_items`` that :func:`showable` drops, with the ``reason`` and the pair's ``n_orders``."""
    reason = when(col("n_orders").isNotNull(), "recently_ordered").when(
        col("known").isNull(), "not_in_lookup"
    )
    return (
        skew_join(
            top_items,
            item_lookup.select("item_id", lit(True).alias("known")),
            "item_id",
            "left",
        )
        .join(order_counts, PAIR_KEY, "left")
        .select("user_id", "item_rank", "item_id", reason.alias("reason"), "n_orders")
        .filter("reason IS NOT NULL")
        .fillna(0, ["n_orders"])
    )


def collect_item_lists(ranked_items: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``items`` to ``users``: an array of each user's item IDs in rank order, empty if there are none."""
    sorted_item_ids = sort_array(collect_list(struct("item_rank", "item_id")))[
        "item_id"
    ]
    item_lists = ranked_items.groupBy("user_id").agg(sorted_item_ids.alias("items"))
    empty_array = array().cast(item_lists.schema["items"].dataType)
    return users.join(item_lists, "user_id", "left").withColumn(
        "items", coalesce("items", empty_array)
    )


def get_seen_descriptions(clicks: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, description)`` pairs for clicked items, including clicks without a date."""
    clicked_pairs = clicks.filter("user_id IS NOT NULL").select(PAIR_KEY).distinct()
    return (
        skew_join(clicked_pairs, descriptions.distinct(), "item_id")
        .select("user_id", "description")
        .distinct()
    )


def compare_seen_and_recommended(
    seen: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return ``(user_id, description, seen, best_rank)`` for every description that was seen or recommended."""
    recommended_descriptions = recommendations.select(
        "user_id", "description", "item_rank", lit(False).alias("seen")
    )
    return (
        recommended_descriptions.unionByName(
            seen.withColumn("seen", lit(True)), allowMissingColumns=True
        )
        .groupBy("user_id", "description")
        .agg(bool_or("seen").alias("seen"), F.min("item_rank").alias("best_rank"))
    )


def add_top_contributing_feature(
    recommendations: DataFrame, users: DataFrame, item_terms: DataFrame, width: int
) -> DataFrame:
    """Add the ``feature`` that contributes most to each score and its ``contribution``; null if the item has none.

    Args:
        recommendations: Distinct pairs of ``user_id`` and ``item_id``.
        users: ``(user_id, factors)``.
        item_terms: ``(item_id, feature, weight, factors, bias)``: the per-feature terms summed into item vectors.
        width: The length of ``factors``.
    """
    user_factors = users.selectExpr(
        "user_id", "cast(factors AS array<double>) AS taste"
    )
    negated_contribution = -col("weight") * (
        dot("taste", "factors", width) + col("bias")
    )
    top_features = (
        skew_join(
            recommendations.select(PAIR_KEY).join(user_factors, "user_id"),
            item_terms.filter("bias IS NOT NULL"),
            "item_id",
        )
        .groupBy(PAIR_KEY)
        .agg(
            F.min(struct(negated_contribution.alias("negated"), "feature")).alias(
                "best"
            )
        )
        .selectExpr(*PAIR_KEY, "best.feature", "0 - best.negated AS contribution")
    )
    return recommendations.join(top_features, PAIR_KEY, "left")
