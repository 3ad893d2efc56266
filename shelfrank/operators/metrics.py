"""Precision, personalization and other recommendation metrics. AUC is implemented in a separate module."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from shelfrank.operators.auc import user_auc
from shelfrank.operators.clicks import PAIR_KEY
from shelfrank.operators.joins import skew_join
from shelfrank.operators.scoring import Exclusion, Scorer
from shelfrank.sources.scratch import materialize

# Scores above the threshold count as predicted interactions. Precision is evaluated on K items per user.
SCORE_THRESHOLD = 1.0
PRECISION_K = 5

# Minimum interaction counts for the regular and heavy user segments.
REGULAR_USER_ITEMS = 10
HEAVY_USER_ITEMS = 100

# HyperLogLog with 2 ** 14 registers estimates distinct counts with a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def threshold_precision(
    scorer: Scorer,
    test: DataFrame,
    k: int = PRECISION_K,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Compute the fraction of each user's first ``k`` test items, by ``position``, that score above ``threshold``.

    Unlike :func:`precision_at_k`, this evaluates absolute scores rather than a ranking.
    """
    return _fraction_above_threshold(
        scorer.score_pairs(_first_k_pairs_per_user(test, k).select(PAIR_KEY)), threshold
    )


def _first_k_pairs_per_user(test: DataFrame, k: int) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("position"))
    return test.withColumn("place", row_number).filter(col("place") <= k)


def _fraction_above_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    return (
        scored.groupBy("user_id")
        .agg(
            count("score").cast("int").alias("n_checked"),
            count_if(col("score") > threshold).cast("int").alias("n_above"),
        )
        .filter("n_checked > 0")
        .withColumn("threshold_precision", try_divide("n_above", "n_checked"))
    )


def precision_at_k(
    scorer: Scorer,
    test: DataFrame,
    k: int = PRECISION_K,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return ``(user_id, n_test, n_hits, precision)``: the test items in each user's top ``k``, divided by ``k``.

    Pairs in ``exclude``, usually the training pairs, are removed from the ranking; otherwise they count as misses.
    """
    hits = (
        scorer.top_items(k, [] if exclude is None else [Exclusion(exclude)])
        .join(test.select(*PAIR_KEY, lit(True).alias("hit")), PAIR_KEY, "left")
        .groupBy("user_id")
        .agg(count("hit").cast("int").alias("n_hits"))
    )
    return (
        test.groupBy("user_id")
        .agg(count("*").alias("n_test"))
        .join(hits, "user_id")
        .withColumn("precision", col("n_hits") / k)
    )


def precision_recall_curve(
    top_items: DataFrame, test: DataFrame, max_k: int
) -> DataFrame:
    """Compute mean ``precision``, ``recall`` and ``hit_rate`` at each cutoff ``k`` up to ``max_k``.

    Only test users who appear in ``top_items`` are included.
    """
    test_counts = test.groupBy("user_id").agg(count("*").alias("n_test"))
    hit_ranks = (
        top_items.join(test.select(*PAIR_KEY, lit(True).alias("hit")), PAIR_KEY, "left")
        .groupBy("user_id")
        .agg(collect_list(when(col("hit"), col("item_rank"))).alias("ranks"))
    )
    return (
        test_counts.join(hit_ranks, "user_id")
        .withColumn("k", explode(sequence(lit(1), lit(max_k))))
        .withColumn("n_hits", expr("size(filter(ranks, place -> place <= k))"))
        .groupBy("k")
        .agg(
            count("*").alias("n_users"),
            expr("avg(n_hits / k)").alias("precision"),
            expr("avg(n_hits / n_test)").alias("recall"),
            expr("avg(int(n_hits > 0))").alias("hit_rate"),
        )
    )


def compare_models(incumbent: Scorer, challenger: Scorer, test: DataFrame) -> DataFrame:
    """Return one row with each model's mean AUC over their common users, and the mean gain with its standard error."""
    scorers = incumbent.for_users(challenger.users.frame), challenger.for_users(
        incumbent.users.frame
    )
    incumbent_aucs, challenger_aucs = (
        user_auc(scorer, test).filter("auc IS NOT NULL") for scorer in scorers
    )
    return (
        incumbent_aucs.selectExpr("user_id", "auc AS old")
        .join(challenger_aucs.selectExpr("user_id", "auc AS new"), "user_id")
        .selectExpr(
            "count(*) AS n_users",
            "avg(old) AS incumbent_auc",
            "avg(new) AS challenger_auc",
            "avg(new - old) AS gain",
            "stddev(new - old) / sqrt(count(*)) AS standard_error",
        )
    )


def summarize_evaluation(
    scorer: Scorer, test: DataFrame, k: int = PRECISION_K
) -> DataFrame:
    """Return one row with ``n_users``, ``n_auc_users``, and ``auc`` and ``threshold_precision`` averaged over users."""
    scored = materialize(
        scorer.score_pairs(test.select(*PAIR_KEY, "position")).filter(
            "score IS NOT NULL"
        )
    )
    precision = _fraction_above_threshold(
        _first_k_pairs_per_user(scored, k), SCORE_THRESHOLD
    )
    user_metrics = user_auc(scorer, scored, has_scores=True).unionByName(
        precision, allowMissingColumns=True
    )
    return user_metrics.agg(
        count("threshold_precision").alias("n_users"),
        count("auc").alias("n_auc_users"),
        avg("auc").alias("auc"),
        avg("threshold_precision").alias("threshold_precision"),
    )


def personalization_index_cosine(
    top_items: DataFrame, item_index: DataFrame
) -> DataFrame:
    """Compute personalization from the cosine similarity of users' item index vectors, as a single row.

    The metric is ``1 - (sum of pairwise similarities) / n_users ** 2``. For ``n`` unit vectors that sum equals
    ``(norm(sum of vectors) ** 2 - n) / 2``, so no pairwise comparison is needed. The value depends on how items are
    indexed and always exceeds 0.5; :func:`personalization_overlap` has neither limitation.
    """
    item_idx = col("item_idx").cast("double")
    norm = sqrt(F.sum(item_idx * item_idx).over(Window.partitionBy("user_id")))
    return (
        skew_join(top_items, item_index, "item_id")
        .withColumn("unit", try_divide(item_idx, norm))
        .groupBy("item_rank")
        .agg(
            F.sum("unit").alias("total"),
            count("unit").alias("n_non_zero"),
            count("*").alias("n_lists"),
        )
        .agg(
            coalesce(F.max("n_lists"), lit(0)).alias("n_users"),
            expr(
                "if(max(n_non_zero) > 1, sum(total * total) - max(n_non_zero), 0) / 2"
            ).alias("cosines"),
        )
        .selectExpr(
            "n_users",
            "1 - try_divide(greatest(cosines, 0), pow(n_users, 2)) AS personalization",
        )
    )


def personalization_overlap(top_items: DataFrame) -> DataFrame:
    """Compute personalization as 1 minus the mean pairwise overlap of users' equal-length lists, as a single row.

    An item in ``c`` lists is shared by ``c * (c - 1)`` ordered pairs of users, so per-item counts are sufficient.
    """
    return (
        top_items.groupBy("item_id")
        .agg(
            count("*").cast("double").alias("n_lists"),
            count_if(col("item_rank") == 1).alias("n_first"),
        )
        .agg(
            coalesce(F.sum("n_first"), lit(0)).alias("n_users"),
            count("*").alias("n_items"),
            expr("sum(n_lists * (n_lists - 1))").alias("shared"),
            F.sum("n_lists").alias("listed"),
        )
        .selectExpr(
            "n_users",
            "n_items",
            "1 - try_divide(shared, listed * (n_users - 1)) AS personalization",
        )
    )


def compare_by_activity(aucs: DataFrame, interactions: DataFrame) -> DataFrame:
    """Compute mean ``model_auc`` and ``popularity_auc`` for light, regular and heavy users, plus an ``all`` rollup."""
    n_items = count("*")
    segment = when(n_items >= HEAVY_USER_ITEMS, "heavy").when(
        n_items >= REGULAR_USER_ITEMS, "regular"
    )
    user_segments = interactions.groupBy("user_id").agg(
        segment.otherwise("light").alias("band")
    )
    return (
        aucs.filter("model_auc IS NOT NULL")
        .join(user_segments, "user_id")
        .rollup("band")
        .agg(
            count("*").alias("n_users"),
            avg("model_auc").alias("model_auc"),
            avg("popularity_auc").alias("popularity_auc"),
            count_if(col("model_auc") > col("popularity_auc")).alias("n_model_better"),
        )
        .fillna({"band": "all"})
    )


def compute_item_exposure(
    interactions: DataFrame, top_items: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Count each item's users and its appearances in the unfiltered ``top_items`` and filtered ``recommendations``.

    Also returns the item's best rank in ``recommendations`` and its share of all recommendations.
    """
    user_counts = interactions.groupBy("item_id").agg(count("*").alias("n_users"))
    top_counts = top_items.groupBy("item_id").agg(count("*").alias("n_top"))
    exposure = materialize(
        recommendations.groupBy("item_id").agg(
            count("*").alias("n_recommended"), F.min("item_rank").alias("best_rank")
        )
    )
    return (
        user_counts.join(top_counts, "item_id", "left")
        .join(exposure, "item_id", "left")
        .fillna(0, ["n_top", "n_recommended"])
        .withColumn(
            "share",
            try_divide("n_recommended", exposure.agg(F.sum("n_recommended")).scalar()),
        )
    )


def count_purchase_hits(
    purchases: DataFrame, account_users: DataFrame, top_items: DataFrame
) -> DataFrame:
    """Count, per account, the purchased items that were recommended to at least one of its users.

    Args:
        purchases: Distinct ``(customer_id, item_id)`` pairs.
        account_users: Distinct ``(customer_id, user_id)`` pairs for users known to the model.
        top_items: Unfiltered recommendation lists for those users.
    """
    recommended = (
        skew_join(account_users, top_items, "user_id")
        .select("customer_id", "item_id", lit(True).alias("hit"))
        .distinct()
    )
    return (
        purchases.join(recommended, ["customer_id", "item_id"], "left")
        .groupBy("customer_id")
        .agg(count("*").alias("n_ordered"), count("hit").alias("n_hits"))
        .join(
            account_users.groupBy("customer_id").agg(count("*").alias("n_users")),
            "customer_id",
            "left",
        )
        .fillna(0, ["n_users"])
        .selectExpr(
            "customer_id",
            "n_users",
            "n_ordered",
            "n_hits",
            "n_hits / n_ordered AS hit_rate",
        )
    )


def estimate_feature_reach(
    interactions: DataFrame, item_features: DataFrame
) -> DataFrame:
    """Compute exact item and interaction counts and an approximate distinct user count for each feature.

    HyperLogLog sketches of users are built once per item and merged per feature, which avoids the fan-out of joining
    interactions to item features. User ids are hashed first because sketches ignore empty strings.
    """
    item_sketches = interactions.groupBy("item_id").agg(
        count("*").alias("n_pairs"),
        hll_sketch_agg(xxhash64("user_id"), _SKETCH_PRECISION).alias("users"),
    )
    return (
        skew_join(item_features, item_sketches, "item_id", "left")
        .groupBy("feature")
        .agg(
            count("*").alias("n_items"),
            coalesce(F.sum("n_pairs"), lit(0)).alias("n_pairs"),
            hll_sketch_estimate(hll_union_agg("users")).alias("n_users"),
        )
    )
