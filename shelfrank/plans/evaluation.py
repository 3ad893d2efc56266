"""Jobs that evaluate the production model on the standard split and against orders."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import auc, matrices, metrics, orders, splits
from shelfrank.operators.joins import skew_join
from shelfrank.plans.shop import Holdout, ShopContext
from shelfrank.settings import DEFAULT_SETTINGS, Settings
from shelfrank.sources import SourceLike
from shelfrank.sources.scratch import materialize


def evaluate_saved_model(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    k: int = metrics.PRECISION_K,
) -> DataFrame:
    """Report mean AUC and mean threshold precision over known users with test pairs."""
    shop = ShopContext(spark, source, settings)
    return metrics.summarize_evaluation(shop.holdout_scorer, shop.holdout.test, k)


def user_auc(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute per-user AUC, treating test items as positives and all others, including train items, as negatives."""
    shop = ShopContext(spark, source, settings)
    return auc.user_auc(shop.holdout_scorer, shop.holdout.test)


def approx_auc(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate mean AUC over all users and test pairs, using a sample of items for each user's comparisons."""
    shop = ShopContext(spark, source, settings)
    return auc.estimated_user_auc(
        shop.holdout_scorer, shop.holdout.test, settings.seed
    ).selectExpr(
        "count(*) AS n_users",
        "ifnull(sum(n_pos), 0) AS n_test",
        "if(count(auc) > 0, least(1D, greatest(0D, avg(auc))), NULL) AS auc",
    )


def evaluate_unseen(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    k: int = metrics.PRECISION_K,
) -> DataFrame:
    """Compute each user's AUC and precision at ``k``, excluding their train items from the ranking."""
    shop = ShopContext(spark, source, settings)
    scorer = shop.holdout_scorer
    holdout = shop.holdout
    precision = metrics.precision_at_k(scorer, holdout.test, k, exclude=holdout.train)
    return auc.user_auc(scorer, holdout.test, exclude=holdout.train).join(
        precision.selectExpr("user_id", f"precision AS precision_at_{k}"), "user_id"
    )


def threshold_precision(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    k: int = metrics.PRECISION_K,
) -> DataFrame:
    """Compute the fraction of each user's ``k`` oldest test items that score above 1."""
    shop = ShopContext(spark, source, settings)
    return metrics.threshold_precision(shop.holdout_scorer, shop.holdout.test, k)


def precision_at_five(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    k: int = metrics.PRECISION_K,
) -> DataFrame:
    """Compute per-user precision at ``k`` (5 by default). Hyperparameter tuning maximizes its mean."""
    shop = ShopContext(spark, source, settings)
    precision = metrics.precision_at_k(shop.holdout_scorer, shop.holdout.test, k)
    return precision.withColumnRenamed("precision", f"precision_at_{k}")


def precision_recall_curve(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute mean precision, recall and hit rate at each cutoff up to the recommendation list length."""
    shop = ShopContext(spark, source, settings)
    top_items = shop.holdout_scorer.top_items(settings.list_length)
    return metrics.precision_recall_curve(
        top_items, shop.holdout.test, settings.list_length
    )


def personalization_index_cosine(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score personalization by pairwise cosine similarity of the evaluated users' recommended item indices."""
    shop = ShopContext(spark, source, settings)
    item_index = matrices.build_item_index(shop.items)
    return metrics.personalization_index_cosine(
        _top_items_for_evaluated_users(shop, item_index), item_index
    )


def personalization_overlap(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score personalization by overlap of the evaluated users' recommendations: 0 if identical, 1 if disjoint."""
    shop = ShopContext(spark, source, settings)
    return metrics.personalization_overlap(
        _top_items_for_evaluated_users(shop, shop.items)
    )


def _top_items_for_evaluated_users(shop: ShopContext, items: DataFrame) -> DataFrame:
    # The standard split holds out at least one pair per user, so use all users and skip computing the split.
    scorer = shop.saved_model.scorer(items=items.select("item_id")).for_users(
        shop.users
    )
    return scorer.top_items(shop.settings.list_length)


def item_popularity(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the popularity baseline's scores: each item's total weight and user count in the test and train sets."""
    return splits.compute_split_totals(
        ShopContext(spark, source, settings).weighted_split, "item_id"
    ).selectExpr(
        "item_id",
        "test_weight",
        "train_weight",
        "n_test AS n_test_users",
        "n_train AS n_train_users",
    )


def popularity_auc(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute per-user AUC for the baseline that ranks items by popularity alone.

    Test set popularity leaks the labels, so train set popularity is the fair baseline for a model to beat.
    """
    holdout = Holdout(ShopContext(spark, source, settings).weighted_split)
    popularity = splits.compute_split_totals(holdout.pairs, "item_id").selectExpr(
        "item_id",
        "test_weight AS auc_test_popularity",
        "train_weight AS auc_train_popularity",
    )
    return auc.shared_ranking_auc(popularity, holdout.test)


def model_vs_popularity(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the model's AUC with the train set popularity baseline for light, regular and heavy users."""
    shop = ShopContext(spark, source, settings)
    holdout = Holdout(shop.weighted_split)
    popularity = splits.compute_split_totals(holdout.pairs, "item_id").selectExpr(
        "item_id", "train_weight AS popularity_auc"
    )
    model_auc = auc.user_auc(shop.saved_model.scorer(items=holdout.items), holdout.test)
    auc_comparison = auc.shared_ranking_auc(popularity, holdout.test).join(
        model_auc.selectExpr("user_id", "auc AS model_auc"), "user_id"
    )
    return metrics.compare_by_activity(auc_comparison, holdout.pairs)


def item_exposure(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare how often each item is recommended with how often it is clicked, to detect exposure concentration."""
    shop = ShopContext(spark, source, settings)
    top_items = materialize(shop.scorer.top_items(settings.list_length))
    return metrics.compute_item_exposure(
        shop.pairs, top_items, shop.showable(top_items)
    )


def purchase_kpi(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 3,
) -> DataFrame:
    """Compute the fraction of each account's recently ordered items that appear in its users' top items.

    Recommendations are left unfiltered because the recent orders filter would remove every hit.
    """
    shop = ShopContext(spark, source, settings)
    order_lines = orders.filter_placed_between(
        shop.own("order_lines"), settings.days_ago(days)
    )
    ordered_items = materialize(orders.get_account_items(order_lines))
    active_accounts = ordered_items.select("customer_id").distinct()
    members = skew_join(
        skew_join(shop.members, active_accounts, "customer_id"),
        shop.known_users,
        "user_id",
    )
    return metrics.count_purchase_hits(
        ordered_items,
        members,
        shop.scorer.for_users(members).top_items(settings.list_length),
    )
