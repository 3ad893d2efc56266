"""Jobs that fit and save models. Unless noted otherwise, they use the standard split's train set."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from shelfrank.operators.auc import user_auc
from shelfrank.operators.catalog import drop_excluded_items
from shelfrank.operators.clicks import PAIR_KEY
from shelfrank.operators.joins import skew_join
from shelfrank.operators.metrics import compare_models
from shelfrank.plans.holdouts import split_by_time
from shelfrank.plans.shop import Holdout, ShopContext
from shelfrank.settings import DEFAULT_SETTINGS, Settings
from shelfrank.sources import SourceLike, StoredTable
from shelfrank.sources.paths import PathLike, SharedPath
from shelfrank.sources.scratch import materialize, resolve_output_folder
from shelfrank.training.least_squares import fit_least_squares
from shelfrank.training.model import ROW_COLUMNS, ROW_KEY, Design, FactorModel
from shelfrank.training.params import Params, get_latest_row
from shelfrank.training.progress import ResumableFit
from shelfrank.training.warp import fold_in_users

# A challenger replaces the production model if its AUC gain exceeds this many standard errors.
CLEAR_GAIN = 2.0

FOLD_IN_EPOCHS = 10


def resolve_model_folder(
    spark: SparkSession, output_dir: PathLike | None
) -> SharedPath:
    """Return the folder where a job saves its model."""
    return resolve_output_folder(spark, output_dir) / "model"


def _fit_and_save(
    shop: ShopContext, holdout: Holdout, design: Design, output_dir: PathLike | None
) -> FactorModel:
    model = holdout.trainer(design).fit(shop.params, shop.settings.seed)
    return model.save(resolve_model_folder(shop.spark, output_dir))


def _build_design_with_user_features(shop: ShopContext) -> Design:
    return replace(
        shop.hybrid_design,
        user_features=materialize(shop.user_features(shop.holdout.users)),
    )


def _get_warm_start_params(shop: ShopContext, epochs: int) -> Params:
    n_components = shop.saved_model.n_components or shop.params.no_components
    return replace(shop.params, epochs=epochs, no_components=n_components)


def fit_hybrid(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the main hybrid model on user IDs and item catalog features, and return its embedding rows."""
    shop = ShopContext(spark, source, settings)
    model = shop.hybrid_trainer.fit(shop.params, settings.seed)
    return model.save(resolve_model_folder(spark, output_dir)).rows.select(ROW_COLUMNS)


def fit_ids_only(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the ranking model on user and item IDs only, as the hyperparameter search does."""
    shop = ShopContext(spark, source, settings)
    return _fit_and_save(shop, shop.holdout, Design(), output_dir).rows.select(
        ROW_COLUMNS
    )


def fit_with_user_features(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the ranking model, representing users only by their search filters and items by their catalog features."""
    shop = ShopContext(spark, source, settings)
    return _fit_and_save(
        shop, shop.holdout, _build_design_with_user_features(shop), output_dir
    ).rows.select(ROW_COLUMNS)


def fit_with_item_identity(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the hybrid model with an identity feature per item, to break ties between items with identical features."""
    shop = ShopContext(spark, source, settings)
    design = replace(shop.hybrid_design, item_identity=True)
    return _fit_and_save(shop, shop.holdout, design, output_dir).rows.select(
        ROW_COLUMNS
    )


def fit_warm_start(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    epochs: int = 10,
) -> DataFrame:
    """Warm-start from the production model, train on current data and save the result as a new model.

    ``origin`` marks each row as ``continued``, ``new`` or ``kept`` (unchanged because it has no training data).
    """
    shop = ShopContext(spark, source, settings)
    saved_model = shop.saved_model
    trainer = shop.hybrid_trainer
    model = trainer.fit(
        _get_warm_start_params(shop, epochs), settings.seed, start=saved_model
    )
    origin = (
        when(col("saved").isNull(), "new")
        .when(col("needed"), "continued")
        .otherwise("kept")
    )
    return (
        model.save(resolve_model_folder(spark, output_dir))
        .rows.join(
            saved_model.rows.select(*ROW_KEY, lit(True).alias("saved")), ROW_KEY, "left"
        )
        .join(trainer.row_keys().withColumn("needed", lit(True)), ROW_KEY, "left")
        .select(*ROW_KEY, origin.alias("origin"), "factors", "bias")
    )


def fit_resume_after_stop(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    epochs: int = 10,
    stop_after: int = 4,
) -> DataFrame:
    """Fit the hybrid model in two runs, resuming from the first run's checkpoint, and return the learning curve.

    The first run stops after epoch ``stop_after``. After a real interruption, rerunning the job on the same folder
    resumes from the last checkpointed epoch in the same way.
    """
    shop = ShopContext(spark, source, settings)
    folder = resolve_output_folder(spark, output_dir)
    trainer = shop.hybrid_trainer
    params = replace(shop.params, epochs=epochs)
    ResumableFit(trainer, params, settings.seed, folder / "progress").run(stop_after)
    resumed_fit = ResumableFit(trainer, params, settings.seed, folder / "progress")
    resumed_fit.run().save(resolve_model_folder(spark, folder))
    return resumed_fit.learning_curve(shop.holdout.pairs)


def fit_least_squares_baseline(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a confidence-weighted least-squares model, as a cheaper baseline for the ranking model."""
    train = materialize(
        ShopContext(spark, source, settings).weighted_split.filter("split = 'train'")
    )
    model = fit_least_squares(train, seed=settings.seed).save(
        resolve_model_folder(spark, output_dir)
    )
    return model.rows.select(*ROW_KEY, "factors")


def fold_in_new_users(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    epochs: int = FOLD_IN_EPOCHS,
) -> DataFrame:
    """Learn embeddings for users missing from the production model, using all their clicks, and save an updated copy."""
    model, new_user_pairs = fold_in_and_save(
        ShopContext(spark, source, settings),
        resolve_model_folder(spark, output_dir),
        epochs,
    )
    user_factors = model.rows.filter("side = 'user'").selectExpr(
        "feature AS user_id", "factors", "bias"
    )
    return (
        new_user_pairs.groupBy("user_id")
        .agg(count("*").alias("n_items"))
        .join(user_factors, "user_id")
    )


def fold_in_and_save(
    shop: ShopContext, folder: SharedPath, epochs: int = FOLD_IN_EPOCHS
) -> tuple[FactorModel, DataFrame]:
    """Save a copy of the production model with new users folded in. Return the copy and the new users' pairs."""
    saved_model = shop.saved_model
    all_pairs = materialize(shop.pairs.select(PAIR_KEY))
    new_user_pairs = materialize(
        skew_join(all_pairs, shop.known_users, "user_id", "left_anti")
    )
    items = materialize(all_pairs.select("item_id").distinct())
    new_user_rows = fold_in_users(
        saved_model,
        new_user_pairs,
        items,
        _get_warm_start_params(shop, epochs),
        shop.settings.seed,
    )
    return (
        replace(
            saved_model,
            rows=saved_model.rows.unionByName(new_user_rows, allowMissingColumns=True),
        ).save(folder),
        new_user_pairs,
    )


def cold_user_recommendations(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the model with user features and recommend items to cold-start users (search filter usage but no clicks)."""
    shop = ShopContext(spark, source, settings)
    model = fit_for_cold_users(shop, resolve_model_folder(spark, output_dir))
    return model.scorer(items=shop.holdout.items).top_items(settings.list_length)


def fit_for_cold_users(shop: ShopContext, folder: SharedPath) -> FactorModel:
    """Fit and save the model with user features. Return a copy set up to score users with filter usage but no clicks."""
    model = (
        shop.holdout.trainer(_build_design_with_user_features(shop))
        .fit(shop.params, shop.settings.seed)
        .save(folder)
    )
    cold_user_features = skew_join(
        shop.filter_profiles.filter("weight > 0"),
        shop.holdout.users,
        "user_id",
        "left_anti",
    )
    matched_features = skew_join(
        cold_user_features, model.rows.filter("side = 'user'"), "feature", "left_semi"
    )
    return replace(
        model, design=replace(model.design, user_features=materialize(matched_features))
    )


def backtest_by_time(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the hybrid model on the earliest 80% of clicks and compute per-user AUC on the remainder."""
    shop = ShopContext(spark, source, settings)
    split_label = when(bool_or(col("split") == "TRAIN"), "train").otherwise("test")
    pairs = (
        split_by_time(spark, source, settings)
        .groupBy(PAIR_KEY)
        .agg(split_label.alias("split"))
    )
    holdout = Holdout(drop_excluded_items(pairs, shop.excluded_ids))
    model = _fit_and_save(shop, holdout, shop.hybrid_design, output_dir)
    train_counts = holdout.train.groupBy("user_id").agg(count("*").alias("n_train"))
    auc_by_user = user_auc(model.scorer(items=holdout.items), holdout.test)
    return train_counts.join(
        auc_by_user.selectExpr("user_id", "n_pos AS n_test", "auc"), "user_id"
    )


def promote_better_model(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Retrain the hybrid model and save it only if it significantly outperforms the production model on the test set.

    Otherwise the production model is saved, so the output folder always holds the model to serve. If the production
    model was trained on the current test pairs, that leakage biases the comparison toward keeping it.
    """
    shop = ShopContext(spark, source, settings)
    folder = resolve_output_folder(spark, output_dir)
    trainer = shop.hybrid_trainer
    challenger = trainer.fit(shop.params, settings.seed)
    comparison = compare_models(
        shop.holdout_scorer, challenger.scorer(items=trainer.items), shop.holdout.test
    )
    is_significant = coalesce(
        col("gain") > CLEAR_GAIN * col("standard_error"), lit(False)
    )
    decision = materialize(comparison.withColumn("promoted", is_significant))
    (challenger if decision.first().promoted else shop.saved_model).save(
        resolve_model_folder(spark, folder)
    )
    return StoredTable(spark, folder / "promotion").overwrite(decision)


def publish_model(
    spark: SparkSession,
    source: SourceLike,
    output_dir: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Save the production model to a self-contained folder, reload it and return a summary of its contents."""
    shop = ShopContext(spark, source, settings)
    latest_params = get_latest_row(shop.tuned_params)
    params = (
        {**latest_params.asDict(), "tuned_at": latest_params.tuned_at.isoformat()}
        if latest_params
        else {}
    )
    model = replace(shop.saved_model, params=shop.saved_model.params or params)
    return model.save(resolve_model_folder(spark, output_dir)).summary()
