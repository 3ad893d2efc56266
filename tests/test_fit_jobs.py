"""Test the training jobs on the sample dataset by recomputing metrics from the saved models by brute force."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from shelfrank import Settings
from shelfrank.plans import datasets_sql, extracts_sql, fits, holdouts_sql
from shelfrank.training import Design, FactorModel
from tests.brute import Scores, group_items_by_user
from tests.support import (
    MODEL_ROWS_SCHEMA,
    assert_same_rows,
    frame,
    rows,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def data(sample_dir):
    split = fetch_sql_rows(
        sample_dir,
        f"SELECT * EXCLUDE item_idx FROM ({datasets_sql.SPLIT_PAIRS}) ORDER BY item_idx",
    )
    users = sorted({row[0] for row in split})
    items = sorted({row[1] for row in split})
    tokens = group_items_by_user(fetch_sql_rows(sample_dir, datasets_sql.ITEM_FEATURES))
    train = [row for row in split if row[-1] == "train"]
    popularity = Counter(item for _, item, weight, _ in train for _ in range(weight))
    popularity_scores = Scores(
        users, items, [np.array([popularity[item] for item in items])] * len(users)
    )
    return SimpleNamespace(
        users=users,
        items=items,
        tokens=tokens,
        features={token for item in items for token in tokens[item]},
        met=group_items_by_user(split),
        train=group_items_by_user(train),
        test=group_items_by_user(row for row in split if row[-1] == "test"),
        trained=sorted({row[0] for row in train}),
        popularity_auc=popularity_scores.mean_auc(group_items_by_user(train)),
    )


@pytest.fixture
def run(spark, sample_dir, data, tmp_path):
    """Return a function that runs a job and returns its rows and the scores of the saved model."""

    def run_job(job):
        result = job(spark, sample_dir, tmp_path).collect()
        return result, Scores.from_model(
            FactorModel.load(spark, tmp_path / "model"), data.users, data.items
        )

    return run_job


def keys(result) -> dict[str, list]:
    return {
        side: sorted(features) for side, features in group_items_by_user(result).items()
    }


def test_hybrid(run, data):
    result, scores = run(fits.fit_hybrid)
    assert keys(result) == {"user": data.users, "item": sorted(data.features)}
    assert (
        scores.mean_auc(data.train) >= 0.9
        and scores.mean_auc(data.test, data.trained) >= 0.72
    )


def test_ids_only(run, data):
    result, scores = run(fits.fit_ids_only)
    assert keys(result) == {"user": data.users, "item": data.items}
    assert scores.mean_auc(data.train) >= data.popularity_auc + 0.1


def test_item_identity(run, data):
    result, scores = run(fits.fit_with_item_identity)
    assert keys(result) == {
        "user": data.users,
        "item": sorted(data.features),
        "item_id": data.items,
    }
    assert (
        scores.mean_auc(data.train) >= 0.95
        and scores.mean_auc(data.test, data.trained) >= 0.65
    )


def test_user_features(run, data, sample_dir):
    result, scores = run(fits.fit_with_user_features)
    profiles = fetch_sql_rows(sample_dir, datasets_sql.USER_FEATURES)
    profiled_users = {user for user, _, _ in profiles}
    assert keys(result) == {
        "user": sorted({feature for _, feature, _ in profiles}),
        "item": sorted(data.features),
    }
    assert (
        scores.mean_auc(data.train, profiled_users) >= 0.85
        and scores.mean_auc(data.test, profiled_users) >= 0.67
    )


def test_least_squares(run, data):
    result, scores = run(fits.fit_least_squares_baseline)
    assert keys(result) == {
        "user": data.trained,
        "item": sorted(set().union(*data.train.values())),
    }
    assert scores.mean_auc(data.train) >= data.popularity_auc + 0.1


def test_warm_start(run, data, sample_dir):
    result, scores = run(fits.fit_warm_start)
    factors_sql = "SELECT 'user', * FROM saved_user_factors UNION ALL SELECT 'item', * FROM saved_feature_factors"
    saved = {row[:2]: row[2:] for row in fetch_sql_rows(sample_dir, factors_sql)}
    required = {("user", user) for user in data.users} | {
        ("item", feature) for feature in data.features
    }
    origins = {
        "kept": saved.keys() - required,
        "new": required - saved.keys(),
        "continued": required & saved.keys(),
    }
    assert sorted(row[:3] for row in result) == sorted(
        (*key, name) for name, key_set in origins.items() for key in key_set
    )
    assert origins["kept"] and all(
        row[3:] == saved[row[:2]] for row in result if row.origin == "kept"
    )
    assert scores.mean_auc(data.train) >= 0.88


def test_learning_curve_continues_after_resume(run, data):
    result, scores = run(fits.fit_resume_after_stop)
    curve = sorted(result)
    n_train = sum(map(len, data.train.values()))
    assert [row[:3] for row in curve] == [
        (epoch, 1 + (epoch > 4), n_train) for epoch in range(1, 11)
    ]
    assert curve[-1][3:] == pytest.approx(
        (scores.mean_auc(data.train), scores.mean_auc(data.test, data.trained))
    )
    assert curve[-1].train_auc > max(0.88, curve[0].train_auc)


def test_fold_in_new_users(spark, run, data, sample_dir, tmp_path):
    result, scores = run(fits.fold_in_new_users)
    saved_users = fetch_sql_rows(sample_dir, "FROM saved_user_factors")
    new_users = sorted(set(data.users) - {row[0] for row in saved_users})
    assert sorted(row[:2] for row in result) == [
        (user, len(data.met[user])) for user in new_users
    ]
    assert scores.mean_auc(data.met, new_users) >= 0.8
    model_df = FactorModel.load(spark, tmp_path / "model").rows
    existing_rows = [
        row
        for row in rows(model_df.select("feature", "factors", "bias"))
        if row[0] not in new_users
    ]
    assert existing_rows == sorted(
        saved_users + fetch_sql_rows(sample_dir, "FROM saved_feature_factors")
    )


def test_cold_start_recommendations_match_user_filters(
    spark, run, data, sample_dir, tmp_path
):
    result, _ = run(fits.cold_user_recommendations)
    model = FactorModel.load(spark, tmp_path / "model")
    known_features = {
        row.feature for row in model.rows.filter("side = 'user'").collect()
    }
    counts = fetch_sql_rows(
        sample_dir,
        f"SELECT user_id, feature, n_records FROM ({extracts_sql.EXTRACT_FACET_COUNTS})",
    )
    cold_rows = [
        row
        for row in counts
        if row[0] not in (None, *data.users) and row[1] in known_features and row[2]
    ]
    design = Design(
        model.design.item_features,
        frame(spark, cold_rows, "user_id string, feature string, weight bigint"),
    )
    filters = group_items_by_user(cold_rows)
    expected = Scores.from_model(
        FactorModel(model.rows, model.n_components, design), filters, data.items
    )
    assert_same_rows(result, expected.ranked_rows(10))
    assert (
        np.mean(
            [
                bool(set(filters[row.user_id]) & set(data.tokens[row.item_id]))
                for row in result
            ]
        )
        >= 0.25
    )


def test_backtest(run, data, sample_dir):
    result, scores = run(fits.backtest_by_time)
    train_pairs = {
        row[1:3]
        for row in fetch_sql_rows(sample_dir, holdouts_sql.SPLIT_BY_TIME)
        if row[-1] == "TRAIN"
    }
    holdout = {
        user: [item for item in items if (user, item) not in train_pairs]
        for user, items in data.met.items()
    }
    expected = [
        (user, len(data.met[user]) - len(items), len(items), scores.auc(user, items))
        for user, items in holdout.items()
        if 0 < len(items) < len(data.met[user])
    ]
    assert_same_rows(result, expected)
    assert np.mean([row.auc for row in result]) >= 0.72


@pytest.mark.parametrize("sign, promoted", [(-1, True), (1, False)])
def test_only_a_clearly_better_model_is_promoted(
    spark, data, sample_dir, tmp_path, sign, promoted
):
    eval_users = data.users[:30]
    # The incumbent memorizes these users' test pairs, giving AUC 1, or AUC 0 when sign is -1.
    incumbent_rows = [
        ("user", user, [sign * (user == other) for other in eval_users], 0)
        for user in eval_users
    ]
    incumbent_rows += [
        ("item", item, [int(item in data.test[u]) for u in eval_users], 0)
        for item in data.items
    ]
    incumbent = FactorModel(frame(spark, incumbent_rows, MODEL_ROWS_SCHEMA), 30).save(
        tmp_path / "incumbent"
    )
    settings = Settings(model_dir=str(tmp_path / "incumbent"))
    decision = fits.promote_better_model(spark, sample_dir, tmp_path, settings).first()

    serving_model = FactorModel.load(spark, tmp_path / "model")
    auc = Scores.from_model(serving_model, eval_users, data.items).mean_auc(
        data.test, eval_users
    )
    assert (decision.n_users, decision.incumbent_auc, decision.promoted) == (
        30,
        max(sign, 0),
        promoted,
    )
    assert auc == pytest.approx(decision.challenger_auc if promoted else 1)
    assert (serving_model.n_components != incumbent.n_components) == promoted
