"""Approximate jobs stay within tolerance of the exact results."""

import numpy as np
import pytest

from shelfrank.operators import search
from shelfrank.plans import audits, scores
from shelfrank.plans.datasets_sql import INTERACTIONS, ITEM_FEATURES
from shelfrank.plans.evaluation_sql import USER_AUC
from shelfrank.plans.scores_sql import ITEM_VECTORS
from tests.brute import Scores, group_items_by_user
from tests.support import assert_same_rows, frame, rows, make_scorer, fetch_sql_rows


def assert_high_top_n_recall(
    actual: list[tuple], ground_truth: Scores, n: int, without_self: bool = False
) -> None:
    items_by_query = group_items_by_user((query, item) for query, _, item, _ in actual)
    assert all(len(set(items_by_query[query])) == n for query in ground_truth.users)
    for query, rank, item, score in actual:
        assert items_by_query[query][rank - 1] == item and score == pytest.approx(
            ground_truth.score(query, item), abs=1e-9
        )
        assert (
            score
            <= ground_truth.score(query, items_by_query[query][max(rank - 2, 0)]) + 1e-9
        )
        assert not (without_self and item == query)
    cutoff_scores = {
        query: ground_truth.score(
            query, ground_truth.top(query, n, [query] * without_self)[-1]
        )
        for query in ground_truth.users
    }
    assert (
        np.mean([score >= cutoff_scores[query] - 1e-9 for query, _, _, score in actual])
        >= 0.95
    )


def test_approx_top_items_has_high_recall(spark, sample_dir):
    user_vectors = {
        user: [*factors, bias, 1]
        for user, factors, bias in fetch_sql_rows(sample_dir, "FROM saved_user_factors")
    }
    clicked_items = fetch_sql_rows(
        sample_dir,
        f"SELECT item_id, factors, bias FROM ({ITEM_VECTORS}) WHERE interacted",
    )
    ground_truth = Scores.from_vectors(
        user_vectors,
        {item: [*factors, 1, bias] for item, factors, bias in clicked_items},
    )
    assert_high_top_n_recall(
        rows(scores.approx_top_items(spark, sample_dir)), ground_truth, 10
    )


def test_approx_similar_items_has_high_recall(spark, sample_dir):
    vectors = fetch_sql_rows(
        sample_dir, f"SELECT item_id, factors FROM ({ITEM_VECTORS})"
    )
    unit_vectors = {
        item: np.array(factors) / np.linalg.norm(factors)
        for item, factors in vectors
        if any(factors)
    }
    actual = rows(scores.approx_similar_items(spark, sample_dir))
    assert_high_top_n_recall(
        actual, Scores.from_vectors(unit_vectors, unit_vectors), 10, without_self=True
    )


def test_search_has_high_recall_on_unclustered_data_and_is_independent_of_block_size(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    user_vectors = {f"u{i}": list(rng.integers(-99, 99, 12) / 64) for i in range(150)}
    duplicate_vector = list(rng.integers(-99, 99, 12) / 64)
    item_vectors = {
        f"i{i}": (
            duplicate_vector if i % 3 == 0 else list(rng.integers(-99, 99, 12) / 64)
        )
        for i in range(600)
    }
    scorer = make_scorer(spark, user_vectors, item_vectors, 12)
    actual = rows(search.approximate_top_items(scorer, 5))
    assert_high_top_n_recall(actual, Scores.from_vectors(user_vectors, item_vectors), 5)

    monkeypatch.setattr(search, "VECTORS_PER_CELL_BLOCK", 10)
    assert rows(search.approximate_top_items(scorer, 5)) == actual


def test_returns_all_candidates_when_fewer_than_requested(spark):
    factors = {"a": [3, 4], "b": [6, 8], "c": [-1, 0], "zero": [0, 0]}
    items_df = frame(spark, factors.items(), "item_id string, factors array<double>")
    assert_same_rows(
        search.find_similar_items(items_df, 2, 10).filter("item_id = 'b'"),
        [("b", 1, "a", 1.0), ("b", 2, "c", -0.6)],
    )


def test_approx_feature_reach_is_within_tolerance(spark, messy_dir):
    exact_sql = f"""
    SELECT feature, count(DISTINCT item_id), count(user_id), count(DISTINCT user_id)
    FROM ({ITEM_FEATURES}) LEFT JOIN ({INTERACTIONS}) USING (item_id)
    GROUP BY feature
    """
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.02))
        for row in sorted(fetch_sql_rows(messy_dir, exact_sql))
    ]
    assert rows(audits.approx_feature_reach(spark, messy_dir)) == expected
