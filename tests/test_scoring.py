"""Test that tiled scoring and its metrics match a full score matrix, regardless of partitioning."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.kernels.scoring import best_candidates, compute_auc_points
from shelfrank.operators import metrics, scoring, tiles
from shelfrank.operators.scoring import Exclusion
from tests.brute import Scores, group_items_by_user
from tests.support import (
    PAIRS_SCHEMA,
    make_arrow_table,
    assert_same_rows,
    frame,
    rows,
    make_scorer,
)


@pytest.fixture(scope="module")
def vectors() -> tuple[dict, dict]:
    """Return user and item vectors of small integers to produce many ties; a third of the item vectors are zero."""
    rng = random.Random(5)

    def random_vector() -> list[float]:
        return [float(rng.randint(-2, 2)) for _ in range(3)]

    users = {"": [0.0] * 3, **{f"u{i}": random_vector() for i in range(60)}}
    item_ids = ["", "�", "😀", *map(str, range(297))]
    return users, {
        item: [0.0] * 3 if i % 3 == 0 else random_vector()
        for i, item in enumerate(item_ids)
    }


@pytest.fixture(scope="module")
def pairs(vectors) -> tuple[list, list]:
    """Return test and train pairs. ``u0`` has all items as positives, and ``u1`` has interacted with nearly all."""
    rng, (users, items) = random.Random(6), vectors
    split_sizes = {"u0": (300, 0), "u1": (120, 177), "u2": (0, 4), "stranger": (2, 2)}
    test, train = [], []
    for user in [*users, "stranger"]:
        n_test, n_train = split_sizes.get(
            user, (rng.randint(1, 20), rng.randint(0, 20))
        )
        interactions = [
            (user, item) for item in rng.sample(list(items), n_test + n_train)
        ]
        test = test + interactions[:n_test]
        train = train + interactions[n_test:]
    return test, train


def test_identical_vectors_are_deduplicated_but_still_replace_excluded_items(
    spark, monkeypatch
):
    users = {"u0": [1.0, 0.0, 0.0], "u1": [1.0, 1.0, 0.0], "u2": [0.0, 0.0, 0.0]}
    items = {str(i): [float(i % 3 == axis) for axis in range(3)] for i in range(900)}
    scores = Scores.from_vectors(users, items)
    excluded = [
        (user, item)
        for user, n in zip(users, (297, 4, 895))
        for item in scores.top(user, n)
    ]
    candidate_counts = []

    def per_tile_spy(left, right, *args):
        candidate_counts.append(right.count())
        return tiles.per_tile(left, right, *args)

    monkeypatch.setattr(scoring, "VECTORS_PER_BLOCK", 50)
    monkeypatch.setattr(scoring, "per_tile", per_tile_spy)
    result = make_scorer(spark, users, items).top_items(
        7, [Exclusion(frame(spark, excluded, PAIRS_SCHEMA))]
    )
    assert_same_rows(result, scores.ranked_rows(7, group_items_by_user(excluded)))
    assert candidate_counts == [15]


def test_scorer_handles_empty_items_or_users(spark):
    without_items = make_scorer(spark, {"u": [1, 2, 3]}, {})
    without_users = make_scorer(spark, {}, {"i": [1, 2, 3]})
    assert rows(without_items.top_items(3)) == rows(without_users.top_items(3)) == []
    assert rows(without_items.profile(1.0)) == [("u", 0, None, None, None, 0, 0)]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(1, 60),
    st.integers(1, 700),
    st.integers(1, 12),
    st.floats(0, 1),
    st.integers(0, 1000),
)
def test_top_k_kernel_matches_brute_force_on_any_tile(
    n_queries, n_candidates, k, excluded_fraction, seed
):
    rng = np.random.default_rng(seed)
    queries, candidates = (
        dict(enumerate(rng.integers(-3, 4, (n, 2)).tolist()))
        for n in (n_queries, n_candidates)
    )
    excluded = {
        query: set(
            np.flatnonzero(rng.random(n_candidates) < excluded_fraction).tolist()
        )
        for query in queries
    }
    records = [(*query, None, None) for query in queries.items()]
    records += [(None, None, [query, -1], [-1, *excluded[query]]) for query in queries]
    left = make_arrow_table(
        records,
        "query bigint, vector array<double>, banned_for array<bigint>, banned array<bigint>",
    )
    right = make_arrow_table(
        reversed(candidates.items()), "candidate bigint, vector array<double>"
    )
    result = [
        (row["query"], rank, entry["candidate"], -entry["negated"])
        for row in best_candidates(left, right, k).to_pylist()
        for rank, entry in enumerate(row["best"], 1)
    ]
    assert result == Scores.from_vectors(queries, candidates).ranked_rows(k, excluded)


@pytest.mark.parametrize("scale", [2.0**-30, 1.0, 2.0**30])
@pytest.mark.parametrize("n_positives", [3, 300])
def test_auc_kernel_counts_ties_at_any_scale_and_with_deduplicated_vectors(
    scale, n_positives
):
    queries = make_arrow_table(
        [([scale], [2 * scale] * n_positives)],
        "vector array<double>, positive_scores array<double>",
    )
    with_duplicates = make_arrow_table(
        [([value],) for value in (1, 1, 2, 2, 2, 3)], "vector array<double>"
    )
    deduplicated = make_arrow_table(
        [([1], 2), ([2], 3), ([3], 1)], "vector array<double>, copies bigint"
    )
    for candidates in (with_duplicates, deduplicated):
        assert compute_auc_points(queries, candidates)["points"].to_pylist() == [
            7 * n_positives
        ]


@pytest.mark.parametrize(
    "lists",
    [[], [[3, 1]], [[0], [0], [2], [1]], [[0, 2], [0, 3]], [[1, 2], [2, 1], [3, 0]]],
)
def test_personalization_matches_pairwise_definition(spark, lists):
    ranked = [
        (str(user), rank, str(item))
        for user, items in enumerate(lists)
        for rank, item in enumerate(items, 1)
    ]
    top_items = frame(spark, ranked, "user_id string, item_rank int, item_id string")
    item_index = frame(
        spark, [(str(i), i) for i in range(4)], "item_id string, item_idx bigint"
    )
    list_pairs = list(combinations(lists, 2))
    cosine_sum = sum(
        np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b) or 1)
        for a, b in list_pairs
    )
    overlaps = [len(set(a) & set(b)) / len(a) for a, b in list_pairs]
    expected_cosine = float(1 - cosine_sum / len(lists) ** 2) if lists else None
    expected_overlap = float(1 - np.mean(overlaps)) if list_pairs else None
    assert_same_rows(
        metrics.personalization_index_cosine(top_items, item_index),
        [(len(lists), expected_cosine)],
    )
    assert_same_rows(
        metrics.personalization_overlap(top_items),
        [(len(lists), len({r[2] for r in ranked}), expected_overlap)],
    )
