"""Blockwise score counting matches the full score matrix while computing fewer scores and using little memory."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.kernels import scoring
from shelfrank.kernels.columns import to_lists
from tests.support import stop_at_call


@pytest.fixture
def batch_sizes(monkeypatch) -> list[int]:
    """Record the number of scores computed by each ``np.matmul`` call during the test."""
    sizes, original_matmul = [], np.matmul

    def matmul_spy(left, right, **kwargs):
        sizes.append(len(left) * right.shape[1])
        return original_matmul(left, right, **kwargs)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    return sizes


@pytest.mark.parametrize("most_positives", [4, 60])
def test_auc_points_are_exact_when_scores_tie_in_float32(most_positives):
    rng = np.random.default_rng(0)
    item_vectors = (
        rng.integers(-9, 10, (9000, 3)) + rng.integers(-1, 2, (9000, 3)) * 2.0**-30
    )
    copies = np.where(
        rng.random(9000) < 0.9,
        rng.choice([1, 1, 3], 9000),
        rng.integers(1, 10**6, 9000),
    )
    user_vectors = rng.integers(-2, 3, (80, 3)).astype(float)
    scores = user_vectors @ item_vectors.T
    positives = [
        rng.choice(row, rng.integers(most_positives + 1)) + rng.choice([0, 0.5])
        for row in scores
    ]
    queries = pa.table({"vector": to_lists(user_vectors), "positive_scores": positives})
    actual = scoring.compute_auc_points(
        queries, pa.table({"vector": to_lists(item_vectors), "copies": copies})
    )
    expected = [
        ((1 + np.sign(pos_scores[:, None] - row)) @ copies).sum()
        for pos_scores, row in zip(positives, scores)
    ]
    assert actual["points"].to_pylist() == expected


def test_queries_with_same_user_vector_reuse_scores(batch_sizes):
    queries = pa.table(
        {
            "vector": [[1.0], [2.0], [1.0]],
            "positive_scores": [[3.0], [4.0], [0.0, 99.0]],
        }
    )
    actual = scoring.compute_auc_points(
        queries, pa.table({"vector": to_lists(np.arange(100.0)[:, None])})
    )
    assert actual["points"].to_pylist() == [7, 5, 200]
    assert sum(batch_sizes) == 200


def test_score_summary_is_exact_with_bounded_batch_size(batch_sizes):
    rng = np.random.default_rng(0)
    item_vectors = rng.integers(-9, 10, (20_000, 4)) / 8
    user_vectors = rng.integers(-2, 3, (70, 4)) / 2
    copies = rng.geometric(0.6, 20_000)
    scores = user_vectors @ item_vectors.T
    queries = pa.table({"query": np.arange(70), "vector": to_lists(user_vectors)})
    actual = scoring.score_summary(
        queries, pa.table({"vector": to_lists(item_vectors), "copies": copies}), 1.0
    )
    max_scores = scores.max(axis=1)
    expected = [
        scores.min(axis=1),
        max_scores,
        scores @ copies,
        (scores > 1) @ copies,
        (scores == max_scores[:, None]) @ copies,
    ]
    assert [column.to_pylist() for column in actual.columns[1:]] == [
        column.tolist() for column in expected
    ]
    assert max(batch_sizes) <= 1 << 17


def _compute_kernel_and_reference_points(
    user_vectors: np.ndarray, item_vectors: np.ndarray, sizes: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return AUC points from the kernel and the full matrix, using the first ``sizes[i]`` items as query i's positives."""
    scores = user_vectors @ item_vectors.T
    positives = [row[:size] for row, size in zip(scores, sizes)]
    queries = pa.table({"vector": to_lists(user_vectors), "positive_scores": positives})
    actual = scoring.compute_auc_points(
        queries, pa.table({"vector": to_lists(item_vectors)})
    )["points"].to_pylist()
    return actual, [
        (row < pos_scores[:, None]).sum() + (row <= pos_scores[:, None]).sum()
        for pos_scores, row in zip(positives, scores)
    ]


def test_only_near_ties_are_scored_in_full_precision(monkeypatch):
    rng = np.random.default_rng(0)
    item_vectors = rng.integers(-999, 1000, (30_000, 5)) / 256
    item_vectors = np.vstack(
        [
            item_vectors,
            item_vectors[:3000],
            item_vectors[:9] + 2.0**-30,
            np.repeat(item_vectors[:1], 777, axis=0),
        ]
    )
    stop_at_call(monkeypatch, scoring, "_block_scores")
    actual, expected = _compute_kernel_and_reference_points(
        rng.integers(-99, 100, (300, 5)) / 64, item_vectors, rng.integers(13, size=300)
    )
    assert actual == expected


@pytest.mark.parametrize("outlier", [2.0**40, np.nan])
def test_auc_points_are_exact_when_outlier_degrades_prefilter(outlier):
    rng = np.random.default_rng(0)
    item_vectors = np.vstack([rng.integers(-99, 100, (9000, 3)), [outlier, 0, 0]])
    actual, expected = _compute_kernel_and_reference_points(
        rng.integers(-9, 10, (60, 3)) / 4, item_vectors, rng.integers(30, size=60)
    )
    assert actual == expected


@pytest.mark.parametrize("length", [22, 101])
def test_auc_matmul_batches_are_small_enough_to_avoid_copying(batch_sizes, length):
    rng = np.random.default_rng(0)
    item_vectors = np.repeat(
        rng.integers(-999, 1000, (20_001, length)) / 256,
        rng.geometric(0.7, 20_001),
        axis=0,
    )
    actual, expected = _compute_kernel_and_reference_points(
        rng.integers(-99, 100, (300, length)) / 64,
        item_vectors,
        rng.integers(3, size=300),
    )
    assert actual == expected
    assert max(batch_sizes) * length <= 1_000_000
