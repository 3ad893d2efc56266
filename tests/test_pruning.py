"""Test that pruning candidate cells by score bounds returns the same top-k lists as exhaustive scoring."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.kernels import scoring
from shelfrank.kernels.columns import to_lists
from tests.brute import Scores
from tests.support import make_arrow_table, stop_at_call, measure_peak_memory


@pytest.mark.parametrize(
    "n_candidates, spread, k",
    [(5000, 40, 10), (5000, 1, 10), (700, 0, 3), (4, 5, 10), (900, 9, 300)],
)
def test_pruning_matches_exhaustive_scoring_with_many_ties(
    monkeypatch, n_candidates, spread, k
):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-8 * spread, 8 * spread + 1, (12, 6))
    vectors = centroids[rng.integers(12, size=n_candidates)] + rng.integers(
        -spread, spread + 1, (n_candidates, 6)
    )
    query_vectors = np.vstack([np.zeros((1, 6)), rng.integers(-3, 4, (300, 6)) / 4])
    queries = pa.table(
        {"query": np.arange(len(query_vectors)), "vector": to_lists(query_vectors)}
    )
    candidates = pa.table(
        {"candidate": rng.permutation(n_candidates), "vector": to_lists(vectors / 256)}
    )

    unpruned = scoring.best_candidates(queries, candidates, k)
    monkeypatch.setattr(scoring, "PAIRS_WORTH_PRUNING", 0)
    assert (
        scoring.best_candidates(queries, candidates, k).to_pylist()
        == unpruned.to_pylist()
    )


@pytest.mark.parametrize("scale", [1.0, 2.0**70])
def test_prefilter_keeps_all_pairs_reaching_threshold_with_few_false_positives(scale):
    rng = np.random.default_rng(0)
    query_vectors = rng.normal(size=(3000, 22)) * scale
    vectors = (rng.normal(size=(50, 22)) + 1000) * scale
    prefilter = scoring._Float32Prefilter(query_vectors, vectors)
    query_indices = np.arange(3000)
    max_scores = (query_vectors @ vectors.T).max(axis=1)
    prefilter.set_bars(query_indices, max_scores)
    assert len(prefilter.passing(query_indices, np.arange(50))) == 3000
    prefilter.set_bars(query_indices, max_scores + 0.01 * scale**2)
    assert len(prefilter.passing(query_indices, np.arange(50))) == 0


def test_pruning_distinguishes_scores_that_tie_in_float32(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(-1, 2, (9000, 3)) + rng.integers(-99, 100, (9000, 3)) * 2.0**-36
    )
    queries = pa.table(
        {"query": np.arange(200), "vector": to_lists(rng.integers(-3, 4, (200, 3)) / 1)}
    )
    candidates = pa.table({"candidate": np.arange(9000), "vector": to_lists(vectors)})
    unpruned = scoring.best_candidates(queries, candidates, 5)
    monkeypatch.setattr(scoring, "PAIRS_WORTH_PRUNING", 0)
    assert (
        scoring.best_candidates(queries, candidates, 5).to_pylist()
        == unpruned.to_pylist()
    )


@pytest.mark.parametrize("n_banned", [30, 1995, 2000])
def test_pruning_matches_exhaustive_scoring_with_exclusions(monkeypatch, n_banned):
    rng = np.random.default_rng(0)
    query_vectors, vectors = (
        dict(enumerate(rng.integers(-4, 5, (n, 4)).tolist())) for n in (150, 2000)
    )
    scores = Scores.from_vectors(query_vectors, vectors)
    query_exclusions = {query: scores.top(query, query % 9) for query in query_vectors}
    shared_exclusions = scores.top(0, n_banned)
    records = [(*query, None, None) for query in query_vectors.items()] + [
        (None, None, [q], query_exclusions[q]) for q in query_vectors
    ]
    records.append((None, None, [-1, *range(100)], [-1, *shared_exclusions]))
    queries = make_arrow_table(
        records,
        "query bigint, vector array<double>, banned_for array<bigint>, banned array<bigint>",
    )
    candidates = make_arrow_table(
        vectors.items(), "candidate bigint, vector array<double>"
    )
    unpruned = scoring.best_candidates(queries, candidates, 10).to_pylist()
    expected = [
        scores.top(
            query,
            10,
            {*query_exclusions[query], *(shared_exclusions if query < 100 else ())},
        )
        for query in query_vectors
    ]
    assert [
        [entry["candidate"] for entry in row["best"]] for row in unpruned
    ] == expected

    monkeypatch.setattr(scoring, "PAIRS_WORTH_PRUNING", 0)
    stop_at_call(monkeypatch, scoring, "_score_batches")
    assert scoring.best_candidates(queries, candidates, 10).to_pylist() == unpruned


def test_late_candidates_are_ranked_only_for_queries_whose_top_k_changes(monkeypatch):
    rng = np.random.default_rng(0)
    query_vectors = rng.integers(-9, 10, (400, 4)) / 1
    vectors = rng.integers(-9, 10, (3000, 4)) / 1
    days = np.maximum(rng.integers(-500, 11, 3000), 0)
    scores = query_vectors @ vectors.T
    expected = set()
    for day in np.unique(days):
        thresholds, new_candidates = np.sort(scores[:, days <= day])[
            :, -5
        ], np.flatnonzero(days == day)
        for query, top_k in enumerate(
            new_candidates[np.argsort(-scores[:, new_candidates], kind="stable")[:, :5]]
        ):
            expected |= {
                (query, c, day, scores[query, c])
                for c in top_k
                if scores[query, c] >= thresholds[query]
            }

    query_counts = []
    best_columns = scoring._best_columns
    monkeypatch.setattr(
        scoring,
        "_best_columns",
        lambda left, *args: query_counts.append(len(left)) or best_columns(left, *args),
    )
    queries = pa.table({"query": np.arange(400), "vector": to_lists(query_vectors)})
    candidates = pa.table(
        {"candidate": np.arange(3000), "vector": to_lists(vectors), "day": days}
    )
    shuffled = pa.Table.from_batches(
        candidates.take(rng.permutation(3000)).to_batches(700)
    )
    result = scoring.top_k_on_arrival(queries, shuffled, 5)
    assert sorted(tuple(row.values()) for row in result.to_pylist()) == sorted(expected)
    assert sum(query_counts) < 2 * 400


def test_partitioning_candidates_into_cells_has_bounded_peak_memory():
    rng = np.random.default_rng(0)
    query_vectors = rng.normal(size=(20, 40))
    vectors = rng.normal(size=(30_000, 40))
    (columns, _), peak_bytes = measure_peak_memory(
        scoring._top_k_with_pruning, query_vectors, vectors, 5, None
    )
    assert (
        np.array_equal(columns, np.argsort(-query_vectors @ vectors.T)[:, :5])
        and peak_bytes < 1.6 * vectors.nbytes
    )


def test_best_candidates_returns_small_record_batches():
    queries = pa.table(
        {
            "query": np.arange(5000),
            "vector": to_lists(np.arange(5000.0)[:, None] - 2500),
        }
    )
    result = scoring.best_candidates(
        queries, pa.table({"candidate": ["up", "down"], "vector": [[1.0], [-1.0]]}), 1
    )
    assert [best[0]["candidate"] for best in result["best"].to_pylist()] == [
        "down"
    ] * 2501 + ["up"] * 2499
    assert (
        result["query"].to_pylist() == list(range(5000))
        and max(map(len, result.to_batches())) <= 1024
    )


def test_outliers_do_not_force_full_cell_scans(monkeypatch):
    rng = np.random.default_rng(0)
    query_vectors = rng.normal(size=(500, 20))
    vectors = rng.normal(size=(20_000, 20))
    vectors[::20] *= 4
    pair_counts = []
    original_passing = scoring._Float32Prefilter.passing

    def passing_spy(prefilter, query_indices, candidate_indices):
        pair_counts.append(len(query_indices) * len(candidate_indices))
        return original_passing(prefilter, query_indices, candidate_indices)

    monkeypatch.setattr(scoring._Float32Prefilter, "passing", passing_spy)
    columns, _ = scoring._top_k_with_pruning(query_vectors, vectors, 10, None)
    assert np.array_equal(columns, np.argsort(-query_vectors @ vectors.T)[:, :10])
    assert sum(pair_counts) < len(query_vectors) * len(vectors) / 3
