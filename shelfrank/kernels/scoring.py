"""Aggregate the scores of a block of queries against a block of candidates without emitting every pair.

Both tables have a ``vector`` column, and a score is the dot product of two vectors. For kernels that count scores,
the candidates may have a ``copies`` column that gives the weight of each row.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.cells import cluster_vectors
from shelfrank.kernels.columns import (
    flatten_values,
    list_offsets,
    find_indices,
    filter_rows,
    sorted_distinct,
    split_into_lists,
    expand_ranges,
    to_matrix,
)

# Scores are compared at this resolution. BLAS results may differ in the last bit between columns, and
# items with identical vectors must still tie.
RESOLUTION = 2.0**-40
_TIE = RESOLUTION / 4

_QUERIES_PER_BATCH = 48
_RUN = 128
_CANDIDATES_PER_BLOCK = 4096
_SCORES_PER_BATCH = 1 << 17

# Up to this many positives, comparing each one with all scores is faster than sorting the scores.
_FEW_POSITIVES = 5

# Queries with up to this many positives are prefiltered in float32, using one bit per comparison.
_SCREENED_POSITIVES = 20
_CANDIDATES_PER_SCREEN = 16_384
_SCORES_PER_SCREEN = 1 << 20
_BITS_PER_STEP = 1 << 18
_WORD = 64
_CACHE_LINE = 64

# Up to this many multiplications, BLAS reads the operands directly; for larger products it copies them first.
_SMALL_PRODUCT = 1_000_000

# Minimum number of query-candidate pairs at which clustering the candidates into cells saves more time than it costs.
PAIRS_WORTH_PRUNING = 1 << 30
_CELL_SIZE = 192
_QUERIES_PER_CELL_BATCH = 1024
_CELLS_PER_BATCH = 16

# Boundaries of a cell's concentric shells, as fractions of its candidates by descending distance from the centroid.
_SHELLS = (1 / 8, 1 / 2)

# Tolerance for comparing bounds, far larger than any rounding error.
_SLACK = 1e-9


def _score_batches(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start row and scores of each query batch, padded with -inf to a multiple of ``_RUN`` columns."""
    n = len(right)
    padded = np.zeros((left.shape[1], n + -n % _RUN))
    padded[:, :n] = right.T
    buffer = np.empty((_QUERIES_PER_BATCH, padded.shape[1]))
    for start in range(0, len(left), _QUERIES_PER_BATCH):
        batch = left[start : start + _QUERIES_PER_BATCH]
        scores = np.matmul(batch, padded, out=buffer[: len(batch)])
        scores[:, n:] = -np.inf
        yield start, scores


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.rint(scores / RESOLUTION) * RESOLUTION + 0.0


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, highest first, breaking ties by lowest index."""
    remaining = np.maximum(_quantize_scores(scores), np.finfo(float).min)
    rows = np.arange(len(remaining))
    top_indices = np.empty((len(remaining), min(k, remaining.shape[1])), np.int64)
    for rank in range(top_indices.shape[1]):
        top_indices[:, rank] = remaining.argmax(axis=1)
        remaining[rows, top_indices[:, rank]] = -np.inf
    return top_indices


def _places(
    lists: pa.ChunkedArray, value_set: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """For each list element found in ``value_set``, return the index of its list and its index in ``value_set``."""
    indices = find_indices(pc.list_flatten(lists), value_set)
    return (
        np.repeat(np.arange(len(lists)), np.diff(list_offsets(lists)))[indices >= 0],
        indices[indices >= 0],
    )


class _TileExclusions:
    """A tile's exclusions, for queries and candidates in the given order. Only :meth:`strike` expands them to pairs."""

    def __init__(
        self,
        exclusions: pa.Table,
        query_ids: pa.Array,
        ids: pa.Array,
        order: np.ndarray,
    ) -> None:
        rule_ids, rows = _places(exclusions["banned_for"], query_ids)
        self._n_bans = np.bincount(rows, minlength=len(query_ids))
        self._starts = np.cumsum(self._n_bans) - self._n_bans
        self._numbers = rule_ids[np.argsort(rows)]
        rule_ids, columns = _places(exclusions["banned"], ids.take(order))
        self._codes = np.sort(rule_ids << 32 | columns)

    def strike(self, scores: np.ndarray, rows: np.ndarray, first: int = 0) -> None:
        """Mask excluded ``scores`` with -inf in place, for the queries ``rows`` and candidates from ``first`` on."""
        score_rows, rule_indices = expand_ranges(self._starts[rows], self._n_bans[rows])
        min_codes = self._numbers[rule_indices] << 32 | first
        starts = self._codes.searchsorted(min_codes)
        sizes = self._codes.searchsorted(min_codes + scores.shape[1]) - starts
        splits = np.cumsum(sizes).searchsorted(
            np.arange(_SCORES_PER_BATCH, sizes.sum(), _SCORES_PER_BATCH)
        )
        for batch in np.split(np.arange(len(sizes)), splits):
            range_ids, entries = expand_ranges(starts[batch], sizes[batch])
            scores[
                score_rows[batch][range_ids],
                self._codes[entries] - min_codes[batch][range_ids],
            ] = -np.inf


# Builds a tile's exclusions for a given ordering of its candidates.
_ExclusionsFactory = Callable[[np.ndarray], _TileExclusions]


class _DuplicateCandidates:
    """Maps each vector of a tile to the candidates that share it, identified by their index in the sorted ``ids``."""

    def __init__(self, id_lists: pa.ChunkedArray) -> None:
        ids = pc.list_flatten(id_lists).combine_chunks()
        order = pc.sort_indices(ids)
        self.ids = ids.take(order)
        self._numbers = np.argsort(order)
        self._bounds = list_offsets(id_lists)

    def behind(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of these vectors' candidates, and the position of each one's vector in the input."""
        positions, entries = expand_ranges(
            self._bounds[vectors], self._bounds[vectors + 1] - self._bounds[vectors]
        )
        order = np.argsort(self._numbers[entries])
        return self._numbers[entries[order]], positions[order]


def best_candidates(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return ``(query, best)``: each query's top ``k`` as ``(negated score, candidate)``, ascending, so best first.

    Rows of ``queries`` with a null vector are exclusion rules: no query in ``banned_for`` may get a candidate in
    ``banned``. Instead of a single ``candidate``, a row of ``candidates`` may list in ``twins`` all the candidates
    that share its vector.
    """
    has_vector = queries["vector"].is_valid()
    queries, rules = filter_rows(queries, has_vector), filter_rows(
        queries, pc.invert(has_vector)
    )
    if not queries.num_rows:
        return pa.table({})
    query_ids = queries["query"].combine_chunks()
    left = to_matrix(queries["vector"])
    if "twins" in candidates.column_names:
        dupes = _DuplicateCandidates(candidates["twins"])
        ids = dupes.ids
        right = to_matrix(candidates["vector"])
        search = partial(_top_k_with_pruning, twins=dupes)
    else:
        (ids, right), search = _sort_by_id(candidates), _best_columns
    columns, values = search(
        left,
        right,
        k,
        partial(_TileExclusions, rules, query_ids, ids) if rules.num_rows else None,
    )
    batches = []
    for rows in _split_into_batches(np.arange(len(values))):
        indices, scores = columns[rows], values[rows]
        valid = scores > -np.inf
        entries = pa.StructArray.from_arrays(
            [0 - scores[valid], ids.take(indices[valid])], ["negated", "candidate"]
        )
        batches.append(
            pa.table(
                {
                    "query": query_ids.take(rows),
                    "best": split_into_lists(entries, valid.sum(axis=1)),
                }
            )
        )
    return pa.concat_tables(batches)


def top_k_on_arrival(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return ``(query, candidate, day, score)`` for the candidates in a query's top ``k`` on their first ``day``.

    The candidate set only grows, so no other candidate can enter the top ``k`` later. Each is scored once for all days.
    """
    query_ids = queries["query"].combine_chunks()
    left = to_matrix(queries["vector"])
    top_scores = np.full((len(left), k), -np.inf)
    results = []
    for day in sorted_distinct(candidates["day"]):
        ids, right = _sort_by_id(
            filter_rows(candidates, pc.equal(candidates["day"], day))
        )
        active = _prefilter_queries(left, right, top_scores[:, 0])
        if not len(active):
            continue
        columns, values = _best_columns(
            left if len(active) == len(left) else left[active], right, k
        )
        for batch in np.array_split(
            np.arange(len(active)), len(active) * k // _SCORES_PER_BATCH + 1
        ):
            query_rows, scores = active[batch], values[batch]
            top_scores[query_rows] = np.sort(
                np.hstack([top_scores[query_rows], scores]), axis=1
            )[:, -k:]
            rows, ranks = np.nonzero(
                (scores >= top_scores[query_rows, :1]) & (scores > -np.inf)
            )
            new_ids = ids.take(columns[batch[rows], ranks])
            results.append(
                [
                    query_ids.take(query_rows[rows]),
                    new_ids,
                    pa.repeat(day, len(rows)),
                    scores[rows, ranks],
                ]
            )
    return pa.concat_tables(
        pa.table(part, ["query", "candidate", "day", "score"]) for part in results
    )


def _sort_by_id(candidates: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the candidate ids in ascending order and the matching vectors, copying the vectors only once."""
    ids = candidates["candidate"].combine_chunks()
    order = pc.sort_indices(ids)
    chunks = [to_matrix(chunk) for chunk in candidates["vector"].chunks if len(chunk)]
    vectors = np.empty((len(ids), chunks[0].shape[1]))
    for chunk, positions in zip(
        chunks, np.split(np.argsort(order), np.cumsum([len(chunk) for chunk in chunks]))
    ):
        vectors[positions] = chunk
    return ids.take(order), vectors


def _prefilter_queries(
    left: np.ndarray, right: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the indices of queries whose threshold some candidate reaches. May include false positives."""
    if np.isneginf(thresholds).all() or len(left) * len(right) >= PAIRS_WORTH_PRUNING:
        return np.arange(len(left))
    max_scores = np.full(len(left), -np.inf)
    for block in _split_into_batches(right):
        for rows, scores in _block_scores(left, block.T):
            max_scores[rows] = np.maximum(max_scores[rows], scores.max(axis=1))
    return np.flatnonzero(max_scores >= thresholds - _SLACK * (1 + np.abs(thresholds)))


def _best_columns(
    left: np.ndarray,
    right: np.ndarray,
    k: int,
    banned: _ExclusionsFactory | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each query's top ``k`` candidates. Unfilled slots have a score of -inf.

    The top ``k`` lie in the ``k`` runs of consecutive candidates with the highest maxima, so only those are searched.
    """
    if len(left) * len(right) >= PAIRS_WORTH_PRUNING:
        return _top_k_with_pruning(left, right, k, banned)
    columns = []
    values = []
    exclusions = banned and banned(np.arange(len(right)))
    for start, scores in _score_batches(left, right):
        if exclusions:
            exclusions.strike(scores, np.arange(start, start + len(scores)))
        rows = np.arange(len(scores))[:, None]
        runs = scores.reshape(len(scores), -1, _RUN)
        top_runs = np.sort(_top_k_indices(runs.max(axis=2), k), axis=1)
        run, offset = np.divmod(
            _top_k_indices(runs[rows, top_runs].reshape(len(scores), -1), k), _RUN
        )
        columns.append(top_runs[rows, run] * _RUN + offset)
        values.append(scores[rows, columns[-1]])
    return np.concatenate(columns), _quantize_scores(np.concatenate(values))


class _Float32Prefilter:
    """Float32 copies of the queries and candidates, used to quickly prune pairs that score below a query's threshold.

    Both sides are normalized into the unit ball, where the rounding error of a dot product has a known bound.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray) -> None:
        is_varying = np.ptp(right, axis=0) > 0
        center = (right.min(axis=0) + right.max(axis=0)) / 2
        radius = (
            max(
                np.linalg.norm(batch - center, axis=1).max()
                for batch in _split_into_batches(right)
            )
            or 1
        )
        norms = np.sqrt(np.einsum("ij,ij,j->i", left, left, is_varying))
        norms[norms == 0] = 1
        self.left = np.divide(
            left, norms[:, None], out=np.zeros(left.shape, np.float32), where=is_varying
        )
        self.right = np.concatenate(
            [
                ((batch - center) / radius).astype(np.float32)
                for batch in _split_into_batches(right)
            ]
        )
        self.bars = np.full(len(left), -2, np.float32)
        self._offsets = left @ center
        self._scales = norms * radius
        self._margin = 4 * (left.shape[1] + 4) * float(np.finfo(np.float32).eps)

    def limits(self, rows: np.ndarray, scores: np.ndarray, sign: int) -> np.ndarray:
        """Return float32 bounds beyond which exact scores are certainly below (``sign`` -1) or above (1) ``scores``."""
        normalized = (
            scores + sign * _SLACK * (1 + np.abs(scores)) - self._offsets[rows]
        ) / self._scales[rows]
        return np.clip(normalized + sign * self._margin, -2, 2).astype(np.float32)

    def set_bars(self, rows: np.ndarray, scores: np.ndarray) -> None:
        """Update the thresholds of these queries so that they pass only where they may reach ``scores``."""
        self.bars[rows] = self.limits(rows, scores, -1)

    def passing(self, rows: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Filter ``rows`` to the queries whose threshold one of the candidates in ``members`` may reach."""
        vectors = self.right.take(members, axis=0)
        maxima = [
            (vectors @ self.left.take(batch, axis=0).T).max(axis=0)
            for batch in _split_into_batches(rows)
        ]
        return rows[np.concatenate(maxima) >= self.bars.take(rows)]

    def passing_in_cell(
        self, gaps: np.ndarray, members: np.ndarray, centroid: np.ndarray
    ) -> np.ndarray:
        """Apply :meth:`passing` to all queries, where ``gaps`` is each query's threshold minus the centroid's score.

        Only candidates at least that far from the centroid can reach the threshold, so most queries are checked
        against the outer shells only.
        """
        distances = np.linalg.norm(self.right[members] - centroid, axis=1)
        farthest_first = np.argsort(-distances)
        rows = np.flatnonzero(gaps <= distances.max())
        passed = []
        for depth in sorted(
            {int(fraction * len(members)) for fraction in _SHELLS} - {0}
        ):
            needs_inner = gaps.take(rows) <= distances[farthest_first[depth]]
            passed.append(
                self.passing(
                    rows.compress(~needs_inner), members[farthest_first[:depth]]
                )
            )
            rows = rows.compress(needs_inner)
        return np.concatenate([*passed, self.passing(rows, members)])


def _top_k_with_pruning(
    left: np.ndarray,
    right: np.ndarray,
    k: int,
    banned: _ExclusionsFactory | None,
    twins: _DuplicateCandidates | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact top ``k``, skipping candidates whose upper bound is below a query's current ``k``-th best score.

    The upper bound is the score of the cell's centroid plus the candidate's distance from it times the query's norm.
    Each query starts with the cell whose centroid scores highest. Only what passes the :class:`_Float32Prefilter` is
    scored in full precision. With ``twins``, each vector is scored once for all the candidates that share it.
    """
    prefilter = _Float32Prefilter(left, right)
    cells = list(cluster_vectors(prefilter.right, _CELL_SIZE))
    centroids = np.array([prefilter.right[members].mean(axis=0) for members in cells])
    seed_cells = np.concatenate(
        [
            (batch @ centroids.T).argmax(axis=1)
            for batch in _split_into_batches(prefilter.left)
        ]
    )
    columns = np.zeros((len(left), k), np.int64)
    values = np.full((len(left), k), -np.inf)
    cell_members, vector_positions = zip(
        *(twins.behind(cell) if twins else (cell, None) for cell in cells)
    )
    exclusions = banned and banned(np.concatenate(cell_members))
    offsets = np.cumsum([0, *map(len, cell_members)])

    def search_cell(cell_id: int, query_rows: np.ndarray) -> None:
        members = cell_members[cell_id]
        step = max(_SCORES_PER_BATCH // max(len(cell_members[cell_id]), k), 1)
        for rows in (
            query_rows[start : start + step]
            for start in range(0, len(query_rows), step)
        ):
            scores = left[rows] @ right[cells[cell_id]].T
            if twins:
                scores = scores.take(vector_positions[cell_id], axis=1)
            if exclusions:
                exclusions.strike(scores, rows, offsets[cell_id])
            top_indices = _top_k_indices(scores, k)
            all_cols = np.hstack([columns[rows], members[top_indices]])
            all_scores = np.hstack(
                [
                    values[rows],
                    _quantize_scores(np.take_along_axis(scores, top_indices, 1)),
                ]
            )
            best = np.lexsort([all_cols, -all_scores])[:, :k]
            columns[rows], values[rows] = np.take_along_axis(
                all_cols, best, 1
            ), np.take_along_axis(all_scores, best, 1)
            prefilter.set_bars(rows, values[rows, -1])

    for cell_id in np.unique(seed_cells):
        search_cell(cell_id, np.flatnonzero(seed_cells == cell_id))
    by_query_count = np.argsort(-np.bincount(seed_cells, minlength=len(cells)))
    for cell_ids in np.array_split(by_query_count, len(cells) // _CELLS_PER_BATCH + 1):
        for cell_id, centroid_scores in zip(
            cell_ids, centroids[cell_ids] @ prefilter.left.T
        ):
            gaps = prefilter.bars - centroid_scores
            gaps[seed_cells == cell_id] = np.inf
            search_cell(
                cell_id,
                prefilter.passing_in_cell(gaps, cells[cell_id], centroids[cell_id]),
            )
    return columns, values


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _QUERIES_PER_CELL_BATCH + 1)


def score_summary(
    queries: pa.Table, candidates: pa.Table, threshold: float
) -> pa.Table:
    """Return each query's min, max and total score, and how many scores exceed ``threshold`` or tie for the max."""
    left = to_matrix(queries["vector"])
    lowest = np.full(len(left), np.inf)
    highest = np.full(len(left), -np.inf)
    (n_above, n_at_highest), vector_sum = np.zeros((2, len(left)), np.int64), np.zeros(
        left.shape[1]
    )
    for weight, block in _iter_weighted_blocks(
        to_matrix(candidates["vector"]), _copies(candidates)
    ):
        vector_sum += weight * block.sum(axis=1)
        for rows, scores in _block_scores(left, block):
            maxima = scores.max(axis=1)
            n_at_highest[rows] *= highest[rows] >= maxima - _TIE
            lowest[rows], highest[rows] = np.minimum(
                lowest[rows], scores.min(axis=1)
            ), np.maximum(highest[rows], maxima)
            n_above[rows] += weight * _count_true(scores > threshold)
            tie_cutoffs = highest[rows] - _TIE
            for row in np.flatnonzero(maxima >= tie_cutoffs):
                n_at_highest[rows.start + row] += weight * np.count_nonzero(
                    scores[row] >= tie_cutoffs[row]
                )
    columns = [
        queries["query"],
        _quantize_scores(lowest),
        _quantize_scores(highest),
        left @ vector_sum,
        n_above,
        n_at_highest,
    ]
    return pa.table(
        columns, ["query", "lowest", "highest", "total", "n_above", "n_at_highest"]
    )


def _copies(candidates: pa.Table) -> np.ndarray:
    return (
        candidates["copies"].to_numpy()
        if "copies" in candidates.column_names
        else np.ones(len(candidates), "i8")
    )


def _iter_weighted_groups(copies: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(weight, indices)`` for groups of equally weighted candidates.

    Copy counts that few vectors share are decomposed into powers of two to limit the number of small groups.
    """
    counts, frequencies = np.unique(copies, return_counts=True)
    common = counts[frequencies >= _CANDIDATES_PER_BLOCK // 4].tolist()
    rare = np.where(np.isin(copies, common), 0, copies)
    powers = [1 << bit for bit in range(int(rare.max()).bit_length())]
    for weight in sorted({*common, *powers}):
        yield weight, np.flatnonzero(
            (copies == weight) | ((rare & weight > 0) & (weight in powers))
        )


def _iter_weighted_blocks(
    vectors: np.ndarray, copies: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(weight, block)`` for blocks of equally weighted vectors, with one vector per column."""
    for weight, members in _iter_weighted_groups(copies):
        for start in range(0, len(members), _CANDIDATES_PER_BLOCK):
            yield weight, np.ascontiguousarray(
                vectors[members[start : start + _CANDIDATES_PER_BLOCK]].T
            )


def _block_scores(
    left: np.ndarray, block: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield query slices and their scores against ``block``, in batches small enough to fit in the CPU cache."""
    buffer = np.empty(
        (
            min(_SCORES_PER_BATCH // block.shape[1], _QUERIES_PER_CELL_BATCH),
            block.shape[1],
        )
    )
    for start in range(0, len(left), len(buffer)):
        batch = left[start : start + len(buffer)]
        yield slice(start, start + len(batch)), np.matmul(
            batch, block, out=buffer[: len(batch)]
        )


def _count_true(mask: np.ndarray) -> np.ndarray:
    """Count the true values along the last axis, eight at a time using popcount."""
    return (
        np.bitwise_count(np.packbits(mask, axis=-1))
        .sum(axis=-1, dtype=np.uint16)
        .astype(np.int64)
    )


def compute_auc_points(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Compare each query's ``positive_scores`` with all its candidate scores: 2 points per lower score, 1 per tie.

    Queries with identical vectors are scored once. Returns the queries' other columns and their ``points``.
    """
    left = to_matrix(queries["vector"])
    offsets = list_offsets(queries["positive_scores"])
    _, unique_rows, inverse = np.unique(
        _as_bytes(left), return_index=True, return_inverse=True
    )
    query_rows = np.repeat(inverse, np.diff(offsets))
    sizes = np.bincount(query_rows, minlength=len(unique_rows))
    # Sort so that queries with the same number of positives can be batched together.
    by_size = np.argsort(sizes, kind="stable")
    order = np.argsort(np.argsort(by_size)[query_rows], kind="stable")
    left = left[unique_rows[by_size]]
    sizes = sizes[by_size]
    positives = flatten_values(queries["positive_scores"])[order]
    right = to_matrix(candidates["vector"])
    copies = _copies(candidates)
    if "copies" not in candidates.column_names:
        _, distinct, copies = np.unique(
            _as_bytes(right), return_index=True, return_counts=True
        )
        right = right[distinct]

    points, unresolved = _auc_points_prefiltered(left, sizes, positives, right, copies)
    if unresolved.any():
        mask = np.repeat(unresolved, sizes)
        points[mask] = _auc_points_full_precision(
            left[unresolved], sizes[unresolved], positives[mask], right, copies
        )
    points[order] = points.copy()
    totals = np.diff(np.r_[0, np.cumsum(points)][offsets])
    return queries.drop_columns(["vector", "positive_scores"]).append_column(
        "points", pa.array(totals)
    )


def _as_bytes(vectors: np.ndarray) -> np.ndarray:
    return vectors.view(f"V{vectors[0].nbytes}").ravel()


def _auc_points_prefiltered(
    left: np.ndarray,
    sizes: np.ndarray,
    positives: np.ndarray,
    right: np.ndarray,
    copies: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the AUC points of each positive and a mask of the queries that remain unresolved.

    ``sizes`` holds the number of positives per query and must be ascending. The :class:`_Float32Prefilter` resolves
    nearly all comparisons, and only near ties are rescored in full precision. Queries with many positives or many
    near ties do not benefit from this and are left unresolved.
    """
    points = np.zeros(len(positives), np.int64)
    unresolved = sizes > _SCREENED_POSITIVES
    if unresolved.all() or not all(
        np.isfinite(values).all() for values in (left, right, positives)
    ):
        return points, np.ones(len(left), bool)
    prefilter = _Float32Prefilter(left, right)
    query_rows = np.repeat(np.arange(len(left)), sizes)
    bounds = np.column_stack(
        [prefilter.limits(query_rows, positives, sign) for sign in (-1, 1)]
    )
    for members, weights in _iter_word_aligned_blocks(copies):
        block = _PackedPanels(prefilter.right, members, len(left))
        width = len(weights) * _WORD
        for rows, pos_slice in _batch_by_positive_count(sizes, block.max_queries):
            if unresolved[rows].all():
                continue
            below_low, below_high = _compare_to_bitmasks(
                block.scores(prefilter.left[rows]), bounds[pos_slice]
            )
            points[pos_slice] += 2 * (np.bitwise_count(below_low) @ weights)
            words = np.flatnonzero(below_low != below_high)
            word_coords = np.divmod(words, len(weights))
            near_ties = below_low[word_coords] ^ below_high[word_coords]
            if np.bitwise_count(near_ties).sum() > _SCORES_PER_SCREEN // _WORD:
                unresolved[rows] = True
                continue
            bits = np.flatnonzero(
                np.unpackbits(near_ties.view(np.uint8), bitorder="little").view(bool)
            )
            pos_idx, columns = np.divmod(
                words[bits // _WORD] * _WORD + bits % _WORD, width
            )
            pos_idx += pos_slice.start
            exact = np.einsum(
                "ij,ij->i", left[query_rows[pos_idx]], right[members[columns]]
            )
            pos_scores = positives[pos_idx]
            pair_points = np.add(
                exact < pos_scores - _TIE, exact <= pos_scores + _TIE, dtype=np.int64
            )
            np.add.at(points, pos_idx, pair_points * weights[columns // _WORD])
    return points, unresolved


class _PackedPanels:
    """A block of candidates, packed once into the narrow panels that BLAS would otherwise rebuild for every batch."""

    def __init__(
        self, vectors: np.ndarray, members: np.ndarray, n_queries: int
    ) -> None:
        width = len(members) + -len(members) % _WORD
        self.max_queries = min(_SCORES_PER_SCREEN // width, n_queries)
        # Pad with NaN, which never compares as less than or equal to a bound.
        self._scores = _empty_aligned(self.max_queries, width)
        self._panels = []
        self._scores[:] = np.nan
        step = (
            max(_SMALL_PRODUCT // (self.max_queries * vectors.shape[1] * _WORD), 1)
            * _WORD
        )
        for start in range(0, len(members), step):
            indices = members[start : start + step]
            panel = _empty_aligned(vectors.shape[1], len(indices))
            panel[:] = np.where(indices >= 0, vectors[indices].T, np.nan)
            self._panels.append((panel, self._scores[:, start : start + len(indices)]))

    def scores(self, left: np.ndarray) -> np.ndarray:
        """Score up to ``max_queries`` queries, padded to a multiple of ``_WORD``. The next call overwrites the result."""
        for panel, out in self._panels:
            np.matmul(left, panel, out=out[: len(left)])
        return self._scores[: len(left)]


def _empty_aligned(n_rows: int, width: int) -> np.ndarray:
    """Allocate an uninitialized float32 matrix, aligned to a cache line so that SIMD loads need not span two."""
    n_bytes = n_rows * width * np.dtype(np.float32).itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE :][:n_bytes]
        .view(np.float32)
        .reshape(n_rows, width)
    )


def _iter_word_aligned_blocks(
    copies: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of candidate indices with one weight per 64-bit word. Padding with -1 word-aligns each group."""
    members = np.empty(0, np.int64)
    weights = np.empty(0, np.int64)
    for weight, group in _iter_weighted_groups(copies):
        members = np.r_[members, np.full(-len(members) % _WORD, -1), group]
        weights = np.r_[weights, np.full(-(-len(group) // _WORD), weight)]
    step = -(-len(weights) // -(-len(members) // _CANDIDATES_PER_SCREEN))
    for start in range(0, len(weights), step):
        yield members[start * _WORD : (start + step) * _WORD], weights[
            start : start + step
        ]


def _batch_by_positive_count(
    sizes: np.ndarray, batch_size: int
) -> Iterator[tuple[slice, slice]]:
    """Yield ``(query slice, positives slice)`` for batches with equal positive counts, up to ``_SCREENED_POSITIVES``."""
    offsets = np.r_[0, np.cumsum(sizes)]
    for group_start, group_end in pairwise(
        sizes.searchsorted(np.arange(1, _SCREENED_POSITIVES + 2))
    ):
        for start in range(group_start, group_end, batch_size):
            stop = min(start + batch_size, group_end)
            yield slice(start, stop), slice(offsets[start], offsets[stop])


def _compare_to_bitmasks(
    scores: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return uint64 bitmasks of the scores below each lower and upper bound. All rows need the same number of bounds."""
    bounds = bounds.reshape(len(scores), -1, 1)
    step = max(_BITS_PER_STEP // (bounds.shape[1] * scores.shape[1]), 1)
    packed = [
        np.packbits(
            scores[start : start + step, None] < bounds[start : start + step],
            bitorder="little",
        )
        for start in range(0, len(scores), step)
    ]
    words = (
        np.concatenate(packed).view(np.uint64).reshape(-1, 2, scores.shape[1] // _WORD)
    )
    return words[:, 0], words[:, 1]


def _auc_points_full_precision(
    left: np.ndarray,
    sizes: np.ndarray,
    positives: np.ndarray,
    right: np.ndarray,
    copies: np.ndarray,
) -> np.ndarray:
    """Return the AUC points of each positive, computing all scores in full precision."""
    points = np.zeros(len(positives), np.int64)
    offsets = np.r_[0, np.cumsum(sizes)]
    for weight, block in _iter_weighted_blocks(right, copies):
        for rows, scores in _block_scores(left, block):
            pos_slice = slice(offsets[rows.start], offsets[rows.stop])
            points[pos_slice] += weight * _auc_points_from_scores(
                scores, positives[pos_slice], sizes[rows]
            )
    return points


def _auc_points_from_scores(
    scores: np.ndarray, positives: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the AUC points of each positive against its row of scores. ``sizes`` is the number of positives per row.

    Rounding is monotonic, so float32 resolves every comparison except those that it rounds to a tie.
    """
    # A candidate contributes one point for each of a positive's two bounds that it falls below.
    low, high = positives - _TIE, positives + _TIE
    rows = np.repeat(np.arange(len(scores)), sizes)
    count_below = (
        _count_by_comparing if sizes.max() <= _FEW_POSITIVES else _count_by_sorting
    )
    n_below, has_tie = count_below(
        scores.astype(np.float32), rows, low.astype(np.float32), high.astype(np.float32)
    )
    points = 2 * n_below
    ambiguous = np.flatnonzero(has_tie)
    points[ambiguous] = [
        np.count_nonzero(scores[row] < lower) + np.count_nonzero(scores[row] <= upper)
        for row, lower, upper in zip(
            rows[ambiguous].tolist(), low[ambiguous], high[ambiguous]
        )
    ]
    return points


def _count_by_comparing(
    scores: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted ``rows``, count its scores below ``low`` and flag whether any is in ``[low, high]``."""
    positions = np.arange(len(rows)) - rows.searchsorted(rows)
    bounds = np.zeros((2, len(scores), positions.max(initial=0) + 1, 1), scores.dtype)
    bounds[:, rows, positions, 0] = low, high
    n_below = _count_true(scores[:, None] < bounds[0])[rows, positions]
    return n_below, _count_true(scores[:, None] <= bounds[1])[rows, positions] > n_below


def _count_by_sorting(
    scores: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`_count_by_comparing`, but sort ``scores`` in place and binary search all rows at once."""
    scores.sort(axis=1)
    width = span = scores.shape[1]
    flat, positions = scores.ravel(), rows * width
    while span > 1:
        half = span // 2
        positions += (flat[half:].take(positions) < low) * half
        span -= half
    positions += flat.take(positions) < low
    n_below = positions - rows * width
    return n_below, (n_below < width) & (flat.take(positions, mode="clip") <= high)
