"""BagMinHash signatures and exact intersections of texts represented as bags (multisets) of word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from shelfrank.kernels.columns import (
    flatten_values,
    list_offsets,
    split_into_lists,
    to_lists,
)
from shelfrank.llm.kernels.text import (
    GOLDEN_RATIO_64,
    as_bytes,
    expand_groups,
    hash_ngrams,
    mix64,
    words,
)

_SLAB_COLUMNS = 2048


class ShingleBags(NamedTuple):
    """The distinct shingles of each text in a batch, with their text index (``owners``) and count (``weights``)."""

    shingles: np.ndarray
    owners: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Build a bag of ``width``-word shingles for each text.

    A shorter text yields a single shingle: the hash of its words, or of its raw bytes if it has no words.
    """
    tokens = words(texts)
    sizes = np.maximum(tokens.counts - width + 1, 1)
    text_ids = np.repeat(np.arange(len(texts)), sizes)
    shingles = np.empty(len(text_ids), np.uint64)
    shingles[(tokens.counts >= width)[text_ids]] = hash_ngrams(tokens.hashes, width)[
        tokens.whole_runs(width)
    ]
    ends = np.cumsum(sizes)
    word_ends = np.cumsum(tokens.counts)
    for text_id, n_words in enumerate(tokens.counts):
        text_shingles = shingles[ends[text_id] - sizes[text_id] : ends[text_id]]
        if n_words < width:
            content = tokens.hashes[
                word_ends[text_id] - n_words : word_ends[text_id]
            ].tobytes()
            text_shingles[0] = xxhash.xxh64_intdigest(
                content or as_bytes(texts.slice(text_id, 1))[0]
            )
        text_shingles.sort()
    run_starts = np.flatnonzero(
        np.r_[True, (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])]
    )
    return ShingleBags(
        shingles[run_starts],
        text_ids[run_starts],
        np.diff(run_starts, append=len(text_ids)),
        sizes,
    )


def compute_bag_minhash(bags: ShingleBags, length: int) -> np.ndarray:
    """Compute a BagMinHash signature (Ertl, 2018) of ``length`` slots for each bag.

    Two signatures match in a slot with probability equal to the weighted Jaccard similarity of their bags.

    Each weight level 1, 2, ... of a shingle has its own Poisson process, whose points are assigned to random slots.
    A slot keeps the earliest point among the levels present in the bag. Points are generated only up to a time
    horizon that is expected to fill every slot; bags that still have an empty slot are retried with twice the horizon.
    """
    signatures = np.empty(len(bags.sizes) * length, np.uint64)
    min_times = np.full(len(signatures), np.inf)
    horizons = length * (np.log(length) + 3) / bags.sizes
    shingles = bags.shingles
    text_ids = bags.owners
    weights = bags.weights
    while len(text_ids):
        elements, seeds, times = _find_active_levels(
            shingles, weights, horizons[text_ids]
        )
        level_text_ids = text_ids[elements]
        for levels, points, point_times in _iter_poisson_points(
            seeds, times, horizons[level_text_ids]
        ):
            slots = level_text_ids[levels] * length + (
                (points & 0xFFFFFFFF) * length >> 32
            ).view(np.int64)
            np.minimum.at(min_times, slots, point_times)
            min_indices = np.flatnonzero(point_times == min_times[slots])
            signatures[slots[min_indices]] = points[min_indices]
        retry = np.isinf(min_times).reshape(-1, length).any(axis=1)[text_ids]
        shingles = shingles[retry]
        text_ids = text_ids[retry]
        weights = weights[retry]
        horizons = 2 * horizons
    return signatures.reshape(-1, length)


def _to_exponential(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(((random_bits >> 11) + 1) * 2.0**-53)


def _find_active_levels(
    shingles: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Return the element index, seed and first arrival time of each weight level with a point within the horizon.

    Levels are grouped as 1, 2, 3-4, 5-8, ..., and each group is treated as one process with the combined rate.
    A group is split in half only if its first point is within the horizon: one half inherits that point, and the
    other adds a new exponential delay to its time.
    """
    elements, group = expand_groups(np.frexp(weights - 1)[1] + 1)
    lower_bounds = (1 << group) >> 1
    widths = np.maximum(lower_bounds, 1)
    seeds = mix64(shingles[elements] + group.astype(np.uint64))
    times = _to_exponential(seeds) / widths
    active_levels = []
    while len(elements):
        is_active = (times <= horizons[elements]) & (lower_bounds < weights[elements])
        leaves = np.flatnonzero(is_active & (widths == 1))
        to_split = np.flatnonzero(is_active & (widths > 1))
        active_levels.append((elements[leaves], mix64(seeds[leaves]), times[leaves]))
        parents = np.repeat(to_split, 2)
        is_upper = np.tile([0, 1], len(to_split))
        elements = elements[parents]
        widths = widths[parents] >> 1
        lower_bounds = lower_bounds[parents] + is_upper * widths
        is_delayed = (seeds[parents] & 1) != is_upper
        seeds = mix64(seeds[parents] + is_upper.astype(np.uint64) + GOLDEN_RATIO_64)
        times = times[parents] + is_delayed * _to_exponential(seeds) / widths
    return [np.concatenate(column) for column in zip(*active_levels)]


def _iter_poisson_points(seeds: np.ndarray, times: np.ndarray, horizons: np.ndarray):
    """Yield (level, point hash, time) batches for unit-rate Poisson processes, from the first point to the horizon."""
    levels = np.arange(len(seeds))
    yield levels, seeds, times
    while len(levels):
        counts = (horizons[levels] - times).astype(np.int64) + 1
        process_ids, positions = expand_groups(counts)
        counters = (
            seeds[process_ids] + (positions + 1).view(np.uint64) * GOLDEN_RATIO_64
        )
        points = mix64(counters)
        elapsed = np.cumsum(_to_exponential(points))
        last_indices = np.cumsum(counts) - 1
        point_times = (
            elapsed + (times - np.r_[0, elapsed[last_indices[:-1]]])[process_ids]
        )
        levels = levels[process_ids]
        within_horizon = point_times <= horizons[levels]
        yield levels[within_horizon], points[within_horizon], point_times[
            within_horizon
        ]
        last_indices = last_indices[within_horizon[last_indices]]
        levels = levels[last_indices]
        seeds = counters[last_indices]
        times = point_times[last_indices]


def sketch(
    texts: pa.Array, width: int, n_bands: int, band_slots: int
) -> pa.StructArray:
    """Return the 128-bit digest, size and LSH band hashes of each text's shingle bag."""
    bags = build_shingle_bags(texts, width)
    slots = compute_bag_minhash(bags, n_bands * band_slots).reshape(
        len(texts), n_bands, band_slots
    )
    bands = mix64(slots + np.arange(band_slots, dtype=np.uint64)).sum(axis=2)
    contents = np.column_stack([bags.shingles.view(np.int64), bags.weights])
    parts = np.split(contents, np.searchsorted(bags.owners, np.arange(1, len(texts))))
    digests = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(part) for part in parts), "<i8"
    )
    return pa.StructArray.from_arrays(
        [digests[::2], digests[1::2], bags.sizes, to_lists(bands.view(np.int64))],
        ["digest_1", "digest_2", "size", "bands"],
    )


def occurrences(texts: pa.Array, width: int) -> pa.ListArray:
    """Encode each bag as a set with one element per shingle occurrence, which preserves intersection sizes."""
    bags = build_shingle_bags(texts, width)
    shingle, repeat = expand_groups(bags.weights)
    return split_into_lists(
        (bags.shingles[shingle] + repeat.view(np.uint64) * GOLDEN_RATIO_64).view(
            np.int64
        ),
        bags.sizes,
    )


def cluster_similar_sets(tile: pa.Table, numerator: int, denominator: int) -> pa.Table:
    """Return the ``label`` of each set in ``elements`` and its ``root``, the lowest label in its connected component.

    Two sets are connected if their Jaccard similarity is at least ``numerator / denominator``.
    """
    sizes = np.diff(list_offsets(tile["elements"]))
    overlaps = _pairwise_intersection_sizes(flatten_values(tile["elements"]), sizes)
    labels = tile["label"].to_numpy()
    roots = labels.copy()
    unvisited = np.ones(len(sizes), bool)
    for start in np.argsort(labels):
        stack = [start] if unvisited[start] else []
        unvisited[start] = False
        while stack:
            row = stack.pop()
            shared = overlaps[row].astype(np.int64)
            neighbours = np.flatnonzero(
                unvisited
                & (shared * denominator >= (sizes + sizes[row] - shared) * numerator)
            )
            roots[neighbours], unvisited[neighbours] = labels[start], False
            stack.extend(neighbours)
    return pa.table({"label": labels, "root": roots})


def _pairwise_intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets from column blocks of their incidence matrix."""
    order = np.argsort(elements)
    repeated = np.r_[False, np.diff(elements[order]) == 0, False]
    shared = repeated[:-1] | repeated[1:]
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[shared]]
    columns = np.cumsum(~repeated[:-1][shared]) - 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    for block_start in range(0, columns.max(initial=-1) + 1, _SLAB_COLUMNS):
        low, high = np.searchsorted(columns, [block_start, block_start + _SLAB_COLUMNS])
        block = np.zeros((len(sizes), columns[high - 1] - block_start + 1), np.float32)
        block[rows[low:high], columns[low:high] - block_start] = 1
        overlaps += (block @ block.T).astype(np.int32)
    return overlaps
