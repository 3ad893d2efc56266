"""Fingerprint texts by winnowing, which selects the minimum k-gram hash in each window of words."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from shelfrank.kernels.columns import split_into_lists
from shelfrank.llm.kernels.text import Tokens, hash_ngrams, mix64, words

# A fingerprint sets four bits in one word of a Bloom filter. The bit indices are read from it at these bit offsets.
BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)

# In repetitive text all windows share one fingerprint. Re-emit it after this many windows to keep passages short.
_MAX_WINDOWS = 32


def item_fingerprints(texts: pa.Array, window: int, gram: int) -> pa.StructArray:
    """Return all fingerprints of each text. A text with fewer than ``window`` words is treated as a single window."""
    tokens = words(texts)
    lengths = np.minimum(tokens.counts, window)
    results = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        fingerprints, first_windows, last_windows = winnow(tokens, length, gram)
        matches_length = lengths[tokens.owners[first_windows]] == length
        results.append(
            (
                length,
                fingerprints[matches_length],
                first_windows[matches_length],
                last_windows[matches_length],
            )
        )
    return _attach_passages(tokens, results)


def find_candidate_fingerprints(
    texts: pa.Array, lengths: Sequence[int], gram: int, bloom: np.ndarray
) -> pa.StructArray:
    """Return each text's fingerprints that pass the Bloom filter, for every window size in ``lengths``."""
    tokens = words(texts)
    results = []
    for length in lengths:
        fingerprints, first_windows, last_windows = winnow(tokens, length, gram)
        blocks = bloom[fingerprints & (len(bloom) - 1)]
        hits = np.flatnonzero(
            np.bitwise_and.reduce(
                [
                    blocks >> (fingerprints >> shift & 63)
                    for shift in BLOOM_FILTER_SHIFTS
                ]
            )
            & 1
        )
        results.append(
            (length, fingerprints[hits], first_windows[hits], last_windows[hits])
        )
    return _attach_passages(tokens, results)


def winnow(
    tokens: Tokens, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprints of ``length``-word windows, each with the first and last window that selected it."""
    gram = min(gram, length)
    grams = hash_ngrams(tokens.hashes, gram)
    minima = grams[length - gram :].copy()
    for offset in range(length - gram):
        np.minimum(minima, grams[offset : offset + len(minima)], out=minima)
    windows = tokens.whole_runs(length)
    minima = minima[windows]
    text_ids = tokens.owners[windows]
    is_boundary = np.ones(len(windows) + 1, bool)
    is_boundary[1:-1] = (minima[1:] != minima[:-1]) | (text_ids[1:] != text_ids[:-1])
    is_boundary[::_MAX_WINDOWS] = True
    bounds = np.flatnonzero(is_boundary)
    return (
        mix64(minima[bounds[:-1]] + length),
        windows[bounds[:-1]],
        windows[bounds[1:] - 1],
    )


def _attach_passages(
    tokens: Tokens, results: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]
) -> pa.StructArray:
    """Return each text's word count and fingerprints, each with the passage covered by the windows that selected it."""
    rows = sorted(
        (first, last, length, fingerprint)
        for length, fingerprints, first_windows, last_windows in results
        for fingerprint, first, last in zip(
            fingerprints.view(np.int64).tolist(),
            first_windows.tolist(),
            last_windows.tolist(),
        )
    )
    first_windows, last_windows, lengths, fingerprints = (
        np.array(rows, np.int64).reshape(-1, 4).T
    )
    spans = zip(tokens.starts[first_windows], tokens.ends[last_windows + lengths - 1])
    passages = [
        b" ".join(tokens.data[start:end].split()).decode(errors="replace")
        for start, end in spans
    ]
    text_ids = tokens.owners[first_windows]
    starts = first_windows - (np.cumsum(tokens.counts) - tokens.counts)[text_ids]
    records = pa.StructArray.from_arrays(
        [
            fingerprints,
            lengths.astype(np.int32),
            starts.astype(np.int32),
            pa.array(passages, pa.string()),
        ],
        ["fingerprint", "length", "start", "passage"],
    )
    per_text = split_into_lists(
        records, np.bincount(text_ids, minlength=len(tokens.counts))
    )
    return pa.StructArray.from_arrays(
        [tokens.counts, per_text], ["n_words", "fingerprints"]
    )
