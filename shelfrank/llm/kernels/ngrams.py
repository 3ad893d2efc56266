"""Hashed word n-gram features."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.kernels.text import (
    hash_ngrams,
    mix64,
    words,
    tokenize_words_and_symbols,
)


def hash_ngram_features(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram of word and punctuation tokens.

    A token that repeats one of the previous two is replaced by a marker for that distance. This gives repetitive
    text dedicated features; otherwise, repeats of rare words would be lost to hash collisions in a large corpus.
    """
    tokens = tokenize_words_and_symbols(texts)
    symbols = tokens.hashes.copy()
    for distance in (2, 1):
        starts = tokens.whole_runs(distance + 1)
        symbols[
            starts[tokens.hashes[starts] == tokens.hashes[starts + distance]] + distance
        ] = distance
    bigram_starts = tokens.whole_runs(2)
    hashes = np.concatenate([mix64(symbols), hash_ngrams(symbols, 2)[bigram_starts]])
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64), np.concatenate(
        [tokens.owners, tokens.owners[bigram_starts]]
    )


def mean_feature_weights(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    """Return the mean bucket weight of each text's features, or null if it has no features."""
    buckets, text_ids = hash_ngram_features(texts, len(weights))
    counts = np.bincount(text_ids, minlength=len(texts))
    return pa.array(
        np.bincount(text_ids, weights[buckets], len(texts)) / np.maximum(counts, 1),
        mask=counts == 0,
    )


def distinct_words(texts: pa.Array) -> pa.Array:
    """Return the distinct word hashes of each text."""
    tokens = words(texts)
    order = np.lexsort([tokens.hashes, tokens.owners])
    hashes = tokens.hashes[order].view(np.int64)
    is_first = np.ones(len(order), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (
        tokens.owners[1:] != tokens.owners[:-1]
    )
    offsets = tokens.owners[is_first].searchsorted(np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes[is_first])


def sum_top_cue_weights(
    texts: pa.Array, cues: np.ndarray, weights: np.ndarray, n_cues: int
) -> pa.Array:
    """Sum the weights of the top ``n_cues`` cue words in each text.

    ``cues`` must be word hashes sorted by descending weight.
    """
    tokens, stride = words(texts), max(len(cues), 1)
    cue_ids = (
        pc.index_in(tokens.hashes.view(np.int64), pa.array(cues))
        .fill_null(-1)
        .to_numpy()
    )
    text_ids, matched_cue_ids = np.divmod(
        np.unique((tokens.owners * stride + cue_ids)[cue_ids >= 0]), stride
    )
    is_top = np.arange(len(text_ids)) - text_ids.searchsorted(text_ids) < n_cues
    return pa.array(
        np.bincount(text_ids[is_top], weights[matched_cue_ids[is_top]], len(texts)),
        pa.float64(),
    )
