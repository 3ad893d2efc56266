"""Character n-gram extraction and scoring, using language models stored as sorted hash arrays."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank.llm.kernels.text import GOLDEN_RATIO_64, as_strings, iter_slices

# The lowest order backs off to a uniform distribution over roughly the number of letters in Unicode.
ALPHABET_SIZE = 150_000
_SPACE = ord(" ")


class CharacterNgrams(NamedTuple):
    """The dictionary-encoded character n-grams of a batch of texts.

    Attributes:
        distinct: The distinct n-grams, each a row of code points.
        rows: The index into ``distinct`` at each position.
        lengths: The number of n-grams in each text.
    """

    distinct: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray


class CharacterModel(NamedTuple):
    """An interpolated character n-gram model.

    At every order, ``P(c | context) = share(context + c) + backoff(context) * P(c | shorter context)``.
    ``grams`` and ``contexts`` are sorted hash keys; ``shares`` and ``backoffs`` hold their respective values.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


def pack_model(grams: Sequence[str], probabilities: np.ndarray) -> CharacterModel:
    """Build a model from discounted probabilities. Each context's remaining probability mass is its backoff weight."""
    codes = np.array(grams).view(np.uint32).reshape(len(grams), -1)
    keys = contexts = np.ones(len(grams), np.uint64)
    for column in codes.T:
        keys, contexts = np.where(
            column, keys * GOLDEN_RATIO_64 + column, keys
        ), np.where(column, keys, contexts)
    order = np.argsort(keys)
    contexts, context_indices = np.unique(contexts[order], return_inverse=True)
    backoffs = 1 - np.bincount(context_indices, probabilities[order])
    return CharacterModel(
        keys[order], probabilities[order], contexts, np.maximum(backoffs, 1e-15)
    )


def extract_character_ngrams(texts: pa.Array, order: int) -> CharacterNgrams:
    """Extract one lowercased n-gram per letter and per word ending. Texts without letters yield no n-grams."""
    padded = [
        " " * (order - 1) + (text if any(map(str.isalpha, text)) else "") + " "
        for text in as_strings(texts)
    ]
    starts = np.cumsum([0, *map(len, padded[:-1])])
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    symbol_table = np.zeros(codes.max() + 1, np.uint32)
    symbol_table[codes] = 1
    distinct_codes = np.flatnonzero(symbol_table)
    symbol_table[distinct_codes] = [
        _normalise_character(chr(code)) for code in distinct_codes
    ]
    symbols = symbol_table[codes]

    in_word = symbols != _SPACE
    is_target = in_word | np.r_[False, in_word[:-1]]
    keep_mask = is_target.copy()
    keep_mask[starts[:, None] + np.arange(order - 1)] = True
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(symbols[keep_mask], np.uint32(_SPACE)), order
    )
    gram_starts = np.flatnonzero(is_target[keep_mask]) - (order - 1)

    encoded = pa.array(_hash_rows(windows)[gram_starts]).dictionary_encode()
    rows = encoded.indices.to_numpy().astype(np.intp)
    distinct_starts = np.empty(len(encoded.dictionary), np.intp)
    distinct_starts[rows] = gram_starts
    return CharacterNgrams(
        windows[distinct_starts],
        rows,
        np.add.reduceat(is_target, starts, dtype=np.int64),
    )


def count_ngrams(texts: pa.Array, order: int) -> pa.Table:
    """Return each distinct ``gram`` in the texts with its ``count``."""
    tables = []
    for batch in iter_slices(texts):
        grams = extract_character_ngrams(batch, order)
        gram_strings = pa.array(grams.distinct.view(f"U{order}").ravel(), pa.string())
        tables.append(
            pa.table(
                {
                    "gram": gram_strings,
                    "count": np.bincount(grams.rows, minlength=len(gram_strings)),
                }
            )
        )
    totals = (
        pa.concat_tables(tables)
        .group_by("gram", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"gram": totals["gram"], "count": totals["count_sum"]})


def compute_code_lengths(
    texts: pa.Array, order: int, models: Sequence[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code length in bits of each text (row) under each model (column), and each text's symbol count."""
    grams = extract_character_ngrams(texts, order)
    probabilities = np.full((len(models), len(grams.distinct)), 1 / ALPHABET_SIZE)
    for suffix_start in reversed(range(order)):
        keys, key_indices = np.unique(
            _hash_rows(grams.distinct[:, suffix_start:]), return_inverse=True
        )
        contexts, context_indices = np.unique(
            _hash_rows(grams.distinct[:, suffix_start:-1]), return_inverse=True
        )
        for model, row in zip(map(CharacterModel._make, models), probabilities):
            row *= _look_up(model.contexts, model.backoffs, contexts, 1)[
                context_indices
            ]
            row += _look_up(model.grams, model.shares, keys, 0)[key_indices]
    bits = np.zeros((len(texts), len(models)))
    non_empty = np.flatnonzero(grams.lengths)
    starts = (np.cumsum(grams.lengths) - grams.lengths)[non_empty]
    for column, gram_bits in enumerate(-np.log2(probabilities)):
        bits[non_empty, column] = np.add.reduceat(gram_bits[grams.rows], starts)
    return bits, grams.lengths


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def _normalise_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _hash_rows(codes: np.ndarray) -> np.ndarray:
    keys = np.ones(len(codes), np.uint64)
    for column in codes.T:
        keys *= GOLDEN_RATIO_64
        keys += column
    return keys
