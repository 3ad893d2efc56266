"""Vectorized tokenization of text batches into arrays of 64-bit hashes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SLICE_ROWS = 512

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Lookup tables for bytes.translate. Words consist of ASCII letters, digits and any non-ASCII bytes.
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_CASE_FOLD_TABLE = bytes(
    byte if _IS_WORD_BYTE[byte] else 32 for byte in range(256)
).lower()
_BYTE_CLASS_TABLE = bytes(
    1 if _IS_WORD_BYTE[byte] else 2 * (byte > 32) for byte in range(256)
)


class Tokens(NamedTuple):
    """The concatenated tokens of a batch of texts.

    Attributes:
        data: The bytes of all texts; ``starts`` and ``ends`` are offsets into this buffer.
        hashes: The hash of each token.
        owners: The index of the text that each token belongs to.
        counts: The number of tokens in each text.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def whole_runs(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` tokens that lies within a single text."""
        end_text_ids = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices small enough to fit in the CPU cache. An oversized text gets its own slice."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_end = np.searchsorted(
            ends, (ends[start - 1] if start else 0) + SLICE_BYTES, "right"
        )
        length = int(np.clip(max_end - start, 1, SLICE_ROWS))
        yield texts.slice(start, length)
        start += length


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text, treating nulls as empty and substituting replacement characters for invalid UTF-8."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def expand_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of consecutive groups."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` values."""
    n_grams = max(len(hashes) - length + 1, 0)
    grams = np.ones(n_grams, np.uint64)
    for offset in range(length):
        grams *= GOLDEN_RATIO_64
        grams += hashes[offset : offset + n_grams]
    return mix64(grams)


def words(texts: pa.Array) -> Tokens:
    """Tokenize texts into words, lowercasing A-Z. Non-word bytes are replaced with spaces in ``data``."""
    return _tokenize(
        [text.translate(_CASE_FOLD_TABLE) for text in as_bytes(texts)], _IS_WORD_BYTE
    )


def tokenize_words_and_symbols(texts: pa.Array) -> Tokens:
    """Tokenize texts into words and runs of punctuation, preserving case."""
    return _tokenize(as_bytes(texts), _BYTE_CLASS_TABLE)


def _tokenize(texts: list[bytes], class_table: bytes) -> Tokens:
    """Split texts into runs of bytes with the same nonzero class, and hash each run in 8-byte chunks."""
    data = b" ".join([b"", *texts, b" " * 8])
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    start_indices = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return uint64_view[start] << (8 * np.maximum(8 - (end - start), 0)).astype(
            np.uint64
        )

    hashes = mix64(read_chunk(starts, ends))
    long_tokens, chunk_indices = expand_groups((ends - starts - 1) >> 3)
    tail_chunks = read_chunk(
        starts[long_tokens] + 8 * (chunk_indices + 1), ends[long_tokens]
    )
    np.add.at(
        hashes, long_tokens, mix64(mix64(tail_chunks) + chunk_indices.astype(np.uint64))
    )

    counts = np.diff(
        np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )
    return Tokens(
        data, starts, ends, hashes, np.repeat(np.arange(len(texts)), counts), counts
    )
