"""Count byte-pair encoding (BPE) tokens without materializing them."""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa

# Merge ranks indexed by left and then right symbol ID, and the merged symbol ID for each rank.
MergeTable = tuple[list[dict[int, int]], list[int]]

# Each byte is encoded as one character whose code point is below this and is its symbol ID. Symbol 0 never merges.
_FIRST_MERGED_SYMBOL_ID = 512

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def split_distinct_words(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts at boundaries no tokenizer piece can span: after runs of ASCII letters and where whitespace starts.

    Returns the distinct words, the dictionary index of every word in order, and each text's offsets into those indices.
    """
    data = b"".join([b"  ", *texts])
    offsets = np.cumsum([2, *map(len, texts)])
    codes = np.frombuffer(data, np.uint8)
    is_letter = (codes | 32) - np.uint8(ord("a")) < 26
    prev2 = codes[:-2]
    prev1 = codes[1:-1]
    current = codes[2:]
    after_space = (prev1 <= 32) | np.logical_or.reduce(
        [prev2 == byte for byte in _UNICODE_SPACE_BYTES]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (is_letter[1:-1] & ~is_letter[2:] & (current < 128)) | (
        ((current == 32) | (current == 10)) & ~after_space
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts) - 1,
        [None, pa.py_buffer(starts), pa.py_buffer(data)],
    )
    encoded = words.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False),
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
    )


def build_merge_table(pairs: Sequence[Sequence[str]]) -> MergeTable:
    """Assign symbol IDs and build the merge table from pairs listed in rank order."""
    symbol_ids = {chr(code): code for code in range(_FIRST_MERGED_SYMBOL_ID)}
    merge_rules = [
        [
            symbol_ids.setdefault(text, len(symbol_ids))
            for text in (*pair, "".join(pair))
        ]
        for pair in pairs
    ]
    ranks: list[dict[int, int]] = [{} for _ in symbol_ids]
    for rank, (left, right, _) in enumerate(merge_rules):
        ranks[left][right] = rank
    return ranks, [merged for *_, merged in merge_rules]


def count_merges(piece: str, table: MergeTable) -> int:
    """Count the BPE merges applied to ``piece``, whose characters are the initial symbols.

    Symbols are stored in a doubly linked list, and adjacent pairs in a heap ordered by rank and position. Entries
    invalidated by a merge are skipped when popped, so a piece of n symbols takes O(n log n) time.
    """
    ranks, merged_ids = table
    # The trailing sentinel node serves as both the tail and, at index -1, the head of the list.
    symbols = [*map(ord, piece), 0]
    next_index = [*range(1, len(piece) + 2)]
    prev_index = [*range(-1, len(piece))]
    pair_ranks = [
        ranks[left].get(right) for left, right in zip(symbols, [*symbols[1:], 0])
    ]
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        if pair_ranks[left] != rank:
            continue
        n_merges += 1
        merged = symbols[left] = merged_ids[rank]
        previous, right = prev_index[left], next_index[left]
        following = next_index[left] = next_index[right]
        prev_index[following], pair_ranks[right] = left, None
        rank = pair_ranks[previous] = ranks[symbols[previous]].get(merged)
        if rank is not None:
            heappush(heap, (rank, previous))
        rank = pair_ranks[left] = ranks[merged].get(symbols[following])
        if rank is not None:
            heappush(heap, (rank, left))
    return n_merges
