"""Brute-force reference implementations of the corpus operators."""

from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpora import lower_ascii, split_words


def contamination(
    text: str | None, items: list[tuple], window: int = 10
) -> tuple[int, set[int], list]:
    """Return the word count, the positions of contaminated words, and the ids of the matching benchmark items."""
    words = split_words(text)
    positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(window, len(item_words))
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in windows:
                positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), positions, sorted(matched_ids - {None})


def remove_repeated_lines(
    texts: dict[int, str], min_docs: int = 3, min_chars: int = 20
) -> dict[int, str]:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    docs_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            docs_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        return (
            len(normalize(line)) < min_chars
            or len(docs_by_line[normalize(line)]) < min_docs
            or doc_id == max(docs_by_line[normalize(line)])
        )

    return {
        doc_id: "\n".join(
            line for line in text.split("\n") if should_keep(doc_id, line)
        )
        for doc_id, text in texts.items()
    }


def count_shingles(text: str | None, width: int = 5) -> Counter:
    words = split_words(text)
    shingles = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    return Counter(shingles or [tuple(words) or text or ""])


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def cluster_near_duplicates(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, int]:
    """Map each document to the smallest id in its connected component, comparing all pairs that share a shingle."""
    shingle_counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    docs_by_shingle = defaultdict(list)
    for doc_id, counts in shingle_counts.items():
        for shingle in counts:
            docs_by_shingle[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in {
        pair
        for ids in set(map(tuple, docs_by_shingle.values()))
        for pair in combinations(ids, 2)
    }:
        if (
            right not in clusters[left]
            and weighted_jaccard(shingle_counts[left], shingle_counts[right])
            >= threshold
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}
