"""Word segmentation for names written without spaces."""

import math
from collections.abc import Mapping

MAX_WORD_LETTERS = 24
_LETTER_COST = math.log(26)


def segment(name: str, costs: Mapping[str, float], unknown_cost: float) -> list[str]:
    """Return the most likely segmentation of ``name`` under a unigram model, using the Viterbi algorithm.

    ``costs`` are negative log probabilities. An out-of-vocabulary word costs ``unknown_cost`` plus a per-letter penalty.
    """
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min(
                (
                    best[start][0]
                    + costs.get(
                        name[start:end], unknown_cost + _LETTER_COST * (end - start)
                    ),
                    start,
                )
                for start in range(max(end - MAX_WORD_LETTERS, 0), end)
            )
        )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]
