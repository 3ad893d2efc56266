"""Detect benchmark passages in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is its minimum k-gram hash. Identical windows select the same fingerprint, so a
document and a benchmark item that share a span of at least one window also share a fingerprint. Each candidate match
is expanded to the windows that selected it, and these are compared word for word, so the result is exact.
"""

from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from shelfrank.llm.frames import (
    bind_once,
    map_texts,
    filter_by_keys,
    row_key,
    small_batches,
)
from shelfrank.llm.kernels.winnowing import (
    BLOOM_FILTER_SHIFTS,
    item_fingerprints,
    find_candidate_fingerprints,
)
from shelfrank.operators.joins import skew_join
from shelfrank.sources.scratch import materialize

# Cap the Bloom filter of benchmark fingerprints at 32 MB. A fuller filter only sends more false positives to the join.
_MAX_FILTER_WORDS = 1 << 22

_WINNOWED = "n_words bigint, fingerprints array<struct<fingerprint bigint, length int, start int, passage string>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matched ``spans`` and sorted ``item_ids`` for each row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word matches if it is
    part of a sequence equal to ``window`` consecutive words of an item, or to all words of a shorter item. Spans are
    maximal runs of matched words, from ``start`` (zero-based, inclusive) to ``end`` (exclusive).

    A null text has no words, and a text or item without words matches nothing. Duplicate documents and documents
    with a null ID each produce a row. Duplicate items count once; an item with a null ID matches words but is omitted
    from ``item_ids``. An empty benchmark matches nothing, and other columns are ignored.

    Args:
        docs: ``doc_id`` and ``text``, scanned once. Only the passages around candidate matches are shuffled.
        benchmark: ``item_id`` and ``text``, of any size.
        window: Minimum length of a matching span, in words.
        gram: Words per hashed k-gram. Trades off the number of fingerprints against false positives, and never
            changes the result.
    """
    candidates, doc_matches = _find_benchmark_matches(docs, benchmark, window, gram)
    places = coalesce("places", array())
    return (
        candidates.select("key", "n_words")
        .join(doc_matches, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            F.size(places).cast("long").alias("n_hit"),
            bind_once(places, _collapse_to_ranges).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_contamination` finds a match, preserving all columns."""
    _, doc_matches = _find_benchmark_matches(docs, benchmark, window, gram)
    return filter_by_keys(docs, materialize(doc_matches.select("key")), "left_anti")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return the winnowed documents, and the matched word positions (``places``) and ``item_ids`` per matched one."""
    if min(window, gram) < 1:
        raise ValueError("window and gram must be at least 1")
    winnowed = map_texts(
        partial(item_fingerprints, window=window, gram=gram), _WINNOWED
    )
    items = materialize(benchmark.select("item_id", inline(winnowed["fingerprints"])))
    counts_by_length = dict(items.groupBy("length").count().collect())
    lengths = sorted(counts_by_length)
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, sum(counts_by_length.values()))
    )

    winnowed = map_texts(
        lambda texts: find_candidate_fingerprints(texts, lengths, gram, bloom.value),
        _WINNOWED,
    )
    with small_batches(docs.sparkSession):
        candidates = materialize(
            docs.select(row_key().alias("key"), winnowed.alias("found")).select(
                "key", "found.*"
            )
        )
    benchmark_fingerprints = items.select("fingerprint").distinct()
    shared_fingerprints = skew_join(
        candidates.select("key", inline("fingerprints")),
        benchmark_fingerprints,
        "fingerprint",
        "left_semi",
    )

    item_windows = (
        _expand_to_windows(items, "item_id")
        .select("fingerprint", "words", "item_id")
        .distinct()
    )
    window_matches = skew_join(
        _expand_to_windows(shared_fingerprints, "key"),
        item_windows,
        ["fingerprint", "words"],
    )
    spans = collect_set(struct("first", "last"))
    places = flatten(
        transform(spans, lambda span: sequence(span["first"], span["last"]))
    )
    doc_matches = window_matches.groupBy("key").agg(
        sort_array(array_distinct(places)).alias("places"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return candidates, doc_matches


def _build_bloom_filter(items: DataFrame, n_fingerprints: int) -> np.ndarray:
    size = min(1 << (4 * n_fingerprints).bit_length(), _MAX_FILTER_WORDS)
    bit_masks = [
        expr(f"shiftleft(1L, int(shiftrightunsigned(fingerprint, {shift}) & 63))")
        for shift in BLOOM_FILTER_SHIFTS
    ]
    nonzero_words = (
        items.groupBy(col("fingerprint").bitwiseAND(size - 1).alias("place"))
        .agg(
            bit_or(reduce(lambda left, right: left.bitwiseOR(right), bit_masks)).alias(
                "bits"
            )
        )
        .toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom.view(np.uint64)


def _expand_to_windows(fingerprints: DataFrame, id_col: str) -> DataFrame:
    """Return one row per window that selected a fingerprint, with its ``words`` and ``first``/``last`` positions."""
    return (
        fingerprints.withColumn("passage", split("passage", " "))
        .withColumn(
            "shift", explode(sequence(lit(0), F.size("passage") - col("length")))
        )
        .selectExpr(
            id_col,
            "fingerprint",
            "array_join(slice(passage, shift + 1, length), ' ') AS words",
            "start + shift AS first",
            "start + shift + length - 1 AS last",
        )
    )


def _collapse_to_ranges(places: Column) -> Column:
    """Collapse sorted, distinct positions into half-open ``(start, end)`` ranges."""
    run_starts = F.filter(
        places, lambda pos, i: ~get(places, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(places, lambda pos, i: ~get(places, i + 1).eqNullSafe(pos + 1))
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
