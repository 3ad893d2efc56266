"""URL filtering with explicit rules, falling back to naive Bayes over words segmented from the host and path."""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from shelfrank.kernels.columns import flatten_values, list_offsets
from shelfrank.llm.frames import bind_once, lower_ascii, unpack_row
from shelfrank.llm.kernels.segmentation import MAX_WORD_LETTERS, segment
from shelfrank.llm.kernels.text import as_strings
from shelfrank.operators.numbering import number_rows
from shelfrank.sources.scratch import materialize

# Hostname keywords that indicate adult content, gambling, drug sales, advertising networks or spam.
UNWANTED_WORDS = (
    *("adult", "escort", "hentai", "porn", "porno", "xxx"),
    *(
        "bets",
        "betting",
        "casino",
        "casinos",
        "gambling",
        "jackpot",
        "poker",
        "roulette",
        "slots",
    ),
    *("cialis", "pills", "steroids", "viagra"),
    *("ads", "adserver", "malware", "payday", "phishing", "spam", "warez"),
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&\w{1,8};"

# Minimum relative frequency assigned to explicitly listed words.
_LISTED_WORD_FREQUENCY = 1e-4


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase its ASCII letters.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return bind_once(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1), lower_ascii
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``, or an empty string if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Extract ``text`` for learning word boundaries: each page stripped of markup, plus its host if hyphenated."""
    host = extract_host(col("url"))
    parts = regexp_replace("html", _MARKUP, " "), when(host.contains("-"), host)
    return pages.select(concat_ws(" ", *parts).alias("text"))


@dataclass(frozen=True)
class Segmenter:
    """A unigram model that segments strings like ``cheappills`` into words. Costs are negative log probabilities."""

    costs: Mapping[str, float]
    unknown_cost: float

    @classmethod
    def fit(
        cls, texts: DataFrame, listed: Sequence[str] = (), max_words: int = 100_000
    ) -> "Segmenter":
        """Fit the model on word counts from the ``text`` column.

        The vocabulary consists of the ``max_words`` most frequent words plus the ``listed`` words.
        """
        words = texts.select(
            explode(regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)).alias("word")
        )
        counts = (
            words.filter(length("word") <= MAX_WORD_LETTERS).groupBy("word").count()
        )
        ranked = number_rows(
            counts.withColumn("rarity", -col("count")), ["rarity", "word"], "rank"
        ).rows
        top_words = (
            ranked.filter(col("rank") < max_words)
            .select("word", "count")
            .toArrow()
            .to_pydict()
        )
        total = max(
            ranked.agg(F.sum("count")).first()[0] or 0, 1 / _LISTED_WORD_FREQUENCY
        )
        costs = {
            word: math.log(total / count)
            for word, count in zip(top_words["word"], top_words["count"])
        }
        costs |= {
            word: min(costs.get(word, math.inf), -math.log(_LISTED_WORD_FREQUENCY))
            for word in listed
        }
        return cls(costs, math.log(total))

    def words(self, spark: SparkSession, url_part: Column) -> Column:
        """Segment each run of letters in a hostname or path into lowercase words. Null yields an empty array."""
        broadcast_costs = spark.sparkContext.broadcast(self.costs)
        unknown_cost = self.unknown_cost

        @arrow_udf("array<string>")
        def segment_url_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            split = lru_cache(1 << 16)(
                partial(segment, costs=broadcast_costs.value, unknown_cost=unknown_cost)
            )
            for batch in batches:
                runs_by_row = [
                    re.findall(r"[^\W\d_]+", value.lower())
                    for value in as_strings(batch)
                ]
                yield pa.array(
                    [
                        [word for run in runs for word in split(run)]
                        for runs in runs_by_row
                    ],
                    pa.list_(pa.string()),
                )

        return segment_url_parts(url_part)


def label_by_words(
    pages: DataFrame, segmenter: Segmenter, blocklist: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Generate weak labels for unlabelled data: a ``url`` is ``blocked`` if its host contains a blocklisted word."""
    words = segmenter.words(pages.sparkSession, extract_host(col("url")))
    return pages.select(
        "url",
        arrays_overlap(words, lit(list(blocklist)).cast("array<string>")).alias(
            "blocked"
        ),
    )


@dataclass(frozen=True)
class UrlFilter:
    """A multinomial naive Bayes classifier over hashed host and path words, stored as log odds of being blocked."""

    segmenter: Segmenter
    prior: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        segmenter: Segmenter,
        n_buckets: int = 1 << 20,
        smoothing: float = 0.01,
    ) -> "UrlFilter":
        """Train on the ``url`` and ``blocked`` columns. Only per-bucket counts are collected to the driver.

        Examples with a null in either column are dropped, and the rest are deduplicated. Unseen words have zero
        weight. If only one class is present, it is predicted for every URL; with no examples, every URL is allowed.
        """
        examples = materialize(examples.select("url", "blocked")).dropna().distinct()
        # Add every example to one extra bucket so that the same aggregation also yields the class counts.
        buckets = array_append(
            _hash_words_to_buckets(examples, segmenter, n_buckets), lit(n_buckets)
        )
        totals = (
            examples.select("blocked", explode(buckets).alias("bucket"))
            .groupBy("bucket")
            .agg(
                count_if("blocked").alias("blocked"),
                count_if(~col("blocked")).alias("allowed"),
            )
            .toArrow()
        )
        counts = np.zeros((2, n_buckets + 1))
        counts[:, totals["bucket"].to_numpy()] = (
            totals["blocked"].to_numpy(),
            totals["allowed"].to_numpy(),
        )
        class_counts = counts[:, -1]
        seen_buckets = np.flatnonzero(counts[:, :-1].any(axis=0))
        weights = np.zeros(n_buckets)
        if class_counts.all():
            smoothed = counts[:, seen_buckets] + smoothing
            weights[seen_buckets] = np.subtract(
                *np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
            )
        return cls(
            segmenter, math.log((class_counts[0] + 1) / (class_counts[1] + 1)), weights
        )

    def judge(self, pages: DataFrame, rules: Sequence[UrlRule] = ()) -> DataFrame:
        """Classify each page's ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

        The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a URL is
        blocked when ``block_score``, the predicted probability, exceeds 0.5. No shuffle is needed.

        A URL that is null or has no ``://`` gets an empty host and path and is assigned the majority class.
        Rows are processed independently, so duplicates are preserved and empty input produces empty output. Other
        columns pass through, but any with the same name as an added column are overwritten.
        """
        if any(rule.verdict not in ("allow", "block") for rule in rules):
            raise ValueError("a rule's verdict must be allow or block")
        prior = self.prior
        broadcast_weights = pages.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def block_probability(buckets: pa.Array) -> pa.Array:
            row_indices = np.repeat(
                np.arange(len(buckets)), np.diff(list_offsets(buckets))
            )
            log_odds = prior + np.bincount(
                row_indices,
                broadcast_weights.value[flatten_values(buckets)],
                len(buckets),
            )
            return pa.array((1 + np.tanh(log_odds / 2)) / 2)

        scored = pages.select(
            struct("*").alias("row"),
            extract_host(col("url")).alias("host"),
            extract_path(col("url")).alias("path"),
            block_probability(
                _hash_words_to_buckets(pages, self.segmenter, len(self.weights))
            ).alias("block_score"),
        )
        model_verdict = when(col("block_score") > 0.5, "block").otherwise("allow")
        return unpack_row(
            scored.withColumn(
                "fitting", _match_url_rule(col("host"), col("path"), rules)
            ),
            host=col("host"),
            path=col("path"),
            rule=col("fitting.rule"),
            verdict=coalesce("fitting.verdict", model_verdict),
            block_score=col("block_score"),
        )


def _hash_words_to_buckets(
    pages: DataFrame, segmenter: Segmenter, n_buckets: int
) -> Column:
    words = segmenter.words(
        pages.sparkSession, concat(extract_host(col("url")), extract_path(col("url")))
    )
    return transform(words, lambda word: pmod(F.hash(word), lit(n_buckets)))


def _match_url_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
