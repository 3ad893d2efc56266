"""Select documents similar to a trusted set using importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two multinomial models over hashed n-grams are fitted, one on the target documents and one on the full raw corpus. A
document's importance weight is its likelihood ratio under these models. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.

A few abusive words barely affect the weight of a long, well-written text. When toxicity labels are available, per-word
log ratios between toxic and non-toxic documents are also computed, so a text can be rejected for its most toxic words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log,
    when,
)

from shelfrank.functions.sampling import seeded_hash
from shelfrank.llm.frames import (
    map_texts,
    filter_by_keys,
    row_key,
    small_batches,
    seeded_uniform,
)
from shelfrank.llm.kernels.ngrams import (
    distinct_words,
    hash_ngram_features,
    mean_feature_weights,
    sum_top_cue_weights,
)
from shelfrank.llm.kernels.text import iter_slices
from shelfrank.operators.numbering import number_rows
from shelfrank.sources.scratch import materialize

# Below this log ratio, a word's association with toxic texts is treated as noise.
_MIN_CUE_WEIGHT = 1.0


@dataclass(frozen=True)
class QualitySampler:
    """Importance resampler that uses the documents labelled good as its target distribution.

    Attributes:
        n_buckets: Number of hash buckets in each model. The per-bucket log ratios are broadcast.
        smoothing: Pseudocount added to each bucket of the target model; the raw model is smoothed proportionally.
        passage_features: Log weights are normalised to a passage of this many n-grams to avoid length bias.
        max_labels: Maximum number of labels to randomly sample and broadcast. The raw model and the resampling
            always cover all documents.
        calibration_share: Fraction of labelled texts held out from training and used to tune ``k`` and the
            toxicity threshold.
        max_cues: Maximum number of cues (the words most associated with toxic texts) to broadcast.
        cues_per_text: Number of top cues whose log ratios are summed into a text's toxicity score. Summing all cues
            would penalise long texts for containing many weak ones.
        seed: Seed for all random choices. They are hash-based, so results are stable across reruns and task retries.
    """

    n_buckets: int = 1 << 16
    smoothing: float = 2.0
    passage_features: int = 256
    max_labels: int = 500_000
    calibration_share: float = 0.3
    max_cues: int = 10_000
    cues_per_text: int = 2
    seed: int = 0

    def sample(
        self, docs: DataFrame, labels: DataFrame, k: int | None = None
    ) -> DataFrame:
        """Return ``doc_id`` and a ``keep`` flag (``sampled`` and not ``toxic``) for each row of ``docs``.

        ``sampled`` is based on ``score`` (``log_weight`` plus noise), and ``toxic`` is based on ``toxicity``.

        Null or blank text has no weight and is never kept. Duplicate rows get the same noise and the same outcome,
        even if more than ``k`` rows are sampled as a result. Null labels and labels with a null ID are ignored, and
        conflicting labels resolve to bad or toxic. With no good labels, all weights are equal. Toxicity filtering is
        skipped unless there are both toxic and non-toxic labels. IDs may be null, other columns are ignored, and
        empty input yields empty output.

        Args:
            docs: DataFrame with ``doc_id`` and ``text`` columns. It is scanned three times and never shuffled.
            labels: DataFrame with ``doc_id``, boolean ``good`` and optional boolean ``toxic``, for a subset of docs.
            k: Sample size. Defaults to the size that best separates good from bad calibration documents, or to all
                documents if the calibration set doesn't contain both classes.
        """
        decisions = self._decide(docs, labels, k)
        return decisions.select(
            "key.doc_id", "log_weight", "score", "sampled", "toxicity", "toxic", "keep"
        )

    def keep_sampled(
        self, docs: DataFrame, labels: DataFrame, k: int | None = None
    ) -> DataFrame:
        """Filter ``docs`` to the rows that :meth:`sample` keeps, preserving all columns."""
        return filter_by_keys(
            docs, self._decide(docs, labels, k).filter(~col("keep")), "left_anti"
        )

    def _decide(self, docs: DataFrame, labels: DataFrame, k: int | None) -> DataFrame:
        labelled_df = docs.select("doc_id", "text").join(
            broadcast(self._bounded(labels)), "doc_id", "left"
        )
        is_calibration = (
            seeded_uniform(self.seed, lit("calibration"), "text")
            < self.calibration_share
        )
        is_target = coalesce("good", lit(False)) & ~is_calibration
        key_and_label_cols = row_key().alias("key"), *(
            when(is_calibration, col(name)).alias(name) for name in ("good", "harmless")
        )
        gumbel_noise = -log(-log(seeded_uniform(self.seed, lit("noise"), "key")))
        with small_batches(docs.sparkSession):
            log_ratios = self._log_ratios(
                labelled_df.select("text", is_target.alias("is_target"))
            )
            cues = self._toxic_cues(
                labelled_df.filter(col("harmless").isNotNull() & ~is_calibration)
            )
            broadcast_models = docs.sparkSession.sparkContext.broadcast(
                (log_ratios, *cues)
            )
            weighted_df = labelled_df.select(
                *key_and_label_cols, self._weights(broadcast_models).alias("weights")
            )
            weighted_df = weighted_df.select("key", "good", "harmless", "weights.*")
            scored_df = materialize(
                weighted_df.withColumn("score", col("log_weight") + gumbel_noise)
            )
        score = col("score")
        negated_toxicity = -col("toxicity")
        candidates = scored_df.filter(score.isNotNull())
        if k is None:
            k = candidates.filter(
                score > _find_best_threshold(candidates, score, "good")
            ).count()
        is_sampled = coalesce(score >= _kth_largest(candidates, k), lit(False))
        is_toxic = negated_toxicity < _find_best_threshold(
            scored_df, negated_toxicity, "harmless"
        )
        return scored_df.withColumns(
            {"sampled": is_sampled, "toxic": is_toxic, "keep": is_sampled & ~is_toxic}
        )

    def _weights(self, broadcast_models: Broadcast) -> Column:
        """Compute ``log_weight`` and ``toxicity`` for each text in a single Python UDF call."""

        def score_texts(texts: pa.Array) -> pa.Array:
            log_ratios, cue_hashes, cue_weights = broadcast_models.value
            log_weight = pc.multiply(
                mean_feature_weights(texts, log_ratios), float(self.passage_features)
            )
            toxicity = sum_top_cue_weights(
                texts, cue_hashes, cue_weights, self.cues_per_text
            )
            return pa.StructArray.from_arrays(
                [log_weight, toxicity], ["log_weight", "toxicity"]
            )

        return map_texts(score_texts, "log_weight double, toxicity double")

    def _bounded(self, labels: DataFrame) -> DataFrame:
        """Return deduplicated ``doc_id``, ``good`` and ``harmless`` labels, downsampled to at most ``max_labels``."""
        is_harmless = (
            ~col("toxic") if "toxic" in labels.columns else lit(None).cast("boolean")
        )
        labels = labels.groupBy("doc_id").agg(
            F.min("good").alias("good"), F.min(is_harmless).alias("harmless")
        )
        labels = materialize(
            labels.filter("doc_id IS NOT NULL AND coalesce(good, harmless) IS NOT NULL")
        )
        if labels.count() <= self.max_labels:
            return labels
        shuffled_labels = number_rows(
            labels.withColumn("turn", seeded_hash(self.seed, "doc_id")),
            ["turn", "doc_id"],
            "number",
        ).rows
        return shuffled_labels.filter(col("number") < self.max_labels).select(
            labels.columns
        )

    def _toxic_cues(self, texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and log ratios of words that occur mostly in toxic texts, by descending log ratio.

        Uses full 64-bit hashes. With hash buckets, a harmless word colliding with a cue would get its text rejected.
        """
        doc_words = texts.select(
            "harmless",
            explode(map_texts(distinct_words, "array<bigint>")).alias("word"),
        )
        count_exprs = expr("count_if(NOT harmless) AS n_toxic"), expr(
            "count_if(harmless) AS n_harmless"
        )
        word_counts = materialize(doc_words.groupBy("word").agg(*count_exprs))
        prior_odds = (
            word_counts.selectExpr("try_divide(sum(n_toxic), sum(n_harmless))").first()[
                0
            ]
            or 0.0
        )
        weight = log(
            (col("n_toxic") + self.smoothing)
            / (col("n_harmless") * prior_odds + self.smoothing)
        )
        cues = word_counts.filter("n_toxic > n_harmless").select(
            "word", weight.alias("weight")
        )
        cues = cues.filter(col("weight") >= _MIN_CUE_WEIGHT).withColumn(
            "weakness", -col("weight")
        )
        ranked_cues = number_rows(cues, ["weakness", "word"], "rank").rows
        top_cues = (
            ranked_cues.filter(col("rank") < self.max_cues).toArrow().sort_by("rank")
        )
        return top_cues["word"].to_numpy(), top_cues["weight"].to_numpy()

    def _log_ratios(self, texts: DataFrame) -> np.ndarray:
        """Return the log ratio of each bucket's probability in the target texts to its probability in all texts."""
        n_buckets = self.n_buckets

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((2, n_buckets), np.int64)
            for batch in batches:
                is_target = batch["is_target"].to_numpy(zero_copy_only=False)
                for label in (0, 1):
                    for chunk in iter_slices(batch["text"].filter(is_target == label)):
                        counts[label] += np.bincount(
                            hash_ngram_features(chunk, n_buckets)[0],
                            minlength=n_buckets,
                        )
            nonzero_buckets = np.flatnonzero(counts.any(axis=0))
            yield pa.record_batch(
                {
                    "bucket": nonzero_buckets,
                    "raw": counts.sum(axis=0)[nonzero_buckets],
                    "target": counts[1, nonzero_buckets],
                }
            )

        totals = (
            texts.mapInArrow(
                count_partition, "bucket bigint, raw bigint, target bigint"
            )
            .groupBy("bucket")
            .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
            .toArrow()
        )
        buckets, raw_counts, target_counts = (
            column.to_numpy() for column in totals.columns
        )
        expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        log_ratios = np.zeros(n_buckets)
        log_ratios[buckets] = np.log(
            (target_counts + self.smoothing) / (expected_counts + self.smoothing)
        )
        return log_ratios


def _find_best_threshold(scored_df: DataFrame, score: Column, label_col: str) -> float:
    """Return the ``score`` threshold that minimises calibration errors, predicting ``label_col`` as true above it.

    The threshold never splits tied scores. Returns negative infinity if no threshold beats accepting every document.
    """
    calibration_set = (
        scored_df.filter(col(label_col).isNotNull())
        .groupBy("key.doc_id", label_col)
        .agg(F.min(score).alias("merit"))
        .select("merit", label_col)
        .toArrow()
        .sort_by("merit")
    )
    scores = calibration_set["merit"].to_numpy()
    is_positive = calibration_set[label_col].to_numpy()
    if is_positive.all() or not is_positive.any():
        return -np.inf
    gains = np.cumsum(np.where(is_positive, -1, 1))[:-1] * (scores[:-1] < scores[1:])
    best_idx = gains.argmax()
    return (
        float(scores[best_idx : best_idx + 2].mean())
        if gains[best_idx] > 0
        else -np.inf
    )


def _kth_largest(scored_df: DataFrame, k: int) -> float:
    """Return the lowest of the top ``k`` scores using a distributed sort, or infinity if there is none."""
    ranked_df = number_rows(
        scored_df.select((-col("score")).alias("cost")), ["cost"], "rank"
    ).rows
    negated_score = ranked_df.filter(col("rank") < k).agg(F.max("cost")).first()[0]
    return float("inf") if negated_score is None else -negated_score
