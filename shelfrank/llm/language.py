"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1998).

Spark counts the n-grams of all training texts and converts them to discounted probabilities. Each language's model is
then packed into sorted hash arrays and broadcast. A text is assigned the language with the lowest cross-entropy, and
is rejected if that cross-entropy is unusually high for texts of that language and length.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    median,
    sqrt,
    struct,
    substring,
    when,
)

from shelfrank.llm.frames import map_texts, seeded_uniform, unpack_row
from shelfrank.llm.kernels.characters import (
    CharacterModel,
    compute_code_lengths,
    count_ngrams,
    pack_model,
)
from shelfrank.sources.scratch import materialize

UNDETERMINED = "und"

# The variance of cross-entropy decreases with text length, but levels off at around this many characters.
_LENGTH_SATURATION = 1000

# Each language has a final model, and a trial model trained with the calibration texts held out.
_MODEL_KEY = ["lang", "final"]


class EntropyThreshold(NamedTuple):
    """A language's median cross-entropy in bits per character (``usual``) and maximum scaled excess (``limit``)."""

    usual: float
    limit: float


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, with rejection thresholds for the languages that could be calibrated."""

    order: int
    models: Mapping[str, CharacterModel]
    tolerances: Mapping[str, EntropyThreshold] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        order: int = 4,
        max_grams: int = 2_000_000,
        calibration_share: float = 0.1,
        false_rejections: float = 0.01,
    ) -> "LanguageIdentifier":
        """Train on the full ``text`` and ``lang`` label of each example, ignoring those with no letters or no label.

        Args:
            order: Characters per n-gram.
            max_grams: Maximum number of n-grams across all models, which bounds the broadcast size at 32 bytes each.
                The budget is split evenly between languages. A language over budget has its longest and rarest
                n-grams pruned, and their probability mass goes to lower orders.
            calibration_share: Fraction of texts held out to calibrate rejection, using models trained on the rest.
            false_rejections: Maximum false rejection rate per language. Rejection is disabled for a language with
                too few calibration texts to guarantee this rate.
        """
        if order < 2:
            raise ValueError("order must be at least 2")
        is_calibration = seeded_uniform(0, "text") < calibration_share
        texts_df = (
            examples_df.select("lang", "text")
            .dropna()
            .withColumn("calibrates", is_calibration)
        )
        probabilities = _compute_discounted_probabilities(
            materialize(_compute_adjusted_counts(texts_df, order)), max_grams
        ).toArrow()
        trial_identifier = cls(
            order, _pack(probabilities.filter(pc.invert(probabilities["final"])))
        )
        thresholds = trial_identifier._calibrate(
            texts_df.filter("calibrates"), false_rejections
        )
        return cls(
            order, _pack(probabilities.filter(probabilities["final"])), thresholds
        )

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Predict the language of each row of ``docs_df`` from its full ``text``, using no other column.

        Adds ``lang_pred``, its posterior probability ``score``, its ``cross_entropy`` in bits per character, and
        ``rejected``, which flags texts that are probably not in any trained language. Ties go to the first label.

        A text that is null or has no letters is labelled ``und`` with score 0 and rejected, as is every text if no
        models were trained. Rows are scored independently, so duplicates are preserved and empty input gives empty
        output. Other columns pass through unless their names collide with the added ones.
        """
        scored_df = docs_df.select(
            struct("*").alias("row"), self._best_language(docs_df).alias("best")
        )
        rejected = when(col("cross_entropy").isNull(), True)
        for lang, (median_entropy, limit) in self.tolerances.items():
            rejected = rejected.when(
                col("lang_pred") == lang,
                _scaled_excess_entropy(lit(median_entropy)) > limit,
            )
        prediction_cols = {
            name: col(name) for name in ("lang_pred", "score", "cross_entropy")
        }
        return unpack_row(
            scored_df.select("row", "best.*"),
            **prediction_cols,
            rejected=rejected.otherwise(False),
        )

    def _best_language(self, docs_df: DataFrame) -> Column:
        order = self.order
        labels = [*sorted(self.models), UNDETERMINED]
        # Broadcast plain tuples so that executors can unpickle them without this package installed.
        models = docs_df.sparkSession.sparkContext.broadcast(
            [tuple(self.models[lang]) for lang in labels[:-1]]
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            bits, lengths = compute_code_lengths(texts, order, models.value)
            is_undetermined = (lengths == 0) | (len(labels) == 1)
            bits = np.column_stack([bits, np.where(is_undetermined, -1.0, np.inf)])
            min_bits = bits.min(axis=1)
            scores = np.where(
                is_undetermined, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            )
            entropies = pa.array(
                min_bits / np.maximum(lengths, 1), mask=is_undetermined
            )
            return pa.StructArray.from_arrays(
                [
                    pa.array(labels).take(bits.argmin(axis=1)),
                    scores,
                    entropies,
                    lengths,
                ],
                ["lang_pred", "score", "cross_entropy", "length"],
            )

        return map_texts(
            predict_batch,
            "lang_pred string, score double, cross_entropy double, length bigint",
        )

    def _calibrate(
        self, texts_df: DataFrame, false_rejections: float
    ) -> dict[str, EntropyThreshold]:
        """Compute each language's rejection threshold as the conformal quantile of the scaled excess entropy.

        Values are rounded to limit the memory needed for exact quantiles.
        """
        scored_df = texts_df.select(
            "lang", self._best_language(texts_df).alias("best")
        ).select("lang", "best.*")
        correct_df = materialize(scored_df).filter(
            "lang = lang_pred AND cross_entropy IS NOT NULL"
        )
        medians_df = correct_df.groupBy("lang").agg(
            median(F.round("cross_entropy", 3)).alias("usual"), count("*").alias("n")
        )
        by_excess = correct_df.join(medians_df, "lang").groupBy(
            "lang", "usual", "n", _scaled_excess_entropy(col("usual")).alias("excess")
        )
        rank = F.sum("count").over(Window.partitionBy("lang").orderBy("excess"))
        limits_df = (
            by_excess.count()
            .withColumn("rank", rank)
            .filter(col("rank") >= (col("n") + 1) * (1 - false_rejections))
            .groupBy("lang", "usual")
            .agg(F.min("excess"))
        )
        return {
            lang: EntropyThreshold(median_entropy, limit)
            for lang, median_entropy, limit in limits_df.collect()
        }


def _scaled_excess_entropy(median_entropy: Column) -> Column:
    return F.round(
        (col("cross_entropy") - median_entropy)
        / sqrt(1 / col("length") + 1 / _LENGTH_SATURATION),
        2,
    )


def _compute_adjusted_counts(texts_df: DataFrame, order: int) -> DataFrame:
    """Compute the Kneser-Ney adjusted ``count`` of each ``gram`` per model.

    Highest-order n-grams use raw counts; lower orders use continuation counts (the number of distinct predecessors).
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in (
                pa.table(batch)
                .group_by(["lang", "calibrates"], use_threads=False)
                .aggregate([])
                .to_pylist()
            ):
                group_mask = pc.and_(
                    *(pc.equal(batch[name], value) for name, value in group.items())
                )
                counts = count_ngrams(batch["text"].filter(group_mask), order)
                for name, value in group.items():
                    counts = counts.append_column(name, pa.repeat(value, len(counts)))
                yield from counts.to_batches()

    counts_df = (
        texts_df.mapInArrow(
            count_batches, "gram string, count bigint, lang string, calibrates boolean"
        )
        .groupBy("lang", "gram")
        .agg(
            F.sum("count").alias("in_all"),
            F.sum(when(~col("calibrates"), col("count"))).alias("in_trial"),
        )
    )
    highest_order_df = (
        materialize(counts_df)
        .selectExpr(
            "lang", "gram", "stack(2, true, in_all, false, in_trial) AS (final, count)"
        )
        .filter("count > 0")
    )
    suffixes = array(*(substring("gram", start, order) for start in range(1, order)))
    suffixes_df = highest_order_df.select(
        *_MODEL_KEY, explode(suffixes).alias("gram")
    ).distinct()
    return highest_order_df.unionByName(
        suffixes_df.groupBy(
            *_MODEL_KEY, substring("gram", 2, order).alias("gram")
        ).count()
    )


def _compute_discounted_probabilities(
    counts_df: DataFrame, max_grams: int
) -> DataFrame:
    """Compute ``share`` as (count - discount) / context total for each ``gram`` within the ``max_grams`` budget."""
    budget = max_grams // max(counts_df.select("lang").distinct().count(), 1)
    counts_df = counts_df.withColumn("order", length("gram"))
    count_of_counts_df = counts_df.groupBy(*_MODEL_KEY, "order", "count").agg(
        count("*").alias("n_grams")
    )
    within_budget = (
        F.sum("n_grams").over(
            Window.partitionBy(*_MODEL_KEY).orderBy("order", desc("count"))
        )
        <= budget
    )
    n1, n2 = (
        F.sum(when(col("count") == frequency, col("n_grams")).otherwise(0)) + 1
        for frequency in (1, 2)
    )
    order_stats_df = (
        count_of_counts_df.withColumn("kept_count", when(within_budget, col("count")))
        .groupBy(*_MODEL_KEY, "order")
        .agg(
            F.min("kept_count").alias("min_count"),
            (n1 / (n1 + 2 * n2)).alias("discount"),
        )
    )
    context_window = Window.partitionBy(
        *_MODEL_KEY, substring("gram", 1, col("order") - 1)
    )
    return (
        counts_df.withColumn("total", F.sum("count").over(context_window))
        .join(materialize(order_stats_df), [*_MODEL_KEY, "order"])
        .filter("count >= min_count")
        .selectExpr(*_MODEL_KEY, "gram", "(count - discount) / total AS share")
    )


def _pack(probabilities: pa.Table) -> dict[str, CharacterModel]:
    tables = {
        lang: probabilities.filter(pc.equal(probabilities["lang"], lang))
        for lang in pc.unique(probabilities["lang"]).to_pylist()
    }
    return {
        lang: pack_model(table["gram"].to_pylist(), table["share"].to_numpy())
        for lang, table in tables.items()
    }
