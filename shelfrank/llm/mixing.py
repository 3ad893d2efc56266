"""Mix data sources to target weights using systematic sampling. Uses only built-in Spark functions.

Within each source, the cumulative sum of expected copy counts, shifted by a single random offset, assigns each
document an interval. A document is emitted once per integer in its interval, so its copy count is its expected count
rounded up or down. Documents are sorted by size, so a source deviates from its target by less than the size of its
longest document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    try_divide,
    when,
)

from shelfrank.functions.sampling import seeded_hash
from shelfrank.llm.frames import row_key, seeded_uniform, unpack_row, pack_and_join
from shelfrank.operators.joins import null_safe_join
from shelfrank.operators.numbering import number_rows
from shelfrank.sources.scratch import materialize

# Sum expected copy counts as decimals so that the result doesn't depend on partitioning.
_DECIMAL_TYPE = "decimal(24, 12)"


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a data mix.

    Attributes:
        share: Target word count of the mix, as a multiple of the total input word count.
        max_repeats: Maximum number of times any source or document can be included.
        seed: Seed for the sampling offsets and for breaking ties between documents of equal size.
    """

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_repeats < 1:
            raise ValueError(
                "share must not be negative, and max_repeats must be at least 1"
            )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in ascending source order, nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    numbered_sources = number_rows(sources, ["unnamed", "source"], "number").rows
    weights = lit([float(weight) for weight in weight_cycle])
    return numbered_sources.select(
        "source", weights[col("number") % len(weight_cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each row of ``docs``.

    Sizes and targets are word counts, where words are delimited by ASCII whitespace. The word budget is allocated to
    sources by weight. If a source can't meet its allocation within ``config.max_repeats``, the shortfall is
    redistributed to the others. Results are deterministic regardless of partitioning.

    Null text has size 0, and a null source is treated as its own source. Sources with no words or no positive weight
    get no copies; multiple weights for one source are summed. Rows with the same ID, source and text are all counted
    and are sampled together. IDs may be null, other columns are ignored, and empty input yields empty output.

    Args:
        docs: DataFrame with ``doc_id``, ``source`` and ``text`` columns.
        weights: DataFrame with ``source`` and ``weight`` columns, for any number of sources.
    """
    plan = _sample_copy_counts(docs, weights, config).withColumn(
        "repeat", explode(sequence(lit(1), "n_rows"))
    )
    return plan.select(
        "key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Emit each row of ``docs`` once per copy in :func:`plan_mix`, adding a 1-based ``copy`` index column."""
    copy_counts = (
        _sample_copy_counts(docs, weights, config)
        .filter(col("copies") > 0)
        .select("key", "copies")
    )
    replicated_df = pack_and_join(
        docs, _row_key_with_source(), copy_counts, "inner"
    ).withColumn("copy", explode(sequence(lit(1), "copies")))
    return unpack_row(replicated_df, copy=col("copy"))


def _row_key_with_source() -> Column:
    return row_key().withField("source", col("source"))


def _sample_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(
        _row_key_with_source().alias("key"), word_count.alias("size")
    )
    unique_docs = materialize(
        doc_sizes.groupBy("key", "size").agg(count("*").alias("n_rows"))
    )
    unique_docs = unique_docs.withColumn("source", col("key.source"))

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _DECIMAL_TYPE
    )
    expected_df = null_safe_join(
        unique_docs,
        _compute_source_targets(unique_docs, weights, config),
        ["source"],
        "inner",
    ).withColumns(
        {"expected": expected_copies, "turn": seeded_hash(config.seed, "key")}
    )
    cumulative_df = _add_prefix_sums(
        expected_df, "source", ["size", "turn", "key"], "expected"
    )
    interval_end = col("prefix_sum") + seeded_uniform(config.seed, "source").cast(
        _DECIMAL_TYPE
    )
    return cumulative_df.withColumn(
        "copies",
        (floor(interval_end) - floor(interval_end - col("expected"))).cast("int"),
    )


def _compute_source_targets(
    unique_docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute per-source targets by water-filling: raise words per unit weight, up to each cap, to meet the budget."""
    source_sizes = unique_docs.groupBy("source").agg(
        F.sum(col("size") * col("n_rows")).alias("source_size")
    )
    source_weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast(_DECIMAL_TYPE).alias("weight"))
    )
    sources = materialize(
        null_safe_join(source_sizes, source_weights, ["source"], "left")
    )
    weight = coalesce("weight", lit(0))
    max_words = col("source_size") * config.max_repeats

    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (config.share * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                least(weight * words_per_weight, max_words).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _add_prefix_sums(
    df: DataFrame, group_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``prefix_sum``, the running total of ``value_col`` per group, without shuffling a whole group to one task.

    Rows are range-partitioned and materialized to keep the sampled partition boundaries stable. A row's prefix sum is
    its running total within its partition plus its group's subtotals from preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "range", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy(group_col, "range")
        .agg(F.sum(value_col).alias("subtotal"))
        .withColumn(
            "base",
            coalesce(F.sum("subtotal").over(preceding_window), lit(0)).cast(
                "decimal(30, 12)"
            ),
        )
        .drop("subtotal")
    )
    running_window = (
        Window.partitionBy(group_col, "range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = null_safe_join(
        partitioned_df.withColumn("within", F.sum(value_col).over(running_window)),
        offsets,
        [group_col, "range"],
        "inner",
    )
    return joined_df.withColumn("prefix_sum", col("base") + col("within")).drop(
        "range", "base", "within"
    )
