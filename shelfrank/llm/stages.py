"""Pipeline stages that wrap the document operators.

A stage takes a Spark session, the previous stage's output, and the data source for any other tables. It returns
documents with :data:`DOCUMENT_COLUMNS` and drops all other input columns. Empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfrank.llm.decontamination import drop_contaminated
from shelfrank.llm.jobs import SOURCE_WEIGHT_CYCLE, quality_labels, read_table
from shelfrank.llm.lines import drop_repeated_lines
from shelfrank.llm.mixing import assign_cyclic_weights, mix_sources
from shelfrank.llm.near_duplicates import NearDuplicateDetector
from shelfrank.llm.quality import QualitySampler
from shelfrank.sources.paths import PathLike
from shelfrank.sources.readers import SourceLike
from shelfrank.sources.scratch import resolve_output_folder, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, SourceLike], DataFrame]


def keep_quality(spark: SparkSession, docs: DataFrame, source: SourceLike) -> DataFrame:
    """Filter documents by importance resampling towards the high-quality examples in the source's ``labels``.

    Toxic, null and blank texts are dropped.
    """
    return QualitySampler().keep_sampled(
        docs.select(*DOCUMENT_COLUMNS), quality_labels(spark, source)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, source: SourceLike
) -> DataFrame:
    """Remove lines that occur in three or more documents and recompute ``n_chars``.

    All documents are kept, and null texts stay null.
    """
    cleaned = drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    return cleaned.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: SourceLike
) -> DataFrame:
    """Keep one document per near-duplicate cluster, the one with the smallest id.

    Null and empty texts form a single cluster.
    """
    return NearDuplicateDetector().drop_copies(docs.select(*DOCUMENT_COLUMNS))


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, source: SourceLike
) -> DataFrame:
    """Drop documents that share a word 10-gram with the source's ``benchmark`` table.

    Null texts and duplicate rows are preserved.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, source, "benchmark")
    )


def mix_by_source(
    spark: SparkSession, docs: DataFrame, source: SourceLike
) -> DataFrame:
    """Resample documents to match source weights that cycle through 1, 2, 3.

    Each document appears up to three times, numbered in an added ``copy`` column. A null source sorts last, null
    texts have zero weight, and duplicate rows are sampled together.
    """
    return mix_sources(
        docs.select(*DOCUMENT_COLUMNS), assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )


def run_stages(
    spark: SparkSession,
    source: SourceLike,
    stages: Sequence[tuple[str, Stage]],
    output: PathLike | None = None,
) -> DataFrame:
    """Run the named stages in order on the source's ``documents`` and return the final stage's stored output.

    Each result is written to ``<output>/<number>-<name>``, which must not exist, and read back as the next input.
    A stage's intermediate tables are deleted once its result is written.
    """
    output_dir = resolve_output_folder(spark, output)
    docs = read_table(spark, source)
    for number, (name, stage) in enumerate(stages, 1):
        path = str(output_dir / f"{number}-{name}")
        with scratch_scope():
            stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
