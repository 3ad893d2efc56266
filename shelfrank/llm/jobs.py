"""Corpus report jobs. Each applies one operator, with its default settings, to the full tables of a source.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.fingerprints import Fingerprinter
from shelfrank.llm.language import LanguageIdentifier
from shelfrank.llm.licenses import scan_licenses
from shelfrank.llm.lines import drop_repeated_lines
from shelfrank.llm.mixing import assign_cyclic_weights, plan_mix
from shelfrank.llm.near_duplicates import NearDuplicateDetector
from shelfrank.llm.quality import QualitySampler
from shelfrank.llm.tokens import count_tokens
from shelfrank.llm.urls import (
    UNWANTED_WORDS,
    Segmenter,
    UrlFilter,
    UrlRule,
    label_by_words,
    extract_page_texts,
)
from shelfrank.sources.readers import SourceLike, as_source

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOKEN_LIMIT = 1024
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(
    spark: SparkSession, source: SourceLike, table: str = "documents"
) -> DataFrame:
    """Read a table from a source. A plain path is treated as a directory of Parquet tables."""
    return as_source(source).load(spark, table)


def quality_labels(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return ``doc_id``, ``good`` and ``toxic`` labels.

    ``good`` is null for high-quality toxic documents, so they are neither positive nor negative examples.
    """
    is_good = when(col("quality") == 0, False).when(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1), True
    )
    return read_table(spark, source, "labels").select(
        "doc_id", is_good.alias("good"), expr("toxic = 1 AS toxic")
    )


def benchmark_contamination(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the words in each document that match ten-word benchmark passages, and hash the matched item IDs."""
    contamination = find_contamination(
        read_table(spark, source), read_table(spark, source, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the words ``taken`` per document when the corpus size is split across sources by cyclic weights 1, 2, 3."""
    docs = read_table(spark, source)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def document_licenses(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Detect the licenses stated in each document, with their restrictiveness and the supporting sentences."""
    return scan_licenses(read_table(spark, source).select("doc_id", "text")).drop(
        "text"
    )


def repeated_lines(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count each document's lines dropped for appearing in three or more documents, and hash the remaining text."""
    text_hash = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    deduplicated = drop_repeated_lines(
        read_table(spark, source).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_lines", "n_dropped", text_hash)


def document_languages(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Predict the language of each document. A quarter are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, source).select("doc_id", "text", "lang")
    docs = docs.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    predictions = LanguageIdentifier.fit(docs.filter(~col("held_out"))).identify(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def url_verdicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Classify each page as allowed or blocked, using :data:`URL_RULES` or a model bootstrapped from a word blocklist."""
    pages = read_table(spark, source, "pages")
    segmenter = Segmenter.fit(extract_page_texts(pages), UNWANTED_WORDS)
    url_filter = UrlFilter.fit(label_by_words(pages, segmenter), segmenter)
    return url_filter.judge(pages.select("page_id", "url"), URL_RULES).drop("url")


def quality_sample(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each document's importance weight relative to those labelled good, its toxicity, and whether to keep it."""
    return QualitySampler().sample(
        read_table(spark, source), quality_labels(spark, source)
    )


def token_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed :data:`TOKEN_LIMIT`."""
    return count_tokens(read_table(spark, source)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def near_duplicate_classes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Cluster near-duplicate documents, linking texts whose five-word shingles have a similarity of at least 0.8."""
    return NearDuplicateDetector().classes(read_table(spark, source))


def document_fingerprints(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute a 512-bit fingerprint of each document, to store for comparison with later versions."""
    return (
        Fingerprinter()
        .add_fingerprints(read_table(spark, source))
        .select("doc_id", "fingerprint")
    )
