"""Tests that fingerprints give unbiased estimates of shingle Jaccard similarity, even when most bins are empty."""

from statistics import fmean, pstdev

import pytest
from pyspark.sql.functions import col, length, lit

from shelfrank.llm import jobs
from shelfrank.llm.fingerprints import Fingerprinter
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    uses_python_udf,
    load_texts,
    with_clashing_columns,
)
from tests.support import frame, get_physical_plan, rows


def estimate_similarities(spark, fingerprinter, pairs) -> list[float]:
    pairs_df = frame(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "n int, one string, other string",
    )
    estimate = fingerprinter.similarity(
        fingerprinter.fingerprint(col("one")), fingerprinter.fingerprint(col("other"))
    )
    return [row[1] for row in rows(pairs_df.select("n", estimate))]


@pytest.mark.parametrize(
    "bits, n_shingles, spread",
    [(4, 600, 0.06), (4, 15, 0.08), (4, 3, 0.08), (1, 150, 0.11)],
)
def test_estimates_are_unbiased(spark, bits, n_shingles, spread):
    # Shifting a text by a third of its shingles gives a Jaccard similarity of 0.5.
    shift = n_shingles // 3
    texts = [generate_text(seed, n_shingles + shift + 4).split() for seed in range(200)]
    pairs = [(" ".join(words[:-shift]), " ".join(words[shift:])) for words in texts]
    estimates = estimate_similarities(spark, Fingerprinter(bits=bits), pairs)
    assert (
        fmean(estimates) == pytest.approx(0.5, abs=0.02) and pstdev(estimates) < spread
    )


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(
            estimate_similarities(
                spark, Fingerprinter(), [(f"a{i}", f"b{i}") for i in range(200)]
            )
        )
        < 0.15
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark):
    prefix = generate_text(0, 60_000)
    pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, " \n"),
        ("Two\tWORDS", "two words"),
    ]
    *exact_matches, half_overlap = estimate_similarities(
        spark,
        Fingerprinter(),
        [*pairs, (prefix, f"{prefix} {generate_text(1, 60_000)}")],
    )
    assert set(exact_matches) == {1} and half_overlap == pytest.approx(0.5, abs=0.15)


def test_handles_duplicate_rows_column_name_collisions_null_fingerprints_and_empty_input(
    spark,
):
    fingerprinter = Fingerprinter(bins=64, bits=2)
    docs = with_clashing_columns(
        frame(spark, [(None, "a text")] * 2, DOCS_SCHEMA), "fingerprint"
    )
    fingerprinted = fingerprinter.add_fingerprints(docs)
    similarity_to_null = fingerprinter.similarity(
        col("fingerprint"), lit(None).cast("string")
    )
    assert (
        rows(fingerprinted.select("key", length("fingerprint"), similarity_to_null))
        == [("own", 32, None)] * 2
    )
    assert fingerprinter.add_fingerprints(make_docs_df(spark, [])).collect() == []


def test_report_gives_identical_texts_same_fingerprint_without_python_udf_or_shuffle(
    spark, sample_dir
):
    report = jobs.document_fingerprints(spark, sample_dir)
    texts = load_texts(sample_dir)
    assert len(
        {(texts[doc_id], fingerprint) for doc_id, fingerprint in report.collect()}
    ) == len(set(texts.values()))
    assert not uses_python_udf(
        [get_physical_plan(report)]
    ) and "Exchange" not in get_physical_plan(report)
