"""Tests that winnowing finds exactly the same benchmark windows as a brute-force search."""

import pytest

from shelfrank.llm import decontamination, jobs, jobs_sql
from shelfrank.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    query_corpus,
    make_docs_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, rows

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of these twelve made-up words comes last in this line?"


def assert_matches_brute_force(actual, texts, items, window=10):
    assert sorted(row.doc_id for row in actual) == list(range(len(texts)))
    for row in actual:
        positions = {
            position for span in row.spans for position in range(span.start, span.end)
        }
        assert (row.n_words, positions, row.item_ids) == brute.contamination(
            texts[row.doc_id], items, window
        )
        assert row.n_hit == len(positions)
        assert all(
            previous.end < current.start
            for previous, current in zip(row.spans, row.spans[1:])
        )


@pytest.mark.parametrize("window, gram", [(10, 6), (7, 2), (6, 9)])
def test_small_vocabulary_with_ties_and_overlaps_matches_brute_force(
    spark, window, gram
):
    texts = [generate_text(seed, seed * 3, vocabulary=2) for seed in range(60)]
    items = [
        (seed, generate_text(100 + seed, 5 + seed, vocabulary=2)) for seed in range(12)
    ]
    actual = find_contamination(
        make_docs_df(spark, texts), frame(spark, items, ITEMS_SCHEMA), window, gram
    ).collect()
    assert any(0 < row.n_hit < row.n_words for row in actual)
    assert_matches_brute_force(actual, texts, items, window)


@pytest.mark.parametrize("filter_words", [1, 1 << 22])
def test_edge_cases_match_brute_force_regardless_of_filter_size(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", filter_words)
    nine_words = " ".join(QUESTION.split()[:8])
    texts = [
        *EDGE_CASE_TEXTS,
        QUESTION.upper().replace(" ", " |\n"),
        nine_words,
        f"{generate_text(1, 150_000)} {QUESTION}",
    ]
    texts += ["la " * 500, "äö ß", "x" * 3000 + " y"]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, "..."),
        (4, "ONE"),
        (None, "ÄÖ ß"),
        (5, "la " * 40),
    ]
    items += [(6, "x" * 3000), (7, generate_text(2, 400))]
    actual = find_contamination(
        make_docs_df(spark, texts), frame(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert sorted(row.n_hit for row in actual if row.n_hit) == [1, 1, 2, 12, 12, 500]
    assert_matches_brute_force(actual, texts, items)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    records = [
        (1, QUESTION),
        (1, QUESTION),
        (1, "clean"),
        (None, QUESTION),
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    docs = with_clashing_columns(frame(spark, records, DOCS_SCHEMA), "n_hit")
    benchmark = frame(spark, [(7, QUESTION)], ITEMS_SCHEMA)
    actual = find_contamination(docs, benchmark).select("doc_id", "n_hit")
    assert rows(actual) == [
        (1, 0),
        (1, 12),
        (1, 12),
        (2, 0),
        (2, 0),
        (None, 0),
        (None, 12),
    ]
    assert rows(drop_contaminated(docs, benchmark)) == rows(
        docs.filter(~docs.text.eqNullSafe(QUESTION))
    )


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_docs_df(spark, []), frame(spark, [(1, QUESTION)], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert rows(
        find_contamination(
            make_docs_df(spark, [QUESTION]), frame(spark, [], ITEMS_SCHEMA)
        )
    ) == [(0, 12, 0, [], [])]


def test_report_matches_reference_sql(spark, sample_dir):
    expected = query_corpus(sample_dir, jobs_sql.BENCHMARK_CONTAMINATION)
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.benchmark_contamination(spark, sample_dir), expected)
