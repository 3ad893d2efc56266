"""Each pipeline stage processes the output of the previous stage."""

import pytest

import corpus_pipeline
from shelfrank.llm.stages import DOCUMENT_COLUMNS
from tests.llm import brute
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    query_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, tmp_path):
    mixture_rows = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(str(stage_dir))
        for stage_dir in sorted(tmp_path.iterdir())[:-1]
    ]
    assert all(tuple(df.columns) == DOCUMENT_COLUMNS for df in stage_dfs)
    filtered, cleaned, deduplicated, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    labels = query_corpus(
        sample_dir, "SELECT doc_id, quality FROM labels WHERE quality = 0 OR toxic = 0"
    )
    assert sum(
        (doc_id in filtered) == quality for doc_id, quality in labels
    ) > 0.98 * len(labels)
    toxic_ids = query_corpus(
        sample_dir, "SELECT doc_id FROM labels WHERE quality = 1 AND toxic = 1"
    )
    assert sum(doc_id in filtered for (doc_id,) in toxic_ids) <= 0.5 * len(toxic_ids)
    assert cleaned == brute.remove_repeated_lines(filtered) != filtered
    assert (
        deduplicated
        == {
            canonical_id: cleaned[canonical_id]
            for canonical_id in brute.cluster_near_duplicates(cleaned).values()
        }
        != cleaned
    )
    benchmark_items = query_corpus(sample_dir, "SELECT item_id, text FROM benchmark")
    assert (
        decontaminated
        == {
            doc_id: text
            for doc_id, text in deduplicated.items()
            if not brute.contamination(text, benchmark_items)[1]
        }
        != deduplicated
    )

    assert all(
        row.text == decontaminated[row.doc_id]
        and row.n_chars == len(row.text)
        and row.copy <= 3
        for row in mixture_rows
    )
    n_words = sum(len(text.split()) for text in decontaminated.values())
    assert sum(len(row.text.split()) for row in mixture_rows) == pytest.approx(
        n_words, rel=0.05
    )


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stages_handle_edge_case_rows_column_collisions_and_empty_input(
    spark, sample_dir, stage
):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50_000)]
    records = [
        (-i, text, None, None, None if text is None else len(text))
        for i, text in enumerate(texts, 1)
    ]
    records += [(None, "a text without an id", "en", "web", 20)] * 2
    result_df = stage(
        spark,
        with_clashing_columns(frame(spark, records, DOCUMENTS_SCHEMA), "n_lines"),
        sample_dir,
    )
    assert tuple(result_df.columns[:5]) == DOCUMENT_COLUMNS and result_df.columns[
        5:
    ] in ([], ["copy"])
    assert (
        {records[-1]} <= {tuple(row[:5]) for row in result_df.collect()} <= set(records)
    )
    assert stage(spark, frame(spark, [], DOCUMENTS_SCHEMA), sample_dir).count() == 0
