"""Tests that line deduplication removes repeated lines and leaves all other content unchanged."""

from shelfrank.llm import jobs, jobs_sql
from shelfrank.llm.lines import drop_repeated_lines
from tests.llm import brute
from tests.llm.corpora import (
    DOCS_SCHEMA,
    HELPER_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    query_corpus,
    make_docs_df,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, get_physical_plan, rows

FOOTER = "Subscribe to our newsletter"


def test_line_repeated_in_three_documents_is_kept_only_in_last(spark):
    texts = [
        f"a\n{FOOTER}\nb\n{FOOTER}",
        f" \t{FOOTER.upper()}\r",
        f"{FOOTER}\n\n{FOOTER}\n",
        None,
        "",
    ]
    assert rows(drop_repeated_lines(make_docs_df(spark, texts))) == [
        (0, "a\nb", 4, 2),
        (1, "", 1, 1),
        (2, texts[2], 4, 0),
        (3, None, 1, 0),
        (4, "", 1, 0),
    ]
    assert rows(drop_repeated_lines(make_docs_df(spark, texts), keep_one=False))[2] == (
        2,
        "\n",
        4,
        2,
    )


def test_edge_case_lines_and_long_text_match_brute_force(spark, uncoalesced):
    lines = [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "🙂" * 19,
        "🙂" * 20,
        "\u00a0" + FOOTER,
        "\v" + FOOTER,
        "Ä" + FOOTER,
    ]
    lines += ["Ä" + FOOTER.lower(), " " * 30, "x" * 19 + " "]
    texts = [
        "\n".join(lines[start::step]) for start in range(3) for step in (1, 2, 5)
    ] + EDGE_CASE_TEXTS[1:]
    texts.insert(
        0,
        "\n".join(
            FOOTER if i % 2 else f"line number {i} of a long text" for i in range(10**5)
        ),
    )
    cleaned = drop_repeated_lines(make_docs_df(spark, texts)).select("doc_id", "text")
    assert dict(cleaned.collect()) == brute.remove_repeated_lines(
        dict(enumerate(texts))
    )


def test_duplicate_rows_and_null_ids_do_not_inflate_document_frequency(spark):
    records = [(1, FOOTER), (1, FOOTER), (2, FOOTER), (None, FOOTER)]
    assert [
        row[-1] for row in rows(drop_repeated_lines(frame(spark, records, DOCS_SCHEMA)))
    ] == [0, 0, 0, 0]
    assert [
        row[-1]
        for row in rows(
            drop_repeated_lines(frame(spark, records, DOCS_SCHEMA), min_docs=2)
        )
    ] == [1, 1, 0, 1]


def test_handles_column_name_collisions_and_empty_input(spark):
    docs = with_clashing_columns(make_docs_df(spark, [FOOTER] * 3), "N_LINES")
    cleaned = drop_repeated_lines(docs)
    assert cleaned.columns == [*docs.columns, "n_dropped"]
    assert set(rows(cleaned.select(*HELPER_COLUMN_NAMES, "n_lines"))) == {
        (*["own"] * len(HELPER_COLUMN_NAMES), 1)
    }
    assert drop_repeated_lines(make_docs_df(spark, [])).count() == 0


def test_report_matches_reference_sql_without_python_udf(
    spark, sample_dir, written_plans
):
    report = jobs.repeated_lines(spark, sample_dir)
    assert_same_rows(report, query_corpus(sample_dir, jobs_sql.REPEATED_LINES))
    assert not uses_python_udf([*written_plans, get_physical_plan(report)])
