"""Token counts match the reference ``tokenizers`` library."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm import jobs
from shelfrank.llm.kernels.byte_pairs import count_merges, build_merge_table
from shelfrank.llm.tokens import DEFAULT_TOKENIZER, count_tokens
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    load_texts,
    with_clashing_columns,
)
from tests.support import frame, get_physical_plan, rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
SYMBOLS = st.text("ab", min_size=1, max_size=2)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=300)
@given(st.text("ab", max_size=30), st.lists(st.tuples(SYMBOLS, SYMBOLS), unique=True))
def test_heap_based_bpe_matches_naive_lowest_rank_scan(pretoken, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    symbols = list(pretoken)
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    assert len(pretoken) - count_merges(pretoken, build_merge_table(merges)) == len(
        symbols
    )


def test_counts_match_reference_for_edge_case_random_and_long_texts(
    spark, library_count
):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\x85",
        "\x1c",
        "'s",
        "'",
        "ll",
        "the",
        "É",
        "12",
        ".",
        "漢",
        "🙂",
    ]
    fragments += [
        "<|endoftext|>",
        "<|endof",
        "\u0558",
        "\u0301",
        "\u1680",
        "\u2003",
        "\u205f",
        "\r",
        "@",
        "[",
        "Z",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(3000)]
    texts += [
        "".join(chr(rng.randrange(1, 0xD800)) for _ in range(40)) for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ab" * 50_000,
        " " * 50_000,
        generate_text(0, 100_000, vocabulary=5000),
    ]
    actual = rows(count_tokens(make_docs_df(spark, texts)).select("doc_id", "n_tokens"))
    assert actual == list(enumerate(map(library_count, texts)))


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = with_clashing_columns(
        frame(spark, [(None, "Hello world")] * 2, DOCS_SCHEMA), "n_tokens"
    )
    assert (
        rows(
            count_tokens(docs_df, TOKENIZER_DIR / DEFAULT_TOKENIZER).select(
                "key", "n_tokens"
            )
        )
        == [("own", 2)] * 2
    )
    assert count_tokens(make_docs_df(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_docs_df(spark, []), TOKENIZER_DIR / "word_bpe_49k.json")


def test_report_matches_reference_without_shuffle(spark, sample_dir, library_count):
    expected_counts = {
        doc_id: (len(text.encode()), library_count(text))
        for doc_id, text in load_texts(sample_dir).items()
    }
    report_df = jobs.token_counts(spark, sample_dir)
    assert rows(report_df) == sorted(
        (doc_id, *counts, counts[1] > 1024)
        for doc_id, counts in expected_counts.items()
    )
    assert "Exchange" not in get_physical_plan(report_df)
