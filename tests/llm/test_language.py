"""Tests that the character n-gram models use Kneser-Ney smoothing, identify languages and reject unseen ones."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from shelfrank.llm import jobs
from shelfrank.llm.kernels.characters import ALPHABET_SIZE
from shelfrank.llm.language import LanguageIdentifier
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    query_corpus,
    make_docs_df,
    with_clashing_columns,
)
from tests.support import frame, rows

EXAMPLES_SCHEMA = "lang string, text string"

# Syllables of the synthetic test languages.
SYLLABLES = {
    "aa": "ka ta mi no ru sé",
    "bb": "sch ein ung ta ber ö",
    "cc": "ak at im on ur es",
}


def generate_language_text(lang: str, seed: int, n_words: int = 30) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def extract_ngrams(text: str, order: int) -> list[str]:
    padded = " " * (order - 1) + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def kneser_ney_entropy(training_texts: list[str], text: str, order: int) -> float:
    counts = {
        order: Counter(
            ngram
            for example in training_texts
            for ngram in extract_ngrams(example, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        n1, n2 = (
            list(ngram_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    ngrams = extract_ngrams(text, order)
    return -sum(math.log2(probability(ngram)) for ngram in ngrams) / len(ngrams)


@pytest.fixture(scope="module")
def examples():
    return [
        (lang, generate_language_text(lang, seed))
        for lang in ("aa", "bb")
        for seed in range(500)
    ]


@pytest.fixture(scope="module")
def identifier(spark, examples):
    invalid_examples = [(None, "xyz"), ("aa", None), ("digits", "123"), ("bb", "")]
    examples_df = frame(spark, examples + invalid_examples, EXAMPLES_SCHEMA)
    return LanguageIdentifier.fit(
        examples_df, calibration_share=0.4, false_rejections=0.05
    )


def test_cross_entropy_matches_reference_kneser_ney(spark, examples, identifier):
    texts = [
        generate_language_text("aa", -1, 5),
        "KATA, mi; qq-ru!",
        generate_language_text("bb", -1, 5),
        "Schö",
    ]
    for row, lang in zip(
        sorted(identifier.identify(make_docs_df(spark, texts)).collect()),
        ["aa", "aa", "bb", "bb"],
    ):
        training_texts = [text for label, text in examples if label == lang]
        assert row.lang_pred == lang
        assert row.cross_entropy == pytest.approx(
            kneser_ney_entropy(training_texts, row.text, 4)
        )


def test_rejection_rate_is_calibrated_and_unknown_language_is_rejected(
    spark, identifier
):
    records = [
        (lang, generate_language_text(lang, -seed))
        for lang in SYLLABLES
        for seed in range(1, 401)
    ]
    predictions = identifier.identify(frame(spark, records, EXAMPLES_SCHEMA))
    rejection_rates = dict(
        predictions.groupBy("lang").agg(avg(col("rejected").cast("int"))).collect()
    )
    assert (
        0.01 < rejection_rates["aa"] < 0.1
        and 0.01 < rejection_rates["bb"] < 0.1
        and rejection_rates["cc"] == 1
    )


def test_handles_edge_cases_and_long_text_starting_in_another_language(
    spark, identifier
):
    texts = [
        *EDGE_CASE_TEXTS,
        "\u0301 12",
        generate_language_text("aa", 0, 2000)
        + " "
        + generate_language_text("bb", 0, 100_000),
    ]
    predictions = sorted(identifier.identify(make_docs_df(spark, texts)).collect())
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("aa", "bb") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.cross_entropy, row.rejected) == (
                "und",
                0,
                None,
                True,
            )
    assert predictions[-1].lang_pred == "bb"


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(
    spark, identifier
):
    docs = with_clashing_columns(
        frame(spark, [(None, generate_language_text("aa", 0))] * 2, DOCS_SCHEMA),
        "length",
        "score",
    )
    predictions = identifier.identify(docs).select(
        "best", "length", "lang_pred", "score"
    )
    assert rows(predictions) == [("own", "own", "aa", 1)] * 2
    assert identifier.identify(make_docs_df(spark, [])).count() == 0


def test_ties_break_by_label_order_and_empty_training_set_predicts_undetermined(spark):
    tied_examples = frame(
        spark, [("b", "same words"), ("a", "same words")], EXAMPLES_SCHEMA
    )
    docs = make_docs_df(spark, ["words"])
    assert rows(
        LanguageIdentifier.fit(tied_examples)
        .identify(docs)
        .select("lang_pred", "score")
    ) == [("a", 0.5)]
    assert rows(
        LanguageIdentifier.fit(frame(spark, [], EXAMPLES_SCHEMA))
        .identify(docs)
        .select("lang_pred")
    ) == [("und",)]


def test_model_size_respects_max_grams(spark, examples):
    small_identifier = LanguageIdentifier.fit(
        frame(spark, examples, EXAMPLES_SCHEMA), max_grams=150
    )
    assert (
        50 < sum(len(model.grams) for model in small_identifier.models.values()) <= 150
    )
    assert (
        small_identifier.identify(frame(spark, examples, EXAMPLES_SCHEMA))
        .filter("lang != lang_pred")
        .count()
        == 0
    )


def test_report_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(query_corpus(sample_dir, "SELECT doc_id, lang FROM documents"))
    report = jobs.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in report} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in report if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97
