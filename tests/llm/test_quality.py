"""Importance resampling selects documents similar to the target and samples in proportion to their weights."""

import math
from collections import Counter
from pathlib import Path
from statistics import fmean

import pytest

from shelfrank.llm import jobs
from shelfrank.llm.quality import QualitySampler
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    query_corpus,
    make_docs_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import frame, rows


def make_labels_df(spark, records):
    return spark.createDataFrame(list(records), "doc_id bigint, good boolean")


def make_toxic_labels_df(spark, records):
    return spark.createDataFrame(
        list(records), "doc_id bigint, good boolean, toxic boolean"
    )


def add_toxic_words(text: str, number: int) -> str:
    """Append two of five synthetic placeholders for toxic words to the text."""
    return f"{text} Rude{number % 5}, rude{(number + 1) % 5}!"


def text_of(number: int) -> str:
    """Generate a test document, deliberately corrupting every fourth one to make it low quality."""
    words = generate_text(number, 80, vocabulary=30).split()
    corrupted_texts = ["### ".join(words), " | ".join(words), f"rare{number} " * 80]
    return " ".join(words) if number % 4 else corrupted_texts[number % 3]


def test_drops_low_quality_and_keeps_unlabelled_clean_docs_regardless_of_partitioning(
    spark,
):
    docs_df = make_docs_df(
        spark, [*map(text_of, range(401)), generate_text(0, 200_000, vocabulary=30)]
    )
    labels_df = make_labels_df(spark, ((n, n % 4 > 0) for n in range(200)))
    sampler = QualitySampler(max_labels=150)
    scored_rows = rows(sampler.sample(docs_df, labels_df))
    assert [row[-1] for row in scored_rows] == [doc_id % 4 > 0 for doc_id in range(402)]
    assert rows(sampler.sample(docs_df.repartition(3), labels_df)) == scored_rows


def test_top_k_is_exact_and_samples_in_proportion_to_weights(spark, uncoalesced):
    docs_df = make_docs_df(spark, ["often", "seldom"] * 10_000)
    labels_df = make_labels_df(
        spark, [(n, True) for n in range(1200) if n % 2 == 0 or n < 400]
    )
    scored_rows = (
        QualitySampler(passage_features=1, calibration_share=0)
        .sample(docs_df, labels_df, k=800)
        .collect()
    )
    weights = {row.doc_id % 2: math.exp(row.log_weight) for row in scored_rows}
    assert weights == pytest.approx(
        {0: (600 + 2) / (400 + 2), 1: (200 + 2) / (400 + 2)}
    )
    selected_rows = [row for row in scored_rows if row.keep]
    assert (
        sorted(row.score for row in selected_rows)
        == sorted(row.score for row in scored_rows)[-800:]
    )
    assert sum(row.doc_id % 2 == 0 for row in selected_rows) == pytest.approx(
        600, abs=45
    )


def test_handles_edge_case_rows_without_valid_labels(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
    ]
    docs_df = with_clashing_columns(frame(spark, records, DOCS_SCHEMA), "score", "keep")
    labels_df = make_labels_df(
        spark, [(None, True), (4, None), (20, True), (20, False), (99, True)]
    )
    sampled_df = QualitySampler().keep_sampled(docs_df, labels_df)
    assert rows(sampled_df) == [
        row for row in rows(docs_df) if (row[1] or "").strip("\0 \t\r\n")
    ]


def test_handles_empty_input_and_extreme_k(spark):
    sampler = QualitySampler()
    empty_labels_df = make_labels_df(spark, [])
    docs_df = make_docs_df(spark, ["a", "b"])
    assert sampler.sample(make_docs_df(spark, []), empty_labels_df).count() == 0
    assert [
        sampler.keep_sampled(docs_df, empty_labels_df, k).count() for k in (0, 5)
    ] == [0, 2]


def test_drops_docs_with_two_toxic_words_regardless_of_length_and_keeps_clean_docs(
    spark,
):
    clean_texts = [
        generate_text(i, 80 if i < 400 else 200_000, vocabulary=3000)
        for i in range(402)
    ]
    docs_df = make_docs_df(
        spark,
        [
            text if i % 8 else add_toxic_words(text, i)
            for i, text in enumerate(clean_texts)
        ],
    )
    labels_df = make_toxic_labels_df(
        spark, ((n, True if n % 8 else None, n % 8 == 0) for n in range(300))
    )
    scored_rows = QualitySampler().sample(docs_df, labels_df).collect()
    assert all(
        row.sampled and row.toxic == (row.doc_id % 8 == 0) != row.keep
        for row in scored_rows
    )
    assert rows(
        QualitySampler().keep_sampled(docs_df.repartition(3), labels_df)
    ) == rows(docs_df.filter("doc_id % 8 > 0"))


@pytest.mark.parametrize("max_cues", [1, 100])
def test_toxicity_matches_brute_force(spark, max_cues):
    texts = [
        (
            generate_text(n, 30, vocabulary=200)
            if n % 3
            else add_toxic_words(f"foul foul w{n}", n)
        )
        for n in range(90)
    ]
    labels = [(n, None, n % 3 == 0) for n in range(90)] + [
        (0, True, False),
        (None, True, True),
        (90, None, None),
    ]
    toxic_counts, total_counts = (
        Counter(word for text in subset for word in set(split_words(text)))
        for subset in (texts[::3], texts)
    )
    non_toxic_counts, texts = total_counts - toxic_counts, [
        *texts,
        *EDGE_CASE_TEXTS,
        "rude1 rude1",
        "rude1 rude2 rude3",
    ]
    odds = toxic_counts.total() / non_toxic_counts.total()
    log_ratios = Counter(
        {
            word: math.log((n + 2) / (non_toxic_counts[word] * odds + 2))
            for word, n in toxic_counts.items()
        }
    )
    cue_weights = {
        word: log_ratio
        for word, log_ratio in log_ratios.most_common(max_cues)
        if log_ratio >= 1
    }
    expected = [
        sum(sorted(cue_weights.get(word, 0) for word in set(split_words(text)))[-2:])
        for text in texts
    ]

    sampler = QualitySampler(calibration_share=0, max_cues=max_cues)
    scored_rows = sorted(
        sampler.sample(
            make_docs_df(spark, texts), make_toxic_labels_df(spark, labels)
        ).collect()
    )
    assert [row.toxicity for row in scored_rows] == pytest.approx(expected) and any(
        expected
    )
    assert not any(row.toxic for row in scored_rows)


@pytest.mark.parametrize("every", [1, 10])
def test_keeps_all_docs_when_no_word_predicts_toxic_labels(spark, every):
    docs_df = make_docs_df(
        spark, [generate_text(seed, 40, vocabulary=100) for seed in range(200)]
    )
    labels_df = make_toxic_labels_df(
        spark, ((n, True, n % every == 0) for n in range(200))
    )
    assert (
        QualitySampler()
        .keep_sampled(with_clashing_columns(docs_df, "toxic", "harmless"), labels_df)
        .count()
        == 200
    )


def test_predictions_match_held_out_quality_labels(spark, sample_dir):
    labels_df = jobs.quality_labels(spark, sample_dir).filter("doc_id % 2 = 0")
    scored_by_id = {
        row.doc_id: row
        for row in QualitySampler()
        .sample(jobs.read_table(spark, sample_dir), labels_df)
        .collect()
    }

    def get_held_out_rows(condition: str) -> list:
        ids = query_corpus(
            sample_dir,
            f"SELECT doc_id FROM labels WHERE doc_id % 2 = 1 AND {condition}",
        )
        return [scored_by_id[doc_id] for (doc_id,) in ids]

    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        assert (
            fmean(
                row.sampled == quality
                for row in get_held_out_rows(f"quality = {quality}")
            )
            >= min_recall
        )
    assert (
        fmean(row.keep for row in get_held_out_rows("quality = 1 AND toxic = 0"))
        >= 0.98
    )


def test_flags_held_out_toxic_docs(spark, sample_dir):
    source_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels_df = jobs.quality_labels(spark, source_dir).filter("doc_id % 5 > 0")
    predicted_toxic = dict(
        QualitySampler()
        .sample(jobs.read_table(spark, source_dir), labels_df)
        .select("doc_id", "toxic")
        .collect()
    )
    held_out = query_corpus(
        source_dir, "SELECT doc_id, toxic FROM labels WHERE doc_id % 5 = 0"
    )
    assert fmean(predicted_toxic[doc_id] for doc_id, toxic in held_out if toxic) >= 0.7
    assert (
        fmean(predicted_toxic[doc_id] for doc_id, toxic in held_out if not toxic)
        <= 0.01
    )
