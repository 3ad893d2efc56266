"""MinHash signatures give unbiased weighted Jaccard estimates, and clusters match an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import jobs
from shelfrank.llm.components import find_connected_components
from shelfrank.llm.kernels.bags import build_shingle_bags, compute_bag_minhash
from shelfrank.llm.near_duplicates import NearDuplicateDetector
from tests.llm import brute
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    replace_random_words,
    generate_text,
    load_texts,
    with_clashing_columns,
)
from tests.support import frame, rows, stop_at_call


@pytest.mark.parametrize(
    "one, other",
    [
        ("a " * 3, "a " * 7),
        ("a " * 1000 + "b", "a " * 300 + "b " * 200),
        ("a b c d", "c d e"),
        (
            generate_text(1, 3000, vocabulary=400),
            generate_text(2, 2000, vocabulary=400),
        ),
        (generate_text(1, 20_000), generate_text(1, 15_000)),
    ],
    ids=["one word", "heavy words", "sets", "many repeats", "more words than slots"],
)
def test_minhash_match_rate_estimates_weighted_jaccard(one, other):
    signatures = compute_bag_minhash(
        build_shingle_bags(pa.array([one, other]), 1), 8192
    )
    expected = brute.weighted_jaccard(
        brute.count_shingles(one, 1), brute.count_shingles(other, 1)
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.02)
    assert np.array_equal(
        compute_bag_minhash(build_shingle_bags(pa.array([other]), 1), 8192)[0],
        signatures[1],
    )


def make_edge_case_texts() -> list[str | None]:
    base_text = generate_text(0, 120)
    shared_passage = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    texts = [
        replace_random_words(base_text, seed, seed % 6 + 1) for seed in range(90)
    ] + [generate_text(3, 50)] * 60
    texts += [
        f"{shared_passage} {generate_text(100 + seed, seed // 2 + 3)}"
        for seed in range(40)
    ]
    # Adjacent sliding windows are near-duplicates, but the first and last do not overlap.
    texts += [
        " ".join(generate_text(4, 300).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    # Sharing 40 of 50 shingles is exactly at the similarity threshold; 39 of 49 is just below it.
    texts += [
        generate_text(5, 44),
        generate_text(5, 54),
        generate_text(6, 43),
        generate_text(6, 53),
    ]
    texts += [
        "la " * 100,
        "la " * 110,
        "LA, " * 100,
        "la " * 20,
        long_text,
        replace_random_words(long_text, 0, 100),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("block_docs", [1024, 6])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_docs):
    texts = make_edge_case_texts()
    expected = brute.cluster_near_duplicates(dict(enumerate(texts)))
    actual = rows(
        NearDuplicateDetector(block_docs=block_docs).classes(make_docs_df(spark, texts))
    )
    assert actual == [
        (doc_id, canonical_id, doc_id == canonical_id)
        for doc_id, canonical_id in expected.items()
    ]


def test_shared_boilerplate_does_not_trigger_cross_block_comparison(spark, monkeypatch):
    originals = [
        f"{generate_text(0, 150)} {generate_text(seed, 50)}" for seed in range(1, 101)
    ]
    texts = originals + [
        replace_random_words(text, seed, 1) for seed, text in enumerate(originals)
    ]
    stop_at_call(monkeypatch, NearDuplicateDetector, "_compare_across_blocks")
    clusters_df = (
        NearDuplicateDetector(block_docs=8)
        .classes(make_docs_df(spark, texts))
        .select("doc_id", "class_id")
    )
    assert rows(clusters_df) == [(doc_id, doc_id % 100) for doc_id in range(200)]


def test_keeps_one_row_per_cluster_with_duplicate_rows_null_ids_and_column_collisions(
    spark,
):
    text_a = generate_text(0, 100)
    text_b = generate_text(1, 100)
    records = [
        (1, text_a),
        (1, text_a),
        (2, replace_random_words(text_a, 0, 1)),
        (1, "another text"),
        (None, text_b),
        (3, text_b),
        (4, None),
    ]
    docs_df = with_clashing_columns(
        frame(spark, [*records, (5, "")], DOCS_SCHEMA), "class_id", "leader"
    )
    deduplicated_df = NearDuplicateDetector().drop_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df.select("doc_id", "text")) == [
        (1, "another text"),
        (1, text_a),
        (4, None),
        (None, text_b),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert NearDuplicateDetector().classes(make_docs_df(spark, [])).count() == 0


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = random.Random(0).sample(range(100, 300), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    expected = [
        (2, 1),
        (3, 1),
        *((n, 100) for n in range(101, 300)),
        *((n, 400) for n in [*range(401, 600), 999]),
    ]
    assert (
        rows(find_connected_components(frame(spark, edges, "node bigint, root bigint")))
        == expected
    )


def test_report_matches_brute_force(spark, sample_dir):
    expected = brute.cluster_near_duplicates(load_texts(sample_dir))
    assert (
        dict(
            jobs.near_duplicate_classes(spark, sample_dir)
            .select("doc_id", "class_id")
            .collect()
        )
        == expected
    )
