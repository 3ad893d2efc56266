"""Tests that per-source targets respect the weights and caps, and that systematic sampling meets them."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfrank.llm import jobs
from shelfrank.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    uses_python_udf,
    load_texts,
    with_clashing_columns,
)
from tests.support import frame, get_physical_plan, rows

SOURCED_DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def size_of(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def assert_meets_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        target = source_rows[0].target
        source_size = source_rows[0].source_size
        expected_copies = target / source_size if source_size else 0
        assert source_size == sum(row.size for row in source_rows)
        assert all(abs(row.copies - expected_copies) < 1 for row in source_rows)
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weighted targets are 50, 25 and 25. Capping the first at 6 raises the second to 47, which is then capped at 30.
    docs = frame(
        spark,
        [
            (1, "a", "w " * 2),
            (2, "b", "w " * 10),
            (3, None, "w " * 88),
            (4, "blank", None),
        ],
        SOURCED_DOCS_SCHEMA,
    )
    weights = frame(
        spark,
        [
            ("a", 1.0),
            ("a", 1.0),
            ("b", 1.0),
            (None, 1.0),
            ("blank", 9.0),
            ("gone", 9.0),
        ],
        WEIGHTS_SCHEMA,
    )
    assert rows(plan_mix(docs, weights).select("doc_id", "target")) == [
        (1, 6),
        (2, 30),
        (3, 64),
        (4, 0),
    ]
    assert rows(
        plan_mix(docs, weights, MixConfig(share=5)).select("doc_id", "copies")
    ) == [(1, 3), (2, 3), (3, 3), (4, 0)]


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = frame(
        spark,
        [(0, source, "") for source in ("b", None, "B", "🙂", "\uff5e", "", "b")],
        SOURCED_DOCS_SCHEMA,
    )
    assert rows(assign_cyclic_weights(docs, (1, 2, 3))) == [
        ("", 1),
        ("B", 2),
        ("b", 3),
        ("\uff5e", 1),
        ("🙂", 2),
        (None, 3),
    ]


def test_skewed_source_meets_target_regardless_of_partitioning(spark, uncoalesced):
    rng = random.Random(0)
    texts = (
        ["w " * rng.choice([1, 5, 5, 5, 40, rng.randrange(300)]) for _ in range(900)]
        + EDGE_CASE_TEXTS
        + ["w " * 10**5]
    )
    docs = frame(
        spark,
        [
            (i, rng.choice(["hot"] * 6 + ["a", "b", None]), text)
            for i, text in enumerate(texts)
        ],
        SOURCED_DOCS_SCHEMA,
    )
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    plan = plan_mix(docs, weights, MixConfig(share=0.2)).collect()
    assert {row.doc_id: row.size for row in plan} == dict(
        enumerate(map(size_of, texts))
    )
    assert_meets_targets(plan)

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    mixed = mix_sources(docs.repartition(3), weights, MixConfig(share=0.2)).select(
        "doc_id", "copy"
    )
    assert rows(mixed) == sorted(
        (row.doc_id, copy + 1) for row in plan for copy in range(row.copies)
    )


def test_sampling_offsets_are_unbiased_across_many_sources(spark):
    docs = frame(
        spark, [(i, f"s{i}", "word") for i in range(2000)], SOURCED_DOCS_SCHEMA
    )
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, [1]), MixConfig(share=0.3)
    ).collect()
    assert sum(row.copies for row in plan) == pytest.approx(600, abs=70)


def test_handles_duplicate_rows_null_ids_column_name_collisions_and_empty_input(spark):
    records = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, "a", "y"),
        (1, "unweighted", "x y z"),
    ]
    docs = with_clashing_columns(frame(spark, records, SOURCED_DOCS_SCHEMA), "copies")
    weights = frame(spark, [("a", 1.0)], WEIGHTS_SCHEMA)
    assert rows(plan_mix(docs, weights).select("doc_id", "copies")) == [
        (1, 0),
        (1, 2),
        (1, 2),
        (None, 2),
    ]
    mixed = mix_sources(docs, weights)
    assert mixed.columns == [*docs.columns, "copy"]
    assert Counter(rows(mixed.select("doc_id", "copies"))) == {
        (1, "own"): 4,
        (None, "own"): 2,
    }
    empty_docs = frame(spark, [], SOURCED_DOCS_SCHEMA)
    assert plan_mix(empty_docs, assign_cyclic_weights(empty_docs, [1])).count() == 0


def test_report_allocates_full_word_budget_without_python_udf(
    spark, sample_dir, written_plans
):
    report = jobs.source_mix(spark, sample_dir)
    plan = report.collect()
    sizes = {doc_id: size_of(text) for doc_id, text in load_texts(sample_dir).items()}
    assert {row.doc_id: row.size for row in plan} == sizes
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        sum(sizes.values())
    )
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in plan)
    assert_meets_targets(plan)
    assert not uses_python_udf([*written_plans, get_physical_plan(report)])
