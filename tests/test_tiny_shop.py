"""Tests for business rules on the tiny shop dataset, checked against hand-computed values."""

from dataclasses import replace
from pathlib import Path

import pytest

from shelfrank import Settings
from shelfrank.plans import audits, datasets, evaluation, scores, serving
from shelfrank.sources import Bundle, StoredTable
from tests.shops import TINY_SETTINGS, january
from tests.support import assert_same_rows, rows


@pytest.fixture
def run(spark, tiny_dir):
    return lambda job, *args, settings=TINY_SETTINGS: rows(
        job(spark, tiny_dir, *args, settings=settings)
    )


def test_incomplete_items_are_neither_excluded_nor_in_lookup(run):
    assert run(datasets.excluded_items) == [("D", "Cable")]
    assert [item for item, *_ in run(datasets.item_lookup)] == ["A", "B", "C"]


def test_item_features_ignore_case_attribute_position_and_incomplete_attributes(run):
    assert [(item, feature) for item, feature, _ in run(datasets.item_features)] == [
        ("A", "COLOR-BLACK"),
        ("A", "LAPTOP"),
        ("A", "RAM-8GB"),
        ("B", "LAPTOP"),
        ("B", "RAM-8GB"),
        ("C", "COLOR-BLACK"),
        ("C", "MOUSE"),
    ]


def test_interactions_count_distinct_days_not_clicks(run):
    assert [row[:3] for row in run(datasets.interactions)] == [
        ("u1", "A", 1),
        ("u1", "C", 2),
        ("u2", "A", 1),
        ("u2", "B", 1),
        ("u2", "C", 1),
        ("u2", "E", 1),
    ]


def test_company_filter_is_configurable(run):
    assert run(datasets.interactions, settings=Settings(company=2)) == [
        ("u9", "B", 1, january(1), january(1))
    ]


def test_items_are_indexed_by_first_click_with_non_null_user(run):
    assert [row[:2] for row in run(datasets.item_index)] == [
        ("A", 2),
        ("B", 1),
        ("C", 0),
        ("E", 3),
    ]


def test_user_features_count_records_and_keep_zeros(run):
    assert run(datasets.user_features) == [
        ("u1", "BRAND-ACME", 3),
        ("u2", "MASS-GROSS", 0),
    ]


def test_returned_purchases_count_once_and_net_returns_are_dropped(run):
    assert run(datasets.purchase_interactions) == [
        (1, "x", 5, "Box kite"),
        (1, "y", 1, None),
        (3, "y", 1, None),
    ]


def test_top_k_breaks_ties_by_smaller_item_id(run):
    assert run(scores.top_items) == [
        ("u1", 1, "C", 2.0),
        ("u1", 2, "A", 0.5),
        ("u2", 1, "C", 1.5),
        ("u2", 2, "E", 1.25),
    ]


def test_filtering_after_top_k_can_produce_empty_list(spark, run, tmp_path):
    assert run(serving.publish_recommendation_lists, tmp_path) == [
        ("u1", 2, ["C", "A"], '{"u1":["C","A"]}'),
        ("u2", 0, [], '{"u2":[]}'),
    ]
    run(serving.publish_recommendation_lists, tmp_path)
    (data_path,) = StoredTable(spark, tmp_path / "list_documents").data_paths()
    lines = [
        line
        for file in Path(data_path).glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines) == ['{"u1":["C","A"]}', '{"u2":[]}']


def test_filtering_before_top_k_backfills_list(run):
    assert [row[:3] for row in run(serving.recommend_backfill)][2:] == [
        ("u2", 1, "A"),
        ("u2", 2, "B"),
    ]


def test_requests_are_deduplicated_and_bad_requests_logged(spark, run, tmp_path):
    assert [row[:4] for row in run(serving.answer_requests, tmp_path)] == [
        (1, "u1", "ok", ["C", "A"]),
        (2, "u2", "ok", []),
        (3, "u3", "unknown_user", None),
        (4, None, "bad_request", None),
    ]
    assert rows(
        StoredTable(spark, tmp_path / "bad_requests").read().drop("received_at")
    ) == [(4, "not json")]


def test_user_without_negatives_is_excluded_from_mean_auc(run):
    assert_same_rows(run(evaluation.evaluate_saved_model), [(2, 1, 7 / 8, 0.5)])


def test_incomplete_clicks_are_quarantined(spark, run, tmp_path):
    assert sum(n_rows for _, _, n_rows, _ in run(audits.click_audit, tmp_path)) == 11
    assert rows(
        StoredTable(spark, tmp_path / "click_quarantine")
        .read()
        .select("item_id", "outcome")
    ) == [("A", "no_user")]


def test_exported_matrix_round_trips_to_interactions(spark, run, tmp_path):
    run(datasets.interaction_matrix, tmp_path)
    tables, _ = Bundle(spark, tmp_path / "interaction_matrix").read()
    decoded_df = (
        tables["cells"]
        .join(tables["users"], "user_idx")
        .join(tables["items"], "item_idx")
    )
    assert rows(decoded_df.select("user_id", "item_id", "weight")) == [
        row[:3] for row in run(datasets.interactions)
    ]
