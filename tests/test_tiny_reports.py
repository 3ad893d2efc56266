"""Tests for reports on the tiny shop dataset, checked against hand-computed values."""

from dataclasses import replace
from datetime import datetime

import pytest

from shelfrank.plans import audits, datasets, evaluation, holdouts, serving
from tests.shops import (
    TINY_TABLES,
    TINY_SETTINGS,
    january,
    make_catalog_row,
    write_tables,
)
from tests.support import assert_same_rows, rows

# Item index order is C, B, A, E. With a 50/50 split, u1 trains on C and tests on A; u2 trains on C, B and tests on A, E.
HALF_SPLIT_SETTINGS = replace(TINY_SETTINGS, test_fraction=0.5)

EXPECTED_DAILY_CLICKS = [
    (january(1), "u1", "C", 5),
    (january(1), "u3", "D", 1),
    (january(2), "u1", "C", 1),
    (january(2), "u2", "B", 0),
    (january(3), "u1", "A", 1),
    (january(4), "u2", "A", 0),
    (january(5), "u2", "E", 1),
    (january(6), "u2", "C", 1),
]
EXPECTED_SEEN_ITEMS = [
    ("u1", "Laptop A"),
    ("u1", "Mouse C"),
    ("u2", "Laptop A"),
    ("u2", "Laptop B"),
    ("u2", "Mouse C"),
]

EXPECTED = {
    datasets.daily_clicks: EXPECTED_DAILY_CLICKS,
    datasets.feature_matrices: [
        ("item", 0, 0, "COLOR-BLACK", 1),
        ("item", 0, 2, "MOUSE", 1),
        ("item", 1, 1, "LAPTOP", 1),
        ("item", 1, 3, "RAM-8GB", 1),
        ("item", 2, 0, "COLOR-BLACK", 1),
        ("item", 2, 1, "LAPTOP", 1),
        ("item", 2, 3, "RAM-8GB", 1),
        ("user", 0, 0, "BRAND-ACME", 3),
        ("user", 1, 1, "MASS-GROSS", 0),
    ],
    datasets.matrix_shapes: [
        ("interactions", 2, 4, 6, 6 / 8),
        ("train", 2, 4, 3, 3 / 8),
        ("test", 2, 4, 3, 3 / 8),
        ("item_features", 3, 4, 7, 7 / 12),
        ("user_features", 2, 2, 1, 1 / 4),
    ],
    holdouts.holdout_users: [("u1", 1, 1, 2, 1, False), ("u2", 2, 2, 2, 2, False)],
    holdouts.split_by_time: [
        (*row, idx, "TRAIN" if idx < 6 else "VALIDATION")
        for idx, row in enumerate(EXPECTED_DAILY_CLICKS)
    ],
    serving.recommend_popular: [
        ("u1", 1, "C", "Mouse C", 3),
        ("u1", 2, "A", "Laptop A", 2),
        ("u2", 2, "A", "Laptop A", 2),
    ],
    serving.dropped_candidates: [
        ("u2", 1, "C", "recently_ordered", 1),
        ("u2", 2, "E", "not_in_lookup", 0),
    ],
    serving.seen_items: EXPECTED_SEEN_ITEMS,
    serving.review_recommendations: [
        (*row, True, rank)
        for row, rank in zip(EXPECTED_SEEN_ITEMS, [2, 1, None, None, None])
    ],
    serving.explain_recommendations: [
        ("u1", 1, "C", 2.0, "MOUSE", 3.0),
        ("u1", 2, "A", 0.5, "LAPTOP", 1.5),
    ],
    evaluation.item_popularity: [
        ("A", 2, 0, 2, 0),
        ("B", 0, 1, 0, 1),
        ("C", 0, 3, 0, 2),
        ("E", 1, 0, 1, 0),
    ],
    evaluation.popularity_auc: [("u1", 1, 3, 1.0, 1 / 6), ("u2", 2, 2, 1.0, 0.0)],
    evaluation.model_vs_popularity: [
        ("all", 2, 0.5, 1 / 12, 2),
        ("light", 2, 0.5, 1 / 12, 2),
    ],
    evaluation.precision_recall_curve: [(1, 2, 0.0, 0.0, 0.0), (2, 2, 0.5, 0.75, 1.0)],
    evaluation.item_exposure: [
        ("A", 2, 1, 1, 2, 0.5),
        ("B", 1, 0, 0, None, 0.0),
        ("C", 2, 2, 1, 1, 0.5),
        ("E", 1, 1, 0, None, 0.0),
    ],
    audits.catalog_gaps: [
        ("D", "excluded", 1, january(1)),
        ("E", "incomplete", 1, january(5)),
    ],
    audits.unknown_requesters: [("u3", 1, datetime(2024, 1, 2, 10, 59), "filters")],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, tiny_dir, job):
    assert_same_rows(job(spark, tiny_dir, settings=HALF_SPLIT_SETTINGS), EXPECTED[job])


def test_tied_item_groups_ignore_case_and_attribute_position_but_not_whitespace(
    spark, tmp_path
):
    similar_items = [
        make_catalog_row(item, "LAPTOP", item, attributes=[(None, "x"), ("ram", size)])
        for item, size in ["F8", "G8", "H9"]
    ]
    similar_items += [
        make_catalog_row("0", "Laptop", None, attributes=[("Ram", "8GB")]),
        make_catalog_row("1", "Laptop ", None, attributes=["ab"]),
    ]
    tied_df = audits.tied_item_groups(
        spark,
        write_tables(
            tmp_path, {"item_catalog": TINY_TABLES["item_catalog"] + similar_items}
        ),
    )
    assert rows(tied_df) == [
        ("0", "0", 2, 2),
        ("B", "0", 2, 2),
        ("F", "F", 2, 2),
        ("G", "F", 2, 2),
    ]


def test_customer_score_is_mean_of_known_user_scores(spark, tmp_path):
    k9_contacts = [("k9", "u1"), ("k9", "u1"), ("k9", "u2"), ("k9", "u3")]
    source = write_tables(
        tmp_path, {**TINY_TABLES, "customer_contacts": [("k2", "u2"), *k9_contacts]}
    )
    # k9 already ordered its rank 3 item, B. k2 already ordered its rank 1 item, and rank 2 is not in the item lookup.
    assert rows(
        serving.recommend_per_customer(
            spark, source, replace(TINY_SETTINGS, list_length=3)
        )
    ) == [
        ("k2", 3, "A", 0.75, 1),
        ("k9", 1, "C", 1.75, 2),
        ("k9", 2, "A", 0.625, 2),
    ]


def test_jobs_accept_user_filter_k_and_train_fraction(spark, tiny_dir):
    review_df = serving.review_recommendations(
        spark, tiny_dir, HALF_SPLIT_SETTINGS, users=["u1", "u1", "u3"]
    )
    assert rows(review_df) == EXPECTED[serving.review_recommendations][:2]
    recommendations_df = serving.recommend_all_users(
        spark, tiny_dir, None, replace(TINY_SETTINGS, list_length=3), ["u2"]
    )
    assert rows(recommendations_df) == [("u2", 3, "A", "Laptop A", 0.75)]
    precision_df = evaluation.precision_at_five(
        spark, tiny_dir, HALF_SPLIT_SETTINGS, k=2
    )
    assert rows(precision_df.select("user_id", "precision_at_2")) == [
        ("u1", 0.5),
        ("u2", 0.5),
    ]
    assert (
        holdouts.split_by_time(spark, tiny_dir, train_fraction=0.25)
        .filter("split = 'TRAIN'")
        .count()
        == 2
    )


def test_list_history_tracks_new_items_and_orders_by_day(spark, tmp_path):
    midnight_orders = [(1, "k1", "A", "o5", datetime(2024, 1, 5))] * 2
    source = write_tables(
        tmp_path / "source",
        {**TINY_TABLES, "order_lines": TINY_TABLES["order_lines"] + midnight_orders},
    )
    settings = replace(TINY_SETTINGS, order_days=3)
    # C is known from January 2, B from January 3, A from January 4 and E (not in the item lookup) from January 6.
    expected_entries = [
        ("u1", 1, "C", 2, 9, 0),
        ("u1", 2, "A", 4, 6, 1),
        ("u1", 2, "A", 8, 9, 0),
        ("u1", 2, "B", 3, 4, 0),
        ("u2", 1, "C", 5, 9, 0),
        ("u2", 2, "A", 4, 6, 0),
        ("u2", 2, "B", 3, 4, 0),
    ]
    history_df = serving.rebuild_list_history(
        spark, source, tmp_path / "out", settings, january(1), january(8)
    )
    assert rows(history_df) == [
        (*entry, january(start_day), january(end_day), n)
        for *entry, start_day, end_day, n in expected_entries
    ]
