"""Test that incremental updates write only changed rows, are idempotent and match a full rebuild."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shelfrank import Settings
from shelfrank.operators.changes import compute_interaction_changes
from shelfrank.plans import increments
from shelfrank.plans.datasets_sql import INTERACTIONS
from shelfrank.sources import StoredTable
from shelfrank.streaming.feedback_sql import STREAM_RECENT_ORDERS
from tests.shops import (
    TINY_TABLES,
    TINY_SETTINGS,
    make_click_row,
    january,
    write_tables,
)
from tests.support import assert_same_rows, rows, count_shuffled_rows, fetch_sql_rows

NEXT_MONTH_SETTINGS = Settings(now=datetime(2024, 3, 1))


def count_stored_rows(directory) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    )


@pytest.mark.parametrize(
    "job",
    [
        increments.merge_click_increment,
        increments.extend_indexes,
        increments.roll_recent_orders,
        increments.upsert_recommendation_lists,
    ],
)
def test_rerun_is_idempotent_and_writes_no_rows(spark, messy_dir, tmp_path, job):
    first_result = rows(job(spark, messy_dir, tmp_path))
    n_stored = count_stored_rows(tmp_path)
    assert rows(job(spark, messy_dir, tmp_path)) == first_result
    assert count_stored_rows(tmp_path) == n_stored


def test_merge_needs_only_new_loads_and_catches_up_on_missed_runs(
    spark, tiny_dir, tmp_path
):
    increments.merge_click_increment(spark, tiny_dir, tmp_path / "out", TINY_SETTINGS)
    late_clicks = [
        make_click_row(*row, loaded_at=datetime(2024, 2, 2))
        for row in [("u1", "C", january(2)), ("u2", "C", january(1))]
    ]
    late_clicks.append(
        make_click_row("u4", "A", january(9), loaded_at=datetime(2024, 2, 28))
    )
    incremental_source = write_tables(
        tmp_path / "new", {**TINY_TABLES, "search_clicks": late_clicks}
    )
    merged = rows(
        increments.merge_click_increment(
            spark, incremental_source, tmp_path / "out", NEXT_MONTH_SETTINGS
        )
    )

    full_source = write_tables(
        tmp_path / "all",
        {**TINY_TABLES, "search_clicks": TINY_TABLES["search_clicks"] + late_clicks},
    )
    assert_same_rows(
        [row[:5] for row in merged], fetch_sql_rows(full_source, INTERACTIONS)
    )
    changes = {row[:2]: row[5] for row in merged if row[5] != "unchanged"}
    assert changes == {("u2", "C"): "updated", ("u4", "A"): "inserted"}


def test_merging_one_click_shuffles_only_the_affected_pair(spark):
    stored_df = spark.range(10**6).selectExpr(
        "string(id % 1000) AS user_id",
        "string(id div 1000) AS item_id",
        "array(DATE '2024-01-02') AS dates",
        "cast(NULL AS timestamp_ntz) AS inserted_at",
    )
    late_df = spark.range(1).selectExpr(
        "string(id) AS user_id", "'5' AS item_id", "array(DATE '2024-01-01') AS dates"
    )
    changes_df = compute_interaction_changes(stored_df, late_df, TINY_SETTINGS.now)
    assert [row[:3] for row in rows(changes_df)] == [
        ("0", "5", [january(1), january(2)])
    ]
    assert 0 < count_shuffled_rows(changes_df) <= 3


def test_late_arriving_click_preserves_existing_indexes(spark, tiny_dir, tmp_path):
    increments.extend_indexes(spark, tiny_dir, tmp_path / "out", TINY_SETTINGS, days=1)
    late_clicks = [
        make_click_row(
            "a", item, datetime(2020, 1, 1).date(), loaded_at=datetime(2024, 2, 2)
        )
        for item in ("E", "0")
    ]
    source = write_tables(
        tmp_path / "all",
        {**TINY_TABLES, "search_clicks": TINY_TABLES["search_clicks"] + late_clicks},
    )
    extended = increments.extend_indexes(
        spark, source, tmp_path / "out", NEXT_MONTH_SETTINGS
    )
    assert [
        (row.entity_id, row.is_new) for row in extended.orderBy("side", "idx").collect()
    ] == [
        *((item, False) for item in "CBAE"),
        ("0", True),
        ("u1", False),
        ("u2", False),
        ("a", True),
    ]


def test_extend_indexes_reads_only_loads_since_last_run(
    spark, tiny_dir, tmp_path, written_plans
):
    increments.extend_indexes(spark, tiny_dir, tmp_path / "out", TINY_SETTINGS, days=1)
    missed_click = make_click_row("a", "0", january(1), loaded_at=datetime(2024, 2, 2))
    source = write_tables(
        tmp_path / "all",
        {**TINY_TABLES, "search_clicks": [*TINY_TABLES["search_clicks"], missed_click]},
    )
    written_plans.clear()
    extended = increments.extend_indexes(
        spark, source, tmp_path / "out", NEXT_MONTH_SETTINGS, days=1
    )
    assert rows(extended.filter("is_new")) == [
        ("item", "0", 4, True),
        ("user", "a", 2, True),
    ]
    click_plans = [plan for plan in written_plans if "click_date" in plan]
    assert click_plans and all(
        f">= {TINY_SETTINGS.now}" in plan for plan in click_plans
    )


def test_extend_indexes_backfills_clicks_of_previously_excluded_item(spark, tmp_path):
    excluded_item = (1, "Z", *[None] * 13)
    old_click = make_click_row("z", "Z", january(1), loaded_at=datetime(2024, 1, 2))
    tables = {
        **TINY_TABLES,
        "search_clicks": [*TINY_TABLES["search_clicks"], old_click],
    }
    source_before = write_tables(
        tmp_path / "before",
        {**tables, "item_catalog": [*TINY_TABLES["item_catalog"], excluded_item]},
    )
    initial = increments.extend_indexes(
        spark, source_before, tmp_path / "out", TINY_SETTINGS, days=1
    )
    assert initial.filter("lower(entity_id) = 'z'").isEmpty()
    source_after = write_tables(tmp_path / "after", tables)
    extended = increments.extend_indexes(
        spark, source_after, tmp_path / "out", NEXT_MONTH_SETTINGS, days=1
    )
    assert rows(extended.filter("is_new")) == [
        ("item", "Z", 4, True),
        ("user", "z", 2, True),
    ]


def test_rolling_window_catches_up_over_multiple_days(spark, messy_dir, tmp_path):
    for now in (datetime(2024, 10, 20), datetime(2024, 11, 1)):
        increments.roll_recent_orders(spark, messy_dir, tmp_path, Settings(now=now))
    expected = [row[:3] for row in fetch_sql_rows(messy_dir, STREAM_RECENT_ORDERS)]
    assert_same_rows(StoredTable(spark, tmp_path / "ordered_items").read(), expected)
    with pytest.raises(ValueError, match="already stands"):
        increments.roll_recent_orders(
            spark, messy_dir, tmp_path, Settings(now=datetime(2024, 10, 21))
        )


def test_upsert_inserts_lists_for_new_users_and_deletes_removed_users(
    spark, tiny_dir, tmp_path
):
    increments.upsert_recommendation_lists(
        spark, tiny_dir, tmp_path / "out", TINY_SETTINGS
    )
    user_factors = [TINY_TABLES["saved_user_factors"][0], ("u5", [1, 0], 0.0)]
    source = write_tables(
        tmp_path / "later", {**TINY_TABLES, "saved_user_factors": user_factors}
    )
    assert rows(
        increments.upsert_recommendation_lists(
            spark, source, tmp_path / "out", TINY_SETTINGS
        )
    ) == [
        ("u1", ["C", "A"], 1, 0, january(31)),
        ("u5", ["C", "A"], 2, 0, january(31)),
    ]
