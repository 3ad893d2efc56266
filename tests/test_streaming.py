"""Tests that streaming results match batch results regardless of arrival order, even after a mid-batch failure."""

import shutil
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from shelfrank import Settings
from shelfrank.sources import FileSource, StoredTable
from shelfrank.sources.paths import SharedPath
from shelfrank.streaming import feedback, feedback_sql, service, service_sql
from shelfrank.streaming.runner import Calendar, MicroBatch
from tests.shops import TINY_TABLES, TINY_SETTINGS, write_tables
from tests.support import (
    Stop,
    assert_same_rows,
    frame,
    get_physical_plan,
    rows,
    fetch_sql_rows,
    stop_at_call,
)

STREAMS = {
    feedback.stream_interactions: (["search_clicks"], feedback_sql.STREAM_INTERACTIONS),
    feedback.stream_facet_counts: (["facet_clicks"], feedback_sql.STREAM_FACET_COUNTS),
    feedback.stream_recent_orders: (["order_lines"], feedback_sql.STREAM_RECENT_ORDERS),
    service.stream_answer_requests: (
        ["predict_requests"],
        service_sql.STREAM_ANSWER_REQUESTS,
    ),
    service.stream_served_lists: (
        ["predict_requests"],
        service_sql.STREAM_SERVED_LISTS,
    ),
    service.stream_request_health: (
        ["predict_requests"],
        service_sql.STREAM_REQUEST_HEALTH,
    ),
    service.stream_request_conversions: (
        ["predict_requests", "order_lines"],
        service_sql.STREAM_REQUEST_CONVERSIONS,
    ),
}


def make_source_with_empty_streams(
    messy_dir: str, folder: Path, streamed_tables: list[str]
) -> FileSource:
    """Copy the tables, leaving the streamed ones empty, and return a source that reads one file per batch."""
    shutil.copytree(
        messy_dir,
        folder,
        ignore=lambda path, names: names if Path(path).stem in streamed_tables else [],
    )
    return FileSource(str(folder), max_bytes_per_batch=1)


@pytest.mark.parametrize("job", STREAMS)
def test_batch_replay_after_failure_is_idempotent(
    spark, messy_dir, tmp_path, monkeypatch, job
):
    streamed_tables, reference_sql = STREAMS[job]
    source = make_source_with_empty_streams(
        messy_dir, tmp_path / "source", streamed_tables
    )
    output_dir = tmp_path / "out"

    def copy_part_files(*parts: int) -> None:
        for name in (
            f"{table}.parquet/part-{part}.parquet"
            for table in streamed_tables
            for part in parts
        ):
            shutil.copy(Path(messy_dir) / name, Path(source.folder) / name)

    copy_part_files(2, 0)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        second_commit = "_commits/0000000002.json"
        stop_at_call(
            patch,
            SharedPath,
            "create_text",
            lambda path, _: str(path).endswith(second_commit),
            after=True,
        )
        job(spark, source, output_dir)
    copy_part_files(1)
    result = rows(job(spark, source, output_dir))
    assert_same_rows(result, fetch_sql_rows(messy_dir, reference_sql))

    if job is service.stream_answer_requests:
        bad_requests = rows(StoredTable(spark, output_dir / "live_bad_requests").read())
        assert [row[0] for row in bad_requests] == [
            row[0] for row in result if row[2] == "bad_request"
        ]


@pytest.mark.parametrize(
    "job", [feedback.stream_facet_counts, service.stream_request_conversions]
)
def test_stream_without_input_returns_empty_table(spark, messy_dir, tmp_path, job):
    assert (
        rows(
            job(
                spark,
                make_source_with_empty_streams(
                    messy_dir, tmp_path / "source", STREAMS[job][0]
                ),
                tmp_path / "out",
            )
        )
        == []
    )


def test_ordered_items_expire_when_stream_runs_on_later_day(spark, tiny_dir, tmp_path):
    assert (
        len(
            rows(
                feedback.stream_recent_orders(
                    spark, tiny_dir, tmp_path, Settings(now=datetime(2024, 1, 31))
                )
            )
        )
        == 2
    )
    feedback.stream_recent_orders(
        spark, tiny_dir, tmp_path, Settings(now=datetime(2024, 2, 1))
    )
    assert rows(StoredTable(spark, tmp_path / "live_ordered_items").read()) == []


def test_later_run_matches_full_recompute_and_earlier_run_is_rejected(
    spark, messy_dir, tmp_path
):
    earlier_settings = Settings(now=datetime(2024, 10, 20))
    counts_before = {
        row[:2]: row[3]
        for row in rows(
            feedback.stream_recent_orders(spark, messy_dir, tmp_path, earlier_settings)
        )
    }
    rows_after = rows(feedback.stream_recent_orders(spark, messy_dir, tmp_path))
    assert_same_rows(
        rows_after, fetch_sql_rows(messy_dir, feedback_sql.STREAM_RECENT_ORDERS)
    )
    assert any(0 < row[3] < counts_before[row[:2]] for row in rows_after)
    with pytest.raises(ValueError, match="move back"):
        feedback.stream_recent_orders(spark, messy_dir, tmp_path, earlier_settings)


def test_orders_expire_at_midnight_while_polling_without_input(
    spark, tmp_path, monkeypatch
):
    order_lines = [
        (1, "k1", "A", "old", datetime(2024, 1, 1, 9)),
        (1, "k1", "A", "new", datetime(2024, 1, 20)),
    ]
    source = write_tables(
        tmp_path / "source", {**TINY_TABLES, "order_lines": order_lines}
    )
    table = StoredTable(spark, tmp_path / "live_ordered_items")
    original_today = Calendar.today
    order_counts = []

    def advance_day_after_first_batch(calendar: Calendar) -> Settings:
        if table.version > len(order_counts):
            order_counts.append(table.read().first().n_orders)
        if len(order_counts) == 2:
            raise Stop
        return original_today(
            replace(
                calendar, started_on=date.today() - timedelta(days=len(order_counts))
            )
        )

    monkeypatch.setattr(Calendar, "today", advance_day_after_first_batch)
    with pytest.raises(Stop):
        feedback.stream_recent_orders(
            spark, source, tmp_path, TINY_SETTINGS, poll_seconds=1
        )
    assert order_counts == [2, 1] and not spark.streams.active


def test_late_event_lookup_returns_only_same_user_events_in_window(spark):
    event_log_df = spark.range(100_000).selectExpr(
        "string(id % 1000) AS user_id", "id div 1000 AS period"
    )
    window_df = service._get_events_in_window(
        event_log_df,
        frame(spark, [("7", 3), ("8", 99)], "user_id string, period bigint"),
    )
    assert rows(window_df) == [("7", 2), ("7", 3), ("7", 4), ("8", 98), ("8", 99)]
    assert "SortMergeJoin" not in get_physical_plan(window_df)


def test_table_rejects_batches_from_another_checkpoint(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    batch_df = spark.range(1)
    MicroBatch(batch_df, "first", 0).append(table, batch_df)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        MicroBatch(batch_df, "second", 0).append(table, batch_df)
