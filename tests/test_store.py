"""Test that writes to stored tables are atomic."""

import random

import pytest

from shelfrank.sources import Bundle, StoredTable
from shelfrank.sources.paths import SharedPath
from shelfrank.sources.store import NotCommittedError
from tests.support import Stop, frame, rows, stop_at_call

SCHEMA = "id int, value string"


def test_overwrite_preserves_earlier_snapshots_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    table = StoredTable(spark, tmp_path)
    snapshot_df = table.overwrite(frame(spark, [(1, "old")], SCHEMA))
    table.overwrite(frame(spark, [(2, "new")], SCHEMA), {"by": "test"})
    assert (rows(table.read()), rows(snapshot_df)) == ([(2, "new")], [(1, "old")])
    assert (table.version, table.notes, len(table.superseded())) == (
        2,
        {"by": "test"},
        1,
    )
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_uncommitted_rows_are_never_read(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, tmp_path, key=["id"])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        stop_at_call(patch, SharedPath, "create_text")
        table.overwrite(frame(spark, [(1, "half")], SCHEMA))
    with pytest.raises(NotCommittedError):
        table.read()

    table.overwrite(frame(spark, [(1, "whole")], SCHEMA))
    (tmp_path / "_commits" / ".0000000002.json.draft").write_text("{")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        stop_at_call(patch, SharedPath, "create_text")
        table.upsert(frame(spark, [(1, "half")], SCHEMA))
    assert rows(table.read()) == [(1, "whole")]


def test_only_data_paths_of_old_commits_are_superseded(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    written_paths = []
    for value in "abc":
        table.overwrite(frame(spark, [(1, value)], SCHEMA))
        written_paths += table.data_paths()
    (tmp_path / "rows-in-progress").mkdir()
    assert (table.superseded(), table.superseded(keep_versions=2)) == (
        sorted(written_paths[:2]),
        written_paths[:1],
    )
    assert rows(spark.read.parquet(*table.data_paths())) == [(1, "c")]
    StoredTable(spark, tmp_path, key=["id"]).upsert(frame(spark, [(1, "d")], SCHEMA))
    with pytest.raises(ValueError, match="upserts"):
        table.data_paths()


def test_bundle_keeps_previous_tables_if_any_write_fails(spark, tmp_path):
    bundle = Bundle(spark, tmp_path)
    bundle.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="broken"):
        bundle.publish(
            {
                "a": spark.range(5),
                "b": spark.range(1).selectExpr("bigint(raise_error('broken')) AS id"),
            }
        )
    assert {name: df.count() for name, df in bundle.read()[0].items()} == {
        "a": 1,
        "b": 1,
    }


def test_concurrent_write_conflict_raises_instead_of_losing_rows(
    spark, tmp_path, monkeypatch
):
    slow_writer = StoredTable(spark, tmp_path, max_parts=1)
    fast_writer = StoredTable(spark, tmp_path)
    fast_writer.append(spark.range(1))
    monkeypatch.setattr(
        slow_writer,
        "_fold_newest",
        lambda parts: fast_writer.append(spark.range(1, 2)) or parts,
    )
    with pytest.raises(FileExistsError):
        slow_writer.append(spark.range(2, 3))
    assert rows(fast_writer.read()) == [(0,), (1,)]


def test_commit_record_is_never_overwritten(spark, tmp_path):
    record_path = SharedPath.of(spark, tmp_path) / "record"
    record_path.create_text("first é")
    with pytest.raises(FileExistsError):
        record_path.create_text("second")
    assert record_path.read_text() == "first é"


@pytest.mark.parametrize("n_first_rows", [0, 3000])
def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, tmp_path, n_first_rows
):
    rng = random.Random(1)
    table = StoredTable(spark, tmp_path, key=["id"], max_parts=3)
    expected = {key: str(rng.random()) for key in range(n_first_rows)}
    table.overwrite(frame(spark, expected.items(), SCHEMA))
    for step in range(6):
        keys = rng.sample(range(8), 5)
        upserts, deleted_keys = {
            key: rng.choice([None, str(step)]) for key in keys[:3]
        }, keys[3:]
        table.upsert(
            frame(spark, upserts.items(), SCHEMA),
            frame(spark, [(key,) for key in deleted_keys], "id int"),
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert rows(StoredTable(spark, tmp_path).read()) == sorted(expected.items())
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3


def test_appends_preserve_duplicate_rows_across_compactions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, max_parts=2)
    for _ in range(4):
        table.append(frame(spark, [(1, "same")], SCHEMA))
    assert rows(table.read()) == [(1, "same")] * 4


def test_mixing_appends_and_upserts_raises(spark, tmp_path):
    df = frame(spark, [(1, "a")], SCHEMA)
    with pytest.raises(ValueError):
        StoredTable(spark, tmp_path).upsert(df)
    StoredTable(spark, tmp_path, key=["id"]).upsert(df)
    with pytest.raises(ValueError):
        StoredTable(spark, tmp_path, key=["id"]).append(df)
    with pytest.raises(ValueError):
        StoredTable(spark, tmp_path).append(df)
