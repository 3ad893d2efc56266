"""Test source table readers and scratch storage."""

from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from shelfrank import Settings
from shelfrank.plans import datasets
from shelfrank.sources import FileSource, JdbcSource, scratch_scope
from shelfrank.sources.scratch import materialize, get_shared_folder
from tests.shops import TINY_TABLES, write_tables
from tests.support import make_arrow_table, frame, sort_rows, get_physical_plan, rows


def test_read_accepts_extra_and_reordered_columns(spark, tmp_path):
    contacts = make_arrow_table(
        [("u", 5, "k")], "user_id string, age int, customer_id string"
    )
    pq.write_table(contacts, tmp_path / "customer_contacts.parquet")
    assert rows(FileSource(str(tmp_path)).read(spark, "customer_contacts")) == [
        ("k", "u")
    ]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_other_file_formats_return_same_rows(spark, tiny_dir, tmp_path, file_format):
    clicks = FileSource(tiny_dir).read(spark, "search_clicks")
    clicks.write.format(file_format).option("header", True).save(
        f"{tmp_path}/search_clicks.{file_format}"
    )
    assert rows(
        FileSource(str(tmp_path), file_format).read(spark, "search_clicks")
    ) == sort_rows(TINY_TABLES["search_clicks"])


def test_csv_header_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "customer_contacts.csv").write_text("customer_id,login\nk,u\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        FileSource(str(tmp_path), "csv").read(spark, "customer_contacts").collect()


def test_jdbc_options_are_merged_per_table_and_omitted_from_repr():
    # The URL and password are dummy values.
    click_options = {
        "dbtable": "web.clicks",
        "partitionColumn": "click_date",
        "fetchsize": "50",
    }
    source = JdbcSource(
        "jdbc:example://host",
        {"search_clicks": click_options, "order_lines": {}},
        {"password": "made-up"},
    )
    shared_options = {
        "url": "jdbc:example://host",
        "password": "made-up",
        "preferTimestampNTZ": "true",
    }
    assert source.reader_options("search_clicks") == shared_options | click_options
    assert source.reader_options("order_lines")["dbtable"] == "order_lines"
    assert "made-up" not in repr(source)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_physical_plan(datasets.interactions(spark, tiny_dir))
    assert "EqualTo(company,1)" in plan and "IsNotNull(click_date)" in plan
    assert "n_clicks" not in plan and "description" not in plan


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        inner_file = get_first_input_file(materialize(spark.range(3)))
        assert inner_file.exists() and inner_file.is_relative_to(
            urlparse(str(get_shared_folder(spark))).path
        )
    assert outer_file.exists() and not inner_file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "setting",
    [{"list_length": 0}, {"order_days": -1}, {"now": datetime.now(timezone.utc)}],
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError):
        Settings(**setting)
