"""Tests for the command-line interface."""

import json
from datetime import date, datetime

import pytest

from shelfrank import cli
from shelfrank.settings import DEFAULT_SETTINGS, NOW_ENV_VAR
from shelfrank.sources import FileSource, JdbcSource, StoredTable
from tests.support import rows


def run(spark, *argv: str) -> None:
    cli.run(spark, cli.build_parser().parse_args(argv))


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_now_is_read_from_env_var_or_defaults_to_start_of_today(monkeypatch):
    monkeypatch.setenv(NOW_ENV_VAR, "2030-05-06T07:00")
    pinned_settings = DEFAULT_SETTINGS.pinned()
    monkeypatch.delenv(NOW_ENV_VAR)
    assert pinned_settings.now == datetime(2030, 5, 6, 7)
    args = cli.build_parser().parse_args(
        ["top_items", "--source", "in", "--output", "out"]
    )
    for now in (args.now, DEFAULT_SETTINGS.now):
        assert 0 <= (date.today() - now.date()).days <= 1 and now.hour == 0


def test_jdbc_sources_load_from_config_files_and_take_precedence_over_file_source(
    spark, tiny_dir, tmp_path
):
    # The JDBC URL is a placeholder; no connection is opened.
    jdbc_config = {
        "url": "jdbc:none://orders.test/shop",
        "tables": {"order_lines": {"dbtable": "lines"}},
    }
    (tmp_path / "orders.json").write_text(json.dumps(jdbc_config))
    argv = [
        "top_items",
        "--database",
        str(tmp_path / "orders.json"),
        "--source",
        tiny_dir,
        "--output",
        "out",
    ]
    source = cli.build_source(cli.build_parser().parse_args(argv))
    assert source.sources == (JdbcSource(**jdbc_config), FileSource(tiny_dir))
    assert source.read(spark, "customer_contacts").count() == 3


def test_users_option_is_passed_to_job_and_folders_prints_version_paths(
    spark, tiny_dir, tmp_path, capsys
):
    for user in ("u1", "u2"):
        run(
            spark,
            "recommend_all_users",
            "--source",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--show=0",
            "--users",
            user,
        )
    run(spark, "folders", str(tmp_path / "recommendations"))
    run(spark, "folders", str(tmp_path / "recommendations"), "--superseded", "1")
    version_dfs = [
        spark.read.parquet(path) for path in capsys.readouterr().out.splitlines()
    ]
    assert [rows(df.select("user_id").distinct()) for df in version_dfs] == [
        [("u2",)],
        [("u1",)],
    ]


def test_settings_are_passed_to_job_that_writes_its_own_output(
    spark, tiny_dir, tmp_path, capsys
):
    settings_args = ["--now", "2024-01-31", "--list-length", "1", "--order-days", "5"]
    run(
        spark,
        "recommend_all_users",
        "--source",
        tiny_dir,
        "--output",
        str(tmp_path),
        *settings_args
    )
    stored_df = StoredTable(spark, tmp_path / "recommendations").read()
    assert rows(stored_df.select("user_id", "item_id")) == [("u1", "C"), ("u2", "C")]
    assert "Mouse C" in capsys.readouterr().out


def test_report_output_is_stored_under_job_name(spark, tiny_dir, tmp_path):
    run(
        spark,
        "purchase_kpi",
        "--source",
        tiny_dir,
        "--output",
        str(tmp_path),
        "--now",
        "2024-01-31",
        "--days",
        "20",
    )
    assert rows(StoredTable(spark, tmp_path / "results" / "purchase_kpi").read()) == [
        ("k9", 0, 1, 0, 0.0)
    ]
