"""Test that every job with a SQL definition returns exactly the same rows as that SQL on edge-case data."""

import importlib
import importlib.util

import pytest

from shelfrank.cli import discover_jobs
from tests.support import assert_same_rows, get_physical_plan, run_sql


def get_sql_definition(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


@pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in discover_jobs().items()
        if get_sql_definition(job)
    ],
)
def test_job_matches_sql_definition(spark, messy_dir, written_plans, job):
    result = job(spark, messy_dir)
    expected = run_sql(messy_dir, get_sql_definition(job))
    assert result.columns == [column[0] for column in expected.description]
    expected_rows = expected.fetchall()
    assert expected_rows
    assert_same_rows(result, expected_rows)
    plan = "".join([*written_plans, get_physical_plan(result)])
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
