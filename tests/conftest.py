"""Shared fixtures for the Spark session and the source table directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from shelfrank.session import SMALL_LOCAL_CONF, build_session
from shelfrank.settings import NOW_ENV_VAR
from tests import shops
from tests.support import get_physical_plan


@pytest.fixture(scope="session", autouse=True)
def day_of_the_tables():
    """Set the default job run date to the end date of the generated tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(NOW_ENV_VAR, "2024-11-01")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time; results must not depend on it.
    conf = {**SMALL_LOCAL_CONF, "spark.sql.session.timeZone": "Europe/Rome"}
    # Retry failed tasks once, to mimic a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Generated tables with a few hundred users, enough to evaluate a trained model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """The smallest generated tables with edge-case rows added, split into several files per table."""
    return shops.write_messy_tables(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", tmp_path_factory.mktemp("messy")
    )


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory) -> str:
    """A shop dataset small enough to compute every expected result by hand."""
    return shops.write_tables(tmp_path_factory.mktemp("tiny"), shops.TINY_TABLES)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small tables are spread across tasks like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plans of all written or materialized DataFrames, which the final plan no longer shows."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans
