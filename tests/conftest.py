"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from folioguard.session import build_session
from folioguard.sources.tenant import TenantSchema
from tests.support import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # A time zone with a fractional offset exposes any date or hour that is not computed in UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the directory of sample tables at the medium scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def tables(tmp_path) -> InputTables:
    """Return a set of empty input tables for the test to populate."""
    return InputTables(tmp_path / "inputs")


@pytest.fixture
def schema(spark, tables) -> TenantSchema:
    """Return a new tenant schema that uses ``tables`` as its input."""
    return TenantSchema.scratch(spark, tables.folder)
