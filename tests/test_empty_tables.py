"""Tests that every named query runs on empty input tables."""

import pytest

from folioguard.plans.catalog import discover_queries
from folioguard.sources.tables import TABLE_SCHEMAS
from tests.support import InputTables, run_queries_concurrently

# Reports whose row count does not depend on the input data.
FIXED_ROW_COUNTS = {
    "setup_client_tables": 52,
    "stored_table_detail": 3,
    "classify_pii_columns": 16,
    "run_quality_gate": 1,
    "judged_quality_gate": 1,
    "monitoring_alerts": 4,
    "parse_failure_rate": 1,
    "blocked_promotions": 1,
}


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    tables = InputTables(tmp_path_factory.mktemp("empty"))
    for table in TABLE_SCHEMAS:
        tables.add(table, [])
    yield from run_queries_concurrently(request, spark, tables.folder)


@pytest.mark.parametrize("name", discover_queries())
def test_row_count(on_empty_tables, name):
    assert len(on_empty_tables[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
