"""Tests that every query with an equivalent SQL statement matches that statement's result in DuckDB."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from folioguard.operators.sequences import SLICE_ROWS_SETTING
from folioguard.plans.catalog import discover_queries
from folioguard.plans.equivalent_sql import equivalent_sql, list_queries_with_sql
from folioguard.sources.tables import TABLE_SCHEMAS
from tests.support import (
    NOW,
    InputTables,
    time_ago,
    assert_same_rows,
    run_queries_concurrently,
    run_duckdb_sql,
)

# Key and non-nullable columns, which are never corrupted.
FIXED_COLUMNS = {
    "access_audit": {"event_id", "event_time", "logged_at"},
    "raw_documents": {"file_path", "file_modified_at", "file_size_bytes", "content"},
    "service_replies": {"reply_id", "file_path", "file_modified_at", "parsed_at"},
    "eval_test_corpus": {"doc_id"},
    "eval_responses": {
        "response_id",
        "prompt_name",
        "prompt_version",
        "doc_id",
        "requested_at",
    },
    "prompt_versions": {"prompt_name", "prompt_version", "template", "created_at"},
    "prompt_aliases": {
        "move_id",
        "prompt_name",
        "alias_name",
        "prompt_version",
        "changed_at",
    },
}
UNIQUE_TABLES = {
    "service_replies",
    "eval_responses",
    "prompt_versions",
    "prompt_aliases",
}
# Force the plans used for large inputs: disable automatic broadcast joins and split every skewed group into slices.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    SLICE_ROWS_SETTING: "3",
}


def damaged(value, rng: random.Random):
    if isinstance(value, dict):
        return rng.choice(
            [None, {name: damaged(item, rng) for name, item in value.items()}]
        )
    if isinstance(value, list):
        return rng.choice([None, [], value[::-1], value[1:]])
    if isinstance(value, str):
        return rng.choice(
            [
                None,
                "",
                f" {value} ",
                f"{value}\n",
                value.upper(),
                value[: len(value) // 2],
                "📎",
            ]
        )
    if isinstance(value, float):
        return rng.choice([None, float("nan"), float("inf"), 0.0, 0.7, 0.6995])
    if isinstance(value, type(NOW)):
        return rng.choice(
            [None, NOW, time_ago(days=1), NOW + timedelta(microseconds=1)]
        )
    return None


@pytest.fixture(scope="module")
def damaged_folder(sample_folder, tmp_path_factory) -> str:
    """Write each sample table as two files, with about 1 in 12 values corrupted and extra duplicate rows."""
    rng = random.Random(7)
    tables = InputTables(tmp_path_factory.mktemp("damaged"))
    for table in TABLE_SCHEMAS:
        fixed_columns = FIXED_COLUMNS.get(table, set())
        rows = [
            {
                name: (
                    value
                    if name in fixed_columns or rng.randrange(12)
                    else damaged(value, rng)
                )
                for name, value in row.items()
            }
            for row in pq.read_table(f"{sample_folder}/{table}.parquet").to_pylist()
        ]
        if table not in UNIQUE_TABLES:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        tables.add(table, rows[::2])
        tables.add(table, rows[1::2])
    return tables.folder


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_folder):
    yield from run_queries_concurrently(request, spark, sample_folder)


@pytest.fixture(scope="module")
def on_damaged_tables(request, spark, damaged_folder):
    yield from run_queries_concurrently(request, spark, damaged_folder, LARGE_DATA_CONF)


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_matches_duckdb_on_sample_tables(on_sample_tables, sample_folder, name):
    expected = run_duckdb_sql(sample_folder, equivalent_sql(name))
    assert len(expected) > 0
    assert_same_rows(on_sample_tables[name].result(), expected)


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_matches_duckdb_on_corrupted_tables_with_large_data_conf(
    on_damaged_tables, damaged_folder, name
):
    assert_same_rows(
        on_damaged_tables[name].result(),
        run_duckdb_sql(damaged_folder, equivalent_sql(name)),
    )


@pytest.mark.parametrize("tables_fixture", ["sample_folder", "damaged_folder"])
def test_release_decisions_match_duckdb_ignoring_timestamp(
    spark, request, tables_fixture
):
    folder = request.getfixturevalue(tables_fixture)
    decisions_df = discover_queries()["review_prompt_releases"](spark, folder).where(
        "decided_at > now() - INTERVAL 1 HOUR"
    )
    assert_same_rows(
        decisions_df.drop("decided_at"),
        run_duckdb_sql(folder, equivalent_sql("release_decisions")),
    )
