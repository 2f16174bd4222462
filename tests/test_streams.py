"""Tests that streaming results are independent of batching and row order, and that batch replays are idempotent."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from folioguard.plans.equivalent_sql import equivalent_sql
from folioguard.session import session_settings
from folioguard.sources.folders import iter_entries
from folioguard.sources.revisions import BUCKET_ROWS_SETTING, KeyedTable
from folioguard.sources.tenant import TenantSchema
from folioguard.streaming import aliases, audit, gold, monitoring
from tests.support import (
    NOW,
    time_ago,
    assert_same_rows,
    make_audit_event,
    delete_last_commit,
    keyed,
    rows,
    run_duckdb_sql,
)


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        (gold.publish_extractions, "extracted_entities", "govern_extractions"),
        (
            gold.upsert_current_extractions,
            "extracted_entities",
            "upsert_current_extractions",
        ),
        (aliases.apply_alias_moves, "prompt_aliases", "apply_alias_moves"),
        (
            monitoring.track_quality_drift,
            "quality_gate_history",
            "quality_drift_stream",
        ),
        (monitoring.track_parse_failures, "service_replies", "parse_failure_stream"),
        (audit.track_denied_bursts, "access_audit", "denied_access_bursts"),
        (audit.export_audit_trail, "access_audit", "export_audit_trail"),
    ],
)
def test_out_of_order_micro_batches_with_restarts_match_batch_result(
    sample_folder, tables, schema, job, table, query
):
    tables.add(
        "prompt_versions", pq.read_table(f"{sample_folder}/prompt_versions.parquet")
    )
    source_table = pq.read_table(f"{sample_folder}/{table}.parquet")
    row_order = random.Random(3).sample(range(len(source_table)), len(source_table))
    tables.add(table, source_table.take(row_order[0::3]))
    job(schema)
    delete_last_commit(schema)
    tables.add(table, source_table.take(row_order[1::3]))
    job(schema, max_files=1)
    delete_last_commit(schema)
    tables.add(table, source_table.take(row_order[2::3]))
    assert_same_rows(job(schema), run_duckdb_sql(sample_folder, equivalent_sql(query)))


def make_extraction_row(path, extracted_at, **fields):
    return {"file_path": path, "extracted_at": extracted_at, **fields}


def test_upsert_ignores_stale_and_failed_extractions(tables, schema):
    tables.add(
        "extracted_entities",
        [
            make_extraction_row("a", time_ago(hours=1), isin="kept"),
            make_extraction_row("b", NOW, isin="Z"),
        ],
    )
    gold.upsert_current_extractions(schema)
    late_rows = [
        make_extraction_row("a", time_ago(days=9), isin="old"),
        make_extraction_row("a", NOW, extraction_error="timeout"),
    ]
    tables.add(
        "extracted_entities",
        [*late_rows, make_extraction_row("b", NOW, doc_type="wins the tie")],
    )
    assert keyed(gold.upsert_current_extractions(schema), "file_path", "isin") == {
        "a": "kept",
        "b": None,
    }


def test_failure_during_partition_overwrite_causes_no_data_loss(
    tables, schema, monkeypatch
):
    tables.add("extracted_entities", [make_extraction_row("/t/2025-09-01/a", NOW)])
    gold.upsert_current_extractions(schema)
    tables.add("extracted_entities", [make_extraction_row("/t/2025-09-01/b", NOW)])

    def drop_partitions_and_fail(self, table, new_rows, column):
        self.replace(table, new_rows.limit(0), column)
        raise ConnectionError("died in the swap")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="died in the swap"
    ):
        patch.setattr(TenantSchema, "replace_partitions", drop_partitions_and_fail)
        gold.upsert_current_extractions(schema)
    assert rows(gold.upsert_current_extractions(schema), "file_path") == [
        ("/t/2025-09-01/a",),
        ("/t/2025-09-01/b",),
    ]


def test_upsert_rewrites_only_affected_bucket_after_table_growth(spark, schema):
    def upsert_and_list_files(start, end, value):
        with session_settings(spark, {BUCKET_ROWS_SETTING: "50"}):
            table.upsert(
                spark.range(start, end).selectExpr("id", f"{value} AS value"), ["value"]
            )
        return set(Path(schema.path("keyed")).glob("*/part-*"))

    table = KeyedTable(schema, "keyed", ["id"])
    assert len(upsert_and_list_files(0, 60, 1)) == 2
    files_before = upsert_and_list_files(30, 2000, 2)
    files_after = upsert_and_list_files(7, 8, 3)
    assert (len(files_before), len(files_after), len(files_after - files_before)) == (
        64,
        64,
        1,
    )
    assert rows(schema.read("keyed").groupBy("value").count()) == [
        (1, 29),
        (2, 1970),
        (3, 1),
    ]


def test_governed_table_uses_custom_lookup_and_excludes_full_text(tables, schema):
    jurisdictions = (" NORWAY ", "Chile", "UK", None)
    tables.add(
        "extracted_entities",
        [
            {"jurisdiction": jurisdiction, "full_text": "private"}
            for jurisdiction in jurisdictions
        ],
    )
    published_df = gold.publish_extractions(
        schema, {"Norway": "EEA", "Chile": "LATAM"}, ["EEA"]
    )
    assert rows(published_df, "jurisdiction", "jurisdiction_code") == [
        (" NORWAY ", "EEA")
    ]
    assert "full_text" not in schema.read(gold.GOVERNED_EXTRACTIONS_TABLE).columns


def test_ingests_new_file_with_old_modification_time(tables, schema):
    tables.add("extracted_entities", [{"jurisdiction": "UK"}])
    gold.publish_extractions(schema)
    tables.add("extracted_entities", [{"jurisdiction": "EU"}])
    os.utime(
        max(tables.root.glob("extracted_entities.parquet/*")),
        (0, time_ago(days=900).timestamp()),
    )
    assert rows(gold.publish_extractions(schema), "jurisdiction") == [("EU",), ("UK",)]


def test_alias_move_to_unknown_version_is_rejected_once(tables, schema):
    tables.add("prompt_versions", [("p", 1, "t", None, None, NOW)])
    tables.add(
        "prompt_aliases",
        [(1, "p", "dev", 1, time_ago(hours=1), None), (2, "p", "dev", 7, NOW, None)],
    )
    aliases.apply_alias_moves(schema)
    delete_last_commit(schema)
    assert rows(aliases.apply_alias_moves(schema), "prompt_version", "move_id") == [
        (1, 1)
    ]
    assert rows(schema.read(aliases.REJECTED_MOVES_TABLE), "move_id", "rejection") == [
        (2, "unknown version")
    ]


def test_late_events_complete_and_merge_bursts(tables, schema):
    def ingest_and_get_bursts(*minute_offsets):
        tables.add(
            "access_audit",
            [
                make_audit_event(
                    n, NOW + timedelta(minutes=n), status=403, table=f"t{n % 3}"
                )
                for n in minute_offsets
            ],
        )
        bursts = rows(audit.track_denied_bursts(schema), "burst_start", "denied_count")
        return [
            ((start - NOW) // timedelta(minutes=1), count) for start, count in bursts
        ]

    assert ingest_and_get_bursts(
        *range(0, 200, 10), *range(210, 260, 10), 261, 500, 510, 520, 530
    ) == [(0, 20), (210, 5)]
    assert ingest_and_get_bursts(540) == [(0, 20), (210, 5), (500, 5)]
    assert ingest_and_get_bursts(200, 200, 190) == [(0, 26), (500, 5)]
    assert ingest_and_get_bursts() == [(0, 26), (500, 5)]


def test_parse_failure_window_includes_end_and_excludes_start(tables, schema):
    tables.add("service_replies", [{"reply_id": 1, "parsed_at": NOW}])
    check_times = [
        time for (time,) in rows(monitoring.track_parse_failures(schema), "check_time")
    ]
    assert (len(check_times), check_times[0], check_times[-1]) == (
        48,
        NOW,
        NOW + timedelta(hours=23, minutes=30),
    )


def test_export_preserves_special_characters_and_microseconds_in_daily_partitions(
    spark, tables, schema
):
    event_time = time_ago(hours=12, microseconds=1)
    special_chars = ' "\\\n\r\N{LINE SEPARATOR}📎 '
    tables.add(
        "access_audit",
        [
            make_audit_event(1, event_time, user="", table=special_chars),
            {"event_id": 2, "event_time": NOW},
        ],
    )
    exported_rows = rows(
        audit.export_audit_trail(schema), "event_time", "user_email", "table_accessed"
    )
    assert exported_rows == [(event_time, "", special_chars), (NOW, None, None)]
    partitions = sorted(
        name for name, _ in iter_entries(spark, audit.export_folder(schema))
    )
    assert partitions == ["event_day=2025-09-29", "event_day=2025-09-30"]


def test_incremental_export_does_not_read_previously_exported_files(tables, schema):
    tables.add("access_audit", [make_audit_event(1, NOW)])
    audit.export_audit_trail(schema)
    (first_file,) = Path(audit.export_folder(schema)).glob("*/part-*")
    original_bytes = first_file.read_bytes()
    # Corrupt the file so that any attempt to read it fails checksum validation.
    first_file.write_bytes(original_bytes[::-1])
    tables.add(
        "access_audit",
        [
            make_audit_event(1, NOW),
            *(make_audit_event(event_id, NOW) for event_id in range(2, 50)),
        ],
    )
    exported_df = audit.export_audit_trail(schema)
    first_file.write_bytes(original_bytes)
    assert rows(exported_df, "event_id") == list(zip(range(1, 50)))
    assert len(list(first_file.parent.glob("part-*"))) == 2
