"""Tests for ingesting a landing folder without tracking each file on the driver. All files are synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import current_timestamp

from folioguard.session import session_settings
from folioguard.sources import arrivals
from folioguard.sources.files import read_files, stream_files, stream_landed_files
from folioguard.streaming.documents import LANDED_FILES_TABLE, ingest_folder
from folioguard.streaming.sinks import Flow
from tests.support import assert_same_rows, rows


def write_landing_files(folder: Path, *names: str) -> str:
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(os.fsencode(name))
    return str(folder)


def test_checkpoint_tracks_one_manifest_per_batch_instead_of_each_file(
    spark, schema, tmp_path
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ingested_df = ingest_folder(
            schema, write_landing_files(tmp_path / "landing", *map(str, range(250)))
        )
    assert rows(ingested_df.groupBy("ingested_at").count(), "count") == [
        (50,),
        (100,),
        (100,),
    ]
    source_logs = Path(Flow.into(schema, LANDED_FILES_TABLE).checkpoint).glob(
        "sources/0/[0-9]*"
    )
    assert [log.read_text().count('"path"') for log in source_logs] == [1, 1, 1]


def test_distributed_listing_matches_spark_file_discovery(
    spark, schema, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrivals, "_HELD_ROWS", 2)
    monkeypatch.setattr(arrivals, "_HELD_BYTES", 6)
    names = (
        "a%20b #1",
        "x/y/z/deep",
        "_day=1/kept",
        "_hidden",
        ".hidden",
        "_staging/a",
        "a._COPYING_",
    )
    landing = write_landing_files(tmp_path / "landing zone", *names)
    ingested_df = ingest_folder(schema, f"file://{landing}/")
    assert ingested_df.count() == 3
    assert_same_rows(ingested_df.drop("ingested_at"), read_files(spark, landing))


def test_restart_between_listing_and_reading_ingests_files_exactly_once(
    spark, schema, tmp_path
):
    landing = tmp_path / "landing"
    stream_landed_files(
        spark,
        write_landing_files(landing, "early", "withdrawn"),
        Flow.into(schema, LANDED_FILES_TABLE).checkpoint,
    )
    (landing / "withdrawn").unlink()
    for _ in range(2):
        assert rows(
            ingest_folder(schema, write_landing_files(landing, "late")), "content"
        ) == [(b"early",), (b"late",)]


def test_resumes_from_checkpoint_created_without_manifests(spark, schema, tmp_path):
    files_df = stream_files(spark, write_landing_files(tmp_path / "landing", "early"))
    Flow.into(schema, LANDED_FILES_TABLE).append(
        files_df.withColumn("ingested_at", current_timestamp())
    )
    assert rows(
        ingest_folder(schema, write_landing_files(tmp_path / "landing", "late")),
        "content",
    ) == [(b"early",), (b"late",)]


@pytest.mark.parametrize("pattern", ["*.pdf", "{a}.pdf"])
def test_glob_pattern_selects_matching_files(schema, tmp_path, pattern):
    landing = write_landing_files(tmp_path / "landing", "a.pdf", "b.txt")
    assert rows(ingest_folder(schema, f"{landing}/{pattern}"), "content") == [
        (b"a.pdf",)
    ]
