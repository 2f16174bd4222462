"""Tests for handling large and skewed input: query plans, slicing, size checks and the shared checkpoint folder."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from folioguard.operators.relational import (
    broadcast_if_small,
    broadcast_or_dedup_join,
    lookup_join,
)
from folioguard.operators.sequences import (
    SLICE_ROWS_SETTING,
    Sequences,
    as_of_join,
    with_global_row_number,
)
from folioguard.plans.catalog import discover_queries
from folioguard.session import (
    materialize,
    run_concurrently,
    scratch_run,
    session_settings,
    get_shared_folder,
)
from tests.support import make_dataframe, get_physical_plan, rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("slice_rows", [7, 10_000])
def test_sequence_results_are_independent_of_slice_size(spark, slice_rows):
    rng = random.Random(5)
    data = [
        (rng.choice("aaaabcd"), n, rng.choice([n] + [None] * 9)) for n in range(300)
    ]
    expected = []
    for key in "abcd":
        group = [row for row in data if row[0] == key and row[1] % 5]
        for position, row in enumerate(group):
            preceding, following = (
                [value for *_, value in frame if value is not None]
                for frame in (group[:position], group[position + 1 :])
            )
            expected.append(
                (
                    *row,
                    position + 1,
                    preceding[-1] if preceding else None,
                    following[0] if following else None,
                )
            )
    with session_settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        sequences = Sequences.of(
            make_dataframe(spark, "key string, n int, value int", data), ["key"], ["n"]
        )
    filtered = sequences.where(col("n") % 5 > 0).numbered("position")
    assert (
        rows(
            filtered.with_previous("value", "before")
            .with_next("value", "after")
            .result()
        )
        == expected
    )


def test_hot_key_with_identical_timestamps_is_split_evenly(spark):
    skewed_df = spark.range(20_000).selectExpr("'hot' AS key", "0 AS time", "id")
    with session_settings(spark, {SLICE_ROWS_SETTING: "2000"}):
        sliced_df = Sequences.of(skewed_df, ["key"], ["time", "id"]).rows
    assert max(count for _, count in rows(sliced_df.groupBy("_slice").count())) < 4000


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    scores_df = spark.range(5000).selectExpr(
        "id", "IF(id % 3 = 0, 0, hash(id) % 50) AS score"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_global_row_number(scores_df, [desc("score"), "id"], "rank")
    sorted_rows = sorted(rows(scores_df), key=lambda row: (-row[1], row[0]))
    assert rows(ranked_df) == sorted(
        (*row, rank) for rank, row in enumerate(sorted_rows, start=1)
    )
    assert len(ranked_df.inputFiles()) == 8


@pytest.mark.parametrize("slice_rows", [5, 10_000])
def test_as_of_join_matches_latest_event_at_or_before_timestamp(spark, slice_rows):
    rng = random.Random(6)
    events = [(rng.choice("aab"), rng.randrange(3, 12), n, f"v{n}") for n in range(40)]
    left_rows = [
        (rng.choice("abc"), rng.choice([None, *range(14)])) for _ in range(120)
    ]

    def get_value_as_of(key, time):
        candidates = [
            event
            for event in events
            if event[0] == key and time is not None and event[1] <= time
        ]
        return max(candidates)[3] if candidates else None

    left_df = make_dataframe(spark, "key string, at int", left_rows)
    right_df = make_dataframe(
        spark, "key string, time int, n int, value string", events
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        joined_df = as_of_join(left_df, right_df, ["key"], "at", ["time", "n"], "value")
    assert rows(joined_df) == [(*row, get_value_as_of(*row)) for row in rows(left_df)]


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )
    lookup_df = spark.range(90_000).groupBy(expr("id div 2 AS key")).count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, NO_BROADCAST_CONF | skew_conf):
        totals_df = (
            lookup_join(facts_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.max("text"), F.max("count"))
        )
        assert len(totals_df.collect()) == 30_001
    assert "skew=true" in get_physical_plan(totals_df)


def test_broadcasts_only_when_measured_size_is_within_threshold(spark):
    with session_settings(spark, NO_BROADCAST_CONF):
        plans = [
            get_physical_plan(
                spark.range(9).join(broadcast_if_small(spark.range(size), 1000), "id")
            )
            for size in (10, 1000)
        ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_broadcast_or_dedup_join_avoids_shuffling_duplicates(spark):
    skewed_df = spark.range(900).selectExpr("IF(id < 5, id, 0) AS key")
    lookup_df = spark.range(3).toDF("key")
    with session_settings(spark, NO_BROADCAST_CONF):
        broadcast_df, dedup_df = (
            broadcast_or_dedup_join(skewed_df, lookup_df, ["key"], max_bytes)
            for max_bytes in (1000, 0)
        )
        assert "Exchange hashpartitioning" not in get_physical_plan(broadcast_df)
        assert rows(dedup_df) == rows(broadcast_df.distinct()) == [(0,), (1,), (2,)]


def test_failing_step_does_not_cancel_concurrent_step(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_materialize_writes_to_shared_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_run_cleans_up_only_its_own_intermediate_results(spark):
    def materialize_file():
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    existing_file = materialize_file()
    with scratch_run(spark):
        first_file = materialize_file()
        second_file = materialize_file()
        assert first_file.exists() and first_file.parents[1] == second_file.parents[1]
    assert existing_file.exists() and not first_file.parents[1].exists()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "name",
    [
        "governed_client_view",
        "mask_leak_audit",
        "silver_parsed_documents",
        "decode_gold_entities",
        "extract_fund_profile",
        "score_format_guidelines",
        "score_gate_rules",
        "gate_records",
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, tables, name):
    assert not re.search(
        "Exchange|Python",
        get_physical_plan(discover_queries()[name](spark, tables.folder)),
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("governed_client_view", "In(jurisdiction"),
        ("access_summary", "GreaterThan(event_time"),
        ("quality_drift", "GreaterThan(eval_timestamp"),
        ("parse_failure_rate", "GreaterThan(parsed_at"),
        ("gate_records", "GreaterThan(extracted_at"),
        ("plan_prompt_runs", "EqualTo(prompt_name"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, sample_folder, name, pushed):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert pushed in get_physical_plan(
            discover_queries()[name](spark, sample_folder)
        )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("document_stage_funnel", "content"),
        ("refresh_unparsed_files", "content"),
        ("field_completeness", "full_text"),
        ("rank_versions_by_doc_type", "parsed_text"),
        ("score_expected_facts", "parsed_text"),
        ("mean_judge_scores", "response"),
    ],
)
def test_unused_large_columns_are_pruned(spark, sample_folder, name, column):
    assert not re.search(
        rf"FileScan parquet \[[^\]]*\b{column}#",
        get_physical_plan(discover_queries()[name](spark, sample_folder)),
    )
