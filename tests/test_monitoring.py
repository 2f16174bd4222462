"""Tests for drift, failure rates, alerts and approximate log metrics. All log rows built here are synthetic."""

from math import ceil, floor

from folioguard.jobs.alerts import HISTORY_TABLE, run_alerts
from folioguard.jobs.quality_gate import run_quality_gate
from folioguard.operators.audit import estimate_distinct_readers
from folioguard.operators.monitoring import AlertThresholds, quality_drift
from folioguard.plans.audit import queries as audit_queries
from folioguard.plans.equivalent_sql import equivalent_sql
from folioguard.plans.monitoring import queries
from tests.support import (
    NOW,
    time_ago,
    make_audit_event,
    make_dataframe,
    keyed,
    collect_records,
    rows,
    run_duckdb_sql,
)

LOG_ROWS_SUBQUERY = f"({equivalent_sql('log_rows')})"


def test_drift_status_uses_exact_unrounded_mean(spark):
    scores_by_hour = {
        1: [0.7, 0.7, 0.7],
        2: [0.6996],
        3: [float("nan"), None, float("inf")],
        4: [0.8, 0.801],
        24: [0.0],
    }
    history = [
        {"eval_timestamp": time_ago(hours=n), "avg_correctness": score}
        for n, scores in scores_by_hour.items()
        for score in scores
    ]
    drift_df = quality_drift(
        make_dataframe(spark, "quality_gate_history", history), NOW
    )
    assert rows(
        drift_df, "eval_hour", "num_evaluations", "avg_correctness", "status"
    ) == [
        (time_ago(hours=4), 2, 0.801, "OK"),
        (time_ago(hours=3), 3, None, "OK"),
        (time_ago(hours=2), 1, 0.7, "ALERT: Quality below threshold"),
        (time_ago(hours=1), 3, 0.7, "WARNING: Quality degrading"),
    ]


def test_alerts_fire_only_beyond_thresholds_and_are_logged_once_per_timestamp(
    tables, schema
):
    results = ['{"error": {"message": "locked"}}'] + ["{}"] * 9
    tables.add(
        "service_replies",
        [{"parsed_at": NOW, "parsed_result": result} for result in results],
    )
    reads = [
        ("new", NOW, "main.a_b.t"),
        ("old", NOW, "main.a_b.t"),
        ("old", time_ago(days=1), "main.a_b.u"),
        ("other", NOW, "main.axb.t"),
    ]
    tables.add(
        "access_audit",
        [
            make_audit_event(n, event_time, user=user, table=table)
            for n, (user, event_time, table) in enumerate(reads)
        ],
    )
    for _ in range(2):
        assert rows(run_alerts(schema, "main.a_b", NOW)) == [
            ("blocked_promotions", 0.0, 0.0, False),
            ("new_users", 1.0, 0.0, True),
            ("parse_failures", 0.1, 0.1, False),
            ("quality_drift", None, 0.7, False),
        ]
    assert schema.read(HISTORY_TABLE).count() == 4
    strict_alerts_df = run_alerts(
        schema, "main.a_b", time_ago(hours=-1), AlertThresholds(parse_failures=0.05)
    )
    assert keyed(strict_alerts_df, "alert_name", "fired")["parse_failures"]
    assert schema.read(HISTORY_TABLE).count() == 8


def test_drift_alert_includes_tenant_quality_gate_runs(tables, schema):
    tables.add("extracted_entities", [{"extracted_at": NOW}])
    run_quality_gate(schema, NOW, raise_on_failure=False)
    assert keyed(run_alerts(schema, "main.t", NOW), "alert_name", "fired")[
        "quality_drift"
    ]


def test_reports_are_sorted_descending(spark, sample_folder):
    reports = {
        "eval_hour": queries.quality_drift,
        "decided_at": queries.prompt_change_history,
        "access_count": audit_queries.access_summary,
        "event_time": audit_queries.recent_governed_access,
    }
    for column, report in reports.items():
        values = [row[column] for row in report(spark, sample_folder).collect()]
        assert values == sorted(values, reverse=True)


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, sample_folder):
    latency_sql = """
        SELECT stage, CAST(ended AS DATE) AS day, list(seconds ORDER BY seconds) AS seconds
        FROM (SELECT *, (epoch_us(ended) - epoch_us(began)) / 1e6 AS seconds FROM (
            SELECT 'parse' AS stage, file_modified_at AS began, parsed_at AS ended FROM service_replies
            UNION ALL SELECT 'extract', parsed_at, extracted_at FROM service_replies
            UNION ALL SELECT 'audit_log', event_time, logged_at FROM access_audit
        )) WHERE seconds >= 0 GROUP BY ALL ORDER BY ALL"""
    actual = rows(queries.approx_stage_latency(spark, sample_folder))
    for (stage, day, count, *estimates), exact in zip(
        actual, collect_records(run_duckdb_sql(sample_folder, latency_sql)), strict=True
    ):
        assert (stage, day, count) == (
            exact["stage"],
            exact["day"],
            len(exact["seconds"]),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = min(ceil((quantile + 0.005) * count) + 1, count)
            assert (
                exact["seconds"][min_rank - 1]
                <= estimate
                <= exact["seconds"][max_rank - 1]
            )


def test_distinct_reader_estimates_are_close_to_exact_counts(spark, sample_folder):
    exact_counts_sql = f"""
        WITH seen AS (
            SELECT DISTINCT table_accessed, event_day, user_email FROM {LOG_ROWS_SUBQUERY}
            WHERE is_read AND user_email IS NOT NULL
        )
        SELECT table_accessed, day, count(*) FILTER (event_day = day), count(DISTINCT user_email)
        FROM (SELECT DISTINCT table_accessed, event_day AS day FROM seen) JOIN seen USING (table_accessed)
        WHERE day - event_day BETWEEN 0 AND 6 GROUP BY ALL ORDER BY ALL"""
    actual = rows(audit_queries.approx_distinct_readers(spark, sample_folder))
    for estimated, row in zip(
        actual,
        collect_records(run_duckdb_sql(sample_folder, exact_counts_sql)),
        strict=True,
    ):
        exact = tuple(row.values())
        assert estimated[:2] == exact[:2]
        assert all(
            abs(a - b) <= max(0.05 * b, 2)
            for a, b in zip(estimated[2:], exact[2:], strict=True)
        )


def test_distinct_reader_estimates_handle_high_cardinality_and_count_empty_email(spark):
    events = [
        make_audit_event(n, time_ago(days=n % 2 * 6), user=f"u{n}")
        for n in range(60_000)
    ]
    audit_df = make_dataframe(
        spark,
        "access_audit",
        [*events, make_audit_event(-1, time_ago(days=7), user="")],
    )
    oldest_counts, _, (daily_readers, weekly_readers) = [
        row[2:] for row in rows(estimate_distinct_readers(audit_df))
    ]
    assert oldest_counts == (1, 1)
    assert abs(daily_readers - 30_000) < 900 and abs(weekly_readers - 60_000) < 1800
