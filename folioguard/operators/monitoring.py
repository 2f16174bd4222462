"""Production monitoring and alerting: quality drift, parse failures, release decisions and latency."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc_nulls_last,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    timestamp_micros,
    unix_micros,
    when,
)

from folioguard.functions.columns import named_struct
from folioguard.functions.ratios import Ratio, to_fixed_point, round_score
from folioguard.functions.replies import reply_error
from folioguard.functions.times import (
    DAY,
    HOUR,
    resolve_as_of,
    to_microseconds,
    period_start,
    seconds_between,
    utc_date,
    within_last,
)
from folioguard.operators.audit import new_users
from folioguard.operators.relational import union_all
from folioguard.operators.releases import BLOCK

CHECK_INTERVAL = timedelta(minutes=30)
# The approximate latency percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


@dataclass(frozen=True)
class AlertThresholds:
    """Alert thresholds. Quality warnings and alerts fire below their threshold; all others fire above it."""

    quality_drift: float = 0.7
    quality_warning: float = 0.8
    parse_failures: float = 0.1
    blocked_promotions: float = 0.0
    new_users: float = 0.0


def hourly_quality(
    gate_history: DataFrame, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return the quality gate run count, mean scores and status per UTC hour. Supports streaming input."""
    score_cols = ("avg_correctness", "avg_guidelines")
    totals = (
        gate_history.where("eval_timestamp IS NOT NULL")
        .withColumns({name: to_fixed_point(col(name)) for name in score_cols})
        .groupBy(period_start(col("eval_timestamp"), HOUR).alias("eval_hour"))
        .agg(
            count("*").alias("num_evaluations"),
            *(F.sum(name).alias(f"{name}_total") for name in score_cols),
            *(count(name).alias(f"{name}_count") for name in score_cols),
        )
    )
    means = {name: Ratio.mean(f"{name}_total", f"{name}_count") for name in score_cols}
    status = (
        when(
            means["avg_correctness"].below(thresholds.quality_drift),
            "ALERT: Quality below threshold",
        )
        .when(
            means["avg_correctness"].below(thresholds.quality_warning),
            "WARNING: Quality degrading",
        )
        .otherwise("OK")
    )
    rounded_means = (mean.rounded().alias(name) for name, mean in means.items())
    return totals.select(
        "eval_hour", "num_evaluations", *rounded_means, status.alias("status")
    )


def quality_drift(gate_history: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return ``hourly_quality`` for the last 24 hours."""
    return hourly_quality(
        gate_history.where(within_last(col("eval_timestamp"), DAY, as_of))
    )


def parse_failure_rate(replies: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return one row with parse attempt and failure counts, failure rate and distinct errors for the last 24 hours.

    Accepts the hosted parser's replies or a silver table with a ``parse_error`` column.
    """
    recent_replies = replies.where(within_last(col("parsed_at"), DAY, as_of))
    totals = recent_replies.select(_parse_error(replies).alias("error")).agg(
        count("*").alias("total_docs"),
        count("error").alias("failed_docs"),
        sort_array(collect_set("error")).alias("error_types"),
    )
    return totals.select("total_docs", "failed_docs", _failure_rate(), "error_types")


def count_parse_failures_by_window(replies: DataFrame) -> DataFrame:
    """Count attempts and failures per 30-minute window, with ``slot_end`` inclusive. Supports streaming input."""
    shifted_time = timestamp_micros(
        unix_micros("parsed_at") + (to_microseconds(CHECK_INTERVAL) - 1)
    )
    return replies.groupBy(
        period_start(shifted_time, CHECK_INTERVAL).alias("slot_end")
    ).agg(
        count("*").alias("total_docs"),
        count(_parse_error(replies)).alias("failed_docs"),
    )


def parse_failure_checks(
    slots: DataFrame, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Compute the trailing 24-hour failure rate at each half-hourly check that covers at least one reply.

    Takes the output of ``count_parse_failures_by_window`` and explodes each pre-aggregated row into the 48 checks
    that cover it. A sliding window would instead replicate every reply 48 times.
    """
    end_micros = unix_micros("slot_end")
    step_micros = to_microseconds(CHECK_INTERVAL)
    check_times = explode(
        sequence(
            end_micros,
            end_micros + (to_microseconds(DAY) - step_micros),
            lit(step_micros),
        )
    )
    totals = (
        slots.withColumn("check", check_times)
        .groupBy(timestamp_micros("check").alias("check_time"))
        .agg(*(F.sum(name).alias(name) for name in ("total_docs", "failed_docs")))
    )
    return totals.select("*", _failure_rate()).withColumn(
        "fired", col("failure_rate") > thresholds.parse_failures
    )


def blocked_promotions(
    release_audit: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return one row with the count, reasons and latest time of releases blocked in the last 24 hours."""
    blocked_releases = release_audit.where(
        (col("decision") == BLOCK) & within_last(col("decided_at"), DAY, as_of)
    )
    return blocked_releases.agg(
        count("*").alias("blocked_count"),
        expr(
            "sort_array(collect_list('v' || staging_version || ': ' || reason)) AS block_reasons"
        ),
        F.max("decided_at").alias("latest_block"),
    )


def get_change_history(release_audit: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest release decisions, newest first, with scores rounded to three decimal places."""
    decisions = release_audit.select(
        "decided_at",
        "prompt_name",
        "staging_version",
        "production_version",
        round_score(col("staging_correctness")).alias("staging_score"),
        round_score(col("production_correctness")).alias("prod_score"),
        "decision",
        "reason",
    )
    tiebreakers = map(asc_nulls_last, decisions.columns[1:])
    return decisions.orderBy(desc_nulls_last("decided_at"), *tiebreakers).limit(limit)


def estimate_stage_latency(replies: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency in seconds per stage and day."""

    def latency_struct(stage: str, start_col: str, end_col: str) -> Column:
        seconds = seconds_between(col(start_col), col(end_col))
        return named_struct(
            stage=lit(stage), end_day=utc_date(col(end_col)), seconds=seconds
        )

    processing = array(
        latency_struct("parse", "file_modified_at", "parsed_at"),
        latency_struct("extract", "parsed_at", "extracted_at"),
    )
    delivery = array(latency_struct("audit_log", "event_time", "logged_at"))
    latencies = replies.select(inline(processing)).unionByName(
        audit_log.select(inline(delivery))
    )
    return (
        latencies.where("seconds >= 0")
        .groupBy("stage", "end_day")
        .agg(
            count("*").alias("num_delays"),
            percentile_approx("seconds", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY).alias(
                "at"
            ),
        )
        .selectExpr(
            "* EXCEPT (at)",
            "at[0] AS p50_seconds",
            "at[1] AS p95_seconds",
            "at[2] AS p99_seconds",
        )
    )


def evaluate_alerts(
    gate_history: DataFrame,
    replies: DataFrame,
    release_audit: DataFrame,
    audit_log: DataFrame,
    namespace: str,
    as_of: datetime | None = None,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Return one row per production alert, with its metric over the last 24 hours and whether it fired."""
    now = resolve_as_of(as_of)

    def evaluate_alert(
        name: str, df: DataFrame, metric: Column, comparison_op: str
    ) -> DataFrame:
        threshold = lit(float(getattr(thresholds, name)))
        metric_df = df.agg(
            lit(name).alias("alert_name"),
            metric.cast("double").alias("metric_value"),
            threshold.alias("threshold"),
        )
        return metric_df.selectExpr(
            "*", f"(metric_value {comparison_op} threshold) IS TRUE AS fired"
        )

    return union_all(
        [
            evaluate_alert(
                "quality_drift",
                quality_drift(gate_history, now),
                F.min("avg_correctness"),
                "<",
            ),
            evaluate_alert(
                "parse_failures",
                parse_failure_rate(replies, now),
                F.max("failure_rate"),
                ">",
            ),
            evaluate_alert(
                "blocked_promotions",
                blocked_promotions(release_audit, now),
                F.max("blocked_count"),
                ">",
            ),
            evaluate_alert(
                "new_users", new_users(audit_log, namespace, now), count("*"), ">"
            ),
        ]
    )


def _parse_error(attempts: DataFrame) -> Column:
    return (
        col("parse_error")
        if "parse_error" in attempts.columns
        else reply_error(col("parsed_result"))
    )


def _failure_rate() -> Column:
    return Ratio.of("failed_docs", "total_docs").rounded().alias("failure_rate")
