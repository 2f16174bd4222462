"""Named queries for production monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from folioguard.jobs.alerts import run_alerts
from folioguard.operators import monitoring
from folioguard.plans.defaults import NAMESPACE, REPORT_TIME
from folioguard.sources.tables import read_table
from folioguard.sources.tenant import TenantSchema
from folioguard.streaming.monitoring import track_parse_failures, track_quality_drift


def monitoring_alerts(
    spark: SparkSession,
    folder: str,
    namespace: str = NAMESPACE,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Evaluate the alerts for quality drift, parse failures, blocked releases and new users."""
    return run_alerts(TenantSchema.scratch(spark, folder), namespace, as_of)


def quality_drift(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return hourly extraction quality for the last day, newest first."""
    history = read_table(spark, folder, "quality_gate_history")
    return monitoring.quality_drift(history, as_of).orderBy(desc("eval_hour"))


def parse_failure_rate(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the parse failure rate and distinct errors for the last day."""
    return monitoring.parse_failure_rate(
        read_table(spark, folder, "service_replies"), as_of
    )


def blocked_promotions(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the releases blocked in the last day, with the reason for each."""
    return monitoring.blocked_promotions(
        read_table(spark, folder, "prompt_cicd_audit"), as_of
    )


def prompt_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most recent release decisions."""
    return monitoring.get_change_history(read_table(spark, folder, "prompt_cicd_audit"))


def quality_drift_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate hourly quality over the full history from the stream of gate results."""
    return track_quality_drift(TenantSchema.scratch(spark, folder))


def parse_failure_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the failure rate of streamed parser replies over a one-day window sliding every 30 minutes."""
    return track_parse_failures(TenantSchema.scratch(spark, folder))


def approx_stage_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily latency percentiles for parsing, extraction and audit log delivery."""
    replies = read_table(spark, folder, "service_replies")
    audit_log = read_table(spark, folder, "access_audit")
    return monitoring.estimate_stage_latency(replies, audit_log)
