"""Named queries for access auditing and table lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from folioguard.models.access_profile import anomaly_scores
from folioguard.operators import audit, lineage
from folioguard.plans.defaults import CLIENT_TABLE, NAMESPACE, REPORT_TIME
from folioguard.sources.tables import read_table
from folioguard.sources.tenant import TenantSchema
from folioguard.streaming import audit as audit_streams


def access_summary(
    spark: SparkSession,
    folder: str,
    namespace: str = NAMESPACE,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Count reads of a tenant's tables in the last day, by user and table."""
    return audit.access_summary(_read_audit_log(spark, folder), namespace, as_of)


def recent_governed_access(
    spark: SparkSession,
    folder: str,
    namespace: str = NAMESPACE,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Return the 20 most recent requests on a tenant's tables in the last hour."""
    return audit.get_recent_access(_read_audit_log(spark, folder), namespace, as_of)


def access_recertification(
    spark: SparkSession, folder: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Reconcile grants with actual usage to find unused grants and readers without a grant."""
    return audit.build_recertification_report(
        read_table(spark, folder, "entitlements"),
        _read_audit_log(spark, folder),
        namespace,
    )


def new_access_patterns(
    spark: SparkSession,
    folder: str,
    namespace: str = NAMESPACE,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Find combinations of user, action and table first seen in the last day."""
    return audit.new_access_patterns(_read_audit_log(spark, folder), namespace, as_of)


def unusual_access_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a user's read volume far exceeded their baseline from the previous week."""
    return audit.detect_volume_anomalies(_read_audit_log(spark, folder))


def access_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every user-day by its deviation from the user's usual hours, tables and volumes."""
    return anomaly_scores(_read_audit_log(spark, folder))


def denied_access_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of denied requests per user in the audit stream."""
    return audit_streams.track_denied_bursts(TenantSchema.scratch(spark, folder))


def export_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Export the deduplicated audit stream as JSON Lines partitioned by day, and read it back."""
    return audit_streams.export_audit_trail(TenantSchema.scratch(spark, folder))


def trace_upstream_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return all upstream tables of each derived table, with their distance in hops."""
    return lineage.find_upstream_tables(
        lineage.get_lineage_edges(_read_audit_log(spark, folder))
    )


def trace_table_lineage(
    spark: SparkSession, folder: str, origin: str = CLIENT_TABLE
) -> DataFrame:
    """Return the tables upstream and downstream of ``origin`` (default: the client table), with their distance."""
    return lineage.find_related_tables(
        lineage.get_lineage_edges(_read_audit_log(spark, folder)), origin
    )


def untagged_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables derived from tagged PII that have no tag themselves and therefore bypass masking."""
    changes_df = lineage.materialize_catalog_changes(_read_audit_log(spark, folder))
    return lineage.find_untagged_copies(
        lineage.get_lineage_edges(changes_df), lineage.get_tagged_tables(changes_df)
    )


def derived_data_readers(
    spark: SparkSession, folder: str, origin: str = CLIENT_TABLE
) -> DataFrame:
    """Report who read data derived directly or transitively from ``origin`` (default: the client table), and when."""
    return lineage.find_derived_data_readers(_read_audit_log(spark, folder), origin)


def approx_distinct_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each table's distinct reader count per day and over the trailing week."""
    return audit.estimate_distinct_readers(_read_audit_log(spark, folder))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find users and tables that account for at least 1% of audit log events."""
    return audit.find_heavy_hitters(_read_audit_log(spark, folder))


def _read_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_audit")
