"""Named queries that check the quality of gold rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from folioguard.jobs import quality_gate, releases
from folioguard.models.offline import digest_judge
from folioguard.operators import gates, gold_checks
from folioguard.operators.inference import Model
from folioguard.plans.defaults import REPORT_TIME
from folioguard.plans.inputs import read_registry
from folioguard.sources.tables import read_table
from folioguard.sources.tenant import TenantSchema


def run_quality_gate(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Run the quality gate on the latest 100 extractions and return one result row, even if the gate fails."""
    result = quality_gate.run_quality_gate(
        TenantSchema.scratch(spark, folder), as_of, raise_on_failure=False
    )
    return result.to_frame(spark).drop("unjudged_records")


def judged_quality_gate(
    spark: SparkSession,
    folder: str,
    judge: Model = Model(digest_judge),
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Run the quality gate on all of the last day's extractions with a judge. Uses an offline stub by default."""
    schema = TenantSchema.scratch(spark, folder)
    return quality_gate.run_quality_gate(
        schema, as_of, None, judge=judge, raise_on_failure=False
    ).to_frame(spark)


def gate_then_promote(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Run the quality gate for each tenant, then promote or block its staging extraction prompt."""
    return releases.gate_then_promote(TenantSchema.scratch(spark, folder), as_of)


def gate_records(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Format the last day's gold rows as records for an external judge."""
    records = gates.gate_records(
        gates.get_recent_extractions(_read_gold(spark, folder), as_of)
    )
    return records.select(
        "file_path", "extracted_at", "query", "response", "expected_facts"
    )


def score_gate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Score each gold row against the quality gate rules."""
    return gates.score_gold(
        read_table(spark, folder, "extracted_entities", spread=True)
    )


def daily_tenant_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the quality gate on all extractions per tenant and day."""
    return quality_gate.replay_daily_gates(TenantSchema.scratch(spark, folder))


def gate_prompt_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quality gate on each prompt version's production extractions."""
    replies = read_table(spark, folder, "service_replies", spread=True)
    return gates.gate_prompt_versions(replies, *read_registry(spark, folder))


def field_completeness(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute each field's fill rate per document type, for the last day and the period before it."""
    return gold_checks.field_completeness(_read_gold(spark, folder), as_of)


def isin_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ISINs whose documents have conflicting fund names, risk ratings or charges."""
    return gold_checks.isin_conflicts(_read_gold(spark, folder))


def _read_gold(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extracted_entities")
