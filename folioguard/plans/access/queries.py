"""Named queries for access control."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from folioguard.jobs import client_tables
from folioguard.jobs.client_tables import (
    FILTERED_VIEW,
    GOVERNED_VIEW,
    MASKED_VIEW,
    publish_temp_view,
)
from folioguard.operators import entitlements, policies, tags
from folioguard.operators.policies import (
    FILTERED_POLICY,
    GOVERNED_POLICY,
    MASKED_POLICY,
    MASKED_BY_TAG_POLICY,
    STRICTLY_MASKED_POLICY,
    apply_policy,
)
from folioguard.operators.relational import union_all
from folioguard.plans.defaults import BRANCH_DESK_USER, VIEWERS
from folioguard.sources.tables import describe_table, read_table
from folioguard.sources.tenant import TenantSchema

# Columns included in side-by-side view comparisons.
REVIEW_COLUMNS = (
    "doc_id",
    "doc_type",
    "client_name",
    "client_email",
    "client_phone",
    "jurisdiction",
    "reference_number",
    "compliance_status",
    "extracted_value",
)
# PII column tags for each table.
TABLE_TAGS = {
    "client_documents": tags.CLIENT_TAGS,
    "entitlements": {"user_email": "pii_email"},
    "prompt_aliases": {"actor": "pii_email"},
    "access_audit": {"user_identity.email": "pii_email"},
}


def setup_client_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the client table and its three policy copies, and list every stored column with its tag."""
    return client_tables.setup_client_tables(TenantSchema.scratch(spark, folder))


def masked_client_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return all client documents with email, phone and reference number masked."""
    return publish_temp_view(
        _read_client_documents(spark, folder), MASKED_VIEW, MASKED_POLICY
    )


def strictly_masked_client_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the masked view, fully redacting values that are too short or malformed for their mask."""
    return publish_temp_view(
        _read_client_documents(spark, folder),
        "client_documents_strictly_masked",
        STRICTLY_MASKED_POLICY,
    )


def filtered_client_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return client documents filtered to the allowed jurisdictions."""
    return publish_temp_view(
        _read_client_documents(spark, folder), FILTERED_VIEW, FILTERED_POLICY
    )


def governed_client_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the analyst view: allowed jurisdictions only, with PII masked."""
    return publish_temp_view(
        _read_client_documents(spark, folder), GOVERNED_VIEW, GOVERNED_POLICY
    )


def compare_access_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return the compliance and analyst views, labelled for comparison."""
    clients_df = _read_client_documents(spark, folder)
    views = {
        "COMPLIANCE — Full Access": clients_df,
        "ANALYST — Governed Access": apply_policy(clients_df, GOVERNED_POLICY),
    }
    return policies.compare_views(views, REVIEW_COLUMNS)


def stored_table_detail(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str] = ("client_documents", "extracted_entities", "access_audit"),
) -> DataFrame:
    """Return the row, column and file counts, size in bytes and last modified time of stored tables."""
    return union_all(describe_table(spark, folder, table) for table in tables)


def policy_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows filtered out and the values changed by the governed policy, per jurisdiction."""
    return policies.policy_impact(
        _read_client_documents(spark, folder), GOVERNED_POLICY, "jurisdiction"
    ).withColumnsRenamed(
        {
            "changed_client_email": "changed_emails",
            "changed_client_phone": "changed_phones",
            "changed_reference_number": "changed_references",
        }
    )


def mask_leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that the standard masks leave fully exposed."""
    return policies.find_mask_leaks(
        _read_client_documents(spark, folder), MASKED_POLICY, "doc_id"
    )


def governed_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize document counts, values and open compliance cases in the governed view, with subtotals."""
    return policies.summarize_values(
        apply_policy(_read_client_documents(spark, folder), GOVERNED_POLICY)
    )


def mask_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each tagged table as ``<table>_masked``, and count the values in its masked columns."""
    masked_views = {}
    for table, column_tags in TABLE_TAGS.items():
        tagged_df = tags.tag_columns(read_table(spark, folder, table), column_tags)
        masked_views[table] = publish_temp_view(
            tagged_df, f"{table}_masked", MASKED_BY_TAG_POLICY
        )
    return policies.count_tagged_values(masked_views)


def entitled_client_view(
    spark: SparkSession, folder: str, user: str | None = BRANCH_DESK_USER
) -> DataFrame:
    """Return client documents in the jurisdictions granted to ``user``, or to the session user if None."""
    return entitlements.filter_entitled(
        _read_client_documents(spark, folder),
        read_table(spark, folder, "entitlements"),
        user,
    )


def persona_client_views(
    spark: SparkSession, folder: str, viewers: Sequence[str] = VIEWERS
) -> DataFrame:
    """Return each viewer's view of the client documents, based on their personas."""
    views_df = entitlements.build_persona_views(
        _read_client_documents(spark, folder),
        read_table(spark, folder, "entitlements"),
        viewers,
    )
    return views_df.select("viewer", "is_masked", *REVIEW_COLUMNS)


def user_visibility_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the unmasked, masked and hidden client documents per user."""
    return entitlements.build_visibility_report(
        _read_client_documents(spark, folder), read_table(spark, folder, "entitlements")
    )


def classify_pii_columns(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str] = ("client_documents", "entitlements", "prompt_aliases"),
) -> DataFrame:
    """Propose PII tags by pattern-matching the values of each string column."""
    return tags.classify_columns(
        {table: read_table(spark, folder, table) for table in tables}
    )


def _read_client_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "client_documents")
