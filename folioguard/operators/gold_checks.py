"""Completeness and consistency checks across gold rows that detect extraction errors without labels."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, lit

from folioguard.functions.fields import GOLD_FIELDS, is_isin
from folioguard.functions.times import DAY, resolve_as_of

# Fields that should be consistent across all documents for the same security.
SECURITY_FIELDS = ("fund_name", "risk_rating", "ongoing_charges")


def field_completeness(gold: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute the fill rate per document type and field, for the last 24 hours and for earlier rows."""
    now = resolve_as_of(as_of)
    fields = [name for name in GOLD_FIELDS if name != "doc_type"]
    counts = (
        gold.where(isnull("extraction_error") & (col("extracted_at") <= lit(now)))
        .groupBy("doc_type", (col("extracted_at") > lit(now - DAY)).alias("is_recent"))
        .agg(
            count("*").alias("total"),
            *(expr(f"count_if(string({name}) != '') AS {name}") for name in fields),
        )
    )
    return (
        counts.unpivot(
            ["doc_type", "is_recent", "total"], fields, "field_name", "filled"
        )
        .groupBy("doc_type", "field_name")
        .agg(
            expr("sum(IF(is_recent, total, 0)) AS recent_rows"),
            expr("sum(IF(is_recent, 0, total)) AS earlier_rows"),
            expr("max(filled / total) FILTER (WHERE is_recent) AS recent_share"),
            expr("max(filled / total) FILTER (WHERE NOT is_recent) AS earlier_share"),
        )
    )


def isin_conflicts(gold: DataFrame) -> DataFrame:
    """Return the fields with conflicting values per ISIN, with the most common value by distinct file count."""
    valid_rows = gold.where(
        expr("file_path IS NOT NULL AND extraction_error IS NULL")
        & is_isin(col("isin"))
    )
    value_counts = (
        valid_rows.withColumn("risk_rating", col("risk_rating").cast("string"))
        .unpivot(["isin", "file_path"], list(SECURITY_FIELDS), "field_name", "value")
        .where("value != ''")
        .groupBy("isin", "field_name", "value")
        .agg(count_distinct("file_path").alias("votes"))
    )
    return (
        value_counts.groupBy("isin", "field_name")
        .agg(
            count("*").alias("distinct_values"),
            expr("min_by(value, struct(-votes, value)) AS majority_value"),
            F.max("votes").alias("majority_votes"),
            expr("sum(votes) - max(votes) AS other_votes"),
        )
        .where("distinct_values > 1")
    )
