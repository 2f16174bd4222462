"""Tables maintained incrementally from the append-only stream of gold rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from folioguard.functions.fields import GOLD_FIELDS, JURISDICTION_CODES
from folioguard.functions.masks import ALLOWED_JURISDICTIONS
from folioguard.functions.text import extract_first_group
from folioguard.operators.policies import govern_extractions
from folioguard.sources.revisions import KeyedTable
from folioguard.sources.tenant import TenantSchema
from folioguard.streaming.sinks import Flow

GOVERNED_EXTRACTIONS_TABLE = "governed_extractions"
CURRENT_EXTRACTIONS_TABLE = "current_extractions"


def publish_extractions(
    schema: TenantSchema,
    codes: Mapping[str, str] = JURISDICTION_CODES,
    allowed: Sequence[str] = ALLOWED_JURISDICTIONS,
    max_files: int | None = None,
) -> DataFrame:
    """Append new gold rows from the allowed jurisdictions to the analysts' table, excluding the document text."""
    gold_df = schema.source_stream("extracted_entities", max_files)
    return Flow.into(schema, GOVERNED_EXTRACTIONS_TABLE).append(
        govern_extractions(gold_df, codes, allowed)
    )


def upsert_current_extractions(
    schema: TenantSchema, max_files: int | None = None
) -> DataFrame:
    """Upsert the latest successful extraction for each file, and return the table.

    The table is partitioned by the date in the file path, so a micro-batch rewrites only the dates it contains.
    """
    columns = ["file_path", *GOLD_FIELDS, "extracted_at"]
    landing_day = extract_first_group(
        col("file_path"), "/([0-9]{4}-[01][0-9]-[0-3][0-9])/"
    )
    valid_df = (
        schema.source_stream("extracted_entities", max_files)
        .where(
            "extraction_error IS NULL AND file_path IS NOT NULL AND extracted_at IS NOT NULL"
        )
        .select(*columns)
    )
    target_table = KeyedTable(
        schema, CURRENT_EXTRACTIONS_TABLE, ["file_path"], home=landing_day
    )
    order_by = ["extracted_at", *GOLD_FIELDS]
    Flow.into(schema, CURRENT_EXTRACTIONS_TABLE).each_batch(
        valid_df, lambda batch_df, _: target_table.upsert(batch_df, order_by)
    )
    return schema.read(CURRENT_EXTRACTIONS_TABLE, valid_df.schema).select(*columns)
