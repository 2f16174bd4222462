"""Record table lineage for jobs, and trace dependencies using those records and the access log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, explode

from folioguard.functions.columns import string_map
from folioguard.operators.lineage import get_lineage_edges, find_related_tables
from folioguard.operators.relational import single_row_df
from folioguard.sources.tenant import TenantSchema

LINEAGE_TABLE = "table_lineage"
LINEAGE_SCHEMA = "source string, target string, event_time timestamp"


def record_lineage(schema: TenantSchema, source_by_target: Mapping[str, str]) -> None:
    """Append a lineage edge for each target table and its source table.

    Jobs record lineage before writing, so a failure between the two steps cannot leave an untracked copy.
    """
    lineage_map = string_map(
        {
            schema.full_name(target): schema.full_name(source)
            for target, source in source_by_target.items()
        }
    )
    edges = single_row_df(schema.spark).select(
        explode(lineage_map).alias("target", "source")
    )
    schema.append(
        LINEAGE_TABLE,
        edges.select("source", "target", current_timestamp().alias("event_time")),
    )


def trace_table(schema: TenantSchema, table: str) -> DataFrame:
    """Return the tables upstream and downstream of ``table``, based on job lineage and audited user queries."""
    edges = schema.read(LINEAGE_TABLE, LINEAGE_SCHEMA).unionByName(
        get_lineage_edges(schema.optional_source("access_audit"))
    )
    return find_related_tables(edges, schema.full_name(table))
