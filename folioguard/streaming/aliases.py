"""Streaming job that applies requested prompt alias moves."""

from pyspark.sql import DataFrame

from folioguard.jobs.registry_store import MOVES_TABLE, PromptRegistry
from folioguard.operators.prompts import ALIAS_KEY, MOVE_ORDER, current_aliases
from folioguard.sources.revisions import KeyedTable
from folioguard.sources.tables import TABLE_SCHEMAS
from folioguard.sources.tenant import TenantSchema
from folioguard.streaming.sinks import Flow

CURRENT_ALIASES_TABLE = "current_aliases"
REJECTED_MOVES_TABLE = "rejected_alias_moves"
_ALIAS_SCHEMA = TABLE_SCHEMAS["prompt_aliases"]


def apply_alias_moves(schema: TenantSchema, max_files: int | None = None) -> DataFrame:
    """Upsert the latest accepted move for each alias and return the table, which matches the tenant's registry.

    Moves to an unknown version are skipped and written to a reject table. They are applied once that version
    exists. Moves made by the tenant's own jobs are applied as well.
    """
    registry = PromptRegistry(schema)
    aliases_table = KeyedTable(schema, CURRENT_ALIASES_TABLE, ALIAS_KEY)
    needs_reconciliation = schema.exists(REJECTED_MOVES_TABLE) or schema.exists(
        MOVES_TABLE
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        moves_df = registry.mark_accepted(batch_df)
        rejected_df = moves_df.where("NOT accepted").selectExpr(
            *batch_df.columns, "'unknown version' AS rejection"
        )
        schema.append_new(REJECTED_MOVES_TABLE, rejected_df, ["move_id"], "move_id")
        aliases_table.upsert(moves_df.where("accepted").drop("accepted"), MOVE_ORDER)

    Flow.into(schema, CURRENT_ALIASES_TABLE).each_batch(
        schema.source_stream("prompt_aliases", max_files), process_batch
    )
    if needs_reconciliation:
        revalidated_df = (
            registry.mark_accepted(schema.read(REJECTED_MOVES_TABLE, _ALIAS_SCHEMA))
            .where("accepted")
            .drop("accepted")
        )
        existing_df = schema.read(CURRENT_ALIASES_TABLE, _ALIAS_SCHEMA).select(
            *revalidated_df.columns
        )
        latest_df = current_aliases(
            existing_df.unionByName(revalidated_df).unionByName(registry.own_moves())
        )
        aliases_table.upsert(
            latest_df.join(existing_df, "move_id", "left_anti"), MOVE_ORDER
        )
    return schema.read(CURRENT_ALIASES_TABLE, _ALIAS_SCHEMA).select(
        *ALIAS_KEY, "prompt_version", *MOVE_ORDER, "actor"
    )
