"""A tenant's prompt registry: versions and alias moves from source tables and jobs, combined into one log."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from folioguard.functions.times import resolve_as_of
from folioguard.operators.prompts import (
    ALIAS_KEY,
    VERSION_KEY,
    load_prompts,
    get_release_state,
)
from folioguard.operators.relational import generate_ids_after, lookup_join
from folioguard.sources.tables import TABLE_SCHEMAS
from folioguard.sources.tenant import TenantSchema

VERSIONS_TABLE = "registry_versions"
MOVES_TABLE = "registry_moves"
DEFAULT_ACTOR = "folioguard"
# IDs of job-written moves start from this offset, well above any source move ID.
_MOVE_ID_OFFSET = 1 << 62


@dataclass(frozen=True)
class PromptRegistry:
    """The prompt registry of a tenant schema. Both the source tables and the job-written tables are append-only.

    A version registered by a job retains the ``event_id`` of its submission, and its number is never reassigned:
    a source version that arrives later with the same number is ignored, and a move that referenced the number before
    it was assigned stays rejected.
    """

    schema: TenantSchema

    def versions(self) -> DataFrame:
        """Return all prompt versions."""
        return self._versions().drop("last_move_before")

    def moves(self) -> DataFrame:
        """Return the accepted alias moves."""
        source_moves = (
            self.mark_accepted(self._supplied_moves())
            .where("accepted")
            .drop("accepted")
        )
        return (
            source_moves.unionByName(self.own_moves())
            if self.schema.exists(MOVES_TABLE)
            else source_moves
        )

    def own_moves(self) -> DataFrame:
        """Return the alias moves written by this schema's jobs."""
        return self.schema.read(MOVES_TABLE, TABLE_SCHEMAS["prompt_aliases"])

    def mark_accepted(self, source_moves: DataFrame) -> DataFrame:
        """Add a boolean ``accepted`` column to source alias moves."""
        known_versions = self._versions().selectExpr(
            *VERSION_KEY, "last_move_before", "true AS is_known"
        )
        return lookup_join(
            source_moves, known_versions, VERSION_KEY, "left"
        ).selectExpr(
            *source_moves.columns,
            "is_known IS NOT NULL AND (move_id <= last_move_before) IS NOT TRUE AS accepted",
        )

    def state(self, prompt_names: Sequence[str] | None = None) -> DataFrame:
        """Return the staging, production and previous versions of the given prompts (default: all)."""
        state = get_release_state(self.moves())
        return (
            state
            if prompt_names is None
            else state.where(col("prompt_name").isin(list(prompt_names)))
        )

    def production_prompts(self) -> DataFrame:
        """Return the current production version of each prompt that has one."""
        return load_prompts(self.versions(), self.moves())

    def add_versions(self, new_versions: DataFrame) -> None:
        """Append versions produced by ``assign_version_numbers``."""
        max_move_id = self._supplied_moves().agg(F.max("move_id")).scalar()
        self.schema.append(
            VERSIONS_TABLE, new_versions.withColumn("last_move_before", max_move_id)
        )

    def add_moves(
        self, new_moves: DataFrame, actor: str, as_of: datetime | None = None
    ) -> None:
        """Append moves that point ``prompt_name`` and ``alias_name`` at an existing ``prompt_version``, in one write.

        A move is timestamped no earlier than the alias's latest move, so it takes effect despite clock skew.
        """
        move_log = self._supplied_moves().unionByName(self.own_moves())
        last_moved = move_log.groupBy(*ALIAS_KEY).agg(
            F.max("changed_at").alias("last_moved")
        )
        # Repartition so each prompt's few new moves are written to one file and become visible atomically.
        partitioned = new_moves.join(last_moved, ALIAS_KEY, "left").repartition(
            "prompt_name"
        )
        moves = partitioned.select(
            generate_ids_after(self.own_moves(), "move_id", _MOVE_ID_OFFSET).alias(
                "move_id"
            ),
            *ALIAS_KEY,
            "prompt_version",
            greatest("last_moved", lit(resolve_as_of(as_of))).alias("changed_at"),
            lit(actor).alias("actor"),
        )
        self.schema.append(MOVES_TABLE, moves)

    def _versions(self) -> DataFrame:
        source_versions = self.schema.optional_source("prompt_versions")
        source_versions = source_versions.selectExpr(
            "*", "bigint(NULL) AS event_id", "bigint(NULL) AS last_move_before"
        )
        if not self.schema.exists(VERSIONS_TABLE):
            return source_versions
        job_versions = self.schema.read(VERSIONS_TABLE, source_versions.schema)
        return job_versions.unionByName(
            source_versions.join(job_versions, VERSION_KEY, "left_anti")
        )

    def _supplied_moves(self) -> DataFrame:
        return self.schema.optional_source("prompt_aliases")
