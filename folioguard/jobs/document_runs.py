"""A single run of the document job: process files through bronze, silver and a persistent parse cache to gold.

Each stage writes to a ``batch_id`` partition that the next stage reads, so a file is parsed and sent to the model only
once, and a replayed batch overwrites its own output. Streaming batch IDs increase from 0. Catch-up batches run after
the stream and their IDs decrease from -1, so a file's latest attempt has its lowest batch ID.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, now

from folioguard.functions.fields import GOLD_FIELDS
from folioguard.functions.times import resolve_as_of
from folioguard.jobs.document_stages import DocumentStages
from folioguard.jobs.lineage import record_lineage
from folioguard.operators.expectations import (
    apply_expectations,
    expectation_counts,
    gold_rules,
    silver_rules,
)
from folioguard.operators.parsing import (
    FILE_KEY,
    deduplicate_files,
    is_extractable,
    filter_by_extension,
)
from folioguard.operators.prompts import VERSION_KEY
from folioguard.operators.relational import (
    broadcast_if_small,
    latest_per_key,
    union_all,
)
from folioguard.session import materialize, run_concurrently
from folioguard.sources.files import find_new_files
from folioguard.sources.folders import iter_entries, write_text_file
from folioguard.sources.revisions import finish_rewrite, rewrite_partitions
from folioguard.sources.tables import (
    BRONZE_TABLE,
    GOLD_TABLE,
    PARSED_TABLE,
    SILVER_TABLE,
)
from folioguard.sources.tenant import TenantSchema

EXPECTATION_COUNTS_TABLE = "expectation_counts"

GOLD_COLUMNS = (
    *FILE_KEY,
    "full_text",
    *GOLD_FIELDS,
    "extraction_error",
    "page_count",
    "parsed_at",
    "extracted_at",
)
# Stored gold rows also record the run and prompt version that produced them.
GOLD_SCHEMA = """
    file_path string, file_modified_at timestamp, full_text string, doc_type string, fund_name string, isin string,
    risk_rating int, ongoing_charges string, doc_date string, client_name string, jurisdiction string,
    compliance_status string, extraction_error string, page_count int, parsed_at timestamp, extracted_at timestamp,
    run_number int, prompt_name string, prompt_version bigint"""
_PARSE_KEY = [*FILE_KEY, "parsed_by"]
_PARSE_COLUMNS = (
    "ingested_at",
    "parsed_at",
    "well_formed",
    "full_text",
    "element_count",
    "page_count",
    "parse_error",
)


@contextmanager
def numbered_run(schema: TenantSchema) -> Iterator[int]:
    """Yield the schema's next run number, starting at 1. An interrupted run reuses its number on restart."""
    marker_dir = f"{schema.location}/finished_runs"
    run_number = (
        max(
            (int(name) for name, _ in iter_entries(schema.spark, marker_dir)), default=0
        )
        + 1
    )
    yield run_number
    write_text_file(
        schema.spark, f"{marker_dir}/{run_number}", resolve_as_of().isoformat()
    )


@dataclass(frozen=True)
class DocumentRun:
    """A single run of the document job for a tenant schema.

    Attributes:
        landed: For landing folder sources, the file listing taken before the stream started. These streams emit each
            path only once, and a file that overwrites an existing path also replaces the previous file in gold.
    """

    schema: TenantSchema
    stages: DocumentStages
    number: int
    landed: DataFrame | None = None

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Run all stages on files not seen in earlier batches. For batch mode, pass the full table as batch 0."""
        files = filter_by_extension(batch_df, *self.stages.extensions)
        ingested_files = None
        if batch_id == 0:
            finish_rewrite(self.schema, GOLD_TABLE)
            record_lineage(
                self.schema,
                {
                    SILVER_TABLE: BRONZE_TABLE,
                    PARSED_TABLE: SILVER_TABLE,
                    GOLD_TABLE: SILVER_TABLE,
                },
            )
        elif self.schema.exists(BRONZE_TABLE):
            ingested_files = self.schema.read_span(
                BRONZE_TABLE, files, "file_modified_at"
            ).where(col("batch_id") < batch_id)
        new_files = (
            deduplicate_files(files, ingested_files) if self.landed is None else files
        )
        self._parse_and_extract(self._ingest(new_files, batch_id), batch_id)

    def catch_up(self, retry_failed: bool = False) -> None:
        """Reprocess files with stale gold rows and, optionally, files that failed parsing or extraction.

        Call this only after the stream has completed, when none of its batches can be replayed.
        """
        # Expectation counts are written last, so their partitions identify the completed batches.
        batch_id = (
            min([0, *map(int, self.schema.partitions(EXPECTATION_COUNTS_TABLE))]) - 1
        )
        if batch_id < -1:
            self._drop_gold_before(batch_id + 1)
        bronze, silver, gold = (
            self.schema.read(table).where(col("batch_id") > batch_id)
            for table in (BRONZE_TABLE, SILVER_TABLE, GOLD_TABLE)
        )
        pending_files = self._due_files(silver, gold, retry_failed)
        changed_files = (
            None if self.landed is None else find_new_files(self.landed, bronze)
        )
        has_partial_output = any(
            str(batch_id) in self.schema.partitions(table)
            for table in (BRONZE_TABLE, SILVER_TABLE)
        )
        if changed_files is None and not has_partial_output and pending_files.isEmpty():
            return
        files = bronze.join(
            broadcast_if_small(pending_files), FILE_KEY, "left_semi"
        ).drop("batch_id")
        if changed_files is not None:
            new_files = self._ingest(changed_files, batch_id)
            files = files.join(new_files, "file_path", "left_anti").unionByName(
                new_files
            )
        self._parse_and_extract(files, batch_id)
        self._drop_gold_before(batch_id)

    @property
    def _gold_key(self) -> list[str]:
        return FILE_KEY if self.landed is None else ["file_path"]

    def _due_files(
        self, silver: DataFrame, gold: DataFrame, retry_failed: bool
    ) -> DataFrame:
        attempts = silver.selectExpr(*_PARSE_KEY, "parse_error", "-batch_id AS attempt")
        attempts = latest_per_key(attempts, self._gold_key, ["attempt"])
        pending_dfs = [self.stages.outdated(attempts)] if self.stages.outdated else []
        if retry_failed:
            pending_dfs += [
                attempts.where("parse_error IS NOT NULL"),
                gold.where("extraction_error IS NOT NULL"),
            ]
        return (
            materialize(union_all(df.select(*FILE_KEY) for df in pending_dfs))
            if pending_dfs
            else attempts.limit(0)
        )

    def _drop_gold_before(self, batch_id: int) -> None:
        """Delete earlier batches' gold rows for the files reprocessed by a completed catch-up batch."""
        finish_rewrite(self.schema, GOLD_TABLE)
        reprocessed_keys = (
            self.schema.read(SILVER_TABLE)
            .where(col("batch_id") == batch_id)
            .select(*self._gold_key)
        )
        reprocessed_keys = broadcast_if_small(reprocessed_keys)
        prior_gold = self.schema.read(GOLD_TABLE).where(col("batch_id") > batch_id)
        stale_batches = (
            prior_gold.join(reprocessed_keys, self._gold_key, "left_semi")
            .select("batch_id")
            .distinct()
        )
        if batch_ids := [row.batch_id for row in stale_batches.collect()]:
            retained_df = prior_gold.where(col("batch_id").isin(batch_ids)).join(
                reprocessed_keys, self._gold_key, "left_anti"
            )
            rewrite_partitions(
                self.schema, GOLD_TABLE, "batch_id", batch_ids, retained_df
            )

    def _ingest(self, files: DataFrame, batch_id: int) -> DataFrame:
        return self._store(
            batch_id, BRONZE_TABLE, files.withColumn("ingested_at", now())
        )

    def _parse_and_extract(self, bronze: DataFrame, batch_id: int) -> None:
        schema = self.schema
        write_batch = partial(self._store, batch_id)
        silver = write_batch(
            SILVER_TABLE,
            apply_expectations(self._parse_or_recall(bronze), "silver", silver_rules()),
        )
        documents = silver.drop("expectations")

        def update_parse_cache() -> None:
            parsed_df = documents.where("parse_error IS NULL").select(
                *_PARSE_KEY, *_PARSE_COLUMNS
            )
            schema.append(
                PARSED_TABLE,
                schema.unstored(
                    PARSED_TABLE, parsed_df, _PARSE_KEY, "file_modified_at", wide=True
                ),
            )

        def write_gold() -> DataFrame:
            extracted_df = apply_expectations(
                self.stages.extract(documents.where(is_extractable())),
                "gold",
                gold_rules(),
            )
            run_number = lit(self.number).alias("run_number")
            return write_batch(
                GOLD_TABLE,
                extracted_df.select(
                    *GOLD_COLUMNS, run_number, *VERSION_KEY, "expectations"
                ),
            )

        _, gold = run_concurrently(schema.spark, update_parse_cache, write_gold)
        write_batch(
            EXPECTATION_COUNTS_TABLE,
            expectation_counts(
                silver.select("expectations").union(gold.select("expectations"))
            ),
        )

    def _parse_or_recall(self, bronze: DataFrame) -> DataFrame:
        files = bronze.drop("file_size_bytes")
        stages = self.stages
        if stages.parsed_by is None or not self.schema.exists(PARSED_TABLE):
            return stages.parse(files)
        cached_df = self.schema.read_span(
            PARSED_TABLE, files, "file_modified_at"
        ).where(col("parsed_by") == stages.parsed_by)
        cached_keys = cached_df.select(*FILE_KEY).join(files, FILE_KEY, "left_semi")
        # Cache hits only occur on a refresh or a replayed batch, so a normal batch never reads the cached text.
        if cached_keys.isEmpty():
            return stages.parse(files)
        cached_keys = broadcast_if_small(cached_keys)
        parsed_df = stages.parse(files.join(cached_keys, FILE_KEY, "left_anti"))
        return parsed_df.unionByName(cached_df.join(cached_keys, FILE_KEY, "left_semi"))

    def _store(self, batch_id: int, table: str, df: DataFrame) -> DataFrame:
        if batch_id == 0 and self.schema.exists(table):
            self.schema.replace(
                table, df.limit(0).withColumn("batch_id", lit(0)), "batch_id"
            )
        return self.schema.replace_partition(table, "batch_id", batch_id, df)
