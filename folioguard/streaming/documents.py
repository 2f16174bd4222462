"""The streaming document job, and incremental ingestion of files and parser replies into durable tables."""

import warnings

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from folioguard.jobs.document_runs import (
    EXPECTATION_COUNTS_TABLE,
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    DocumentRun,
    numbered_run,
)
from folioguard.jobs.document_stages import (
    DocumentStages,
    hosted_stages,
    local_stages,
    model_stages,
)
from folioguard.jobs.quality_gate import GateResult, gate_run
from folioguard.jobs.registry_store import PromptRegistry
from folioguard.operators.extraction import EXTRACTOR
from folioguard.operators.gates import GateThresholds
from folioguard.operators.inference import Model
from folioguard.operators.parsing import FILE_KEY, Parser, parse_replies
from folioguard.operators.relational import broadcast_if_small
from folioguard.session import materialize, session_settings
from folioguard.sources.files import (
    FILES_PER_BATCH,
    read_files,
    small_file_settings,
    stream_landed_files,
)
from folioguard.sources.folders import list_hidden_entries
from folioguard.sources.tables import GOLD_TABLE
from folioguard.sources.tenant import TenantSchema
from folioguard.streaming.sinks import Flow

LANDED_FILES_TABLE = "bronze_landed_files"
PARSED_REPLIES_TABLE = "parsed_replies"


def process_documents(
    schema: TenantSchema,
    stages: DocumentStages,
    full_refresh: bool = False,
    retry_failed: bool = False,
) -> DataFrame:
    """Process new files from the ``raw_documents`` stream through to gold, and return the gold table.

    A full refresh rebuilds bronze, silver and gold from the start of the stream. The durable parsed table is
    preserved, and files that the same parser stored there are not parsed again. With ``retry_failed``, files whose
    parsing or extraction failed in an earlier run are retried. Each tenant schema supports one document job.
    """
    with numbered_run(schema) as run_number:
        run = DocumentRun(schema, stages, run_number)
        return _run(
            run, schema.source_stream("raw_documents"), full_refresh, retry_failed
        )


def process_pdf_documents(
    schema: TenantSchema, full_refresh: bool = False
) -> DataFrame:
    """Run the document job on PDFs, using the hosted parser and model replies in ``service_replies``.

    Each run also reprocesses earlier files that have received a late or corrected reply.
    """
    return process_documents(schema, hosted_stages(schema), full_refresh)


def process_then_gate(
    schema: TenantSchema,
    thresholds: GateThresholds = GateThresholds(),
    judge: Model | None = None,
    files: DataFrame | None = None,
    raise_on_failure: bool = True,
) -> GateResult:
    """Process new PDFs, then run the quality gate on only the gold rows added by this run.

    ``files`` overrides the ``raw_documents`` stream. A failed gate does not remove rows or block later runs.
    """
    with numbered_run(schema) as run_number:
        stream_df = schema.source_stream("raw_documents") if files is None else files
        _run(DocumentRun(schema, hosted_stages(schema), run_number), stream_df)
        result = gate_run(schema, run_number, thresholds, judge, raise_on_failure=False)
    return result.required() if raise_on_failure else result


def process_text_documents(
    schema: TenantSchema, full_refresh: bool = False
) -> DataFrame:
    """Run the document job without external services. Only text and HTML files progress beyond silver."""
    return process_documents(schema, local_stages(), full_refresh)


def process_folder(
    schema: TenantSchema,
    folder: str,
    parser: Parser | None = None,
    model: Model | None = None,
    prompt_name: str | None = None,
    max_files: int = FILES_PER_BATCH,
    full_refresh: bool = False,
    retry_failed: bool = False,
) -> DataFrame:
    """Run the document job on the files in a landing directory.

    Without a ``model``, extraction is rule-based. Otherwise the model uses the production version of
    ``prompt_name``, which defaults to the tenant's extractor prompt.

    A file that was replaced since an earlier run is reprocessed and supersedes its previous version in gold. Spark
    cannot read files whose names begin with '_' or '.', so these are listed in a warning.
    """
    if model is None:
        stages = local_stages(parser)
    else:
        name = prompt_name or schema.full_name(EXTRACTOR)
        stages = model_stages(
            schema, model, _load_production_prompt(schema, name), parser, lit(name)
        )
    if hidden_entries := list_hidden_entries(schema.spark, folder):
        warnings.warn(
            f"Rename these to have them read: {', '.join(hidden_entries)}", stacklevel=2
        )
    with session_settings(
        schema.spark, small_file_settings(schema.spark)
    ), numbered_run(schema) as run_number:
        run = DocumentRun(
            schema, stages, run_number, landed=read_files(schema.spark, folder)
        )
        flow = Flow.into(schema, GOLD_TABLE, full_refresh)
        files_df = stream_landed_files(schema.spark, folder, flow.checkpoint, max_files)
        return _run(run, files_df, full_refresh, retry_failed, flow)


def persist_parsed_replies(
    schema: TenantSchema, full_refresh: bool = False, max_files: int | None = None
) -> DataFrame:
    """Append the hosted parser's new successful replies to a durable table, and return that table.

    A full refresh rereads all replies, but decodes and appends only those missing from the table.
    """

    def get_successful_parses(replies_df: DataFrame) -> DataFrame:
        parsed_df = parse_replies(replies_df).where("parse_error IS NULL")
        return parsed_df.select(
            "reply_id", *FILE_KEY, "full_text", "page_count", "parsed_at"
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        new_replies_df = schema.unstored(
            PARSED_REPLIES_TABLE, batch_df, ["reply_id"], "reply_id", wide=True
        )
        schema.append(PARSED_REPLIES_TABLE, get_successful_parses(new_replies_df))

    stream_df = schema.source_stream("service_replies", max_files, spread=True)
    parser_replies_df = stream_df.select(
        "reply_id", *FILE_KEY, "parsed_at", "parsed_result"
    )
    Flow.into(schema, PARSED_REPLIES_TABLE, full_refresh).each_batch(
        parser_replies_df, write_batch
    )
    return schema.read(
        PARSED_REPLIES_TABLE, get_successful_parses(parser_replies_df).schema
    )


def ingest_folder(
    schema: TenantSchema, folder: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Ingest the files added to ``folder`` since the last run as raw bytes, and return the bronze table."""
    flow = Flow.into(schema, LANDED_FILES_TABLE)
    with session_settings(schema.spark, small_file_settings(schema.spark)):
        files_df = stream_landed_files(schema.spark, folder, flow.checkpoint, max_files)
        return flow.append(files_df.withColumn("ingested_at", current_timestamp()))


def _run(
    run: DocumentRun,
    files: DataFrame,
    full_refresh: bool = False,
    retry_failed: bool = False,
    flow: Flow | None = None,
) -> DataFrame:
    schema = run.schema
    has_earlier_batches = schema.exists(EXPECTATION_COUNTS_TABLE)
    (flow or Flow.into(schema, GOLD_TABLE, full_refresh)).each_batch(
        files, run.process_batch
    )
    if has_earlier_batches and not full_refresh:
        run.catch_up(retry_failed)
    return schema.read(GOLD_TABLE, GOLD_SCHEMA).select(*GOLD_COLUMNS)


def _load_production_prompt(schema: TenantSchema, name: str) -> DataFrame:
    """Load the prompt's production version once for all micro-batches. Fail before ingestion if there is none."""
    prompt_df = materialize(
        PromptRegistry(schema).production_prompts().where(col("prompt_name") == name)
    )
    if prompt_df.isEmpty():
        raise LookupError(f"{name} has no production version")
    return broadcast_if_small(prompt_df)
