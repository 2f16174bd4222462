"""The document job's two expensive stages, parsing and extraction, using Spark, caller-supplied or hosted services."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, now

from folioguard.jobs.model_calls import call_model_cached
from folioguard.jobs.registry_store import PromptRegistry
from folioguard.operators.extraction import (
    decode_answers,
    decode_replies,
    extract_by_rule,
    render_tenant_prompts,
)
from folioguard.operators.inference import Model
from folioguard.operators.parsing import (
    FILE_KEY,
    Parser,
    get_latest_replies,
    parse_documents,
    parse_replies,
    parser_name,
)
from folioguard.operators.prompts import VERSION_KEY, resolve_uris
from folioguard.operators.relational import filter_to_batch_range
from folioguard.session import materialize
from folioguard.sources.tenant import TenantSchema

_CALL_COLUMNS = ("prompt_uri", "extracted_at")


@dataclass(frozen=True)
class DocumentStages:
    """Parsing and extraction configuration for the document job.

    Attributes:
        parse: Parses bronze rows into documents, adding ``parsed_at`` and ``parsed_by`` and dropping the raw bytes.
        extract: Adds the gold fields, error columns, prompt version and ``extracted_at`` to silver rows.
        parsed_by: Identifies each file's current parser, whose cached results are reused. ``None`` disables reuse.
        outdated: Filters the latest attempt per file to those that have since been superseded.
        extensions: File extensions to ingest. If empty, all files are ingested.
    """

    parse: Callable[[DataFrame], DataFrame]
    extract: Callable[[DataFrame], DataFrame]
    parsed_by: Column | None = None
    outdated: Callable[[DataFrame], DataFrame] | None = None
    extensions: Sequence[str] = ()


def local_stages(parser: Parser | None = None) -> DocumentStages:
    """Build rule-based extraction stages. Spark parses text and HTML; ``parser``, if given, parses other formats."""
    parsed_by = parser_name(parser)

    def parse(files: DataFrame) -> DataFrame:
        return parse_documents(files, parser).withColumns(
            {"parsed_at": now(), "parsed_by": parsed_by}
        )

    def extract(documents: DataFrame) -> DataFrame:
        null_columns = (
            f"string(NULL) AS {name}"
            for name in ("error_message", "extraction_error", "prompt_name")
        )
        return extract_by_rule(documents).selectExpr(
            "*",
            *null_columns,
            "bigint(NULL) AS prompt_version",
            "now() AS extracted_at",
        )

    return DocumentStages(parse, extract, parsed_by)


def model_stages(
    schema: TenantSchema,
    model: Model,
    prompts: DataFrame,
    parser: Parser | None = None,
    prompt_name: Column | None = None,
) -> DocumentStages:
    """Build stages that parse like ``local_stages`` and call a model with prompts from ``render_tenant_prompts``.

    Responses are cached in the schema, so a replayed batch or a refresh does not pay for the same calls again.
    """

    def extract(documents: DataFrame) -> DataFrame:
        responses = call_model_cached(
            schema, render_tenant_prompts(documents, prompts, prompt_name), model
        )
        return decode_answers(responses).withColumn("extracted_at", now())

    return replace(local_stages(parser), extract=extract)


def hosted_stages(schema: TenantSchema) -> DocumentStages:
    """Build PDF-only stages that use each file's latest reply in ``service_replies`` as the parser and model output.

    The model response is stored alongside the text in silver, so the text is shuffled only once. A file without a reply
    stays in silver with an error. A file becomes outdated as soon as a newer reply arrives for it.
    """
    replies = schema.source("service_replies")
    registry = PromptRegistry(schema)
    parsed_by = concat(lit("reply "), "reply_id")

    def parse(files: DataFrame) -> DataFrame:
        batch_replies = filter_to_batch_range(replies, files, "file_modified_at")
        calls = get_latest_replies(
            batch_replies.select(*FILE_KEY, "reply_id", *_CALL_COLUMNS)
        )
        calls = materialize(files.drop("content").join(calls, FILE_KEY, "left"))
        calls = resolve_uris(
            calls, registry.versions(), registry.moves(), *_CALL_COLUMNS
        ).select(*calls.columns, *VERSION_KEY)
        parsed_df = parse_replies(
            calls.join(
                batch_replies.drop(*_CALL_COLUMNS).hint("merge"),
                [*FILE_KEY, "reply_id"],
                "left",
            )
        )
        parse_error = expr("IF(reply_id IS NULL, 'no reply from parser', parse_error)")
        return parsed_df.withColumns(
            {"parse_error": parse_error, "parsed_by": parsed_by}
        )

    def extract(documents: DataFrame) -> DataFrame:
        return decode_replies(documents.where("extraction_result IS NOT NULL"))

    def find_outdated(attempts: DataFrame) -> DataFrame:
        latest_reply_ids = replies.groupBy(*FILE_KEY).agg(
            F.max("reply_id").alias("reply_id")
        )
        return attempts.join(latest_reply_ids, FILE_KEY).where(
            ~parsed_by.eqNullSafe(col("parsed_by"))
        )

    return DocumentStages(parse, extract, outdated=find_outdated, extensions=["pdf"])
