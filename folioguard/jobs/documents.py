"""Batch jobs on parsed documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from folioguard.functions.fields import JURISDICTION_CODES
from folioguard.functions.masks import ALLOWED_JURISDICTIONS
from folioguard.jobs.lineage import record_lineage
from folioguard.jobs.model_calls import call_model_cached
from folioguard.jobs.registry_store import PromptRegistry
from folioguard.jobs.tag_policy import add_table
from folioguard.operators.expectations import build_review_queue
from folioguard.operators.extraction import decode_answers, render_tenant_prompts
from folioguard.operators.inference import Model
from folioguard.operators.parsing import FILE_KEY, parse_replies
from folioguard.operators.policies import govern_extractions
from folioguard.operators.prompts import VERSION_KEY
from folioguard.sources.tables import GOLD_TABLE
from folioguard.sources.tenant import TenantSchema

REVIEW_QUEUE_TABLE = "expectation_review_queue"
GOVERNED_GOLD = "gold_governed_entities"


def write_review_queue(schema: TenantSchema) -> DataFrame:
    """Overwrite and return the table of files that need manual review."""
    return schema.replace(
        REVIEW_QUEUE_TABLE,
        build_review_queue(schema.source("service_replies", spread=True)),
    )


def extract_replies(schema: TenantSchema, model: Model) -> DataFrame:
    """Extract the gold fields from each usable parser reply, using a model and the tenant's production prompt.

    Raw responses are cached, so a rerun only calls the model for new replies, new prompts and failed calls.
    """
    parsed_df = parse_replies(schema.source("service_replies", spread=True))
    prompts = render_tenant_prompts(
        parsed_df, PromptRegistry(schema).production_prompts()
    )
    requests = prompts.select("reply_id", *FILE_KEY, *VERSION_KEY, "prompt_text")
    return decode_answers(call_model_cached(schema, requests, model)).drop(
        "response", "error_message", "called_at"
    )


def publish_gold(
    schema: TenantSchema,
    codes: Mapping[str, str] = JURISDICTION_CODES,
    allowed: Sequence[str] = ALLOWED_JURISDICTIONS,
) -> DataFrame:
    """Overwrite and return the analyst-facing copy of the document job's gold table.

    The copy excludes source text and disallowed jurisdictions, so analysts can be granted direct file access.
    """
    governed_df = govern_extractions(schema.read(GOLD_TABLE), codes, allowed)
    record_lineage(schema, {GOVERNED_GOLD: GOLD_TABLE})
    return add_table(schema, GOVERNED_GOLD, governed_df)
