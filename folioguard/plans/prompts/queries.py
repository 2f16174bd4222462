"""Named queries for the prompt registry and its releases."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from folioguard.jobs import registry
from folioguard.jobs.releases import review_releases, review_with_judge
from folioguard.models.offline import digest_judge, digest_model
from folioguard.operators import prompts
from folioguard.operators.inference import Model
from folioguard.operators.releases import find_unapproved_moves
from folioguard.plans.defaults import EXTRACTION_PROMPT, REPORT_TIME
from folioguard.plans.inputs import read_registry
from folioguard.sources.tables import read_table
from folioguard.sources.tenant import TenantSchema
from folioguard.streaming import aliases


def review_prompt_releases(
    spark: SparkSession, folder: str, prompt_names: Sequence[str] | None = None
) -> DataFrame:
    """Return the decision to promote or block each prompt's staging version, with scores and a reason."""
    return review_releases(
        TenantSchema.scratch(spark, folder), prompt_names, raise_on_block=False
    )


def judged_release_review(
    spark: SparkSession,
    folder: str,
    prompt_name: str = EXTRACTION_PROMPT,
    model: Model = Model(partial(digest_model, max_input=None)),
    judge: Model = Model(digest_judge),
) -> DataFrame:
    """Run one prompt's staging and production versions, judge the answers, and return the release decision."""
    return review_with_judge(
        TenantSchema.scratch(spark, folder),
        prompt_name,
        model,
        judge,
        raise_on_block=False,
    )


def register_stage_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Register submitted templates, promote each prompt's latest version to production, and return the aliases."""
    return registry.register_and_promote(TenantSchema.scratch(spark, folder))


def register_prompt_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Register each valid submitted template as the next version of its prompt."""
    return registry.register_versions(TenantSchema.scratch(spark, folder))


def apply_alias_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stream of alias moves and return the current aliases."""
    return aliases.apply_alias_moves(TenantSchema.scratch(spark, folder))


def resolve_prompt_aliases(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Resolve each prompt's standard aliases to their versions and templates."""
    return prompts.resolve_aliases(*read_registry(spark, folder), as_of=as_of)


def resolve_prompt_uris(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each extraction's prompt URI to the version in effect at call time."""
    replies = read_table(spark, folder, "service_replies").where(
        "prompt_uri IS NOT NULL"
    )
    calls = replies.select("reply_id", "prompt_uri", "extracted_at")
    versions, alias_moves = read_registry(spark, folder)
    return prompts.resolve_uris(
        calls, versions, alias_moves, "prompt_uri", "extracted_at"
    ).drop("extracted_at")


def list_prompt_versions(
    spark: SparkSession, folder: str, namespace: str | None = None
) -> DataFrame:
    """List each version with its preview, author and aliases, optionally filtered to one ``catalog.schema``."""
    return prompts.list_versions(*read_registry(spark, folder), namespace)


def rollback_production_prompts(
    spark: SparkSession, folder: str, prompt_names: Sequence[str] | None = None
) -> DataFrame:
    """Roll back production to the saved previous version for the given prompts (all by default)."""
    return registry.roll_back(TenantSchema.scratch(spark, folder), prompt_names)


def production_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals when each prompt version was in production, with who deployed it and why."""
    return prompts.build_production_timeline(*read_registry(spark, folder))


def unapproved_production_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Find the versions deployed to production without a passing release review."""
    _, alias_moves = read_registry(spark, folder)
    return find_unapproved_moves(
        alias_moves, read_table(spark, folder, "prompt_cicd_audit")
    )
