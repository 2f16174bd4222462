"""Prompt registry write jobs: register templates, update aliases, promote and roll back.

Each job derives its pending work from the stored state, so it can be rerun or resumed at any point.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from folioguard.functions.columns import string_map
from folioguard.functions.templates import extraction_template
from folioguard.functions.text import preview
from folioguard.functions.times import resolve_as_of
from folioguard.jobs.registry_store import DEFAULT_ACTOR, PromptRegistry
from folioguard.operators.prompts import (
    PREVIEW_LENGTH,
    VERSION_KEY,
    current_aliases,
    assign_version_numbers,
    build_promotion_moves,
    resolve_uris,
    plan_rollback,
    get_submissions,
    validate_submissions,
)
from folioguard.operators.relational import single_row_df
from folioguard.session import materialize
from folioguard.sources.tenant import TenantSchema

REJECTED_SUBMISSIONS_TABLE = "rejected_prompt_submissions"


def register_versions(
    schema: TenantSchema, submitted: DataFrame | None = None
) -> DataFrame:
    """Register submitted templates and return all versions created from submissions.

    ``submitted`` must match the output schema of ``get_submissions`` and defaults to the submissions in the access
    log. Invalid submissions are written to a reject table with the rejection reason.
    """
    if submitted is None:
        submitted = get_submissions(schema.source("access_audit"))
    validated = materialize(validate_submissions(submitted))
    schema.append_new(
        REJECTED_SUBMISSIONS_TABLE,
        validated.where("rejection IS NOT NULL"),
        ["event_id"],
        "event_id",
    )

    registry = PromptRegistry(schema)
    versions = registry.versions()
    new_submissions = validated.where("rejection IS NULL").join(
        versions, "event_id", "left_anti"
    )
    registry.add_versions(assign_version_numbers(versions, new_submissions))
    registered = registry.versions().where("event_id IS NOT NULL")
    return registered.select(
        *VERSION_KEY,
        "event_id",
        "template",
        "commit_message",
        "tags.author",
        "created_at",
    )


def register_prompt(
    schema: TenantSchema,
    prompt_name: str,
    template: str = extraction_template(),
    commit_message: str | None = None,
    tags: Mapping[str, str] | None = None,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Register a template as the prompt's next version and return it. Every call creates a new version."""
    fields = {
        "prompt_name": prompt_name,
        "template": template,
        "commit_message": commit_message,
        "author": actor,
    }
    submitted = single_row_df(schema.spark).select(
        *(lit(value).cast("string").alias(name) for name, value in fields.items()),
        lit(resolve_as_of()).alias("created_at"),
        lit(None).cast("long").alias("event_id"),
    )
    if rejection := validate_submissions(submitted).first().rejection:
        raise ValueError(f"The prompt was not registered: {rejection}")
    registry = PromptRegistry(schema)
    versioned = assign_version_numbers(
        registry.versions().where(col("prompt_name") == prompt_name), submitted
    )
    version = materialize(
        versioned.withColumn("tags", string_map({"author": actor, **(tags or {})}))
    )
    registry.add_versions(version)
    return version.drop("event_id")


def load_prompt(
    schema: TenantSchema, uri: str, as_of: datetime | None = None
) -> DataFrame:
    """Resolve ``prompts:/<name>/<version>`` or ``prompts:/<name>@<alias>`` to a version at ``as_of`` (default: now)."""
    registry = PromptRegistry(schema)
    request = single_row_df(schema.spark).select(
        lit(uri).alias("uri"), lit(resolve_as_of(as_of)).alias("asked_at")
    )
    result = resolve_uris(
        request, registry.versions(), registry.moves(), "uri", "asked_at"
    ).first()
    if result.status != "resolved":
        raise LookupError(f"{uri} names no prompt version: {result.status}")
    is_match = (col("prompt_name") == result.prompt_name) & (
        col("prompt_version") == result.prompt_version
    )
    return registry.versions().where(is_match).drop("event_id")


def set_alias(
    schema: TenantSchema,
    prompt_name: str,
    alias: str,
    version: int,
    actor: str = DEFAULT_ACTOR,
) -> DataFrame:
    """Point an alias at an existing version and return the prompt's current aliases."""
    registry = PromptRegistry(schema)
    is_prompt = col("prompt_name") == prompt_name
    target = registry.versions().where(is_prompt & (col("prompt_version") == version))
    if target.isEmpty():
        raise ValueError(f"{prompt_name} has no version {version}")
    move = target.select(*VERSION_KEY, lit(alias).alias("alias_name"))
    registry.add_moves(
        move.join(
            current_aliases(registry.moves().where(is_prompt)),
            move.columns,
            "left_anti",
        ),
        actor,
    )
    return current_aliases(registry.moves().where(is_prompt))


def register_and_promote(
    schema: TenantSchema, actor: str = DEFAULT_ACTOR, as_of: datetime | None = None
) -> DataFrame:
    """Register submitted templates, stage and promote each prompt's latest one, and return the stored aliases.

    A version is skipped if it or a later version has already been in production, so a rerun does not overwrite the
    rollback target or undo a rollback or a later release.
    """
    latest = (
        register_versions(schema)
        .groupBy("prompt_name")
        .agg(F.max("prompt_version").alias("staging_version"))
    )
    registry = PromptRegistry(schema)
    releases = (
        registry.moves()
        .where("alias_name = 'production'")
        .groupBy("prompt_name")
        .agg(
            expr("max_by(prompt_version, (changed_at, move_id)) AS production_version"),
            F.max("prompt_version").alias("highest_released"),
        )
    )
    pending = latest.join(releases, "prompt_name", "left").where(
        "(staging_version <= highest_released) IS NOT TRUE"
    )
    staging_moves = pending.selectExpr(
        "prompt_name", "'staging' AS alias_name", "staging_version AS prompt_version"
    )
    registry.add_moves(
        staging_moves.unionByName(build_promotion_moves(pending)), actor, as_of
    )
    return _submitted_prompts(registry)


def roll_back(
    schema: TenantSchema,
    prompt_names: Sequence[str] | None = None,
    actor: str = DEFAULT_ACTOR,
    as_of: datetime | None = None,
) -> DataFrame:
    """Roll the production alias back to the saved previous version for the given prompts (default: all)."""
    registry = PromptRegistry(schema)
    plan = materialize(plan_rollback(registry.state(prompt_names)))
    moves = plan.where("outcome = 'rolled_back'").selectExpr(
        "prompt_name",
        "'production' AS alias_name",
        "previous_version AS prompt_version",
    )
    registry.add_moves(moves, actor, as_of)
    updated_state = registry.state(prompt_names).selectExpr(
        "prompt_name", "production_version AS to_version"
    )
    return plan.join(updated_state, "prompt_name").selectExpr(
        "prompt_name", "production_version AS from_version", "to_version", "outcome"
    )


def _submitted_prompts(registry: PromptRegistry) -> DataFrame:
    """Return version counts, aliases and a production template preview for each prompt with a submitted version."""
    versions = registry.versions()
    counts = versions.groupBy("prompt_name").agg(
        count("event_id").alias("versions_added"), count("*").alias("total_versions")
    )
    previews = versions.select(
        "prompt_name",
        col("prompt_version").alias("production_version"),
        preview(col("template"), PREVIEW_LENGTH).alias("production_preview"),
    )
    aliases = counts.where("versions_added > 0").join(
        registry.state(), "prompt_name", "left"
    )
    with_previews = aliases.join(
        previews, ["prompt_name", "production_version"], "left"
    )
    return with_previews.select(*aliases.columns, "production_preview")
