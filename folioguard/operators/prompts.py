"""Prompt registry backed by two append-only tables: numbered versions and alias moves (reassignments).

Every operator handles all prompts at once, so its result can be joined to documents. Operators that take
``moves`` expect the output of ``filter_valid_moves``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    sort_array,
    struct,
)

from folioguard.functions.columns import string_array
from folioguard.functions.text import extract_first_group, preview
from folioguard.functions.times import resolve_as_of
from folioguard.operators.relational import latest_per_key, lookup_join
from folioguard.operators.sequences import Sequences, as_of_join

VERSION_KEY = ["prompt_name", "prompt_version"]
ALIAS_KEY = ["prompt_name", "alias_name"]
MOVE_ORDER = ["changed_at", "move_id"]
STANDARD_ALIASES = ("production", "staging", "dev", "production_previous")
MAX_TEMPLATE_LENGTH = 100_000
PREVIEW_LENGTH = 80


def filter_valid_moves(requested_moves: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the requested alias moves whose target version exists."""
    return lookup_join(
        requested_moves, versions.select(*VERSION_KEY), VERSION_KEY, "left_semi"
    )


def current_aliases(moves: DataFrame) -> DataFrame:
    """Return the latest move for each prompt and alias."""
    return latest_per_key(moves, ALIAS_KEY, MOVE_ORDER)


def get_release_state(moves: DataFrame) -> DataFrame:
    """Return each prompt's ``staging_version``, ``production_version`` and ``previous_version`` (null if unset)."""

    def get_alias_version(alias: str) -> Column:
        return expr(
            f"max_by(prompt_version, (changed_at, move_id)) FILTER (WHERE alias_name = '{alias}')"
        )

    return moves.groupBy("prompt_name").agg(
        get_alias_version("staging").alias("staging_version"),
        get_alias_version("production").alias("production_version"),
        get_alias_version("production_previous").alias("previous_version"),
    )


def load_prompts(
    versions: DataFrame, moves: DataFrame, alias: str = "production"
) -> DataFrame:
    """Return the version that ``alias`` points to, for each prompt that has the alias."""
    alias_targets = current_aliases(moves.where(col("alias_name") == alias))
    return versions.join(alias_targets, VERSION_KEY, "left_semi")


def resolve_aliases(
    versions: DataFrame,
    moves: DataFrame,
    aliases: Sequence[str] = STANDARD_ALIASES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one row per prompt and alias, resolved at ``as_of``. ``is_set`` is false for unset aliases."""
    requested_aliases = (
        versions.select("prompt_name")
        .distinct()
        .withColumn("alias_name", explode(string_array(aliases)))
    )
    alias_targets = current_aliases(
        moves.where(col("changed_at") <= lit(resolve_as_of(as_of)))
    )
    resolved_aliases = alias_targets.join(
        versions.select(*VERSION_KEY, "template"), VERSION_KEY
    )
    return requested_aliases.join(resolved_aliases, ALIAS_KEY, "left").select(
        *ALIAS_KEY,
        isnotnull("prompt_version").alias("is_set"),
        "prompt_version",
        "template",
        "changed_at",
    )


def resolve_uris(
    df: DataFrame, versions: DataFrame, moves: DataFrame, uri_col: str, time_col: str
) -> DataFrame:
    """Resolve a column of ``prompts:/<name>/<version>`` or ``prompts:/<name>@<alias>`` URIs.

    Aliases are resolved as of each row's ``time_col``. Adds ``prompt_name``, ``prompt_version``,
    ``commit_message`` and ``status``: 'resolved', 'invalid_uri', 'unknown_version' or 'alias_not_set'.
    """
    uri = col(uri_col)
    requests = df.withColumns(
        {
            "prompt_name": extract_first_group(
                uri, r"\Aprompts:/([^/@]+)(?:/[0-9]{1,18}|@[^/@]+)\z"
            ),
            "alias_name": extract_first_group(uri, r"\Aprompts:/[^/@]+@([^/@]+)\z"),
        }
    )
    version_number = extract_first_group(uri, r"/([0-9]{1,18})\z").cast("long")
    by_version = requests.where("alias_name IS NULL").withColumn(
        "prompt_version", version_number
    )
    alias_requests = requests.where("alias_name IS NOT NULL")
    by_alias = as_of_join(
        alias_requests, moves, ALIAS_KEY, time_col, MOVE_ORDER, "prompt_version"
    )
    known_versions = versions.select(
        *VERSION_KEY, "commit_message", lit(True).alias("is_known")
    )
    return lookup_join(
        by_version.unionByName(by_alias), known_versions, VERSION_KEY, "left"
    ).selectExpr(
        *df.columns,
        "prompt_name",
        "IF(is_known, prompt_version, NULL) AS prompt_version",
        "commit_message",
        """CASE WHEN is_known THEN 'resolved'
                WHEN prompt_name IS NULL THEN 'invalid_uri'
                WHEN alias_name IS NULL THEN 'unknown_version'
                ELSE 'alias_not_set' END AS status""",
    )


def list_versions(
    versions: DataFrame, moves: DataFrame, namespace: str | None = None
) -> DataFrame:
    """List versions with their preview, author and aliases, optionally within a ``catalog.schema`` namespace."""
    alias_targets = current_aliases(moves)
    aliases = alias_targets.groupBy(*VERSION_KEY).agg(
        sort_array(collect_list("alias_name")).alias("aliases")
    )
    prompt_name = col("prompt_name")
    version_details = versions.join(aliases, VERSION_KEY, "left").select(
        expr(
            r"IF(size(split(prompt_name, '\\.')) = 3, split_part(prompt_name, '.', 1), NULL) AS catalog_name"
        ),
        expr(
            "IF(catalog_name IS NULL, NULL, split_part(prompt_name, '.', 2)) AS schema_name"
        ),
        *VERSION_KEY,
        preview(col("template"), PREVIEW_LENGTH).alias("preview"),
        col("tags.author").alias("author"),
        "commit_message",
        "created_at",
        coalesce("aliases", array()).alias("aliases"),
    )
    if namespace is None:
        return version_details
    return version_details.where(
        prompt_name.startswith(f"{namespace}.") & isnotnull("catalog_name")
    )


def get_submissions(audit_log: DataFrame) -> DataFrame:
    """Return successful prompt submissions from the audit log, deduplicated by ``event_id``."""
    events = audit_log.where(
        "action_name = 'submitPrompt' AND response.status_code = 200"
    ).selectExpr(
        "event_id",
        "request_params.prompt_name",
        "request_params.template",
        "request_params.commit_message",
        "user_identity.email AS author",
        "event_time AS created_at",
    )
    return events.dropDuplicates(["event_id"])


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Add a ``rejection`` column with the reason a submission is invalid, or null if it is valid."""
    return submissions.selectExpr(
        "*",
        f"""CASE WHEN coalesce(prompt_name, '') = '' THEN 'no prompt name'
                 WHEN coalesce(template, '') = '' THEN 'no template'
                 WHEN length(template) > {MAX_TEMPLATE_LENGTH} THEN 'template too long' END AS rejection""",
    )


def assign_version_numbers(
    versions: DataFrame, valid_submissions: DataFrame
) -> DataFrame:
    """Assign each valid submission its prompt's next version number, in submission order."""
    max_versions = versions.groupBy("prompt_name").agg(
        F.max("prompt_version").alias("highest")
    )
    numbered = (
        Sequences.of(valid_submissions, ["prompt_name"], ["created_at", "event_id"])
        .numbered("position")
        .result()
    )
    return lookup_join(numbered, max_versions, ["prompt_name"], "left").selectExpr(
        "prompt_name",
        "coalesce(highest, 0) + position AS prompt_version",
        "template",
        "commit_message",
        "IF(author IS NULL, map(), map('author', author)) AS tags",
        "created_at",
        "event_id",
    )


def build_promotion_moves(promotions: DataFrame) -> DataFrame:
    """Build the alias moves that promote staging to production and save the old production version for rollback.

    Prompts whose staging version is already in production are skipped, so promoting twice keeps the rollback target.
    """
    pending_promotions = promotions.where(
        "staging_version IS DISTINCT FROM production_version AND staging_version IS NOT NULL"
    )
    return pending_promotions.selectExpr(
        "prompt_name",
        """stack(2, 'production_previous', production_version, 'production', staging_version)
           AS (alias_name, prompt_version)""",
    ).where("prompt_version IS NOT NULL")


def plan_rollback(release_state: DataFrame) -> DataFrame:
    """Add the ``outcome`` of a rollback to the release state of each prompt that is in production."""
    return release_state.where("production_version IS NOT NULL").selectExpr(
        "*",
        """CASE WHEN previous_version IS NULL THEN 'no_previous'
                WHEN previous_version = production_version THEN 'unchanged'
                ELSE 'rolled_back' END AS outcome""",
    )


def build_production_timeline(versions: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the periods each version was in production, with who released it and whether it was a rollback."""
    releases = moves.where("alias_name = 'production'")
    periods = (
        Sequences.of(releases, ["prompt_name"], MOVE_ORDER)
        .with_previous("prompt_version", "version_before")
        .where(expr("prompt_version IS DISTINCT FROM version_before"))
        .numbered("period_number")
        .with_next("changed_at", "valid_to")
        .result()
    )
    first_releases = releases.groupBy(*VERSION_KEY).agg(
        min_by("move_id", struct(*MOVE_ORDER)).alias("first_move")
    )
    version_details = first_releases.join(
        versions.select(*VERSION_KEY, "commit_message"), VERSION_KEY
    )
    return lookup_join(periods, version_details, VERSION_KEY).selectExpr(
        "prompt_name",
        "CAST(period_number AS int)",
        "prompt_version",
        "changed_at AS valid_from",
        "valid_to",
        "actor",
        "commit_message",
        "move_id != first_move AS is_rollback",
    )
