"""Read-only reports on a tenant's prompt registry, including all changes made by its jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from folioguard.jobs.evaluation import RESPONSES_TABLE
from folioguard.jobs.registry_store import PromptRegistry
from folioguard.jobs.releases import AUDIT_TABLE
from folioguard.operators.comparison import diff_fields
from folioguard.operators.prompts import list_versions, build_production_timeline
from folioguard.operators.releases import find_unapproved_moves
from folioguard.sources.tenant import TenantSchema


def list_prompts(schema: TenantSchema, namespace: str | None = None) -> DataFrame:
    """List each version with its preview, author and aliases, optionally filtered to one ``catalog.schema``."""
    registry = PromptRegistry(schema)
    return list_versions(registry.versions(), registry.moves(), namespace)


def compare_staging(
    schema: TenantSchema, prompt_names: Sequence[str] | None = None
) -> DataFrame:
    """Compare the fields extracted from each test document by the production and staging versions."""
    return diff_fields(
        schema.log(RESPONSES_TABLE), PromptRegistry(schema).state(prompt_names)
    )


def release_history(schema: TenantSchema) -> DataFrame:
    """Return the intervals during which each version was in production, with who released it and why."""
    registry = PromptRegistry(schema)
    return build_production_timeline(registry.versions(), registry.moves())


def unapproved_releases(schema: TenantSchema) -> DataFrame:
    """Return the versions that reached production without a passing release review."""
    return find_unapproved_moves(
        PromptRegistry(schema).moves(), schema.log(AUDIT_TABLE)
    )
