"""Discovery of named queries."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_AREAS = (
    "access",
    "documents",
    "evaluation",
    "gates",
    "prompts",
    "monitoring",
    "audit",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each area's ``queries`` module, keyed by name in definition order."""
    modules = (
        import_module(f"folioguard.plans.{area}.queries") for area in QUERY_AREAS
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
