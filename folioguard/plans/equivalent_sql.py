"""DuckDB reference SQL that defines the named queries' expected results independently of the Spark code."""

import re
from pathlib import Path

from folioguard.plans.catalog import discover_queries

_PLANS_DIR = Path(__file__).parent


def equivalent_sql(name: str) -> str:
    """Return the reference SQL for a query, which reads from views named after the input tables.

    Each ``$name`` placeholder expands to another query's SQL or to a statement from the ``shared`` folder.
    """
    (path,) = _PLANS_DIR.glob(f"*/{name}.sql")
    statement = path.read_text(encoding="utf-8")
    return re.sub(
        r"(?<= )\$([a-z_]+)", lambda match: f"(\n{equivalent_sql(match[1])})", statement
    )


def list_queries_with_sql() -> list[str]:
    """Return the names of queries whose full result is defined by a SQL file of the same name."""
    return sorted(
        discover_queries().keys() & {path.stem for path in _PLANS_DIR.glob("*/*.sql")}
    )
