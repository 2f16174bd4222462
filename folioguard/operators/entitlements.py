"""Per-user row-level security and column masking, based on personas in a grants table.

A grant is a row ``(user_email, persona, jurisdiction)``. A compliance grant gives access to every row,
a regional grant to the rows in its jurisdiction, and an analyst grant to all remaining rows with masking
applied. Users without a grant see no rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    current_user,
    explode,
    lit,
    when,
)

from folioguard.functions.columns import quoted, string_array
from folioguard.functions.masks import PolicyFunction
from folioguard.operators.policies import CLIENT_MASKS
from folioguard.operators.relational import broadcast_if_small, lookup_join

_PERSONA_FLAG_EXPRS = [
    f"bool_or(persona <=> '{name}') AS is_{name}" for name in ("compliance", "analyst")
]


def filter_entitled(
    documents: DataFrame, grants: DataFrame, user: str | None = None
) -> DataFrame:
    """Filter documents to the jurisdictions granted to ``user``, which defaults to the session user."""
    user_grants = grants.where(
        col("user_email") == (current_user() if user is None else user)
    )
    jurisdictions = broadcast_if_small(user_grants.select("jurisdiction").distinct())
    return documents.join(jurisdictions, "jurisdiction", "left_semi").select(
        *documents.columns
    )


def build_persona_views(
    documents: DataFrame,
    grants: DataFrame,
    viewers: Sequence[str],
    masks: Mapping[str, PolicyFunction] = CLIENT_MASKS,
) -> DataFrame:
    """Filter and mask the documents for each listed viewer, adding ``viewer`` and ``is_masked``."""
    viewers = sorted(set(viewers))
    viewer_grants = grants.where(col("user_email").isin(viewers)).withColumnRenamed(
        "user_email", "viewer"
    )
    regions = (
        viewer_grants.where("persona = 'regional'")
        .select("viewer", "jurisdiction")
        .distinct()
    )
    visible = (
        documents.withColumn("viewer", explode(string_array(viewers)))
        # Safe to broadcast: the persona flags have at most one row per listed viewer.
        .join(
            broadcast(
                viewer_grants.groupBy("viewer").agg(*map(F.expr, _PERSONA_FLAG_EXPRS))
            ),
            "viewer",
        )
        .join(
            broadcast_if_small(regions.withColumn("in_region", lit(True))),
            ["viewer", "jurisdiction"],
            "left",
        )
        .withColumn("is_masked", F.expr("NOT is_compliance AND in_region IS NULL"))
        .where("is_analyst OR NOT is_masked")
    )
    masked_cols = {
        name: when(col("is_masked"), mask(name)).otherwise(col(name))
        for name, mask in masks.items()
    }
    return visible.withColumns(masked_cols).select(
        "viewer", "is_masked", *documents.columns
    )


def build_reader_query(
    columns: Sequence[str],
    documents_path: str,
    grants_path: str,
    masks: Mapping[str, PolicyFunction] = CLIENT_MASKS,
) -> str:
    """Build a SQL query that filters and masks stored documents according to the current user's personas.

    The user's grants are aggregated in a scalar subquery, so the documents do not need to be shuffled.
    """
    grants_query = f"""
        SELECT struct({", ".join(_PERSONA_FLAG_EXPRS)}, collect_set(jurisdiction) FILTER (WHERE persona = 'regional') AS regions)
        FROM parquet.{quoted(grants_path)} WHERE user_email = current_user()"""
    is_unmasked = "_held.is_compliance OR array_contains(_held.regions, jurisdiction)"
    exprs = {name: quoted(name) for name in columns}
    exprs |= {
        name: f"IF({is_unmasked}, {quoted(name)}, {mask.sql(quoted(name))})"
        for name, mask in masks.items()
    }
    return f"""
        SELECT {", ".join(f"{expr} AS {quoted(name)}" for name, expr in exprs.items())}
        FROM (SELECT *, ({grants_query}) AS _held FROM parquet.{quoted(documents_path)})
        WHERE {is_unmasked} OR _held.is_analyst"""


def build_visibility_report(documents: DataFrame, grants: DataFrame) -> DataFrame:
    """Count the unmasked, masked and hidden documents for each user.

    Grants are joined to pre-aggregated counts per jurisdiction rather than to individual documents.
    """
    jurisdiction_counts = documents.groupBy("jurisdiction").count()
    user_grants = grants.where("user_email IS NOT NULL").select(
        "user_email", "persona", "jurisdiction"
    )
    users = (
        lookup_join(
            user_grants.distinct(), jurisdiction_counts, ["jurisdiction"], "left"
        )
        .groupBy("user_email")
        .agg(
            *map(
                F.expr,
                [
                    *_PERSONA_FLAG_EXPRS,
                    "coalesce(sum(count) FILTER (WHERE persona = 'regional'), 0) AS regional",
                ],
            )
        )
        .withColumn("total", documents.agg(count("*")).scalar())
    )
    return users.selectExpr(
        "user_email",
        "IF(is_compliance, total, regional) AS unmasked_rows",
        "IF(is_analyst, total - unmasked_rows, 0) AS masked_rows",
        "total - unmasked_rows - masked_rows AS hidden_rows",
    )
