"""A dynamic view of the client documents that applies row filters and column masks for the querying user."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from folioguard.jobs.client_tables import CLIENT_TABLE
from folioguard.operators.entitlements import build_reader_query
from folioguard.operators.relational import single_row_df
from folioguard.sources.revisions import KeyedTable
from folioguard.sources.tenant import TenantSchema

READER_VIEW = "client_documents_for_reader"
GRANTS_TABLE = "reader_grants"


def publish_reader_view(schema: TenantSchema) -> DataFrame:
    """Publish ``<schema>.client_documents_for_reader``, and return it as the session's user sees it.

    Every query on it looks up its own user in the stored grants, which start as a copy of ``entitlements``.
    """
    if not schema.exists(GRANTS_TABLE):
        # An all-null row grants no access, but ensures there is a file to infer the schema from even with no grants.
        entitlements = schema.optional_source("entitlements")
        _grants_table(schema).replace(
            entitlements.unionByName(
                single_row_df(schema.spark), allowMissingColumns=True
            )
        )
    path = (
        schema.path(CLIENT_TABLE)
        if schema.exists(CLIENT_TABLE)
        else schema.source_path(CLIENT_TABLE)
    )
    schema.publish(
        READER_VIEW,
        build_reader_query(
            schema.spark.read.parquet(path).columns, path, schema.path(GRANTS_TABLE)
        ),
    )
    return schema.spark.table(schema.sql_name(READER_VIEW))


def set_grants(schema: TenantSchema, user: str, grants: DataFrame) -> None:
    """Replace a user's grants with the given ``persona`` and ``jurisdiction`` rows, effective from the next read."""
    user_grants = grants.select(
        lit(user).alias("user_email"), "persona", "jurisdiction"
    )
    key_df = (
        single_row_df(schema.spark)
        .select(lit(user).alias("user_email"))
        .unionByName(user_grants, allowMissingColumns=True)
    )
    _grants_table(schema).revise(
        key_df,
        lambda existing_df: existing_df.where(
            ~col("user_email").eqNullSafe(user)
        ).unionByName(user_grants),
    )


def _grants_table(schema: TenantSchema) -> KeyedTable:
    return KeyedTable(schema, GRANTS_TABLE, ["user_email"])
