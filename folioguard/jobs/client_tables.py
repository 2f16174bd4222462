"""Set up a tenant's client tables and publish views that apply their access policies.

A published view is a convenience, not a security boundary: anyone with read access to the files can bypass it.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from folioguard.functions.columns import quoted
from folioguard.jobs.lineage import record_lineage
from folioguard.jobs.tag_policy import (
    add_table,
    read_tagged_table,
    serve_table,
    store_table_policies,
    store_tag_policy,
    tag_policy,
)
from folioguard.operators.policies import (
    FILTERED_POLICY,
    GOVERNED_POLICY,
    MASKED_POLICY,
    AccessPolicy,
    apply_policy,
)
from folioguard.operators.tags import (
    CLIENT_TAGS,
    TAG_KEY,
    build_column_inventory,
    tag_columns,
)
from folioguard.session import run_concurrently
from folioguard.sources.tables import cast_to_table_schema
from folioguard.sources.tenant import TenantSchema

CLIENT_TABLE = "client_documents"
MASKED_VIEW = "client_documents_masked"
FILTERED_VIEW = "client_documents_filtered"
GOVERNED_VIEW = "client_documents_governed"
VIEW_POLICIES = {
    MASKED_VIEW: MASKED_POLICY,
    FILTERED_VIEW: FILTERED_POLICY,
    GOVERNED_VIEW: GOVERNED_POLICY,
}


def setup_client_tables(
    schema: TenantSchema, tag_key: str = TAG_KEY, rows: DataFrame | None = None
) -> DataFrame:
    """Create the schema, load the client table with its declared types, and write one copy per policy.

    Existing tables are overwritten, and PII columns are tagged in the copies that will be masked. The
    policies are persisted and take effect once the schema is served.
    ``rows`` defaults to the input table. Returns the column inventory of the four stored tables.
    """
    schema.create()
    if rows is not None:
        client_df = schema.replace(
            CLIENT_TABLE, cast_to_table_schema(rows, CLIENT_TABLE)
        )
    elif schema.source_path(CLIENT_TABLE) != schema.path(CLIENT_TABLE):
        client_df = schema.replace(CLIENT_TABLE, schema.source(CLIENT_TABLE))
    else:
        client_df = schema.source(CLIENT_TABLE)
    record_lineage(schema, dict.fromkeys(VIEW_POLICIES, CLIENT_TABLE))
    tagged_df = tag_columns(client_df, CLIENT_TAGS, tag_key)
    copies = {
        table: tagged_df if policy.masks else client_df
        for table, policy in VIEW_POLICIES.items()
    }
    run_concurrently(
        schema.spark,
        *(partial(schema.replace, table, df) for table, df in copies.items())
    )
    store_table_policies(schema, VIEW_POLICIES)
    store_tag_policy(schema, replace(tag_policy(schema), tag_key=tag_key))
    tables = [CLIENT_TABLE, *VIEW_POLICIES]
    for table in tables:
        schema.register(table)
    return build_column_inventory(
        {table: schema.read(table) for table in tables}, tag_key
    )


def copy_table(schema: TenantSchema, source: str, target: str) -> DataFrame:
    """Copy a stored table with its tags. Subsequent SQL queries on either table apply its access policy."""
    if source == target:
        raise ValueError("A table cannot be copied onto itself.")
    source_df = read_tagged_table(schema, source)
    record_lineage(schema, {target: source})
    serve_table(schema, source)
    return add_table(schema, target, source_df)


def publish_view(
    schema: TenantSchema, view: str, path: str, policy: AccessPolicy
) -> DataFrame:
    """Publish ``<schema>.<view>`` as a view that applies ``policy`` to the table at ``path``."""
    spark = schema.spark
    schema.create()
    for function in policy.functions():
        spark.sql(function.definition(quoted(schema.name)))
    schema.publish(view, policy.query(spark.read.parquet(path).schema, path))
    return spark.table(schema.sql_name(view))


def publish_client_views(schema: TenantSchema) -> DataFrame:
    """Publish the masked, filtered and governed views in a schema, and return the governed view.

    Each view reads its stored copy, falling back to the input table if the schema has not been set up.
    """
    for view, policy in VIEW_POLICIES.items():
        path = (
            schema.path(view)
            if schema.exists(view)
            else schema.source_path(CLIENT_TABLE)
        )
        publish_view(schema, view, path, policy)
    return schema.spark.table(schema.sql_name(GOVERNED_VIEW))


def publish_temp_view(df: DataFrame, view: str, policy: AccessPolicy) -> DataFrame:
    """Like ``publish_view``, but create a session-scoped temporary view over any DataFrame."""
    spark = df.sparkSession
    for function in policy.functions():
        spark.sql(function.definition())
    apply_policy(df, policy).createOrReplaceTempView(view)
    return spark.table(view)
