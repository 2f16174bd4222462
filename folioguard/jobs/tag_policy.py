"""Schema-wide, tag-based masking: every table is served with column masks determined by its column tags.

A table's tags come from its file metadata and from rescans. The stored data is never modified.
"""

import json
from collections.abc import Mapping
from dataclasses import astuple, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from folioguard.functions.columns import quoted
from folioguard.functions.masks import PolicyFunction
from folioguard.operators.policies import (
    MASKED_BY_TAG_POLICY,
    MASKS_BY_TAG,
    AccessPolicy,
)
from folioguard.operators.relational import single_row_df
from folioguard.operators.tags import (
    TAG_KEY,
    classify_columns,
    get_column_tags,
    tag_columns,
)
from folioguard.sources.folders import read_text_file, write_text_file
from folioguard.sources.tenant import TenantSchema

_POLICY = "tag_policy"
_ADDED_TAGS = "added_tags"
_TABLE_POLICIES = "table_policies"


def set_tag_policy(
    schema: TenantSchema,
    tag_key: str = TAG_KEY,
    masks: Mapping[str, PolicyFunction] = MASKS_BY_TAG,
) -> None:
    """Save the tag-to-mask mapping as the schema's policy and publish all its tables with the policy applied."""
    store_tag_policy(schema, AccessPolicy(tag_masks=masks, tag_key=tag_key))
    serve_schema(schema)


def store_tag_policy(schema: TenantSchema, policy: AccessPolicy) -> None:
    """Save the tag policy to apply whenever the schema's tables are subsequently published."""
    _save_policy_json(
        schema,
        _POLICY,
        {"tag_key": policy.tag_key, "masks": _serialize_functions(policy.tag_masks)},
    )


def tag_policy(schema: TenantSchema) -> AccessPolicy:
    """Load the schema's tag policy, falling back to the default tags and masks if none is set."""
    config = _load_policy_json(schema, _POLICY)
    return (
        AccessPolicy(
            tag_masks=_deserialize_functions(config["masks"]), tag_key=config["tag_key"]
        )
        if config
        else MASKED_BY_TAG_POLICY
    )


def store_table_policies(
    schema: TenantSchema, policies: Mapping[str, AccessPolicy]
) -> None:
    """Save per-table row filters and column masks, which apply on top of the schema's tag policy."""
    updates = {
        table: [
            _serialize_functions(policy.filters),
            _serialize_functions(policy.masks),
        ]
        for table, policy in policies.items()
    }
    _save_policy_json(
        schema, _TABLE_POLICIES, _load_policy_json(schema, _TABLE_POLICIES) | updates
    )


def add_table(schema: TenantSchema, table: str, df: DataFrame) -> DataFrame:
    """Create or replace a table, publish it with the schema's policy applied, and return the unmasked data."""
    stored_df = schema.replace(table, df)
    serve_table(schema, table)
    return stored_df


def serve_schema(schema: TenantSchema) -> None:
    """Publish all the schema's stored tables for SQL access, each with its policies enforced."""
    schema.create()
    for table in schema.tables():
        serve_table(schema, table)


def serve_table(schema: TenantSchema, table: str) -> None:
    """Publish a stored table so that queries on ``<schema>.<table>`` apply its row filters and column masks."""
    filters, masks = map(
        _deserialize_functions,
        _load_policy_json(schema, _TABLE_POLICIES).get(table, ({}, {})),
    )
    policy = replace(tag_policy(schema), filters=filters, masks=masks)
    schema.publish(
        table, policy.query(read_tagged_table(schema, table).schema, schema.path(table))
    )


def read_tagged_table(schema: TenantSchema, table: str) -> DataFrame:
    """Read a stored table unmasked, with all its column tags, including those added by rescans."""
    df = schema.read(table)
    tag_key = tag_policy(schema).tag_key
    untagged = set(df.columns) - get_column_tags(df.schema, tag_key).keys()
    added_tags = {
        column: tag
        for column, tag in _load_policy_json(schema, _ADDED_TAGS).get(table, {}).items()
        if column in untagged
    }
    return tag_columns(df, added_tags, tag_key) if added_tags else df


def rescan_schema(schema: TenantSchema, min_share: float = 0.8) -> DataFrame:
    """Tag the schema's untagged string columns whose values look like PII, and return the new tags."""
    tag_key = tag_policy(schema).tag_key

    def select_untagged_strings(df: DataFrame) -> DataFrame:
        string_fields = [
            field for field in df.schema if isinstance(field.dataType, StringType)
        ]
        return df.select(
            *(
                quoted(field.name)
                for field in string_fields
                if tag_key not in field.metadata
            )
        )

    tables = {
        table: select_untagged_strings(read_tagged_table(schema, table))
        for table in schema.tables()
    }
    proposals = classify_columns(
        tables or {"": single_row_df(schema.spark)}, min_share
    ).where("proposed_tag IS NOT NULL")
    detected_tags = proposals.select(
        "table_name", "column_name", "proposed_tag"
    ).toArrow()
    added_tags = _load_policy_json(schema, _ADDED_TAGS)
    for row in detected_tags.to_pylist():
        added_tags.setdefault(row["table_name"], {})[row["column_name"]] = row[
            "proposed_tag"
        ]
    _save_policy_json(schema, _ADDED_TAGS, added_tags)
    serve_schema(schema)
    return schema.spark.createDataFrame(detected_tags)


def _serialize_functions(functions: Mapping[str, PolicyFunction]) -> dict[str, tuple]:
    return {name: astuple(function) for name, function in functions.items()}


def _deserialize_functions(written: Mapping[str, list]) -> dict[str, PolicyFunction]:
    return {name: PolicyFunction(*args) for name, args in written.items()}


def _load_policy_json(schema: TenantSchema, name: str) -> dict:
    json_text = read_text_file(schema.spark, f"{schema.location}/policies/{name}.json")
    return {} if json_text is None else json.loads(json_text)


def _save_policy_json(schema: TenantSchema, name: str, content: dict) -> None:
    write_text_file(
        schema.spark,
        f"{schema.location}/policies/{name}.json",
        json.dumps(content, indent=2),
    )
