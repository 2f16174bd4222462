"""Row filters and column masks for tables, and reports on their impact.

A policy compiles to one filter and one projection on top of the scan. It adds no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    contains,
    count,
    count_distinct,
    count_if,
    grouping,
    inline,
    length,
    lit,
    lower,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from folioguard.functions.columns import lookup, quoted, named_struct
from folioguard.functions.fields import GOLD_FIELDS, JURISDICTION_CODES
from folioguard.functions.masks import (
    ALLOWED_JURISDICTIONS,
    PolicyFunction,
    jurisdiction_filter,
    mask_email,
    mask_email_strict,
    mask_phone,
    mask_phone_strict,
    mask_reference,
    mask_reference_strict,
)
from folioguard.operators.relational import union_all
from folioguard.operators.tags import (
    CLIENT_TAGS,
    TAG_KEY,
    get_column_tags,
    any_path_in_column,
    require_columns,
    tag_columns,
)

MASKS_BY_TAG = {
    "pii_email": mask_email,
    "pii_phone": mask_phone,
    "pii_reference": mask_reference,
}
CLIENT_MASKS = {column: MASKS_BY_TAG[tag] for column, tag in CLIENT_TAGS.items()}
STRICT_CLIENT_MASKS = {
    "client_email": mask_email_strict,
    "client_phone": mask_phone_strict,
    "reference_number": mask_reference_strict,
}
# Compliance statuses that still require action.
OPEN_CASE_STATUSES = ("Under Review", "Flagged", "Escalated")


@dataclass(frozen=True)
class AccessPolicy:
    """Row filters and column masks for a table. Filters are evaluated on raw values, before masking.

    Attributes:
        filters: Predicates by column name. A row is visible only if it satisfies all of them.
        masks: Masks by column name or dotted path.
        tag_masks: Masks by tag, applied to tagged columns that have no entry in ``masks``.
    """

    filters: Mapping[str, PolicyFunction] = field(default_factory=dict)
    masks: Mapping[str, PolicyFunction] = field(default_factory=dict)
    tag_masks: Mapping[str, PolicyFunction] = field(default_factory=dict)
    tag_key: str = TAG_KEY

    def functions(self) -> set[PolicyFunction]:
        """Return all filter and mask functions used by the policy."""
        return {*self.filters.values(), *self.masks.values(), *self.tag_masks.values()}

    def masks_for(self, schema: StructType) -> dict[str, PolicyFunction]:
        """Return the mask for each masked column in ``schema``, keyed by dotted path."""
        require_columns(schema, self.masks)
        tags = get_column_tags(schema, self.tag_key)
        masks_from_tags = {
            path: self.tag_masks[tag]
            for path, tag in tags.items()
            if tag in self.tag_masks
        }
        return {**masks_from_tags, **self.masks}

    def condition(self) -> str:
        """Return the row filter as a SQL predicate."""
        return (
            " AND ".join(
                f"({predicate.sql(quoted(name))})"
                for name, predicate in self.filters.items()
            )
            or "true"
        )

    def select_list(self, schema: StructType) -> list[str]:
        """Return SQL select expressions with the masks applied, preserving column names and order."""
        masks = self.masks_for(schema)
        return [
            f"{_masked(quoted(column.name), column.dataType, column.name, masks)} AS {quoted(column.name)}"
            for column in schema
        ]

    def query(self, schema: StructType, path: str) -> str:
        """Build a SQL query that reads the Parquet table at ``path`` with the policy applied."""
        return f"SELECT {', '.join(self.select_list(schema))} FROM parquet.{quoted(path)} WHERE {self.condition()}"


MASKED_POLICY = AccessPolicy(masks=CLIENT_MASKS)
FILTERED_POLICY = AccessPolicy(filters={"jurisdiction": jurisdiction_filter()})
GOVERNED_POLICY = AccessPolicy(FILTERED_POLICY.filters, CLIENT_MASKS)
STRICTLY_MASKED_POLICY = AccessPolicy(masks=STRICT_CLIENT_MASKS)
MASKED_BY_TAG_POLICY = AccessPolicy(tag_masks=MASKS_BY_TAG)


def apply_policy(df: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Apply the policy's row filters and column masks, preserving tags on masked columns."""
    governed_df = df.where(policy.condition()).selectExpr(
        *policy.select_list(df.schema)
    )
    tags = get_column_tags(df.schema, policy.tag_key)
    return tag_columns(governed_df, tags, policy.tag_key) if tags else governed_df


def compare_views(views: Mapping[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Union several views of one table, identifying each by ``view_label``."""
    return union_all(
        df.select(lit(label).alias("view_label"), *columns)
        for label, df in views.items()
    )


def policy_impact(df: DataFrame, policy: AccessPolicy, group_col: str) -> DataFrame:
    """Count the rows a policy hides and the values it changes (``changed_<column>``), grouped by ``group_col``."""
    is_visible = F.expr(policy.condition())
    changed_counts = (
        count_if(is_visible & (F.expr(mask.sql(path)) != col(path))).alias(
            f"changed_{path}"
        )
        for path, mask in policy.masks_for(df.schema).items()
    )
    return df.groupBy(group_col).agg(
        count("*").alias("total_rows"),
        count_if(is_visible).alias("visible_rows"),
        (count("*") - count_if(is_visible)).alias("hidden_rows"),
        *changed_counts,
    )


def find_mask_leaks(df: DataFrame, policy: AccessPolicy, key_col: str) -> DataFrame:
    """Return one row per masked value that still contains the full original. The value itself is omitted."""

    def check_leak(path: str, mask: PolicyFunction) -> Column:
        leaked_length = when(contains(F.expr(mask.sql(path)), path), length(path))
        return named_struct(column_name=lit(path), value_length=leaked_length)

    leak_checks = array(
        *(check_leak(path, mask) for path, mask in policy.masks_for(df.schema).items())
    )
    return df.select(key_col, inline(leak_checks)).where("value_length > 0")


def count_tagged_values(
    tables: Mapping[str, DataFrame], tag_key: str = TAG_KEY
) -> DataFrame:
    """Count occurrences of each value in each tagged column, to show what readers of the masked tables can see."""

    def unpivot_tagged_columns(table_name: str, df: DataFrame) -> DataFrame:
        value_structs = (
            named_struct(
                column_name=lit(path),
                pii_tag=lit(tag),
                masked_value=col(path).cast("string"),
            )
            for path, tag in get_column_tags(df.schema, tag_key).items()
        )
        return df.select(
            lit(table_name).alias("table_name"), inline(array(*value_structs))
        )

    values = union_all(
        unpivot_tagged_columns(name, df)
        for name, df in tables.items()
        if get_column_tags(df.schema, tag_key)
    )
    return values.groupBy(*values.columns).agg(count("*").alias("row_count"))


def summarize_values(documents: DataFrame) -> DataFrame:
    """Roll up counts, values and open cases by jurisdiction and document type, with subtotals and a grand total."""
    # Pre-aggregate by client so that the three rollup levels do not triple the document rows.
    client_totals = documents.groupBy("jurisdiction", "doc_type", "client_name").agg(
        count("*").alias("documents"),
        count_if(col("compliance_status").isin(*OPEN_CASE_STATUSES)).alias("open"),
        F.sum("extracted_value").alias("value"),
        F.sum("confidence_score").alias("confidence"),
        count("confidence_score").alias("scored"),
    )
    totals = client_totals.rollup("jurisdiction", "doc_type").agg(
        when(grouping("jurisdiction") == 1, "total")
        .when(grouping("doc_type") == 1, "jurisdiction")
        .otherwise("detail")
        .alias("summary_level"),
        F.sum("documents").alias("document_count"),
        count_distinct("client_name").alias("client_count"),
        F.sum("open").alias("open_cases"),
        F.sum("value").cast("decimal(25,2)").alias("total_value"),
        try_divide(F.sum("confidence").cast("double"), F.sum("scored")).alias(
            "avg_confidence"
        ),
    )
    return totals.select("summary_level", *totals.drop("summary_level").columns)


def govern_extractions(
    gold_df: DataFrame,
    jurisdiction_codes: Mapping[str, str] = JURISDICTION_CODES,
    allowed_codes: Sequence[str] = ALLOWED_JURISDICTIONS,
) -> DataFrame:
    """Return gold rows for the allowed jurisdictions, omitting the source text and the contact details it contains.

    ``jurisdiction_codes`` maps free-text jurisdictions to codes, ignoring case and surrounding spaces.
    Unmapped rows are filtered out.
    """
    jurisdiction_code = lookup(
        {name.strip().lower(): code for name, code in jurisdiction_codes.items()},
        lower(trim("jurisdiction")),
    )
    projected_df = gold_df.select(
        "file_path",
        *GOLD_FIELDS,
        jurisdiction_code.alias("jurisdiction_code"),
        "extraction_error",
        "page_count",
        "extracted_at",
    )
    return projected_df.where(jurisdiction_filter(allowed_codes)("jurisdiction_code"))


def _masked(
    expr: str, data_type: DataType, path: str, masks: Mapping[str, PolicyFunction]
) -> str:
    """Build SQL applying the masks at or under ``path`` to ``expr``. Nested values inherit their parent's mask."""
    if not any_path_in_column(masks, path):
        return expr
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, item -> {_masked('item', data_type.elementType, path, masks)})"
    if isinstance(data_type, MapType):
        return f"transform_values({expr}, (key, item) -> {_masked('item', data_type.valueType, path, masks)})"
    if isinstance(data_type, StructType):
        inherited_masks = (
            {f"{path}.{name}": masks[path] for name in data_type.names}
            if path in masks
            else {}
        )
        fields_sql = ", ".join(
            _masked(
                f"{expr}.{quoted(subfield.name)}",
                subfield.dataType,
                f"{path}.{subfield.name}",
                inherited_masks | masks,
            )
            + f" AS {quoted(subfield.name)}"
            for subfield in data_type
        )
        return f"IF({expr} IS NULL, NULL, struct({fields_sql}))"
    return masks[path].sql(expr)
