"""Set and read PII column tags, and propose tags from column values.

Tags are column metadata, so they are persisted in Parquet files and preserved when a table is copied.
"""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, posexplode, trim, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from folioguard.functions.columns import quoted
from folioguard.functions.ratios import Ratio
from folioguard.functions.text import is_full_match
from folioguard.operators.relational import single_row_df, union_all

TAG_KEY = "governance_pii"
# PII columns of the client table.
CLIENT_TAGS = {
    "client_email": "pii_email",
    "client_phone": "pii_phone",
    "reference_number": "pii_reference",
}
# Maps each PII type to a cheap substring prefilter and a full-match regex. The tag is 'pii_<type>'.
PII_PATTERNS = {
    "email": ("@", r"[^@\s]+@[^@\s]+\.[A-Za-z]{2,}"),
    "phone": ("+", r"\+[0-9][0-9 -]{6,}[0-9]"),
    "reference": ("-", r"[A-Z]{2,3}-[A-Z]{2}-[0-9]{4}-[0-9]+"),
}


def tag_columns(
    df: DataFrame, tags: Mapping[str, str], tag_key: str = TAG_KEY
) -> DataFrame:
    """Tag columns by name, or by dotted path for nested fields."""
    require_columns(df.schema, tags)

    def apply_tags(data_type: DataType, prefix: str) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(apply_tags(data_type.elementType, prefix))
        if isinstance(data_type, MapType):
            return MapType(data_type.keyType, apply_tags(data_type.valueType, prefix))
        if not isinstance(data_type, StructType):
            return data_type
        fields = []
        for field in data_type:
            path = prefix + field.name
            metadata = (
                {**field.metadata, tag_key: tags[path]}
                if path in tags
                else field.metadata
            )
            fields.append(
                StructField(
                    field.name, apply_tags(field.dataType, f"{path}."), True, metadata
                )
            )
        return StructType(fields)

    # The cast sets the metadata of nested fields; the alias sets that of the top-level column.
    tagged_columns = {
        field.name: col(quoted(field.name))
        .cast(field.dataType)
        .alias(field.name, metadata=field.metadata)
        for field in apply_tags(df.schema, "")
        if any_path_in_column(tags, field.name)
    }
    return df.select(*(tagged_columns.get(name, quoted(name)) for name in df.columns))


def get_column_tags(schema: StructType, tag_key: str = TAG_KEY) -> dict[str, str]:
    """Return the tag of every tagged column, keyed by dotted path."""
    return {
        path: field.metadata[tag_key]
        for path, field in _iter_nested_fields(schema)
        if tag_key in field.metadata
    }


def any_path_in_column(paths: Iterable[str], column: str) -> bool:
    """Check whether any dotted path refers to ``column`` or one of its nested fields."""
    return any(f"{path}.".startswith(f"{column}.") for path in paths)


def require_columns(schema: StructType, paths: Iterable[str]) -> None:
    """Raise ``ValueError`` if a path is not in the schema, since a misspelt name would leave PII exposed."""
    unknown_paths = set(paths) - dict(_iter_nested_fields(schema)).keys()
    if unknown_paths:
        raise ValueError(f"No such columns: {', '.join(sorted(unknown_paths))}")


def classify_columns(
    tables: Mapping[str, DataFrame], min_match_rate: float = 0.8
) -> DataFrame:
    """Compute the fraction of non-empty values matching each PII type, per table and string column.

    A type that reaches ``min_match_rate`` is proposed as the column's tag. Column names are not considered, and
    each table is scanned once.
    """
    values_df = union_all(
        _unpivot_text_columns(name, df) for name, df in tables.items()
    )
    value = col("value")
    matches = {
        pii_type: value.contains(substring) & is_full_match(value, pattern)
        for pii_type, (substring, pattern) in PII_PATTERNS.items()
    }
    counts_df = values_df.groupBy("table_name", "column_name").agg(
        count_if(value != "").alias("value_count"),
        *(count_if(is_match).alias(pii_type) for pii_type, is_match in matches.items()),
    )
    match_rates = {
        pii_type: Ratio.of(pii_type, "value_count") for pii_type in PII_PATTERNS
    }
    proposed_tags = (
        when(~rate.below(min_match_rate), f"pii_{pii_type}")
        for pii_type, rate in match_rates.items()
    )
    return counts_df.select(
        "table_name",
        "column_name",
        "value_count",
        *(
            rate.value().alias(f"{pii_type}_share")
            for pii_type, rate in match_rates.items()
        ),
        when(col("value_count") > 0, coalesce(*proposed_tags)).alias("proposed_tag"),
    )


def build_column_inventory(
    tables: Mapping[str, DataFrame], tag_key: str = TAG_KEY
) -> DataFrame:
    """List each table's top-level columns with their position, tag, row count and null count."""
    return union_all(
        _build_table_inventory(name, df, tag_key) for name, df in tables.items()
    )


def _build_table_inventory(table_name: str, df: DataFrame, tag_key: str) -> DataFrame:
    counts_df = df.selectExpr(
        "count(*) AS row_count",
        f"array({', '.join(f'count({quoted(c)})' for c in df.columns)}) AS filled",
    )
    tags = get_column_tags(df.schema, tag_key)
    index = col("pos")
    return counts_df.select("row_count", posexplode("filled")).select(
        lit(table_name).alias("table_name"),
        lit(df.columns)[index].alias("column_name"),
        (index + 1).alias("column_position"),
        lit([tags.get(column) for column in df.columns])[index]
        .cast("string")
        .alias("pii_tag"),
        "row_count",
        (col("row_count") - col("col")).alias("null_count"),
    )


def _unpivot_text_columns(table_name: str, df: DataFrame) -> DataFrame:
    string_columns = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    if not string_columns:
        return df.limit(0).selectExpr(
            "'' AS table_name", "'' AS column_name", "'' AS value"
        )
    # An all-null row keeps the columns of an empty table in the report without affecting the counts.
    padded_df = df.select(*string_columns).unionByName(
        single_row_df(df.sparkSession), allowMissingColumns=True
    )
    values_df = padded_df.unpivot([], string_columns, "column_name", "value")
    return values_df.select(
        lit(table_name).alias("table_name"), "column_name", trim("value").alias("value")
    )


def _iter_nested_fields(
    data_type: DataType, prefix: str = ""
) -> Iterator[tuple[str, StructField]]:
    if isinstance(data_type, ArrayType):
        yield from _iter_nested_fields(data_type.elementType, prefix)
    elif isinstance(data_type, MapType):
        yield from _iter_nested_fields(data_type.valueType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield prefix + field.name, field
            yield from _iter_nested_fields(field.dataType, f"{prefix}{field.name}.")
