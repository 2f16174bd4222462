"""Small building blocks for column expressions."""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    map_from_arrays,
    struct,
    transform,
    try_element_at,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, no matter how often ``body`` references it.

    Spark's subexpression elimination does not apply across ``when`` branches or inside lambdas.
    """
    return transform(array(value), body)[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    return try_element_at(string_map(mapping), key)


def string_map(entries: Mapping[str, str]) -> Column:
    """Build a literal map of strings."""
    return map_from_arrays(string_array(entries.keys()), string_array(entries.values()))


def string_array(values: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    return lit(list(values)).cast("array<string>")


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def failed_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the conditions that are false or null, in input order."""
    names = (
        when(condition, None).otherwise(name) for name, condition in conditions.items()
    )
    return array_compact(array(*names))


def quoted(name: str) -> str:
    """Quote a column, table or path name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Quote a string as a SQL literal. Braces are also escaped so they are not mistaken for placeholders."""
    return "'" + re.sub(r"['\\{]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"
