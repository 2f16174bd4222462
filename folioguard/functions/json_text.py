"""Strict JSON parsing for responses from models and external services.

By default, ``from_json`` accepts single quotes, ignores trailing content after the first value, and treats very
long strings as malformed. These functions accept exactly one standard JSON value and keep the last value of a
duplicate key.
"""

import json
import secrets
from decimal import Decimal
from math import isfinite

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    concat,
    contains,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    reverse,
    size,
    transform,
    when,
)

from folioguard.functions.columns import let
from folioguard.functions.text import is_full_match

# Sentinel parsed as the array element right after the input. It is random, so inputs cannot forge it, and
# finding it at index 1 proves that the input contained exactly one value.
END_MARKER = f"end_{secrets.token_hex(6)}"

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
}
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_WHITESPACE = r"[ \t\r\n]*+"
# Java's formatting of numbers with magnitude < 0.001 or >= 1e7: scientific notation, or Infinity on overflow.
_JAVA_NUMBER = r'-?[1-9]\.[0-9]+E-?[0-9]+|"-?Infinity"'
# Input up to this length cannot hit the recursion limit of Python's decoder.
_ALWAYS_DECODED = 1000


def parse_json_unlimited(text: Column, schema: str) -> Column:
    """Call ``from_json`` with standard syntax only and no limits on string length, number length or nesting depth."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def strict_from_json(text: Column, value_type: str) -> Column:
    """Parse a single JSON object as a map, or as a struct that has an ``END_MARKER`` string field.

    Returns null if the text is malformed, has trailing content, or does not match the type.
    """
    wrapped = concat(
        lit(f'{{"{END_MARKER}":['), text, lit(f',{{"{END_MARKER}":"end"}}]}}')
    )

    def extract_single_value(parsed: Column) -> Column:
        values = parsed[END_MARKER]
        is_valid = isnull(parsed["corrupt"]) & isnotnull(get(values, 1)[END_MARKER])
        return when(is_valid, get(values, 0))

    parsed = parse_json_unlimited(
        wrapped, f"{END_MARKER} array<{value_type}>, corrupt string"
    )
    # Each failed parse throws an expensive exception internally, so skip text that is clearly not an object.
    return when(
        contains(text, lit("}")) & text.rlike(rf"\A{_WHITESPACE}\{{"),
        let(parsed, extract_single_value),
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value. Nothing else parses inside both an object and an array."""

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit(f'{{"":{prefix}'), text, lit(f'{suffix},"{END_MARKER}":"end"}}')
        )
        return isnotnull(
            parse_json_unlimited(wrapped, f"{END_MARKER} string")[END_MARKER]
        )

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def json_object(text: Column) -> Column:
    """Parse a single JSON object into a map, returning null for any other input.

    Strings are unchanged, JSON null becomes null, and other values are serialized as compact JSON with
    characters above U+FFFF escaped. Very small and very large numbers keep their original notation.
    """
    numbers_quoted = regexp_replace(
        text, rf'"({_STRING_BODY})"|(-?[0-9][0-9.eE+-]*+)', '"$1$2"'
    )

    def resolve_value(members: Column, key: Column) -> Column:
        original = let(
            parse_json_unlimited(numbers_quoted, "map<string,string>"),
            lambda quoted: _last_value(quoted, key),
        )
        return let(
            _last_value(members, key),
            lambda value: when(is_full_match(value, _JAVA_NUMBER), original).otherwise(
                value
            ),
        )

    def normalize_members(members: Column) -> Column:
        keys = array_distinct(map_keys(members))
        has_java_number = array_join(map_values(members), " ").rlike(
            r'[0-9]E[-0-9]|Infinity"'
        )
        values = transform(keys, lambda key: resolve_value(members, key))
        needs_rebuild = (size(keys) < size(members)) | has_java_number
        return when(needs_rebuild, map_from_arrays(keys, values)).otherwise(members)

    return let(strict_from_json(text, "map<string,string>"), normalize_members)


def has_string_value(text: Column, key: Column) -> Column:
    """Check whether a key of a well-formed object has a string value, e.g. ``"[1]"`` rather than ``[1]``.

    This reparses the text, so use it only for values that look like another JSON type.
    """
    strings_emptied = regexp_replace(
        text, rf'("{_STRING_BODY}"{_WHITESPACE}:)|("){_STRING_BODY}(")', "$1$2$3"
    )
    members = parse_json_unlimited(strings_emptied, "map<string,string>")
    return let(members, lambda parsed: _last_value(parsed, key).eqNullSafe(""))


def json_string_array(text: Column) -> Column:
    """Parse a single JSON array of strings, returning null for any other input."""
    item = f'"{_STRING_BODY}"{_WHITESPACE}'
    is_string_array = is_full_match(
        text,
        rf"{_WHITESPACE}\[{_WHITESPACE}(?:{item}(?:,{_WHITESPACE}{item})*+)?\]{_WHITESPACE}",
    )
    return when(is_string_array, parse_json_unlimited(text, "array<string>"))


def indented_json(text: Column) -> Column:
    """Pretty-print a single JSON value as ASCII, one member per line. Returns null for any other input.

    Uses an Arrow UDF because no built-in function can traverse nested values. A value nested too deeply for
    Python's decoder, where indentation alone would take megabytes, keeps its original formatting.
    """

    @arrow_udf("string")
    def indent(texts: pa.Array) -> pa.Array:
        return pa.array(
            [pretty_print_json(value) for value in texts.to_pylist()], pa.string()
        )

    return coalesce(
        indent(text), when((octet_length(text) > _ALWAYS_DECODED) & is_json(text), text)
    )


def pretty_print_json(text: str | None) -> str | None:
    """Format a JSON value with one member per line, returning None if the text cannot be decoded."""
    try:
        return None if text is None else _render_json(_build_decoder().decode(text))
    except (ValueError, RecursionError):
        return None


def _last_value(members: Column, key: Column) -> Column:
    position_from_end = array_position(reverse(map_keys(members)), key).cast("int")
    return get(map_values(members), size(members) - position_from_end)


class _RawToken(str):
    """A number or punctuation token that is written verbatim."""


def _parse_float(literal: str) -> _RawToken:
    value = float(literal)
    if not isfinite(value):
        return _RawToken(literal)
    digits = format(Decimal(repr(value)), "f")
    return _RawToken(digits if "." in digits else f"{digits}.0")


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _build_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_int=_RawToken, parse_float=_parse_float, parse_constant=_reject_constant
    )


def _render_json(root: object) -> str:
    chunks, stack = [], [(root, "\n")]
    while stack:
        value, line_prefix = stack.pop()
        if not (isinstance(value, dict | list) and value):
            chunks.append(value if isinstance(value, _RawToken) else json.dumps(value))
            continue
        is_object = isinstance(value, dict)
        child_prefix = line_prefix + "  "
        opening, closing = "{}" if is_object else "[]"
        stack.append((_RawToken(line_prefix + closing), ""))
        for index, member in reversed(list(enumerate(value))):
            label, item = (
                (f"{json.dumps(member)}: ", value[member])
                if is_object
                else ("", member)
            )
            stack += [
                (item, child_prefix),
                (_RawToken(("," if index else opening) + child_prefix + label), ""),
            ]
    return "".join(chunks)
