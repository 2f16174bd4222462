"""Parsing of JSON replies from a hosted document parser.

A reply has the structure ``{"document": {"elements": [{"content": ...}], "page_count": ...}, "error":
{"message": ...}}``. All fields are optional, and a malformed reply yields neither text nor an error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat_ws,
    isnotnull,
    lit,
    transform,
    when,
)

from folioguard.functions.columns import let, named_struct
from folioguard.functions.json_text import (
    END_MARKER,
    parse_json_unlimited,
    is_json,
    strict_from_json,
)

ELEMENT_SEPARATOR = "\n\n"

_DOCUMENT_SCHEMA = (
    "document: struct<elements: array<struct<content: string>>, page_count: int>"
)
_ERROR_SCHEMA = f"error: struct<message: string>, {END_MARKER}: string"


def parsed_document(
    well_formed: Column, elements: Column, page_count: Column, parse_error: Column
) -> Column:
    """Build the result struct shared by the parsers for all file formats. Null elements are omitted from the text."""
    return let(
        elements,
        lambda contents: named_struct(
            well_formed=well_formed,
            full_text=concat_ws(ELEMENT_SEPARATOR, contents),
            element_count=coalesce(array_size(contents), lit(0)),
            page_count=page_count,
            parse_error=parse_error,
        ),
    )


def parse_reply(reply: Column) -> Column:
    """Parse a reply into a ``parsed_document`` struct."""

    def flatten_reply(fields: Column) -> Column:
        document = fields["document"]
        flattened = named_struct(
            elements=document["elements"],
            page_count=document["page_count"],
            error=fields["error"]["message"],
        )
        return when(isnotnull(fields), flattened)

    def parse_field(parent: str, name: str, data_type: str) -> Column:
        return parse_json_unlimited(reply, f"{parent} struct<{name}: {data_type}>")[
            parent
        ][name]

    elements = parse_field("document", "elements", "array<string>")
    fallback = named_struct(
        elements=transform(
            elements, lambda element: parse_json_unlimited(element, "content string")
        ),
        page_count=parse_field("document", "page_count", "int"),
        error=parse_field("error", "message", "string"),
    )
    # Reparse only if strict parsing fails. Valid JSON that does not match the schema is parsed field by field.
    parsed = coalesce(
        let(
            strict_from_json(reply, f"struct<{_DOCUMENT_SCHEMA}, {_ERROR_SCHEMA}>"),
            flatten_reply,
        ),
        when(is_json(reply), fallback),
    )
    return let(
        parsed,
        lambda fields: parsed_document(
            isnotnull(fields),
            fields["elements"]["content"],
            fields["page_count"],
            fields["error"],
        ),
    )


def reply_error(reply: Column) -> Column:
    """Extract a reply's error message without building the document text."""
    # Skip parsing unless the reply could contain the "message" key, either literally or with Unicode escapes.
    may_have_message = (
        reply.contains('"message"')
        | reply.contains("\\u006")
        | reply.contains("\\u007")
    )
    return when(
        may_have_message,
        strict_from_json(reply, f"struct<{_ERROR_SCHEMA}>")["error"]["message"],
    )
