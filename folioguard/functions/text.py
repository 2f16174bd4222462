"""Plain-text helpers for prompts, model responses and file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring,
    when,
)

CODE_FENCE = "```"
DOCUMENT_PLACEHOLDER = "{{doc_text}}"

# All Unicode whitespace; Spark's built-in trim only removes spaces.
_WHITESPACE_CHARS = r"\s\x1c-\x1f\x85\p{Z}"


def strip_fences(response: Column) -> Column:
    """Remove code fence lines from a response that starts with a fence. Other responses are unchanged."""
    trimmed = regexp_extract(
        response, rf"(?s)\A[{_WHITESPACE_CHARS}]*+(.*[^{_WHITESPACE_CHARS}])", 1
    )
    # Each fence line is removed with its preceding newline, leaving one leading newline that is dropped below.
    content = regexp_replace(
        concat(lit("\n"), trimmed),
        rf"\n[{_WHITESPACE_CHARS}&&[^\n]]*+{CODE_FENCE}[^\n]*+",
        "",
    )
    return when(
        response.rlike(rf"\A[{_WHITESPACE_CHARS}]*+{CODE_FENCE}"),
        substr(content, lit(2)),
    ).otherwise(response)


def render_prompt(template: Column, document: Column) -> Column:
    """Replace every placeholder in the template with the literal document text."""
    return replace(template, lit(DOCUMENT_PLACEHOLDER), document)


def preview(text: Column, length: int) -> Column:
    """Return the first ``length`` characters followed by an ellipsis, for display."""
    return concat(substring(text, 1, length), lit("..."))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def extract_first_group(text: Column, pattern: str) -> Column:
    """Extract the first capture group of the first match, returning null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def extract_tenant(file_path: Column) -> Column:
    """Extract the tenant from a ``/landing/<tenant>/...`` path, returning null for any other path."""
    return extract_first_group(file_path, r"\A/landing/([^/]+)/")


def has_extension(file_path: Column, *extensions: str) -> Column:
    """Check whether the path ends with one of the extensions, ignoring case."""
    return file_path.rlike(rf"(?i)\.(?:{'|'.join(extensions)})\z")
