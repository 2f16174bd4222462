"""Rule-based extraction from documents that have a title and ``Label: value`` lines."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    format_string,
    get,
    isnotnull,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    split,
    when,
)

from folioguard.functions.columns import let, named_struct
from folioguard.functions.fields import ISIN, iso_date

# Title keywords that identify each document type, in order of precedence.
TITLE_KEYWORDS = {
    "KIID": "Key Investor Information",
    "Fund Factsheet": "Fund Factsheet",
    "Trade Confirmation": "Trade Confirmation",
    "Compliance Report": "Compliance Report",
}
# Labels that documents use for each field.
FIELD_LABELS = {
    "isin": ("ISIN",),
    "risk_rating": ("Risk Indicator", "Risk Rating"),
    "ongoing_charges": ("Ongoing charges", "Ongoing charges (OCF)"),
    "doc_date": ("Date of Publication", "Published", "Trade Date"),
    "client_name": ("Client Name",),
    "jurisdiction": ("Country of Registration", "Jurisdiction"),
    "compliance_status": ("Compliance Status",),
    "management_company": ("Management Company", "Fund Manager"),
}
# Keywords for each asset class, in order of precedence.
ASSET_CLASS_KEYWORDS = {
    "FX": ("fx",),
    "ESG": ("esg", "sustainable"),
    "Multi-Asset": ("multi-asset",),
    "Fixed Income": ("bond", "bonds"),
    "Equity": ("equity", "equities"),
}
MONTHS = "january february march april may june july august september october november december"

# A doc_date label, and the only label without a colon.
_AS_AT = r"As at (?=[ \t]*+[^\n])"
_FIRST_TWO_LINES = r"\A[ \t\n]*+([^\n]*+[ \t\n]*+[^\n]*+)"
# Captures a trimmed value. Rejects values containing '[', which marks illegible text in scans.
_LEGIBLE_VALUE = r"(?=[^\[]*+\z)[ \t]*+((?s:.*)[^ \t])"


def labelled_fields(text: Column) -> Column:
    """Extract a document's nine gold fields as a struct. Missing, illegible or invalid values are null."""

    def extract_fields(parts: Column) -> Column:
        heading, lines = parts[0], parts[1]
        return named_struct(
            doc_type=_detect_document_type(heading),
            fund_name=_extract_fund_name(heading),
            isin=_extract_prefix(
                _extract_labelled_value(lines, "isin"), rf"({ISIN})\z"
            ),
            risk_rating=_extract_prefix(
                _extract_labelled_value(lines, "risk_rating"), "0*+([1-7])(?![0-9])"
            ).cast("int"),
            ongoing_charges=_extract_prefix(
                _extract_labelled_value(lines, "ongoing_charges"),
                r"([0-9]++(?:\.[0-9]++)?%)",
            ),
            doc_date=let(
                _extract_labelled_value(lines, "doc_date"), _to_iso_date_string
            ),
            client_name=_extract_labelled_value(lines, "client_name"),
            jurisdiction=_extract_labelled_value(lines, "jurisdiction"),
            compliance_status=_extract_labelled_value(lines, "compliance_status"),
        )

    # Extract all labelled lines in one pass to avoid scanning the full text for each field.
    line_pattern = (
        rf"\n[ \t]*+(?i:{'|'.join(map(_label_pattern, FIELD_LABELS))})[^\n]*+"
    )
    labelled_lines = array_join(
        regexp_extract_all(concat(lit("\n"), text), lit(line_pattern), 0), ""
    )
    return let(
        array(regexp_extract(text, _FIRST_TWO_LINES, 1), labelled_lines), extract_fields
    )


def management_company(text: Column) -> Column:
    """Extract the fund's management company, returning null if it is missing."""
    return _extract_labelled_value(concat(lit("\n"), text), "management_company")


def asset_class(text: Column) -> Column:
    """Return the first asset class with a matching keyword, 'Other' if none matches, or null for null text."""

    def classify(lower_text: Column) -> Column:
        # The substring check is much cheaper than the regex and rules out most keywords.
        matches = (
            when(
                lower_text.contains(word) & lower_text.rlike(_whole_word_pattern(word)),
                name,
            )
            for name, words in ASSET_CLASS_KEYWORDS.items()
            for word in words
        )
        return coalesce(*matches, when(isnotnull(lower_text), "Other"))

    return let(lower(text), classify)


def _whole_word_pattern(word: str) -> str:
    return f"{word}(?<![a-z0-9]{word})(?![a-z0-9])"


def _label_pattern(field: str) -> str:
    with_colon = rf"(?:{'|'.join(map(re.escape, FIELD_LABELS[field]))})[ \t]*+:"
    return f"{with_colon}|{_AS_AT}" if field == "doc_date" else with_colon


def _extract_labelled_value(lines: Column, field: str) -> Column:
    """Extract the value from the first line with one of the field's labels. Each line must start with a newline."""
    return _extract_prefix(
        regexp_extract(lines, rf"\n[ \t]*+(?i:{_label_pattern(field)})([^\n]*)", 1),
        _LEGIBLE_VALUE,
    )


def _extract_prefix(value: Column, pattern: str) -> Column:
    return get(regexp_extract_all(value, lit(rf"\A{pattern}")), 0)


def _has_title(heading: Column, doc_type: str) -> Column:
    return heading.rlike(rf"(?i)\A[^\n]*?{TITLE_KEYWORDS[doc_type]}")


def _detect_document_type(heading: Column) -> Column:
    return coalesce(
        *(when(_has_title(heading, name), name) for name in TITLE_KEYWORDS),
        lit("Other"),
    )


def _extract_fund_name(heading: Column) -> Column:
    second_line = regexp_extract(heading, r"\n[ \t\n]*+([^\n]*)", 1)
    after_dash = regexp_extract(heading, r"\A[^\n]*? - ([^\n]*)", 1)
    name = when(_has_title(heading, "KIID"), second_line).when(
        _has_title(heading, "Fund Factsheet"), after_dash
    )
    return _extract_prefix(name, _LEGIBLE_VALUE)


def _to_iso_date_string(value: Column) -> Column:
    long_date_pattern = r"\A([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})\z"
    day, month_name, year = (
        regexp_extract(value, long_date_pattern, group) for group in (1, 2, 3)
    )
    month = array_position(split(lit(MONTHS), " "), lower(month_name))
    iso_formatted = format_string("%s-%02d-%s", year, month, lpad(day, 2, "0"))
    return coalesce(iso_date(value), iso_date(iso_formatted)).cast("string")
