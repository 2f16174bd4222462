"""Names, allowed values and format checks for the extracted fields."""

from pyspark.sql import Column
from pyspark.sql.functions import contains, date_format, lower, when

from folioguard.functions.columns import is_true
from folioguard.functions.text import is_full_match

# The nine fields of a gold entity, in column order.
GOLD_FIELDS = (
    "doc_type",
    "fund_name",
    "isin",
    "risk_rating",
    "ongoing_charges",
    "doc_date",
    "client_name",
    "jurisdiction",
    "compliance_status",
)
# Allowed values for doc_type.
DOCUMENT_TYPES = (
    "KIID",
    "Fund Factsheet",
    "Trade Confirmation",
    "Compliance Report",
    "Other",
)
# Maps the region and country names used in documents to jurisdiction codes.
JURISDICTION_CODES = {
    "UK": "UK",
    "EU": "EU",
    "US": "US",
    "APAC": "APAC",
    "LATAM": "LATAM",
    "United Kingdom": "UK",
    "Luxembourg": "EU",
    "Ireland": "EU",
    "Germany": "EU",
    "Japan": "APAC",
    "Singapore": "APAC",
    "United States": "US",
    "Brazil": "LATAM",
}

ISIN = "[A-Z]{2}[A-Z0-9]{10}"
ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_isin(value: Column) -> Column:
    """Check whether the value matches the ISIN format. The check digit is not verified."""
    return is_full_match(value, ISIN)


def contains_isin(text: Column) -> Column:
    """Check whether the text contains an ISIN as a whole word. Requiring a final digit excludes uppercase words."""
    return is_true(
        text.rlike(r"[A-Z](?<![A-Za-z0-9_].)[A-Z][A-Z0-9]{9}[0-9](?![A-Za-z0-9_])")
    )


def iso_date(value: Column) -> Column:
    """Parse a YYYY-MM-DD value as a date, returning null for other formats and invalid dates."""
    return when(is_full_match(value, ISO_DATE), value.try_cast("date"))


def contains_value(lower_text: Column, value: Column) -> Column:
    """Check whether already lowercased text contains the value, ignoring case."""
    return contains(lower_text, lower(value))


def contains_long_date(lower_text: Column, value: Column) -> Column:
    """Check whether already lowercased text contains a YYYY-MM-DD value in long format, e.g. '7 March 2025'."""
    return is_true(contains_value(lower_text, date_format(iso_date(value), "d MMMM y")))
