"""Default parameter values for the named queries."""

from datetime import UTC, datetime

# As-of timestamp for lookback reports.
REPORT_TIME = datetime(2025, 9, 30, 12, tzinfo=UTC)
# Default tenant for single-tenant reports.
NAMESPACE = "main.fund_docs"
EXTRACTION_PROMPT = f"{NAMESPACE}.doc_extractor"
CLIENT_TABLE = f"{NAMESPACE}.client_documents"
# The shared desk accounts, and an account without grants.
BRANCH_DESK_USER = "branch@example.com"
VIEWERS = (
    "audit@example.com",
    "research@example.com",
    BRANCH_DESK_USER,
    "nobody@example.com",
)
