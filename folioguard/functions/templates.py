"""Default extraction prompt for a new tenant, generated from the fields to extract."""

from collections.abc import Sequence

from folioguard.functions.fields import DOCUMENT_TYPES, GOLD_FIELDS
from folioguard.functions.labels import ASSET_CLASS_KEYWORDS
from folioguard.functions.text import DOCUMENT_PLACEHOLDER

# Field descriptions for the prompt. The formats match those checked by the scorers and the quality gate.
FIELD_DESCRIPTIONS = {
    "doc_type": f"one of {', '.join(DOCUMENT_TYPES)}",
    "fund_name": "the fund's name, in full",
    "isin": "the security's ISIN, two letters and then ten letters or digits",
    "risk_rating": "the risk indicator as a bare integer from 1 to 7",
    "ongoing_charges": "the yearly charge as text, with its percent sign",
    "doc_date": "the day of publication or of the trade, as YYYY-MM-DD",
    "client_name": "the client or counterparty",
    "jurisdiction": "the country or region",
    "compliance_status": "the compliance status, as stated",
    "asset_class": f"one of {', '.join(ASSET_CLASS_KEYWORDS)}, Other",
    "management_company": "the firm that manages the fund",
}


def extraction_template(fields: Sequence[str] = GOLD_FIELDS) -> str:
    """Build a prompt template that requests the given fields as a single JSON object."""
    field_lines = "".join(f"- {name}: {FIELD_DESCRIPTIONS[name]}.\n" for name in fields)
    return (
        f"Read the financial document below and answer with one JSON object that has these keys.\n{field_lines}"
        "Take values from the document only. Where it does not state one, keep the key and give null.\n\n"
        f"{DOCUMENT_PLACEHOLDER}"
    )
