"""Readable row-wise Python reference implementations of the text rules, used to verify the column expressions."""

import json
import re
from datetime import datetime
from html.parser import HTMLParser
from itertools import groupby

BLANK_CHARS = " \t"


def strip_code_fences(response):
    if response is None or not response.strip().startswith("```"):
        return response
    return "\n".join(
        line
        for line in response.strip().split("\n")
        if not line.strip().startswith("```")
    )


def strict_loads(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def text_elements(text):
    pages = text.removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n").split("\f")
    runs = (
        run
        for page in pages
        for run in groupby(page.split("\n"), lambda line: bool(line.strip(BLANK_CHARS)))
    )
    return ["\n".join(lines) for has_text, lines in runs if has_text]


class _HtmlBlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks, self.hidden = [[""]], 0

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in ("head", "script", "style")
        self.separate(tag)

    def handle_endtag(self, tag):
        self.hidden -= tag in ("head", "script", "style")
        self.separate(tag)

    def separate(self, tag):
        if re.fullmatch("p|div|li|tr|h[1-6]", tag) and not self.hidden:
            self.blocks.append([""])
        elif tag == "br" and not self.hidden:
            self.blocks[-1].append("")

    def handle_data(self, data):
        if not self.hidden:
            self.blocks[-1][-1] += data


def html_elements(page):
    parser = _HtmlBlockParser()
    parser.feed(page)
    parser.close()
    blocks = (
        [re.sub(r"(?a)\s+", " ", line).strip(" ") for line in block]
        for block in parser.blocks
    )
    return ["\n".join(filter(None, block)) for block in blocks if any(block)]


def parse_file(path, content):
    empty_result = {"full_text": "", "element_count": 0, "page_count": None}
    is_html = path.lower().endswith(".html")
    if not is_html and not path.lower().endswith(".txt"):
        return empty_result | {"parse_error": "unsupported format"}
    if not content:
        return empty_result | {"parse_error": "empty file"}
    try:
        text = content.decode()
    except UnicodeDecodeError:
        return empty_result | {"parse_error": "invalid UTF-8"}
    elements = html_elements(text) if is_html else text_elements(text)
    return {
        "full_text": "\n\n".join(elements),
        "element_count": len(elements),
        "page_count": 1 if is_html else text.count("\f") + 1,
        "parse_error": None,
    }


def labelled_fields(text):
    lines = [
        line.strip(BLANK_CHARS)
        for line in (text or "").split("\n")
        if line.strip(BLANK_CHARS)
    ]
    title, second_line = (lines + ["", ""])[:2]
    type_keywords = [("KIID", "key investor information")]
    type_keywords += [
        (name, name.lower())
        for name in ("Fund Factsheet", "Trade Confirmation", "Compliance Report")
    ]
    doc_type = next(
        (name for name, keyword in type_keywords if keyword in title.lower()), "Other"
    )

    def clean_value(value):
        return None if "[" in value else value.strip(BLANK_CHARS) or None

    def extract_field(*labels):
        for line in lines:
            label, colon, value = line.partition(":")
            if colon and label.strip(BLANK_CHARS).lower() in labels:
                return clean_value(value)
            if "published" in labels and line.lower().startswith("as at "):
                return clean_value(line[6:])
        return None

    def match_prefix(pattern, value):
        match = re.match(pattern, value or "")
        return match and match[0]

    def parse_date(value):
        date_format = (
            "%Y-%m-%d" if re.fullmatch(r"\d{4}-\d\d-\d\d", value or "") else "%d_%B_%Y"
        )
        try:
            return (
                datetime.strptime((value or "").replace(" ", "_"), date_format)
                .date()
                .isoformat()
            )
        except ValueError:
            return None

    rating = int(
        match_prefix("[0-9]+", extract_field("risk indicator", "risk rating")) or 0
    )
    return {
        "doc_type": doc_type,
        "fund_name": clean_value(
            {"KIID": second_line, "Fund Factsheet": title.partition(" - ")[2]}.get(
                doc_type, ""
            )
        ),
        "isin": match_prefix(r"[A-Z]{2}[A-Z0-9]{10}\Z", extract_field("isin")),
        "risk_rating": rating if 1 <= rating <= 7 else None,
        "ongoing_charges": match_prefix(
            r"[0-9]+(\.[0-9]+)?%",
            extract_field("ongoing charges", "ongoing charges (ocf)"),
        ),
        "doc_date": parse_date(
            extract_field("date of publication", "published", "trade date")
        ),
        "client_name": extract_field("client name"),
        "jurisdiction": extract_field("country of registration", "jurisdiction"),
        "compliance_status": extract_field("compliance status"),
    }


def literal_judge(prompt: str, **settings) -> str:
    """Mark a response as correct if every expected fact's value appears among the response's values."""
    case = json.loads(prompt.rpartition("\n")[2])
    try:
        response_values = {
            str(value).strip().lower()
            for value in {**json.loads(case["response"])}.values()
        }
    except (ValueError, TypeError):
        response_values = set()
    facts = case.get("expected_facts", [])
    missing = [
        fact
        for fact in facts
        if response_values.isdisjoint(re.split(" (?:is|are|or) ", fact.lower())[1:])
    ]
    verdicts = {
        "correctness": ("no" if missing else "yes") if facts else None,
        "extraction_quality": "yes",
    }
    return json.dumps(
        verdicts | {f"{scorer}_rationale": f"Missing: {missing}" for scorer in verdicts}
    )
