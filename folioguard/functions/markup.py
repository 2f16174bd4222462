"""Split plain text and HTML into ordered elements using only built-in Spark functions."""

import html
import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    unhex,
    when,
)

from folioguard.functions.columns import let

_NON_BLANK_LINE = r"[ \t]*+[^ \t\n\f][^\n\f]*+"
_PARAGRAPH = rf"(?<![^\n\f]){_NON_BLANK_LINE}(?:\n{_NON_BLANK_LINE})*+"

# Matches the rest of a tag. Quoted attribute values may contain angle brackets.
_TAG_END = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_NAME_END = r"(?=[\s/>])"
_COMMENT_OR_CODE = (
    rf"(?s)<(?:!--.*?(?:-->|\z)|(?i:(script|style){_NAME_END}.*?(?:</\1\s*+>|\z)))"
)
_HEAD = rf"(?s)<(?i:head{_NAME_END}.*?(?:</head\s*+>|(?=<body{_NAME_END})|\z))"
_BLOCK_TAG = rf"</?(?i:p|div|li|tr|h[1-6]){_NAME_END}{_TAG_END}"
_LINE_BREAK_TAG = rf"</?(?i:br){_NAME_END}{_TAG_END}"
_OTHER_TAG = rf"<(?:/?[A-Za-z]|[!?]){_TAG_END}"
_HTML_ENTITY = r"\A&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z][A-Za-z0-9]*+;?)"


def text_elements(text: Column) -> Column:
    """Split plain text into paragraphs delimited by blank lines or form feeds."""
    unix_text = replace(regexp_replace(text, r"\A\x{FEFF}", ""), lit("\r\n"), lit("\n"))
    return regexp_extract_all(unix_text, lit(_PARAGRAPH), 0)


def text_page_count(text: Column) -> Column:
    """Count the pages in plain text, treating form feeds as page breaks."""
    return octet_length(text) - octet_length(replace(text, lit("\f"))) + 1


def html_elements(page: Column) -> Column:
    """Extract the visible text blocks of an HTML page, converting ``<br>`` tags to newlines."""
    # Normalize source whitespace first, so newlines can mark line breaks and form feeds can mark block boundaries.
    delimited = _apply_replacements(
        page,
        (_COMMENT_OR_CODE, ""),
        (_HEAD, ""),
        (r"[\t-\r]", " "),
        (_BLOCK_TAG, "\f"),
        (_LINE_BREAK_TAG, "\n"),
        (_OTHER_TAG, ""),
        (r"\A\x{FEFF}", ""),
    )
    normalized = _apply_replacements(
        decode_html_entities(delimited), ("  ++", " "), (r" ?\n[ \n]*+", "\n")
    )
    blocks = transform(split(normalized, "\f"), lambda block: btrim(block, lit(" \n")))
    return array_remove(blocks, "")


def decode_html_entities(text: Column) -> Column:
    """Decode entities such as ``&amp;`` and ``&#8364;`` in a single pass. ASCII whitespace entities become spaces."""
    entity_map = from_json(lit(json.dumps(_named_entities())), "map<string,string>")

    def decode_leading_entity(segment: Column) -> Column:
        def replace_entity(entity: Column) -> Column:
            character = when(
                entity.startswith("#"),
                let(_parse_code_point(entity), _decode_code_point),
            ).otherwise(entity_map[entity])
            rest = substr(segment, length(entity) + 2)
            return when(
                entity != "", concat(translate(character, "\t\n\v\f\r", " " * 5), rest)
            )

        return coalesce(
            let(regexp_extract(segment, _HTML_ENTITY, 1), replace_entity), segment
        )

    return array_join(transform(split(text, "(?=&)"), decode_leading_entity), "")


def _apply_replacements(text: Column, *replacements: tuple[str, str]) -> Column:
    for pattern, replacement in replacements:
        text = regexp_replace(text, pattern, replacement)
    return text


def _named_entities() -> dict[str, str]:
    # Spark map lookups are linear scans, so put commonly used entities first.
    def sort_key(name: str) -> tuple[bool, int]:
        return not name.endswith(";"), name2codepoint.get(name.rstrip(";"), 0x110000)

    return {name: html5[name] for name in sorted(html5, key=sort_key)}


def _parse_code_point(entity: Column) -> Column:
    parsed_hex = conv(
        regexp_extract(entity, r"\A#[xX]0*([0-9a-fA-F]{1,6});?\z", 1), 16, 10
    )
    return coalesce(parsed_hex, regexp_extract(entity, r"\A#([0-9]+)", 1)).try_cast(
        "int"
    )


def _decode_code_point(code_point: Column) -> Column:
    # Browsers interpret code points 128 to 159 as Windows-1252.
    cp1252_chars = "".join(html.unescape(f"&#{code};") for code in range(128, 160))
    is_scalar_value = code_point.between(1, 0x10FFFF) & ~code_point.between(
        0xD800, 0xDFFF
    )
    return (
        when(
            code_point.between(128, 159),
            substr(lit(cp1252_chars), code_point - 127, lit(1)),
        )
        .when(is_scalar_value, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
