"""A minimal parser for PDFs with a plain text layer, for use where no full PDF library is installed.

It extracts text in single-byte fonts from uncompressed or Flate-encoded content streams. Files with other content
that may hold text, such as scans or embedded glyph encodings, are rejected and need a caller-supplied parser.
"""

import re
import zlib

_OBJECT = re.compile(
    rb"(?s)(?<![0-9])([0-9]+) [0-9]+ obj(.*?)(?:stream\r?\n(.*?)endstream\s*)?endobj"
)
_PAGE = re.compile(rb"/Type\s*/Page\b")
_CONTENTS = re.compile(rb"/Contents\s*(\[[^\]]*\]|[0-9]+ [0-9]+ R)")
_STRING = re.compile(rb"(?s)\(((?:[^\\()]++|\\.|\((?:[^\\()]++|\\.)*+\))*+)\)")
_STRING_OR_NEW_LINE = re.compile(
    _STRING.pattern + rb"""\s*(['"]?)|(T\*|T[dDm]|ET)(?![A-Za-z])"""
)
# Hex strings, deeply nested parentheses, and the operators that draw images and forms.
_UNSUPPORTED_CONTENT = re.compile(rb"(?<!<)<(?!<)|[()]|(?<![\w/])(?:Do|BI)\b")
_CUSTOM_ENCODING = re.compile(rb"/(?:Type0|Type3|Differences|ToUnicode)\b")
_ESCAPE = re.compile(rb"(?s)\\(?:([0-7]{1,3})|\r?\n|(.))")
_ESCAPE_MAP = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    None: b"",
}
_IMAGE_SIGNATURES = (b"II*\x00", b"MM\x00*", b"\x89PNG", b"\xff\xd8\xff")


def read_pdf_text(data: bytes) -> tuple[list[str], int]:
    """Return the paragraphs and page count of a PDF. Raise a descriptive error if the file cannot be parsed."""
    if data.startswith(_IMAGE_SIGNATURES):
        raise ValueError("scanned image needs an OCR parser")
    if not data.startswith(b"%PDF-"):
        raise ValueError("not a PDF")
    if data.rfind(b"%%EOF") <= data.rfind(b"obj"):
        raise ValueError("truncated PDF")
    if b"/Encrypt" in data[max(data.rfind(b"trailer"), 0) :]:
        raise ValueError("encrypted PDF")
    objects = {
        object_id: (header, stream)
        for object_id, header, stream in _OBJECT.findall(data)
    }
    if any(_CUSTOM_ENCODING.search(header) for header, _ in objects.values()):
        raise ValueError("unsupported PDF font encoding")
    pages = [
        _extract_page_text(header, objects)
        for header, _ in objects.values()
        if _PAGE.search(header)
    ]
    if not pages:
        raise ValueError("no readable pages")
    paragraphs = (
        part.strip("\n")
        for page in pages
        for part in re.split(r"\n(?:[ \t]*\n)+", page)
    )
    return [paragraph for paragraph in paragraphs if paragraph.strip()], len(pages)


def _extract_page_text(page: bytes, objects: dict[bytes, tuple[bytes, bytes]]) -> str:
    chunks = []
    for object_id in re.findall(
        rb"([0-9]+) [0-9]+ R", b" ".join(_CONTENTS.findall(page))
    ):
        if object_id not in objects:
            raise ValueError("missing page content")
        header, stream = objects[object_id]
        for filter_name in re.findall(rb"/(\w+)Decode\b", header):
            if filter_name != b"Flate":
                raise ValueError("unsupported PDF filter")
            stream = zlib.decompress(stream)
        if _UNSUPPORTED_CONTENT.search(_STRING.sub(b" ", stream)):
            raise ValueError("images or encoded text need a full PDF parser")
        for literal, newline_op, position_op in _STRING_OR_NEW_LINE.findall(stream):
            if newline_op or (position_op and chunks[-1:] != [b"\n"]):
                chunks.append(b"\n")
            if literal:
                chunks.append(_ESCAPE.sub(_unescape, literal))
    return b"".join(chunks).decode("cp1252", errors="replace")


def _unescape(escape: re.Match) -> bytes:
    octal, char = escape.groups()
    return bytes([int(octal, 8) & 0xFF]) if octal else _ESCAPE_MAP.get(char, char)
