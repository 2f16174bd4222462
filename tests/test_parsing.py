"""Tests for parsing files into text. All file contents are synthetic, some deliberately corrupted."""

import zlib
from html.entities import html5

import pytest

from folioguard.functions.markup import html_elements, text_elements
from folioguard.models.pdf_text import read_pdf_text
from folioguard.operators.parsing import (
    deduplicate_files,
    parse_documents,
    parse_replies,
    find_unparsed_files,
)
from folioguard.plans.documents import queries
from folioguard.plans.equivalent_sql import equivalent_sql
from tests import plain
from tests.support import (
    NOW,
    time_ago,
    assert_same_rows,
    evaluate_column_function,
    make_dataframe,
    keyed,
    random_texts,
    collect_records,
    rows,
    run_duckdb_sql,
    measure_shuffle_bytes,
)

HTML_FRAGMENTS = [
    "a",
    "b c",
    " ",
    "\n",
    "\t\f",
    "1 < 2",
    "> ",
    "é\N{NO-BREAK SPACE}",
    "<p>",
    "</P>",
    "<div id=x>",
    "<h2\n>",
    "<li title='a > b'>",
    '<a href="<p>">',
    "<br>",
    "<BR />",
    "<b>",
    "<pre>",
    "<header>",
    "<h7>",
    "<!DOCTYPE html>",
    "<!-- <p>x</p> -->",
    "<script>if (a<b) w('</p><!--x-->')</script>",
    "<STYLE media=x>p{}</STYLE>",
    "<head><title>t</title></head>",
    "&amp;",
    "&amp;lt;",
    "&lt;p&gt;",
    "&#8364;",
    "&#x1F4CE;",
    "&#10;",
    "&#32;",
    "&nbsp;",
    "&#150;",
    "&#0;",
    "&#xD800;",
    "&#99999999999;",
    "&unknown;",
    "& ",
    "&amp ",
    "&#65 ",
]


def pdf(*pages: bytes, compress: bool = False) -> bytes:
    parts = [b"%PDF-1.4\n1 0 obj\n<</Type/Pages>>\nendobj\n"]
    for page_number, content in enumerate(pages, start=1):
        filter_entry, stream = (
            (b"/Filter/FlateDecode", zlib.compress(content))
            if compress
            else (b"", content)
        )
        parts.append(
            b"%d0 0 obj\n<</Type/Page/Contents %d1 0 R>>\nendobj\n"
            % (page_number, page_number)
        )
        parts.append(
            b"%d1 0 obj\n<<%s>>\nstream\n%s\nendstream\nendobj\n"
            % (page_number, filter_entry, stream)
        )
    return b"".join(parts) + b"trailer\n<<>>\n%%EOF\n"


def read_raw_documents(folder: str, pattern: str) -> list[dict]:
    return collect_records(
        run_duckdb_sql(
            folder,
            f"SELECT DISTINCT * FROM raw_documents WHERE file_path ILIKE '{pattern}'",
        )
    )


def test_text_elements_group_consecutive_non_blank_lines(spark):
    texts = random_texts("ab \t\n\n\r\f\N{BYTE ORDER MARK}\N{LINE SEPARATOR}")
    assert evaluate_column_function(spark, text_elements, texts) == [
        plain.text_elements(text) for text in texts
    ]


def test_html_elements_match_reference_parser(spark):
    pages = random_texts(HTML_FRAGMENTS)
    assert evaluate_column_function(spark, html_elements, pages) == [
        plain.html_elements(page) for page in pages
    ]


def test_decodes_all_named_html_entities(spark):
    page = "|".join(f"&{name}" for name in html5)
    assert evaluate_column_function(spark, html_elements, [page]) == [
        plain.html_elements(page)
    ]


def test_parses_long_and_malformed_input_without_truncation(spark):
    lines = "line\n" * 100_000
    assert evaluate_column_function(spark, text_elements, [lines, " " * 500_000]) == [
        [lines[:-1]],
        [],
    ]
    pages = [
        "<p>x&amp;" * 50_000,
        "<a " * 50_000,
        "x<!--" * 50_000,
        "<head><title>t</title><body>kept",
    ]
    assert evaluate_column_function(spark, html_elements, pages) == [
        ["x&"] * 50_000,
        [pages[1][:-1]],
        ["x"],
        ["kept"],
    ]


def test_sample_html_files_match_reference_parser(spark, sample_folder):
    expected = [
        {"file_path": file["file_path"], "file_modified_at": file["file_modified_at"]}
        | plain.parse_file(file["file_path"], file["content"])
        for file in read_raw_documents(sample_folder, "%.html")
    ]
    assert_same_rows(queries.parse_html_files(spark, sample_folder), expected)


def test_invalid_file_returns_parse_error(spark):
    contents = {
        "a.TXT": b"one\ftwo",
        "b.txt": b"",
        "c.html": b"\xff\xfe",
        "d.html": b"<p>x",
        "e.pdf": b"x",
        "txt": b"x",
    }
    files_df = make_dataframe(
        spark, "file_path string, content binary", contents.items()
    )
    expected = [
        {"file_path": path} | plain.parse_file(path, content)
        for path, content in contents.items()
    ]
    assert_same_rows(parse_documents(files_df).drop("well_formed"), expected)


def test_custom_parser_handles_other_formats_with_per_file_errors(spark):
    def parser(data):
        if data == b"locked":
            raise PermissionError
        return [data.decode(), None, "end"], "many" if data == b"odd" else 3

    contents = {
        "a.txt": b"locked",
        "b.pdf": b"page",
        "c.pdf": b"locked",
        "d.tiff": b"",
        "e.pdf": b"odd",
    }
    parsed_df = parse_documents(
        make_dataframe(spark, "file_path string, content binary", contents.items()),
        parser,
    )
    actual = rows(parsed_df, "file_path", "full_text", "page_count", "parse_error")
    assert actual[:4] == [
        ("a.txt", "locked", 1, None),
        ("b.pdf", "page\n\nend", 3, None),
        ("c.pdf", "", None, "PermissionError"),
        ("d.tiff", "", None, "empty file"),
    ]
    assert actual[4][3] is not None


@pytest.mark.parametrize("compress", [False, True])
def test_extracts_pdf_text_layers(compress):
    first_page = rb"BT (Title \(draft\)) Tj 0 -12 Td [(Ke) -20 (rned (a) caf\351)] TJ ()' (Second\\)' ET"
    assert read_pdf_text(pdf(first_page, b"BT (Last)' ET", compress=compress)) == (
        ["Title (draft)\nKerned (a) café", "Second\\", "Last"],
        2,
    )


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (b"II*\x00....", "OCR"),
        (b"plain", "not a PDF"),
        (pdf(b"BT (x)' ET")[:-20], "truncated"),
        (b"%PDF-1.4\ntrailer\n<</Encrypt 9 0 R>>\n%%EOF", "encrypted"),
        (pdf(), "no readable pages"),
        (pdf(b"q /Im1 Do Q"), "full PDF parser"),
        (pdf(b"BT (ISIN: ) Tj <4C55> Tj ET"), "full PDF parser"),
        (pdf(b"BT (a (b (c)))' ET"), "full PDF parser"),
        (
            pdf(b"BT (x)' ET").replace(b"/Page", b"/Page /Differences [1 /a]", 1),
            "font encoding",
        ),
    ],
)
def test_unreadable_pdf_raises_descriptive_error(content, message):
    with pytest.raises(ValueError, match=message):
        read_pdf_text(content)


def test_reads_pdf_with_trailing_padding_and_operator_like_text():
    assert read_pdf_text(pdf(b"BT (Do <not> BI)' ET") + b"\0" * 5000) == (
        ["Do <not> BI"],
        1,
    )


def test_deduplication_shuffles_only_duplicate_file_content(spark):
    file_rows = [(name, NOW, 1, name.encode() * 100_000) for name in "abcdefghij"]
    files_df = make_dataframe(
        spark,
        "raw_documents",
        [*file_rows, ("twice", NOW, 1, b"x"), ("twice", NOW, 1, b"x")],
    )
    assert deduplicate_files(files_df).count() == 11
    assert measure_shuffle_bytes(deduplicate_files(files_df)) < 10_000
    existing_df = make_dataframe(
        spark,
        "raw_documents",
        [file_rows[0], ("twice", NOW, 1, b"x"), ("b", time_ago(days=1), 1, b"")],
    )
    assert rows(deduplicate_files(files_df, existing_df), "file_path") == list(
        zip("bcdefghij")
    )


def test_decoded_pdfs_match_hosted_parser(spark, sample_folder):
    decoded = {
        (row["file_path"], row["file_modified_at"]): row
        for row in collect_records(queries.decode_pdf_files(spark, sample_folder))
    }
    assert len(decoded) == len(
        read_raw_documents(sample_folder, "%.pdf")
        + read_raw_documents(sample_folder, "%.tiff")
    )
    hosted_rows = collect_records(
        run_duckdb_sql(sample_folder, equivalent_sql("process_pdf_documents"))
    )
    pairs = [
        (decoded[row["file_path"], row["file_modified_at"]], row) for row in hosted_rows
    ]
    # The PDF fonts only support Windows-1252 characters.
    text_matches = [
        actual["full_text"].split()
        == expected["full_text"].encode("cp1252", "replace").decode("cp1252").split()
        for actual, expected in pairs
    ]
    assert sum(text_matches) >= 0.95 * len(pairs) > 0
    assert all(
        actual["page_count"] == expected["page_count"]
        for actual, expected in pairs
        if expected["page_count"]
    )


def test_parse_replies_accepts_variant_column(spark):
    reply = '{"document": {"elements": [{"content": "a"}, {"content": "b"}], "page_count": 2}}'
    replies_df = spark.range(1).selectExpr(f"parse_json('{reply}') AS parsed_result")
    assert rows(parse_replies(replies_df), "full_text", "page_count") == [("a\n\nb", 2)]


def test_find_unparsed_files_returns_only_failed_changed_and_new_files(spark):
    error_reply = '{"error": {"message": "locked"}}'
    success_reply = "{}"
    attempts = [
        ("done", NOW, error_reply),
        ("done", NOW, None),
        ("bad", NOW, error_reply),
        ("bad", NOW, error_reply),
    ]
    attempts += [
        ("edited", time_ago(days=1), success_reply),
        ("fresh", time_ago(days=1), error_reply),
        ("unknown", NOW, error_reply),
    ]
    replies_df = make_dataframe(
        spark,
        "file_path string, file_modified_at timestamp, parsed_result string",
        attempts,
    )
    files_df = make_dataframe(
        spark,
        "raw_documents",
        [(path, NOW, 1, b"x") for path in ("done", "bad", "edited", "fresh")],
    )
    unparsed_df = find_unparsed_files(files_df, replies_df)
    assert keyed(unparsed_df, "file_path", "reason") == {
        "bad": "failed",
        "edited": "changed",
        "fresh": "new",
    }
    assert keyed(unparsed_df, "file_path", "failed_attempts") == {
        "bad": 2,
        "edited": 0,
        "fresh": 0,
    }
