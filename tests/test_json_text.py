"""Tests for strict JSON decoding, code fences and parser replies. Inputs are synthetic, many deliberately malformed."""

import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, repeat

from folioguard.functions.columns import let
from folioguard.functions.json_text import (
    has_string_value,
    indented_json,
    json_object,
    json_string_array,
    pretty_print_json,
)
from folioguard.functions.replies import parse_reply, reply_error
from folioguard.functions.text import render_prompt, strip_fences
from tests import plain
from tests.support import evaluate_column_function

TEXTS = st.text('ab"\\/ \n\té📎[]{},:', max_size=6)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | TEXTS
    | st.integers(-99999, 99999).map(lambda n: n / 100)
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(TEXTS, inner, max_size=3),
)


def random_json(rng: random.Random, depth: int = 0):
    def random_string():
        return "".join(rng.choices('ab"\\/ \n\té[]{},:', k=rng.randrange(4)))

    if depth == 0 or rng.random() < 0.3 / depth:
        members = {
            random_string(): random_json(rng, depth + 1)
            for _ in range(rng.randrange(4))
        }
        return members if depth == 0 or rng.random() < 0.5 else list(members.values())
    return rng.choice(
        [
            None,
            True,
            random_string(),
            random_string(),
            rng.randint(-(10**25), 10**25),
            rng.randint(-999, 999) / 100,
        ]
    )


def mutate_text(text: str, rng: random.Random) -> str:
    position = rng.randint(0, len(text))
    inserted_chars = rng.choices("{}[],:\"' \\n", k=rng.randrange(3))
    return (
        text[:position] + "".join(inserted_chars) + text[position + rng.randrange(3) :]
    )


def test_json_object_matches_strict_parser(spark):
    rng = random.Random(1)
    valid_texts = [
        json.dumps(random_json(rng), indent=rng.choice([None, 1])) for _ in range(1000)
    ]
    texts = valid_texts + [mutate_text(text, rng) for text in valid_texts * 4]
    for text, members in zip(
        texts, evaluate_column_function(spark, json_object, texts), strict=True
    ):
        try:
            expected = {**plain.strict_loads(text)}
        except (ValueError, TypeError):
            assert members is None, text
            continue
        assert [key for key, _ in members] == list(expected), text
        for key, value in members:
            assert (
                value if isinstance(expected[key], str | None) else json.loads(value)
            ) == expected[key], text


def test_json_object_returns_null_unless_input_is_single_valid_object(spark):
    texts = [
        None,
        "",
        " ",
        "null",
        "5",
        '"a"',
        "[]",
        '[{"a": 1}]',
        "{",
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": +1}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
        '{"a": 1} // note',
        '{"a": 1}}',
        '{"a": 1} thanks',
        '{"a": 1}{"b": 2}',
        '{"a": 1},{"b": 2}',
        '{"a": 1}]}',
        '{"a": 1}],"b":[{"c": 2}',
    ]
    assert evaluate_column_function(spark, json_object, texts) == [None] * len(texts)


def test_json_object_preserves_values_as_strings(spark):
    text = """ {"a": 1, "n": null, "a": "last", "": "", "deep": {"z": [1, "é"], "y": null},
        "big": 12345678.5, "whole": 20000000.0, "small": 0.0005, "code": "1.5E7", "A": true} """
    (members,) = evaluate_column_function(spark, json_object, [text])
    assert members == [
        ("a", "last"),
        ("n", None),
        ("", ""),
        ("deep", '{"z":[1,"é"],"y":null}'),
        ("big", "12345678.5"),
        ("whole", "20000000.0"),
        ("small", "0.0005"),
        ("code", "1.5E7"),
        ("A", "true"),
    ]


def test_json_object_preserves_extreme_numeric_literals(spark):
    numbers = [
        "0.00005",
        "-0.000000123",
        "123456789012345678.50",
        "2e-9",
        "1e999",
        "7" * 2000,
    ]
    actual = evaluate_column_function(
        spark,
        json_object,
        [f'{{"note": "1.0E-5 \\"5", "n": {number}}}' for number in numbers],
    )
    assert actual == [[("note", '1.0E-5 "5'), ("n", number)] for number in numbers]


def test_has_string_value_distinguishes_strings_from_other_json_types(spark):
    texts = [
        '{"k": "[1]"}',
        '{"k": [1]}',
        '{"k": "x", "k": true}',
        '{"x": "\\"k\\":", "k" : "true"}',
        "{}",
    ]
    actual = evaluate_column_function(
        spark, lambda text: has_string_value(text, lit("k")), texts
    )
    assert actual == [True, False, False, True, False]


def test_json_string_array_accepts_only_arrays_of_strings(spark):
    valid = [
        "[]",
        ' [ "a" , "a", " b\\n\\u00e9" ]\n',
        json.dumps(['\\"' * 50_000] + ["x"] * 20_000),
    ]
    invalid = [
        None,
        "",
        '["a"',
        '["a",]',
        '["a", 1]',
        '["a", null]',
        '[["a"]]',
        '{"a": "b"}',
        '["a"] x',
        "['a']",
    ]
    assert evaluate_column_function(spark, json_string_array, valid + invalid) == [
        *map(json.loads, valid),
        *[None] * len(invalid),
    ]


def test_strips_fences_only_when_response_starts_with_fence(spark):
    texts = [
        None,
        "",
        " {} ",
        "```",
        "```json\n{}\n```",
        "\n ```\r\n{}\r\n  ``` x\r\nbye\n",
        "See:\n```\n{}\n```",
    ]
    assert evaluate_column_function(spark, strip_fences, texts) == [
        plain.strip_code_fences(text) for text in texts
    ]


@given(VALUES)
def test_pretty_print_json_matches_standard_library(value):
    assert pretty_print_json(json.dumps(value, ensure_ascii=False)) == json.dumps(
        value, indent=2
    )


def test_indented_json_formats_numbers_without_scientific_notation(spark):
    cases = {
        "1.50": "1.5",
        "1e2": "100.0",
        "1e-7": "0.0000001",
        "1e22": "1" + "0" * 22 + ".0",
        "9" * 30: "9" * 30,
    }
    cases |= {
        "NaN": None,
        "1 2": None,
        "[" * 5000: None,
        None: None,
        '{"a":1,"b":{},"a":2}': '{\n  "a": 2,\n  "b": {}\n}',
    }
    assert evaluate_column_function(spark, indented_json, list(cases)) == list(
        cases.values()
    )


def test_indented_json_accepts_deeply_nested_input(spark):
    deep_json, too_deep_json = ("[" * depth + "]" * depth for depth in (600, 200_000))
    indented, unchanged = evaluate_column_function(
        spark, indented_json, [deep_json, too_deep_json]
    )
    assert (
        indented.split("\n")[599] == " " * 1198 + "[]"
        and "".join(indented.split()) == deep_json
    )
    assert unchanged == too_deep_json


def test_render_prompt_inserts_document_verbatim_without_recursive_substitution(spark):
    document = "it's $1 \\ {{doc_text}}"
    rendered = evaluate_column_function(
        spark,
        lambda template: render_prompt(template, lit(document)),
        ["{{doc_text}}|{{doc_text}}", "{doc}"],
    )
    assert rendered == [f"{document}|{document}", "{doc}"]


@pytest.mark.parametrize(
    ("reply", "well_formed", "full_text", "page_count", "parse_error"),
    [
        (
            '{"document": {"elements": [{"content": "a"}, null, {}, {"content": ""}, {"content": " b"}]}}',
            True,
            "a\n\n\n\n b",
            None,
            None,
        ),
        (
            '{"document": {"elements": [{"content": "a"}], "page_count": 2}, "error": {"message": ""}}',
            True,
            "a",
            2,
            "",
        ),
        (
            '{"document": {"elements": [{"content": "a"}], "page_count": "2"}, "error": "odd"}',
            True,
            "a",
            None,
            None,
        ),
        (
            '{"document": {"elements": [7, {"content": "a"}], "page_count": 3}}',
            True,
            "a",
            3,
            None,
        ),
        (
            '{"document": {"page_count": 2.0}, "error": {"message": "m"}}',
            True,
            "",
            None,
            "m",
        ),
        (
            '{"document": {"page_count": 3000000000}, "error": {"code": 5}}',
            True,
            "",
            None,
            None,
        ),
        (
            '{"document": null, "error": {"m\\u0065ssage": "escaped"}}',
            True,
            "",
            None,
            "escaped",
        ),
        (
            '{"error": {"message": "first"}, "error": {"message": "last"}}',
            True,
            "",
            None,
            "last",
        ),
        (
            '{"a": 1, "a": 2, "document": {"page_count": "2"}, "error": {"message": "m"}}',
            True,
            "",
            None,
            "m",
        ),
        ("[]", True, "", None, None),
        ('1, "more": 2', False, "", None, None),
        ("1, 2", False, "", None, None),
        ("", False, "", None, None),
        (
            '{"error": {"message": "cut"}, "document": {"elements": [{"content": "a"}',
            False,
            "",
            None,
            None,
        ),
        ('{"error": {"message": "extra"}} x', False, "", None, None),
        (None, False, "", None, None),
    ],
)
def test_parse_reply_extracts_expected_fields(
    spark, reply, well_formed, full_text, page_count, parse_error
):
    (actual,) = evaluate_column_function(
        spark,
        lambda text: {"whole": parse_reply(text), "error": reply_error(text)},
        [reply],
    )
    fields = [
        actual["whole"][name]
        for name in ("well_formed", "full_text", "page_count", "parse_error")
    ]
    assert fields == [well_formed, full_text, page_count, parse_error]
    assert actual["error"] == parse_error


@pytest.mark.parametrize(("odd_element", "page_count"), [("", 2), ("7,", 3)])
def test_parse_reply_preserves_all_fields_with_very_large_element(
    spark, odd_element, page_count
):
    prefix = f'{{"extra": {"[" * 1500}{"]" * 1500}, "document": {{"elements": [{odd_element} {{"content": "'
    suffix = f'"}}], "page_count": {page_count}}}, "error": {{"message": "m"}}}}'

    def parse_large_reply(length):
        reply = concat(lit(prefix), repeat(lit("x"), length), lit(suffix))
        summary = let(
            parse_reply(reply),
            lambda parsed: parsed.withField("full_text", F.length(parsed["full_text"])),
        )
        return {"read": summary, "error": reply_error(reply)}

    (actual,) = evaluate_column_function(spark, parse_large_reply, [25_000_000], "int")
    assert [actual["read"][name] for name in ("full_text", "page_count")] == [
        25_000_000,
        page_count,
    ]
    assert actual["read"]["parse_error"] == actual["error"] == "m"
