"""Tests for rule-based and model-based extraction of typed fields. All documents and responses are synthetic."""

import json
import time
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col, isnotnull

from folioguard.functions.fields import GOLD_FIELDS
from folioguard.functions.labels import asset_class, labelled_fields
from folioguard.jobs.documents import extract_replies
from folioguard.jobs.model_calls import call_model_cached
from folioguard.models.offline import echo_model
from folioguard.operators.expectations import (
    apply_expectations,
    expectation_counts,
    failed_rules,
)
from folioguard.operators.extraction import decode_entities
from folioguard.operators.inference import Model, call_model
from folioguard.operators.parsing import is_extractable
from folioguard.plans.documents import queries
from folioguard.plans.equivalent_sql import equivalent_sql
from tests import plain
from tests.support import (
    NOW,
    CallCounter,
    assert_same_rows,
    evaluate_column_function,
    make_dataframe,
    keyed,
    random_texts,
    collect_records,
    rows,
    run_duckdb_sql,
)

LINES = [
    "",
    " \t",
    "KEY INVESTOR INFORMATION",
    " Fund Factsheet - Alder - Birch Fund ",
    "Fund Factsheet - ",
    "Page 1",
    "Compliance Report on a trade confirmation",
    "Alder [blot] Fund",
    "ISIN: XA0000000001",
    " isin\t: xa0000000001",
    "ISIN: XA00000000012",
    "ISIN: XA0000000001\r",
    "The ISIN: XA0000000002",
    "Risk Rating: 05/7",
    "Risk Indicator: 12",
    "Risk Rating: 4 [torn]",
    "RISK RATING:",
    "Ongoing charges (OCF): 1.5% a year",
    "Ongoing charges: 2%",
    "Ongoing charges: about 1%",
    "Published: 7 MARCH 2025",
    "Trade Date: 2024-02-29",
    "Published: 31 April 2025",
    "As at \t07 March 2025 ",
    "As at ",
    "Published: 7 Smarch 2025",
    "Published: 2025-3-7",
    "Trade Date: 0000-01-01",
    "Client Name: a: b",
    "Client Name",
    "Jurisdiction:\tUK\t",
    "Country of Registration: ",
    "Compliance Status: x",
]


def test_labelled_fields_match_reference_implementation(spark):
    texts = [None, *random_texts(LINES, "\n")]
    assert evaluate_column_function(spark, labelled_fields, texts) == [
        plain.labelled_fields(text) for text in texts
    ]


def test_labels_are_found_at_end_of_long_text(spark):
    (fields,) = evaluate_column_function(
        spark,
        labelled_fields,
        ["Notice\n" + "Some prose.\n" * 100_000 + "ISIN: XA0000000001"],
    )
    assert fields["isin"] == "XA0000000001"


def test_labelled_fields_match_reference_on_sample_data(spark, sample_folder):
    documents = collect_records(
        run_duckdb_sql(
            sample_folder, "SELECT DISTINCT doc_id, parsed_text FROM eval_test_corpus"
        )
    )
    expected = [
        {"doc_id": row["doc_id"]} | plain.labelled_fields(row["parsed_text"])
        for row in documents
    ]
    assert_same_rows(queries.extract_labelled_fields(spark, sample_folder), expected)


def test_asset_class_matches_whole_keywords_in_precedence_order(spark):
    cases = {
        "Bonds and FX.": "FX",
        "fx1 vagabond bonds_": "Fixed Income",
        "MULTI-ASSET equity": "Multi-Asset",
    }
    cases |= {
        "inequity, équities, bonded": "Other",
        "éesg": "ESG",
        "": "Other",
        None: None,
    }
    assert evaluate_column_function(spark, asset_class, list(cases)) == list(
        cases.values()
    )


def test_is_extractable_requires_over_fifty_characters_and_no_parse_error(spark):
    documents = [("📎" * 50, None), ("📎" * 51, None), ("x" * 99, "locked")]
    extractable_df = make_dataframe(
        spark, "full_text string, parse_error string", documents
    ).where(is_extractable())
    assert rows(extractable_df) == [documents[1]]


def test_risk_rating_accepts_only_integers(spark):
    cases = {
        "5": 5,
        '"05"': 5,
        "0": 0,
        "-3": -3,
        "99": 99,
        '"-3"': None,
        "3.0": None,
        '" 4"': None,
    }
    cases |= {
        '"4 out of 7"': None,
        "true": None,
        "[4]": None,
        "2147483648": None,
        '"4\\n"': None,
        "null": None,
    }
    responses = [
        (value, f'{{"risk_rating": {value}, "isin": "kept"}}', None) for value in cases
    ]
    decoded_df = decode_entities(
        make_dataframe(
            spark, "value string, response string, error_message string", responses
        )
    )
    assert keyed(decoded_df, "value", "risk_rating") == cases
    assert set(rows(decoded_df, "isin", "extraction_error")) == {("kept", None)}


def test_extraction_error_leaves_all_fields_null(spark):
    responses = [
        ('{"isin": "x"}', "timeout"),
        ('{"isin": "x"} done', None),
        (None, None),
        ('{"ISIN": "x"}', None),
    ]
    decoded_df = decode_entities(
        make_dataframe(spark, "response string, error_message string", responses)
    )
    assert set(rows(decoded_df, *GOLD_FIELDS)) == {(None,) * 9}
    assert rows(decoded_df, "extraction_error") == [
        (None,),
        ("invalid JSON",),
        ("invalid JSON",),
        ("timeout",),
    ]


def test_expectations_keep_rows_and_count_null_as_failure(spark):
    numbers_df = make_dataframe(spark, "n int", [(1,), (-1,), (None,)])
    checked_df = apply_expectations(
        numbers_df, "raw", {"positive": col("n") > 0, "present": isnotnull("n")}
    )
    checked_df = apply_expectations(
        checked_df, "clean", {"large": col("n") > 9}, only=col("n") > 0
    )
    assert keyed(checked_df.withColumn("failed", failed_rules()), "n", "failed") == {
        1: ["large"],
        -1: ["positive"],
        None: ["positive", "present"],
    }
    assert rows(expectation_counts(checked_df)) == [
        ("clean", "large", 0, 1),
        ("raw", "positive", 1, 2),
        ("raw", "present", 2, 1),
    ]


def picky_model(prompt, **settings):
    if prompt == "bad":
        raise TimeoutError("took too long")
    return None if prompt == "mute" else json.dumps({"prompt": prompt, **settings})


@pytest.mark.parametrize("concurrency", [1, 4])
def test_call_model_isolates_failures_per_row(spark, concurrency):
    prompts_df = make_dataframe(
        spark, "prompt string", [("good",), ("bad",), ("mute",), (None,)]
    ).coalesce(1)
    results = keyed(
        call_model(
            prompts_df, col("prompt"), Model(picky_model, concurrency=concurrency)
        ),
        "prompt",
    )
    request = json.loads(results["good"]["response"])
    assert (request["prompt"], request["temperature"], request["max_tokens"]) == (
        "good",
        0,
        1000,
    )
    assert "JSON" in request["system"]
    assert (results["bad"]["error_message"], results[None]["error_message"]) == (
        "took too long",
        "no text",
    )
    assert all(
        (row["response"] is None) != (row["error_message"] is None)
        for row in results.values()
    )


@pytest.mark.parametrize(
    ("errors", "expected"),
    [
        ([TimeoutError("busy")] * 2, (b"{}", None)),
        ([TimeoutError("busy")] * 3, (None, "busy")),
        ([ValueError("input too long")], (None, "input too long")),
    ],
)
def test_retries_only_transient_errors_up_to_retry_limit(errors, expected):
    pending_errors = list(errors)

    def flaky_endpoint(prompt, **settings):
        if pending_errors:
            raise pending_errors.pop()
        return "{}"

    assert Model(flaky_endpoint, retries=2, backoff=0).answer("prompt") == expected


def test_call_model_raises_when_stop_on_error_is_set(spark):
    prompts_df = make_dataframe(spark, "prompt string", [("good",), ("bad",)])
    with pytest.raises(PythonException, match="took too long"):
        call_model(
            prompts_df, col("prompt"), Model(picky_model, stop_on_error=True)
        ).collect()


def test_rerun_calls_model_only_for_new_or_failed_prompts(spark, schema, tmp_path):
    log_path = tmp_path / "calls"

    def make_model(failing_prompt):
        def endpoint(prompt, **settings):
            with log_path.open("a") as log_file:
                log_file.write(prompt)
            if prompt == failing_prompt:
                raise RuntimeError("busy")
            return prompt.upper()

        return Model(endpoint)

    def run_inference(letters, failing_prompt):
        prompts_df = make_dataframe(
            spark,
            "doc_id string, prompt_text string",
            [(letter, letter) for letter in letters],
        )
        responses_df = call_model_cached(schema, prompts_df, make_model(failing_prompt))
        return rows(responses_df, "doc_id", "response", "error_message")

    assert run_inference("ab", "b") == [("a", "A", None), ("b", None, "busy")]
    assert (
        run_inference("abc", None)
        == run_inference("abc", "a")
        == [("a", "A", None), ("b", "B", None), ("c", "C", None)]
    )
    assert sorted(log_path.read_text()) == list("abbc")


def test_responses_from_completed_tasks_persist_after_failed_run(spark, schema):
    prompts_df = spark.range(2).selectExpr("id", "string(id) AS prompt_text")
    cache_dir = Path(schema.path("answers"))

    def failing_endpoint(prompt, **settings):
        if prompt == "0":
            return "first run"
        for _ in range(100):
            if not any(cache_dir.glob("part-*")):
                time.sleep(0.1)
        raise ConnectionError("endpoint gone")

    with pytest.raises(Exception, match="endpoint gone"):
        call_model_cached(
            schema, prompts_df, Model(failing_endpoint, stop_on_error=True), "answers"
        )
    resumed_df = call_model_cached(
        schema, prompts_df, Model(lambda prompt, **settings: "second run"), "answers"
    )
    assert rows(resumed_df, "id", "response") == [(0, "first run"), (1, "second run")]


def test_prompts_are_repartitioned_based_on_calls_per_task(spark, schema):
    prompts_df = spark.range(0, 300, 1, 1).selectExpr("string(id) AS prompt_text")
    model = Model(
        lambda prompt, **settings: str(TaskContext.get().partitionId()),
        calls_per_task=10,
    )
    calls_per_partition = keyed(
        call_model_cached(schema, prompts_df, model).groupBy("response").count(),
        "response",
        "count",
    )
    assert len(calls_per_partition) >= 30 and max(calls_per_partition.values()) <= 12


def test_prompts_are_deduplicated_and_cached_per_model(spark, schema, tmp_path):
    counter = CallCounter(tmp_path)
    prompts_df = make_dataframe(spark, "prompt_text string", zip(["a", "a", "", None]))
    for model_name, expected_calls in (("small", 2), ("small", 0), ("large", 2)):
        responses_df = call_model_cached(
            schema,
            prompts_df,
            counter.model(lambda prompt, **settings: prompt, name=model_name),
        )
        assert rows(responses_df, "response", "error_message") == [
            (None, "no text"),
            ("", None),
            ("a", None),
            ("a", None),
        ]
        assert counter.take() == expected_calls


def test_replies_are_reprocessed_when_production_prompt_changes(tables, schema):
    parsed_result = json.dumps({"document": {"elements": [{"content": "x" * 51}]}})
    tables.add(
        "service_replies",
        [
            {
                "reply_id": 1,
                "file_path": "/landing/t/a.pdf",
                "parsed_result": parsed_result,
            }
        ],
    )
    for version in (1, 2):
        tables.add(
            "prompt_versions",
            [("main.t.doc_extractor", version, f"ISIN: v{version}", None, None, NOW)],
        )
        tables.add(
            "prompt_aliases",
            [(version, "main.t.doc_extractor", "production", version, NOW, None)],
        )
        assert rows(
            extract_replies(schema, Model(echo_model)), "prompt_version", "isin"
        ) == [(version, f"v{version}")]


def test_model_extraction_sends_full_prompts_and_decodes_responses(
    spark, sample_folder
):
    extracted = keyed(queries.model_field_extraction(spark, sample_folder), "reply_id")
    prompts = collect_records(
        run_duckdb_sql(sample_folder, equivalent_sql("render_extraction_prompts"))
    )
    versions_used = {
        reply_id: row["prompt_version"] for reply_id, row in extracted.items()
    }
    assert versions_used == {row["reply_id"]: row["prompt_version"] for row in prompts}
    assert all(
        (row["extraction_error"] is None) == (row["prompt_version"] is not None)
        for row in extracted.values()
    )
    for prompt in prompts:
        expected = json.loads(echo_model(prompt["prompt_text"] or ""))
        assert all(
            extracted[prompt["reply_id"]][name] == expected.get(name)
            for name in ("isin", "client_name")
        )
    assert any(row["isin"] for row in extracted.values())
