"""Tests for scoring and comparing prompt versions. All documents, responses and verdicts are synthetic."""

import json
from math import comb

import pytest
from pyspark.sql.functions import col, inline, length, lit

from folioguard.jobs.evaluation import (
    RESPONSES_TABLE,
    RESULTS_TABLE,
    REVIEW_TABLE,
    VERDICTS_TABLE,
    evaluate_prompt,
    score_responses,
)
from folioguard.jobs.model_calls import judge_responses_cached
from folioguard.models.offline import echo_model
from folioguard.operators.comparison import probability_no_worse
from folioguard.operators.corpus import load_corpus, prepare_documents
from folioguard.operators.extraction import with_parsed_answer
from folioguard.operators.inference import Model
from folioguard.operators.scoring import (
    Scorer,
    score_facts,
    score_format,
    score_grounding,
)
from folioguard.plans.equivalent_sql import equivalent_sql
from folioguard.plans.evaluation import queries
from tests import plain
from tests.support import (
    NOW,
    assert_same_rows,
    evaluate_column_function,
    make_dataframe,
    keyed,
    collect_records,
    rows,
    run_duckdb_sql,
)


def answered(spark, answer, text=None, facts=None):
    response = (
        answer if answer is None or isinstance(answer, str) else json.dumps(answer)
    )
    run_df = make_dataframe(
        spark,
        "response string, parsed_text string, facts array<string>",
        [(response, text, facts)],
    )
    return with_parsed_answer(prepare_documents(run_df), col("response"))


def exact_bootstrap_probability(sample_size, wins, losses):
    ties = sample_size - wins - losses
    favorable_outcomes = sum(
        comb(sample_size, won)
        * comb(sample_size - won, lost)
        * wins**won
        * losses**lost
        * ties ** (sample_size - won - lost)
        for won in range(sample_size + 1)
        for lost in range(min(won, sample_size - won) + 1)
    )
    return favorable_outcomes / sample_size**sample_size


def test_clean_model_responses_matches_reference_on_sample_data(spark, sample_folder):
    expected = []
    for row in collect_records(
        run_duckdb_sql(
            sample_folder, "SELECT response_id, response FROM eval_responses"
        )
    ):
        text = plain.strip_code_fences(row.pop("response"))
        try:
            expected.append(
                row
                | {
                    "unfenced": text,
                    "is_json": True,
                    "normalized": json.dumps(plain.strict_loads(text), indent=2),
                }
            )
        except (ValueError, TypeError):
            expected.append(
                row | {"unfenced": text, "is_json": False, "normalized": text}
            )
    assert_same_rows(queries.clean_model_responses(spark, sample_folder), expected)


def test_load_corpus_uses_fallback_only_when_table_is_empty(spark):
    fallback_df, stored_df = (
        make_dataframe(spark, "eval_test_corpus", [(name, None, "text", "[]")])
        for name in ("spare", "own")
    )
    assert rows(load_corpus(stored_df, fallback_df), "doc_id") == [("own",)]
    with pytest.warns(UserWarning, match="fallback"):
        assert rows(
            load_corpus(stored_df.limit(0), fallback_df), "doc_id", "status"
        ) == [("spare", "no_facts")]


def test_score_facts_checks_each_fact_against_its_own_field(spark):
    answer = {
        "fund_name": " Alder is Best ",
        "risk_rating": 5,
        "doc_date": "2025-03-07",
        "flag": True,
        "note": "true",
        "list": [1],
    }
    supported = [
        "Fund name is ALDER is best",
        "Risk rating are 4 or 5",
        "Trade date is 2025-03-07",
        "Note is true",
    ]
    unsupported = [
        "ISIN is 5",
        "Flag is true",
        "List is [1]",
        "risk_rating",
        "",
        "ISIN is 5",
    ]
    (scored,) = collect_records(
        score_facts(answered(spark, answer, facts=supported + unsupported))
    )
    assert (
        scored["fact_count"],
        scored["supported_share"],
        scored["missing_facts"],
    ) == (10, 0.4, unsupported)


def test_score_facts_returns_null_verdict_without_facts(spark):
    scored_df = score_facts(answered(spark, {}).union(answered(spark, None, facts=[])))
    assert (
        rows(scored_df, "fact_count", "supported_share", "missing_facts", "facts_hold")
        == [(0, None, [], None)] * 2
    )


def test_score_grounding_searches_full_document(spark):
    text = "filler " * 50_000 + "ALDER Fund, 7 March 2025, [1] true"
    answer = {
        "fund_name": "alder fund",
        "doc_date": "2025-03-07",
        "other_date": "2025-03-07",
        "doc_type": "KIID",
    }
    answer |= {
        "empty": "",
        "none": None,
        "flag": True,
        "Array": [1],
        "quoted": "[1]",
        "padded": "Fund ",
    }
    (scored,) = collect_records(score_grounding(answered(spark, answer, text)))
    assert (scored["checked_values"], scored["ungrounded_fields"]) == (
        8,
        ["Array", "other_date", "padded"],
    )


def test_score_format_verdict_uses_selected_rules(spark):
    run_df = answered(
        spark, {"doc_date": "2025-02-30", "isin": "XA0000000001\n", "risk_rating": "7"}
    )
    (scored,) = collect_records(score_format(run_df))
    assert [name for name, value in scored.items() if value is False] == [
        "keys_present",
        "iso_date",
        "isin_shape",
    ]
    assert scored["verdict"] == "no"
    assert rows(score_format(run_df, ["valid_json", "bare_rating"]), "verdict") == [
        ("yes",)
    ]
    with pytest.raises(ValueError, match="neatness"):
        score_format(run_df, ["neatness"])


def test_verdicts_are_stored_per_run_and_include_custom_scorers(tables, schema):
    tables.add("eval_test_corpus", [("d", None, "text", None)])
    tables.add(
        "eval_responses", [(1, "p", 1, "d", NOW, '{"isin": "invented"}', None, None)]
    )
    length_scorer = Scorer("brief", length("response") < 5, lit("too long"))
    score_responses(schema, "first")
    score_responses(schema, "second", [length_scorer])
    pass_rates = keyed(
        score_responses(schema, "second", [length_scorer]), "rule_name", "pass_rate"
    )
    assert (
        len(pass_rates),
        pass_rates["brief"],
        pass_rates["valid_json"],
        pass_rates["expected_facts"],
    ) == (9, 0.0, 1.0, None)
    verdicts_df = schema.read(VERDICTS_TABLE)
    assert rows(verdicts_df.groupBy("run_name").count()) == [
        ("first", 8),
        ("second", 9),
    ]
    reasons = keyed(verdicts_df.where("run_name = 'second'"), "rule_name", "reason")
    assert (reasons["brief"], reasons["grounded"]) == (
        "too long",
        "not in the document: isin",
    )


@pytest.mark.parametrize("judge", [None, Model(plain.literal_judge)])
def test_evaluate_prompt_calls_model_only_for_missing_runs(tables, schema, judge):
    templates = {1: "ISIN: one", 2: "ISIN: two\n{{doc_text}}"}
    tables.add(
        "prompt_versions",
        [("p", version, text, None, None, NOW) for version, text in templates.items()],
    )
    tables.add(
        "eval_test_corpus",
        [
            ("a", None, "Client Name: Alder", '["Client name is Alder"]'),
            ("b", None, None, None),
        ],
    )
    schema.replace(RESULTS_TABLE, schema.spark.range(1))
    for _ in range(2):
        summary_df = evaluate_prompt(schema, "p", Model(echo_model), judge)
        assert rows(summary_df, "doc_id", "prompt_version", "isin", "correctness") == [
            ("a", 1, "one", "no"),
            ("a", 2, "two", "yes"),
            ("b", 1, "N/A", None),
            ("b", 2, "N/A", None),
        ]
        assert (
            schema.log(RESPONSES_TABLE).select("response_id").distinct().count()
            == schema.log(RESPONSES_TABLE).count()
            == 2
        )
    assert schema.read(RESULTS_TABLE).columns == summary_df.columns
    assert (
        schema.read(REVIEW_TABLE)
        .where("correctness_rationale LIKE '%Client name is Alder%'")
        .count()
        == 1
    )


def test_complete_prompt_evaluation_changes_only_missing_runs(spark, sample_folder):
    summary_sql, plan_sql = (
        equivalent_sql(name)
        for name in ("evaluate_prompt_versions", "plan_prompt_runs")
    )
    existing_runs_sql = f"FROM ({summary_sql}) SEMI JOIN (FROM ({plan_sql}) WHERE NOT needs_call) USING (doc_id, prompt_version)"
    missing_df = spark.createDataFrame(
        run_duckdb_sql(sample_folder, f"FROM ({plan_sql}) WHERE needs_call")
    )
    completed_df = queries.complete_prompt_evaluation(spark, sample_folder)
    join_keys = ["doc_id", "prompt_version"]
    assert_same_rows(
        completed_df.join(missing_df, join_keys, "left_anti"),
        run_duckdb_sql(sample_folder, existing_runs_sql),
    )
    backfilled_df = completed_df.join(missing_df, join_keys).where(
        "isin IS DISTINCT FROM 'N/A' AND extraction_quality IS NOT NULL"
    )
    assert backfilled_df.count() == missing_df.count() > 0


def test_judge_error_or_malformed_reply_yields_null_verdict(spark, schema):
    def fake_judge(prompt, **settings):
        response = json.loads(prompt.rpartition("\n")[2])["response"]
        if response == "fail":
            raise RuntimeError("overloaded")
        return (
            '```\n{"correctness": " Yes", "correctness_rationale": "Fine."}\n```'
            if response == "good"
            else "Hmm."
        )

    runs_df = make_dataframe(
        spark,
        "response string, query string, parsed_text string, facts array<string>",
        [{"response": text} for text in ("good", "fail", "odd", None)],
    )
    verdicts_df = judge_responses_cached(schema, runs_df, Model(fake_judge)).select(
        "response", inline("verdicts")
    )
    assert rows(
        verdicts_df.where("scorer = 'correctness'"), "response", "verdict", "rationale"
    ) == [
        (None, None, "There is no response to judge."),
        ("fail", None, "The judge failed: overloaded"),
        ("good", "yes", "Fine."),
        ("odd", None, "The judge failed: its reply is no JSON object"),
    ]


def test_literal_judge_agrees_with_rule_based_fact_scoring(spark, sample_folder):
    verdicts_df = queries.model_judge_scoring(
        spark, sample_folder, Model(plain.literal_judge)
    )
    rule_verdicts = {
        row["response_id"]: row["verdict"]
        for row in collect_records(
            run_duckdb_sql(sample_folder, equivalent_sql("score_expected_facts"))
        )
    }
    judge_verdicts = keyed(
        verdicts_df.where("scorer = 'correctness'"), "response_id", "verdict"
    )
    assert verdicts_df.where("rationale != ''").count() == 2 * len(rule_verdicts)
    assert sum(
        judge_verdicts[key] == verdict for key, verdict in rule_verdicts.items()
    ) >= 0.98 * len(rule_verdicts)


def test_bootstrap_probability_matches_exact_calculation(spark):
    cases = [
        [sample_size, wins, losses]
        for sample_size in (1, 2, 3, 7, 12)
        for wins in range(sample_size + 1)
        for losses in range(sample_size - wins + 1)
    ]
    cases += [
        [300, 0, 1],
        [300, 150, 150],
        [300, 40, 55],
        [300, 290, 1],
        [300, 1, 290],
        [300, 0, 75],
        [300, 90, 5],
    ]
    actual = evaluate_column_function(
        spark,
        lambda counts: probability_no_worse(counts[0], counts[1], counts[2]),
        cases,
        "array<long>",
    )
    assert actual == pytest.approx(
        [exact_bootstrap_probability(*counts) for counts in cases], abs=1e-6
    )


def test_bootstrap_probability_is_accurate_for_large_corpus(spark):
    cases = [[10**10, 0, 1], [10**10, 50_005_000, 49_995_000]]
    actual = evaluate_column_function(
        spark,
        lambda counts: probability_no_worse(counts[0], counts[1], counts[2]),
        cases,
        "array<long>",
    )
    assert actual == pytest.approx([0.3679, 0.8413], abs=1e-3)


def test_release_confidence_matches_reference_on_sample_data(spark, sample_folder):
    counts_sql = f"""
        SELECT prompt_name, count(*), count(*) FILTER (staging_correct > production_correct),
            count(*) FILTER (staging_correct < production_correct)
        FROM ({equivalent_sql("paired_responses")}) GROUP BY 1 ORDER BY 1"""
    expected = [
        tuple(row.values())
        for row in collect_records(run_duckdb_sql(sample_folder, counts_sql))
    ]
    actual = rows(queries.bootstrap_release_confidence(spark, sample_folder))
    assert [row[:4] for row in actual] == expected
    assert [row[4] for row in actual] == pytest.approx(
        [exact_bootstrap_probability(*row[1:]) for row in expected], abs=1e-6
    )
