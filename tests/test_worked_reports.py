"""Test reports against hand-computed results on small datasets, covering ties, window bounds, nulls and duplicates."""

import json
from decimal import Decimal

import pytest

from folioguard.plans.catalog import discover_queries
from tests.support import (
    NOW,
    register_prompts,
    time_ago,
    make_audit_event,
    keyed,
    collect_records,
    rows,
)

TABLE = "main.fund_docs.clients"
JUST_INSIDE = time_ago(days=1, microseconds=-1)
A_DAY_AGO = time_ago(days=1)
JUST_AFTER = time_ago(microseconds=-1)
LONG_TEXT = "x" * 51


@pytest.fixture
def report(spark, tables):
    return lambda name: discover_queries()[name](spark, tables.folder)


def reply(
    reply_id, path, text=LONG_TEXT, error=None, response="{}", failure=None, uri=None
):
    parsed = json.dumps(
        {"document": {"elements": [{"content": text}]}, "error": {"message": error}}
    )
    return (
        reply_id,
        path,
        NOW,
        NOW,
        parsed,
        uri,
        NOW,
        {"response": response, "error_message": failure},
    )


def make_eval_response_row(response_id, version, doc_id, verdict, response="{}"):
    assessment = {
        "scorer": "correctness",
        "verdict" if isinstance(verdict, str) else "score": verdict,
    }
    return response_id, "p", version, doc_id, NOW, response, None, [assessment]


def test_access_views_keep_duplicates_and_mask_only_analyst_view(tables, report):
    tables.add(
        "client_documents",
        [
            {"client_email": "a@b.test", "jurisdiction": code}
            for code in ("UK", "UK", "uk")
        ],
    )
    assert rows(report("compare_access_views"), "view_label", "client_email") == [
        *[("ANALYST — Governed Access", "a***@***.test")] * 2,
        *[("COMPLIANCE — Full Access", "a@b.test")] * 3,
    ]


def test_policy_impact_counts_null_hidden_and_already_masked_values_as_unchanged(
    tables, report
):
    values = [
        ("UK", "a@b.test"),
        ("UK", "a@b.test"),
        ("UK", "a***@***.test"),
        ("UK", None),
        (None, "a@b.test"),
    ]
    tables.add(
        "client_documents",
        [{"jurisdiction": code, "client_email": email} for code, email in values],
    )
    assert rows(report("policy_impact")) == [
        (None, 1, 0, 1, 0, 0, 0),
        ("UK", 4, 4, 0, 2, 0, 0),
    ]


def test_subtotals_count_distinct_clients_and_apply_row_filter(tables, report):
    columns = (
        "jurisdiction",
        "doc_type",
        "client_name",
        "compliance_status",
        "extracted_value",
        "confidence_score",
    )
    documents = [
        ("UK", "KYC", "Alder", "Flagged", Decimal("10.10"), Decimal("0.50")),
        ("UK", None, "Alder", "flagged", Decimal("-0.10"), Decimal("1.00")),
        ("EU", "KYC", None, None, None, None),
        ("US", "KYC", "Birch", "Flagged", Decimal(99), Decimal(0)),
    ]
    tables.add(
        "client_documents", [dict(zip(columns, row, strict=True)) for row in documents]
    )
    assert rows(report("governed_value_summary")) == [
        ("detail", "EU", "KYC", 1, 0, 0, None, None),
        ("detail", "UK", None, 1, 1, 0, Decimal("-0.10"), 1.0),
        ("detail", "UK", "KYC", 1, 1, 1, Decimal("10.10"), 0.5),
        ("jurisdiction", "EU", None, 1, 0, 0, None, None),
        ("jurisdiction", "UK", None, 2, 1, 1, Decimal(10), 0.75),
        ("total", None, None, 3, 1, 1, Decimal(10), 0.75),
    ]


def test_pii_tag_is_proposed_at_80_percent_match_regardless_of_column_name(
    tables, report
):
    names = [" a@b.test "] * 4 + ["Alder", "", "  ", None]
    phones = ["+44 20 7946"] * 3 + ["+44"] + [None] * 4
    tables.add(
        "client_documents",
        [
            {"client_name": a, "client_email": b}
            for a, b in zip(names, phones, strict=True)
        ],
    )
    assert rows(
        report("classify_pii_columns").where("value_count > 0").drop("table_name")
    ) == [
        ("client_email", 4, 0.0, 0.75, 0.0, None),
        ("client_name", 5, 0.8, 0.0, 0.0, "pii_email"),
    ]


def test_review_queue_and_funnel_use_latest_attempt_per_file(tables, report):
    names = ("mended", "spoilt", "short", "rambling", "timed out", "unanswered")
    paths = {name: f"/landing/t/{name}.PDF" for name in names}
    tables.add(
        "raw_documents",
        [(path, NOW, 1, b"x") for path in [*paths.values(), "stray.pdf", "a.txt"] * 2],
    )
    tables.add(
        "service_replies",
        [
            reply(1, paths["mended"], error="busy"),
            reply(2, paths["mended"], response="```\n{}\n```"),
            reply(3, paths["spoilt"]),
            reply(4, paths["spoilt"], error="locked"),
            reply(5, paths["short"], text="x" * 50),
            reply(6, paths["rambling"], response="{} Done."),
            reply(7, paths["timed out"], failure="timeout"),
        ],
    )
    assert rows(
        report("expectation_review_queue"), "reply_id", "parse_error", "failed_rules"
    ) == [
        (4, "locked", ["no_parse_error"]),
        (5, None, ["has_text"]),
        (6, None, ["valid_extraction"]),
        (7, None, ["valid_extraction", "no_extract_error"]),
    ]
    assert rows(report("document_stage_funnel")) == [
        (None, 1, 0, 0, 0, 0),
        ("t", 6, 5, 4, 3, 1),
    ]


def test_live_calls_are_attributed_to_prompt_version_by_uri(tables, report):
    register_prompts(tables, {"p": {"production": 2}})
    valid = '{"doc_type": "Other"}'
    calls = [
        ("prompts:/p/1", valid),
        ("prompts:/p/1", "no"),
        ("prompts:/p@production", valid),
        ("prompts:/p/9", valid),
    ]
    tables.add(
        "service_replies",
        [
            reply(n, "a.pdf", uri=uri, response=text)
            for n, (uri, text) in enumerate(calls)
        ],
    )
    assert rows(
        report("gate_prompt_versions"), "prompt_version", "num_records", "reason"
    ) == [(None, 1, None), (1, 2, "Correctness 0.500 < 0.7"), (2, 1, None)]


def test_eval_records_require_response_and_known_document(tables, report):
    tables.add(
        "eval_test_corpus",
        [("d", None, "text", '["A", "A"]')] * 2 + [("e", "KIID", None, "[1]")],
    )
    runs = [
        (1, "d", "```json\n{}\n```"),
        (2, "e", " x "),
        (3, "d", None),
        (4, "unknown", "{}"),
    ]
    tables.add(
        "eval_responses",
        [
            make_eval_response_row(response_id, 3, doc_id, "yes", text)
            for response_id, doc_id, text in runs
        ],
    )
    format_query = "Extract structured data from this {} document (prompt: 3)".format
    assert rows(
        report("eval_records"),
        "response_id",
        "source_text",
        "inputs.*",
        "outputs.*",
        "expectations.*",
    ) == [
        (1, "text", format_query("unknown"), "{}", ["A", "A"]),
        (2, None, format_query("KIID"), " x ", None),
    ]


def test_judge_rule_agreement_computes_agreement_rate_and_kappa(tables, report):
    tables.add(
        "eval_test_corpus",
        [("d", "KIID", "t", '["ISIN is A"]'), ("e", None, "t", '["ISIN is A"]')] * 2,
    )
    correct = '{"isin": "A"}'
    cases = [
        ("d", "yes", correct),
        ("d", "yes", correct),
        ("d", "no", "{}"),
        ("d", "yes", "{}"),
        ("e", "yes", correct),
    ]
    cases += [("d", "Yes", correct), ("d", 1.0, correct)]
    tables.add(
        "eval_responses",
        [
            make_eval_response_row(response_id, 1, *case)
            for response_id, case in enumerate(cases)
        ],
    )
    assert rows(report("judge_rule_agreement")) == [
        (None, 1, 0, 0, 0, 1.0, None),
        ("KIID", 2, 1, 1, 0, 0.75, 0.5),
    ]


def test_regressions_compare_latest_attempts_on_documents_common_to_both_versions(
    tables, report
):
    register_prompts(tables, {"p": {"production": 1, "staging": 2}})
    tables.add("eval_test_corpus", [{"doc_id": doc_id} for doc_id in "abcd" * 2])
    runs = [
        (1, "a", 0.5),
        (2, "a", 0.49),
        (1, "b", "Yes"),
        (2, "b", "yes"),
        (1, "d", "yes"),
    ]
    runs += [(1, "c", "yes"), (2, "c", "no"), (2, "c", "yes")]
    tables.add(
        "eval_responses",
        [
            make_eval_response_row(response_id, *run)
            for response_id, run in enumerate(runs)
        ],
    )
    assert keyed(report("prompt_regressions"), "doc_id", "outcome") == {
        "a": "regressed",
        "b": "improved",
    }


def test_version_ranking_breaks_ties_by_document_count_then_version(tables, report):
    tables.add("eval_test_corpus", [{"doc_id": doc_id} for doc_id in "ab" * 2])
    runs = [
        (1, "a", "yes"),
        (1, "b", "yes"),
        (2, "a", "yes"),
        (3, "b", 0.5),
        (4, "a", "yes"),
        (4, "b", None),
    ]
    tables.add(
        "eval_responses",
        [
            make_eval_response_row(response_id, *run)
            for response_id, run in enumerate(runs)
        ],
    )
    assert rows(
        report("rank_versions_by_doc_type").drop("prompt_name", "doc_type")
    ) == [(1, 2, 1.0, 1), (2, 1, 1.0, 3), (3, 1, 1.0, 2), (4, 2, 0.5, 4)]


def test_gate_records_preserve_zeros_and_nulls_and_truncate_text_to_500_characters(
    tables, report
):
    entities = [{"extracted_at": ts} for ts in (A_DAY_AGO, JUST_AFTER, None, NOW, NOW)]
    tables.add(
        "extracted_entities",
        [
            *entities,
            {"extracted_at": JUST_INSIDE, "risk_rating": 0, "full_text": "📎" * 501},
        ],
    )
    (_, query, response), *empty_text_rows = rows(
        report("gate_records"), "extracted_at", "query", "response"
    )
    assert query == f"Extract structured data from this document: {'📎' * 500}..."
    assert list(json.loads(response).values()) == [
        None,
        None,
        None,
        "0",
        None,
        None,
        None,
        None,
        None,
    ]
    assert [row[:2] for row in empty_text_rows] == [
        (NOW, "Extract structured data from this document: ...")
    ] * 2


def test_completeness_splits_at_window_boundary_and_counts_whitespace_as_populated(
    tables, report
):
    values = [
        (NOW, " "),
        (JUST_INSIDE, ""),
        (A_DAY_AGO, "X"),
        (JUST_AFTER, "X"),
        (None, "X"),
    ]
    entities = [{"extracted_at": ts, "isin": isin} for ts, isin in values]
    entities += [
        {"extracted_at": NOW, "extraction_error": "timeout"},
        {"extracted_at": NOW, "doc_type": "KIID"},
    ]
    tables.add("extracted_entities", entities)
    assert rows(report("field_completeness").where("field_name = 'isin'")) == [
        (None, "isin", 2, 1, 0.5, 1.0),
        ("KIID", "isin", 1, 0, 0.0, None),
    ]


def test_isin_conflicts_count_distinct_files_and_break_ties_by_lowest_value(
    tables, report
):
    extractions = [("1", "b"), ("1", "b"), ("2", "B"), ("3", ""), (None, "c")]
    entities = [
        {"file_path": path, "fund_name": name, "risk_rating": 1}
        for path, name in extractions
    ]
    tables.add(
        "extracted_entities",
        [row | {"isin": isin} for row in entities for isin in ("XA0000000001", "XA1")],
    )
    assert rows(report("isin_conflicts")) == [
        ("XA0000000001", "fund_name", 2, "B", 1, 1)
    ]


def test_blocked_promotions_with_null_reason_are_counted_but_not_listed(tables, report):
    blocks = [
        (JUST_INSIDE, 2, "low"),
        (JUST_INSIDE, 2, "low"),
        (time_ago(hours=1), 10, "worse"),
        (NOW, 3, None),
    ]
    blocks += [(A_DAY_AGO, 4, "old"), (JUST_AFTER, 5, "early"), (None, 6, "undated")]
    audit_rows = [
        {
            "decided_at": ts,
            "staging_version": version,
            "reason": reason,
            "decision": "BLOCK",
        }
        for ts, version, reason in blocks
    ]
    tables.add(
        "prompt_cicd_audit", [*audit_rows, {"decided_at": NOW, "decision": "block"}]
    )
    assert rows(report("blocked_promotions")) == [
        (4, ["v10: worse", "v2: low", "v2: low"], NOW)
    ]


def test_change_history_returns_latest_50_in_order_and_handles_extreme_scores(
    tables, report
):
    scores = [0.0, 0.5005, 1e10, 1e300, float("nan"), None]
    scored_rows = [
        {"decided_at": NOW, "prompt_name": "b", "staging_correctness": score}
        for score in reversed(scores)
    ]
    unscored_rows = [
        {"decided_at": NOW, "prompt_name": "a"},
        {"prompt_name": "undated"},
        *[{"decided_at": A_DAY_AGO}] * 50,
    ]
    tables.add("prompt_cicd_audit", scored_rows + unscored_rows)
    actual = [
        (row["prompt_name"], row["staging_score"])
        for row in collect_records(report("prompt_change_history"))
    ]
    assert actual == [
        ("a", None),
        *(("b", s) for s in (0.0, 0.501, 1e10, 1e300, None, None)),
        *[(None, None)] * 43,
    ]


def test_means_and_decisions_handle_very_large_scores(tables, report):
    register_prompts(tables, {"p": {"production": 1, "staging": 2}})
    tables.add("eval_test_corpus", [{"doc_id": doc_id} for doc_id in "ab"])
    tables.add(
        "eval_responses",
        [
            make_eval_response_row(1, 1, "a", 1e17),
            make_eval_response_row(2, 2, "a", 1e10),
            make_eval_response_row(3, 2, "b", 1.0),
        ],
    )
    tables.add(
        "quality_gate_history",
        [{"eval_timestamp": NOW, "avg_correctness": score} for score in (1e10, 1.0)],
    )
    assert keyed(report("mean_judge_scores"), "prompt_version", "avg_correctness") == {
        1: 1e17,
        2: 5_000_000_000.5,
    }
    assert rows(report("review_prompt_releases"), "decision") == [("BLOCK",)]
    assert rows(report("quality_drift"), "avg_correctness", "status") == [
        (5_000_000_000.5, "OK")
    ]


def test_access_summary_matches_schema_literally_and_sorts_by_count_descending(
    tables, report
):
    included = [make_audit_event(1, JUST_INSIDE, user=None, table=TABLE)] * 2 + [
        make_audit_event(2, NOW, user=None, table=TABLE, status=403)
    ]
    excluded = [make_audit_event(3, ts, table=TABLE) for ts in (A_DAY_AGO, JUST_AFTER)]
    excluded += [
        make_audit_event(4, NOW, table="main.fundxdocs.clients"),
        make_audit_event(5, NOW, "updateTable", table=TABLE),
    ]
    tables.add(
        "access_audit", [make_audit_event(6, NOW, table=TABLE), *included, *excluded]
    )
    assert [
        tuple(row.values()) for row in collect_records(report("access_summary"))
    ] == [
        (None, "getTable", TABLE, 3, JUST_INSIDE, NOW),
        ("ada@example.com", "getTable", TABLE, 1, NOW, NOW),
    ]


def test_latest_20_accesses_break_ties_by_id_and_include_duplicates(tables, report):
    tables.add(
        "access_audit",
        [
            make_audit_event(99, ts, table=TABLE)
            for ts in (time_ago(hours=1), JUST_AFTER)
        ],
    )
    assert report("recent_governed_access").count() == 0
    tables.add(
        "access_audit",
        [
            make_audit_event(n, NOW, "updateTable", table=TABLE, status=n)
            for n in [*range(25), 24]
        ],
    )
    assert [
        row["status_code"] for row in collect_records(report("recent_governed_access"))
    ] == [24, *range(24, 5, -1)]


def test_recertification_is_case_insensitive_and_ignores_duplicates_and_denied_reads(
    tables, report
):
    tables.add(
        "entitlements",
        [
            ("ADA", "analyst", None),
            ("ada", "analyst", None),
            ("bo", None, None),
            (None,) * 3,
        ],
    )
    reads = [
        (1, "Ada", 200),
        (1, "Ada", 200),
        (2, "bo", 403),
        (3, "cy", 200),
        (4, None, 200),
    ]
    tables.add(
        "access_audit",
        [
            make_audit_event(n, NOW, user=user, table=TABLE, status=status)
            for n, user, status in reads
        ],
    )
    assert rows(report("access_recertification")) == [
        ("ada", 1, 1, NOW, "active"),
        ("bo", 1, 0, None, "unused"),
        ("cy", 0, 1, NOW, "no_grant"),
    ]


def test_access_pattern_first_seen_at_window_boundary_is_not_new(tables, report):
    events = [
        (1, A_DAY_AGO, "getTable", "ada"),
        (2, NOW, "getTable", "ada"),
        (3, NOW, "commandSubmit", "ada"),
    ]
    events += [(4, JUST_INSIDE, "getTable", "Ada")] * 2 + [
        (5, JUST_AFTER, "getTable", "Ada"),
        (6, NOW, "getTable", None),
    ]
    tables.add("access_audit", [make_audit_event(*row, table=TABLE) for row in events])
    assert rows(report("new_access_patterns").drop("table_accessed")) == [
        ("Ada", "getTable", JUST_INSIDE, 1, True),
        ("ada", "commandSubmit", NOW, 1, False),
    ]


def test_access_volume_is_flagged_only_above_three_times_seven_day_mean(tables, report):
    daily_counts = [
        ("at the limit", 7, 49),
        ("at the limit", 0, 21),
        ("above", 7, 48),
        ("above", 8, 99),
        ("above", 0, 21),
    ]
    accesses = [
        (user, days_ago)
        for user, days_ago, count in [*daily_counts, ("few", 0, 19)]
        for _ in range(count)
    ]
    events = [
        make_audit_event(n, time_ago(days=days_ago), user=user, table=f"t{n % 2}")
        for n, (user, days_ago) in enumerate(accesses)
    ]
    tables.add("access_audit", events * 2)
    assert rows(report("unusual_access_volume")) == [("above", NOW.date(), 21, 48, 2)]


def test_heavy_hitters_include_item_at_exactly_one_percent(tables, report):
    users = ["busy"] * 197 + ["edge"] * 2 + ["rare"] + [None] * 50
    tables.add(
        "access_audit",
        [make_audit_event(1, NOW, user=user, table=None) for user in users],
    )
    assert rows(report("approx_heavy_hitters")) == [
        ("user", "busy", 197, 200),
        ("user", "edge", 2, 200),
    ]
