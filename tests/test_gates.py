"""Tests for the quality gate and the downstream promotion workflow. All extractions are synthetic."""

import json

import pytest

from folioguard.jobs.quality_gate import (
    HISTORY_TABLE,
    VERDICTS_TABLE,
    QualityGateFailed,
    replay_daily_gates,
    run_quality_gate,
)
from folioguard.jobs.registry_store import MOVES_TABLE
from folioguard.jobs.releases import (
    GATE_ALERTS_TABLE,
    TENANT_GATES_TABLE,
    gate_then_promote,
)
from folioguard.operators.gates import GateThresholds, score_gold
from folioguard.operators.inference import Model
from folioguard.streaming.documents import process_text_documents
from tests.support import (
    NOW,
    CallCounter,
    register_prompts,
    time_ago,
    make_dataframe,
    keyed,
    rows,
)


def make_extraction_rows(good=0, wrong=0, sloppy=0, tenant="t", at=NOW):
    """Build rows that pass (`good`), fail only correctness (`wrong`) or fail only the guidelines (`sloppy`)."""
    row_fields = (
        [{"doc_type": "Other"}] * good
        + [{}] * wrong
        + [{"doc_type": "Other", "fund_name": ""}] * sloppy
    )
    return [
        {"file_path": f"/landing/{tenant}/f", "extracted_at": at} | fields
        for fields in row_fields
    ]


def test_score_gold_reports_each_rule_violation(spark):
    cases = {
        "none": {"full_text": "on 7 MARCH 2025", "doc_date": "2025-03-07"},
        "not a code": {"full_text": "CONFIRMATION ZZ000000000000000001 XA0000000001x"},
        "grounded": {"risk_rating": 3},
        "no_empty_strings": {"client_name": ""},
        "isin_shape": {"full_text": "xa0000000001", "isin": "xa0000000001"},
        "bare_rating": {"full_text": "0", "risk_rating": 0},
        "iso_date": {"full_text": "2025-02-30", "doc_date": "2025-02-30"},
        "known_type": {"doc_type": None},
        "isin_found": {"full_text": "line\nXA0000000001."},
        "known_jurisdiction": {"full_text": "UK", "jurisdiction": "uk"},
    }
    gold_df = make_dataframe(
        spark,
        "extracted_entities",
        [{"file_path": name, "doc_type": "KIID"} | row for name, row in cases.items()],
    )
    expected = {
        name: [] if name in ("none", "not a code") else [name] for name in cases
    }
    assert keyed(score_gold(gold_df), "file_path", "failed_rules") == expected


def test_gate_passes_when_scores_equal_thresholds(tables, schema):
    tables.add("extracted_entities", make_extraction_rows(good=5, wrong=3, sloppy=2))
    result = run_quality_gate(schema, NOW)
    assert (
        result.avg_correctness,
        result.avg_guidelines,
        result.gate_passed,
        result.reason,
    ) == (0.7, 0.8, True, None)


def test_failed_gate_writes_history_before_raising(tables, schema):
    tables.add("extracted_entities", make_extraction_rows(wrong=15, sloppy=1))
    with pytest.raises(QualityGateFailed) as exc_info:
        run_quality_gate(schema, NOW, thresholds=GateThresholds(0.5, 0.95))
    assert (
        exc_info.value.result.reason
        == "Correctness 0.063 < 0.5; Guidelines 0.938 < 0.95"
    )
    assert rows(schema.read(HISTORY_TABLE)) == [
        (NOW, 16, 0.0625, 0.9375, 0.5, 0.95, False)
    ]


def test_empty_daily_window_passes_without_writing_history(tables, schema):
    tables.add(
        "extracted_entities",
        make_extraction_rows(wrong=1, at=time_ago(days=1))
        + make_extraction_rows(wrong=1, at=time_ago(seconds=-1)),
    )
    result = run_quality_gate(schema, NOW)
    assert (
        result.num_records,
        result.avg_correctness,
        result.gate_passed,
        result.reason,
    ) == (0, None, True, "no_data")
    assert not schema.exists(HISTORY_TABLE)


def test_limit_selects_latest_rows_and_prefers_failures_on_ties(tables, schema):
    tables.add(
        "extracted_entities",
        make_extraction_rows(good=1)
        + make_extraction_rows(good=3, wrong=1, at=time_ago(hours=1)),
    )
    assert (
        run_quality_gate(schema, NOW, limit=2, raise_on_failure=False).avg_correctness
        == 0.5
    )
    assert run_quality_gate(schema, NOW, limit=None).avg_correctness == 0.8
    assert schema.read(HISTORY_TABLE).count() == 2


def test_judge_is_called_once_for_each_of_the_latest_rows(tables, schema, tmp_path):
    log_path = tmp_path / "cases"

    def fake_judge(prompt, **settings):
        payload = prompt.rpartition("\n")[2]
        with log_path.open("a") as log_file:
            log_file.write(json.loads(payload)["document"])
        return '{"correctness": "yes"}'

    tables.add(
        "extracted_entities",
        [{"full_text": str(n), "extracted_at": time_ago(hours=n)} for n in range(3)],
    )
    result = run_quality_gate(
        schema, NOW, limit=2, judge=Model(fake_judge), raise_on_failure=False
    )
    assert (result.num_records, result.avg_correctness, result.reason) == (
        2,
        1.0,
        "Guidelines 0.000 < 0.8",
    )
    assert sorted(log_path.read_text()) == ["0", "1"]


def test_gate_counts_judge_errors_as_failures_and_reruns_only_failed_calls(
    tables, schema, tmp_path
):
    def fake_judge(prompt, **settings):
        if "tail of a long text" in prompt:
            raise TimeoutError("too slow")
        return '{"correctness": "yes", "extraction_quality": "yes"}'

    counter = CallCounter(tmp_path)
    texts = ["copy", "copy", None, "x" * 5000 + "tail of a long text"]
    tables.add(
        "extracted_entities",
        [{"full_text": text, "extracted_at": NOW} for text in texts],
    )
    for expected_calls in (3, 1):
        with pytest.raises(
            QualityGateFailed, match=r"failed: Guidelines 0.750 < 0.8$"
        ) as exc_info:
            run_quality_gate(schema, NOW, limit=None, judge=counter.model(fake_judge))
        assert (
            exc_info.value.result.num_records,
            exc_info.value.result.unjudged_records,
            counter.take(),
        ) == (4, 1, expected_calls)
    rationales_df = schema.read(VERDICTS_TABLE).selectExpr("verdicts[0].rationale")
    assert rows(rationales_df) == [(None,)] * 3 + [("The judge failed: too slow",)]
    assert (
        rows(schema.read(HISTORY_TABLE), "avg_correctness", "gate_passed")
        == [(0.75, False)] * 2
    )


def test_judge_can_block_tenant_promotion(tables, schema):
    register_prompts(tables, {"main.t.doc_extractor": {"staging": 1}})
    tables.add("extracted_entities", make_extraction_rows(good=3))
    rejecting_judge = Model(lambda prompt, **settings: '{"correctness": "no"}')
    assert rows(
        gate_then_promote(schema, NOW, limit=2, judge=rejecting_judge),
        "num_records",
        "outcome",
    ) == [(2, "blocked")]


def test_gate_reads_gold_table_written_by_pipeline(tables, schema):
    tables.add(
        "raw_documents", [("a.txt", NOW, 60, b"Compliance Report\n" + b"x" * 42)]
    )
    process_text_documents(schema)
    assert run_quality_gate(schema).num_records == 1


def test_replay_overwrites_only_the_requested_day(tables, schema):
    tables.add(
        "extracted_entities",
        make_extraction_rows(good=1)
        + make_extraction_rows(good=1, at=time_ago(days=1)),
    )
    replay_daily_gates(schema)
    tables.add(
        "extracted_entities",
        make_extraction_rows(wrong=1)
        + make_extraction_rows(wrong=1, at=time_ago(days=1)),
    )
    history = rows(
        replay_daily_gates(schema, NOW.date()), "eval_day", "num_records", "reason"
    )
    assert history == [
        (time_ago(days=1).date(), 1, None),
        (NOW.date(), 2, "Correctness 0.500 < 0.7"),
    ]


def test_promotion_isolates_tenant_failures_and_is_idempotent(tables, schema):
    aliases = {
        "bad": {"production": 1, "staging": 2},
        "good": {"production": 1, "staging": 2},
        "idle": {"staging": 1},
    }
    register_prompts(
        tables,
        {
            f"main.{tenant}.doc_extractor": tenant_aliases
            for tenant, tenant_aliases in aliases.items()
        },
    )
    tables.add(
        "extracted_entities",
        make_extraction_rows(good=1, tenant="good")
        + make_extraction_rows(wrong=1, tenant="bad"),
    )

    first_run = [row[1:] for row in rows(gate_then_promote(schema, NOW))]
    assert first_run == [
        (1, False, "blocked", 2, 1, None),
        (1, True, "promoted", 2, 2, 1),
        (0, True, "promoted", 1, 1, None),
    ]
    assert rows(schema.read(TENANT_GATES_TABLE), "tenant", "gate_passed") == [
        ("bad", False),
        ("good", True),
        ("idle", True),
    ]
    alias_moves = rows(schema.read(MOVES_TABLE))

    second_run = [row[3:] for row in rows(gate_then_promote(schema, NOW))]
    assert second_run == [
        ("blocked", 2, 1, None),
        ("unchanged", 2, 2, 1),
        ("unchanged", 1, 1, None),
    ]
    assert rows(schema.read(MOVES_TABLE)) == alias_moves
    assert rows(schema.read(GATE_ALERTS_TABLE), "tenant", "reason") == [
        ("bad", "Correctness 0.000 < 0.7")
    ]
