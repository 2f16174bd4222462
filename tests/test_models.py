"""Tests for the trained models on held-out data. The documents and audit events built here are synthetic."""

import pytest
from pyspark.sql.functions import col, expr, lit

from folioguard.functions.fields import DOCUMENT_TYPES
from folioguard.models import access_profile
from folioguard.models.access_profile import anomaly_scores
from folioguard.models.document_type import DocumentTypeClassifier
from folioguard.models.judge_proxy import JudgeProxy
from folioguard.operators.corpus import prepare_documents
from folioguard.plans.audit.queries import access_anomaly_scores
from folioguard.plans.documents.queries import learn_document_type
from folioguard.plans.evaluation.queries import learn_judge_verdict
from folioguard.sources.tables import read_table
from tests.support import (
    time_ago,
    make_audit_event,
    make_dataframe,
    keyed,
    collect_records,
    rows,
    run_duckdb_sql,
)


def test_classifier_predicts_unseen_texts_and_matches_after_reload(
    spark, sample_folder, tmp_path
):
    predictions_df = learn_document_type(spark, sample_folder, str(tmp_path / "model"))
    pairs = [
        pair
        for pair in rows(predictions_df, "recorded_type", "predicted_type")
        if pair[0] in DOCUMENT_TYPES
    ]
    assert (
        sum(label == prediction for label, prediction in pairs) >= 0.97 * len(pairs) > 0
    )

    texts_df = read_table(spark, sample_folder, "extracted_entities").where(
        "full_text IS NOT NULL"
    )
    loaded_model = DocumentTypeClassifier.load(str(tmp_path / "model"))
    reclassified_df = loaded_model.classify(texts_df)
    assert rows(reclassified_df, "file_path", "predicted_type") == rows(
        predictions_df, "file_path", "predicted_type"
    )

    bulleted_expr = r"'- ' || replace(full_text, '\n', '\n- ')"
    for layout_expr in (bulleted_expr, r"'Page 1 ' || replace(full_text, '\n', ' ')"):
        reformatted_df = texts_df.where(
            col("doc_type").isin(*DOCUMENT_TYPES)
        ).withColumn("full_text", expr(layout_expr))
        assert loaded_model.classify(reformatted_df).where(
            "predicted_type = doc_type"
        ).count() >= 0.97 * len(pairs)


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([("Unknown label", "Key facts"), ("KIID", None)], "Other"),
        ([("KIID", "Key facts\nRisk: 1")], "KIID"),
    ],
)
def test_classifier_handles_missing_classes_in_training_data(spark, examples, expected):
    classifier = DocumentTypeClassifier.train(
        make_dataframe(spark, "doc_type string, parsed_text string", examples)
    )
    texts_df = make_dataframe(
        spark, "full_text string", [("Key facts",), ("",), ("📎",)]
    )
    predictions = keyed(classifier.classify(texts_df), "full_text", "predicted_type")
    assert predictions["Key facts"] == expected
    assert set(predictions.values()) <= set(DOCUMENT_TYPES)


def test_judge_proxy_meets_holdout_auc_threshold_and_is_deterministic(
    spark, sample_folder
):
    scored = rows(learn_judge_verdict(spark, sample_folder))
    holdout_sql = "FROM eval_responses WHERE response IS NOT NULL AND requested_at >= TIMESTAMPTZ '2025-09-24 00:00:00Z'"
    assert [row[0] for row in scored] == sorted(
        run_duckdb_sql(sample_folder, holdout_sql)["response_id"].to_pylist()
    )
    positives, negatives = (
        [probability for _, verdict, probability in scored if verdict == label]
        for label in ("yes", "no")
    )
    area_under_curve = sum(
        (a > b) + (a == b) / 2 for a in positives for b in negatives
    ) / (len(positives) * len(negatives))
    assert area_under_curve >= 0.85
    assert all(0 <= probability <= 1 for *_, probability in scored)
    assert rows(learn_judge_verdict(spark, sample_folder)) == scored


def test_judge_proxy_trains_on_minimal_data_and_supports_save_and_load(spark, tmp_path):
    schema_ddl = "response string, parsed_text string, facts array<string>"
    responses_df = prepare_documents(
        make_dataframe(spark, schema_ddl, [("{}", None, None), ("", "text", None)] * 50)
    )
    untrained_proxy = JudgeProxy.train(responses_df.limit(0), lit(True))
    assert set(rows(untrained_proxy.score(responses_df), "yes_probability")) == {(0.5,)}
    proxy = JudgeProxy.train(responses_df, col("response") == "{}")
    probabilities = keyed(
        proxy.score(responses_df).distinct(), "response", "yes_probability"
    )
    assert probabilities[""] < 0.1 and probabilities["{}"] > 0.9
    proxy.save(spark, str(tmp_path / "model"))
    assert JudgeProxy.load(spark, str(tmp_path / "model")) == proxy


def test_injected_anomalies_rank_highest_and_report_top_signal(spark):
    def make_daily_specs(user, days_ago, count=10, hour=2, **overrides):
        return [
            {
                "at": time_ago(days=days_ago, hours=hour + n % 2),
                "user": user,
                **overrides,
            }
            for n in range(count)
        ]

    anomalies = {
        "volume": {"count": 80},
        "hour": {"hour": 9},
        "table": {"table": "payroll"},
        "denied": {"status": 403},
    }
    event_specs = [
        spec
        for user in (*anomalies, "steady")
        for days_ago in range(1, 15)
        for spec in make_daily_specs(user, days_ago, 9 + days_ago % 3)
    ]
    event_specs += [
        spec
        for user, overrides in anomalies.items()
        for spec in make_daily_specs(user, 0, **overrides)
    ]
    event_specs += make_daily_specs("newcomer", 0, table=None) + make_daily_specs(
        None, 0
    )
    events = [make_audit_event(index, **spec) for index, spec in enumerate(event_specs)]

    rows_by_rank = keyed(
        anomaly_scores(
            make_dataframe(spark, "access_audit", events + events[:1] * 500)
        ),
        "anomaly_rank",
    )
    assert sorted(rows_by_rank) == list(range(1, 76))
    top_rows = [rows_by_rank[rank] for rank in (1, 2, 3, 4)]
    assert {
        (row["user_email"], row["top_signal"], row["access_day"]) for row in top_rows
    } == {(name, name, time_ago().date()) for name in anomalies}
    assert rows_by_rank[4]["anomaly_score"] > 5 * rows_by_rank[5]["anomaly_score"]


def test_task_count_scales_with_event_count_without_changing_scores(spark, monkeypatch):
    num_tasks = spark.sparkContext.defaultParallelism + 8
    events = [
        make_audit_event(n, time_ago(days=n % 5, hours=n % 3), user=f"user{n // 10}")
        for n in range(20 * num_tasks)
    ]
    audit_df = make_dataframe(spark, "access_audit", events)
    original_conf = spark.conf.getAll
    expected = rows(anomaly_scores(audit_df))

    monkeypatch.setattr(access_profile, "EVENTS_PER_TASK", 20)
    scored_df = anomaly_scores(audit_df)
    assert len(scored_df.inputFiles()) == num_tasks
    assert rows(scored_df) == expected
    assert spark.conf.getAll == original_conf


def test_scores_every_active_user_day_in_sample_data(spark, sample_folder):
    user_days_sql = """
        SELECT user_identity.email, CAST(event_time AS DATE), count(DISTINCT event_id) FROM access_audit
        WHERE user_identity.email IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    scored_df = access_anomaly_scores(spark, sample_folder).where(
        "anomaly_score BETWEEN 0 AND 1e6"
    )
    expected = [
        tuple(row.values())
        for row in collect_records(run_duckdb_sql(sample_folder, user_days_sql))
    ]
    assert rows(scored_df, "user_email", "access_day", "event_count") == expected
