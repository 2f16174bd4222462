"""Tests for the document job across batches, restarts and full refreshes. All documents are synthetic."""

import json
import os
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from folioguard.jobs.document_runs import EXPECTATION_COUNTS_TABLE, DocumentRun
from folioguard.jobs.document_stages import hosted_stages, local_stages, model_stages
from folioguard.jobs.quality_gate import (
    RUN_HISTORY_TABLE,
    QualityGateFailed,
    gate_live_prompts,
    gated_gold,
)
from folioguard.models.offline import echo_model
from folioguard.operators.inference import Model
from folioguard.plans.documents import queries
from folioguard.sources.files import read_files
from folioguard.sources.tables import (
    BRONZE_TABLE,
    GOLD_TABLE,
    PARSED_TABLE,
    SILVER_TABLE,
)
from folioguard.sources.tenant import TenantSchema
from folioguard.streaming.documents import (
    ingest_folder,
    persist_parsed_replies,
    process_documents,
    process_folder,
    process_pdf_documents,
    process_text_documents,
    process_then_gate,
)
from tests import plain
from tests.support import (
    NOW,
    CallCounter,
    register_prompts,
    time_ago,
    assert_same_rows,
    delete_last_commit,
    make_dataframe,
    keyed,
    collect_records,
    rows,
    run_duckdb_sql,
)

REPORT_TEMPLATE = "Compliance Report\nClient Name: {}\nThis line makes the text long enough to extract from."


def make_upload_row(path, client="Alder", modified_at=NOW):
    content = REPORT_TEMPLATE.format(client).encode()
    return path, modified_at, len(content), content


def reply(
    reply_id,
    path,
    text=REPORT_TEMPLATE,
    error=None,
    response='{"client_name": "Alder"}',
    uri=None,
):
    parsed = {
        "document": {"elements": [{"content": text}], "page_count": 1},
        "error": {"message": error},
    }
    result = {"response": response, "error_message": None} if response else None
    return reply_id, path, NOW, NOW, json.dumps(parsed), uri, NOW, result


def crash(documents):
    raise ConnectionError("stopped before gold")


def test_sample_text_documents_match_reference_implementation(spark, sample_folder):
    expected = []
    files = run_duckdb_sql(
        sample_folder,
        "SELECT DISTINCT file_path, file_modified_at, content FROM raw_documents",
    )
    for file in collect_records(files):
        parsed = plain.parse_file(file["file_path"], file.pop("content"))
        if len(parsed["full_text"]) > 50:
            text_fields = {
                "full_text": parsed["full_text"],
                "page_count": parsed["page_count"],
            }
            expected.append(
                file | text_fields | plain.labelled_fields(parsed["full_text"])
            )
    gold_df = queries.process_text_documents(spark, sample_folder)
    assert_same_rows(
        gold_df.where("extracted_at IS NOT NULL").drop("extracted_at"), expected
    )


def test_job_with_parser_and_model_processes_all_readable_files(spark, sample_folder):
    parsed_dfs = [
        query(spark, sample_folder)
        for query in (
            queries.parse_text_files,
            queries.parse_html_files,
            queries.decode_pdf_files,
        )
    ]
    expected = [
        row
        for df in parsed_dfs
        for row in rows(df.where("length(full_text) > 50"), "file_path", "full_text")
    ]
    gold_df = queries.process_documents_with_model(spark, sample_folder)
    assert rows(gold_df, "file_path", "full_text") == sorted(expected)
    success_count = gold_df.where("extraction_error IS NULL").count()
    assert (
        gold_df.where("doc_type IS NOT NULL").count()
        == success_count
        > len(expected) / 2
    )


def test_deduplicates_across_runs_and_treats_reupload_as_new_file(
    spark, tables, schema
):
    tables.add(
        "raw_documents",
        [
            make_upload_row("a.txt"),
            make_upload_row("a.txt"),
            make_upload_row("scan.tiff"),
        ],
    )
    assert rows(process_text_documents(schema), "file_path", "client_name") == [
        ("a.txt", "Alder")
    ]
    tables.add(
        "raw_documents",
        [
            make_upload_row("a.txt"),
            make_upload_row("a.txt", "Birch", time_ago(days=400)),
            ("b.txt", NOW, 2, b"hi"),
        ],
    )
    gold_df = process_text_documents(schema)

    assert rows(gold_df, "file_path", "client_name") == [
        ("a.txt", "Alder"),
        ("a.txt", "Birch"),
    ]
    assert rows(process_text_documents(schema)) == rows(gold_df)
    assert (
        schema.read(BRONZE_TABLE)
        .where("content IS NOT NULL AND ingested_at IS NOT NULL")
        .count()
        == 4
    )
    assert ("scan.tiff", "unsupported format") in rows(
        schema.read(SILVER_TABLE), "file_path", "parse_error"
    )
    assert "content" not in schema.read(SILVER_TABLE).columns
    assert rows(schema.read(PARSED_TABLE), "file_path") == [
        ("a.txt",),
        ("a.txt",),
        ("b.txt",),
    ]
    counts_df = (
        schema.read(EXPECTATION_COUNTS_TABLE)
        .groupBy("rule_name")
        .sum("passed_rows", "failed_rows")
    )
    assert rows(counts_df) == [
        ("has_text", 2, 2),
        ("no_extract_error", 2, 0),
        ("no_parse_error", 3, 1),
        ("valid_extraction", 2, 0),
        ("valid_parse", 4, 0),
    ]

    single_batch_schema = TenantSchema.scratch(spark)
    DocumentRun(single_batch_schema, local_stages(), 1).process_batch(
        schema.source("raw_documents"), 0
    )
    incremental_df = gold_df.drop("parsed_at", "extracted_at")
    assert_same_rows(
        single_batch_schema.read(GOLD_TABLE).select(*incremental_df.columns),
        incremental_df,
    )


def test_files_are_not_reparsed_after_crash_or_full_refresh(tables, schema, tmp_path):
    log_path = tmp_path / "parsed"

    def parser(data):
        with log_path.open("a") as log_file:
            log_file.write(plain.labelled_fields(data.decode())["client_name"])
        return [data.decode()], 1

    stages = local_stages(parser)
    tables.add("raw_documents", [make_upload_row("a.pdf", "A")])
    process_documents(schema, stages)
    tables.add("raw_documents", [make_upload_row("b.pdf", "B")])
    with pytest.raises(StreamingQueryException, match="stopped before gold"):
        process_documents(schema, replace(stages, extract=crash))
    assert rows(process_documents(schema, stages), "client_name") == [("A",), ("B",)]

    tables.add("raw_documents", [make_upload_row("c.pdf", "C")])
    assert rows(
        process_documents(schema, stages, full_refresh=True), "client_name"
    ) == [("A",), ("B",), ("C",)]
    assert log_path.read_text() == "ABC"
    assert [
        schema.read(table).count()
        for table in (BRONZE_TABLE, SILVER_TABLE, PARSED_TABLE, GOLD_TABLE)
    ] == [3, 3, 3, 3]
    assert process_documents(schema, stages).count() == 3


def test_pdf_uses_latest_reply_and_full_refresh_includes_late_replies(tables, schema):
    tables.add(
        "raw_documents",
        [
            make_upload_row(name)
            for name in (
                "retried.PDF",
                "spoilt.pdf",
                "late.pdf",
                "uncalled.pdf",
                "a.txt",
            )
        ],
    )
    tables.add(
        "service_replies",
        [
            reply(1, "retried.PDF", error="busy"),
            reply(2, "retried.PDF", response="not json"),
            reply(3, "spoilt.pdf"),
            reply(4, "spoilt.pdf", error="locked"),
            reply(5, "uncalled.pdf", response=None),
            reply(6, "a.txt"),
            reply(7, "unknown.pdf"),
        ],
    )
    assert keyed(process_pdf_documents(schema), "file_path", "extraction_error") == {
        "retried.PDF": "invalid JSON"
    }
    assert schema.read(SILVER_TABLE).count() == 4
    assert rows(schema.read(PARSED_TABLE), "file_path") == [
        ("retried.PDF",),
        ("uncalled.pdf",),
    ]

    tables.add("service_replies", [reply(8, "late.pdf")])
    refreshed_df = process_pdf_documents(schema, full_refresh=True)
    assert keyed(refreshed_df, "file_path", "client_name") == {
        "retried.PDF": None,
        "late.pdf": "Alder",
    }


def test_late_replies_are_processed_exactly_once_after_partial_failure(tables, schema):
    tables.add(
        "raw_documents",
        [
            make_upload_row(name)
            for name in ("prompt.pdf", "late.pdf", "busy.pdf", "never.pdf")
        ],
    )
    tables.add(
        "service_replies", [reply(1, "prompt.pdf"), reply(2, "busy.pdf", error="busy")]
    )
    assert rows(process_pdf_documents(schema), "file_path") == [("prompt.pdf",)]

    tables.add("service_replies", [reply(3, "late.pdf"), reply(4, "busy.pdf")])
    with pytest.raises(ConnectionError, match="stopped before gold"):
        process_documents(schema, replace(hosted_stages(schema), extract=crash))
    for _ in range(2):
        assert rows(process_pdf_documents(schema), "file_path") == [
            ("busy.pdf",),
            ("late.pdf",),
            ("prompt.pdf",),
        ]
    attempts = keyed(
        schema.read(SILVER_TABLE).groupBy("file_path").count(), "file_path", "count"
    )
    assert attempts == {"prompt.pdf": 1, "late.pdf": 2, "busy.pdf": 2, "never.pdf": 1}
    assert schema.read(PARSED_TABLE).count() == 3


def test_incremental_runs_produce_same_gold_table_as_single_run(spark, tables, schema):
    tables.add(
        "raw_documents",
        [
            make_upload_row(name)
            for name in ("a.pdf", "b.pdf", "late.pdf", "withdrawn.pdf")
        ],
    )
    replies = [
        reply(1, "a.pdf", response="not json"),
        reply(2, "b.pdf", response=None),
        reply(3, "withdrawn.pdf"),
    ]
    tables.add("service_replies", [*replies, reply(4, "early.pdf")])
    process_pdf_documents(schema)
    tables.add(
        "service_replies",
        [
            reply(5, "a.pdf"),
            reply(6, "b.pdf"),
            reply(7, "withdrawn.pdf", error="locked"),
        ],
    )
    process_pdf_documents(schema)
    tables.add(
        "raw_documents", [make_upload_row("early.pdf"), make_upload_row("a.pdf")]
    )
    corrected_reply = reply(
        9,
        "b.pdf",
        text=REPORT_TEMPLATE + " Corrected.",
        response='{"client_name": "Birch"}',
    )
    tables.add(
        "service_replies",
        [reply(8, "late.pdf"), corrected_reply, reply(0, "a.pdf", error="stale")],
    )

    gold_df = process_pdf_documents(schema)
    expected_clients = {
        "a.pdf": "Alder",
        "b.pdf": "Birch",
        "early.pdf": "Alder",
        "late.pdf": "Alder",
    }
    assert keyed(gold_df, "file_path", "client_name") == expected_clients
    assert_same_rows(
        gold_df, process_pdf_documents(TenantSchema.scratch(spark, tables.folder))
    )
    assert "extraction_result" not in schema.read(PARSED_TABLE).columns


def test_full_refresh_reparses_when_parser_changes(tables, schema):
    def empty_parser(data):
        return [], 1

    def text_parser(data):
        return [data.decode()], 1

    tables.add("raw_documents", [make_upload_row("a.pdf")])
    assert process_documents(schema, local_stages(empty_parser)).count() == 0
    assert rows(
        process_documents(schema, local_stages(text_parser), full_refresh=True),
        "client_name",
    ) == [("Alder",)]


def test_batch_replay_and_retry_do_not_repeat_successful_model_calls(
    spark, tables, schema, tmp_path
):
    def flaky_model(prompt, **settings):
        if "Birch" in prompt:
            raise TimeoutError("too slow")
        return echo_model(prompt)

    def run_job(model_fn, **options):
        prompts_df = make_dataframe(
            spark, "prompt_versions", [("p", 7, "{{doc_text}}", None, None, NOW)]
        )
        stages = model_stages(
            schema, counter.model(model_fn), prompts_df, prompt_name=lit("p")
        )
        return (
            rows(
                process_documents(schema, stages, **options),
                "client_name",
                "extraction_error",
            ),
            counter.take(),
        )

    counter = CallCounter(tmp_path)
    tables.add(
        "raw_documents", [make_upload_row("a.txt"), make_upload_row("b.txt", "Birch")]
    )
    assert run_job(flaky_model) == ([(None, "too slow"), ("Alder", None)], 2)
    delete_last_commit(schema)
    assert run_job(flaky_model) == ([(None, "too slow"), ("Alder", None)], 1)
    assert run_job(echo_model, retry_failed=True) == (
        [("Alder", None), ("Birch", None)],
        1,
    )
    assert rows(
        schema.read(GOLD_TABLE), "run_number", "prompt_name", "prompt_version"
    ) == [(2, "p", 7), (3, "p", 7)]


def test_quality_gate_evaluates_only_rows_added_by_each_run(tables, schema):
    register_prompts(tables, {"p": {"production": 2}})
    tables.add("raw_documents", [make_upload_row("a.pdf")])
    valid_reply = reply(
        2, "b.pdf", response='{"doc_type": "Other"}', uri="prompts:/p@production"
    )
    tables.add(
        "service_replies",
        [reply(1, "a.pdf", response="not json", uri="prompts:/p/1"), valid_reply],
    )
    with pytest.raises(QualityGateFailed, match="Correctness 0.000"):
        process_then_gate(schema)
    assert process_then_gate(schema).reason == "no_data"

    tables.add("raw_documents", [make_upload_row("b.pdf")])
    with pytest.raises(Exception, match="stopped before gold"):
        process_then_gate(
            schema,
            judge=Model(lambda prompt, **settings: crash(prompt), stop_on_error=True),
        )
    assert process_then_gate(schema).num_records == 1
    assert rows(schema.read(RUN_HISTORY_TABLE), "run_number", "gate_passed") == [
        (1, False),
        (3, True),
    ]
    assert rows(gated_gold(schema).drop("file_modified_at")) == [
        ("a.pdf", 1, "p", 1, False, True, 1, 0.0, 1.0, False),
        ("b.pdf", 3, "p", 2, True, True, 1, 1.0, 1.0, True),
    ]
    assert keyed(gate_live_prompts(schema), "prompt_version", "gate_passed") == {
        1: False,
        2: True,
    }


def test_worker_crash_mid_stage_does_not_drop_or_duplicate_files(tables, schema):
    def parser(data):
        if b"Birch" in data and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return [data.decode()], 1

    tables.add(
        "raw_documents",
        [
            make_upload_row("a.pdf"),
            make_upload_row("b.pdf", "Birch"),
            make_upload_row("c.txt", "Cedar"),
        ],
    )
    assert rows(process_documents(schema, local_stages(parser)), "client_name") == [
        ("Alder",),
        ("Birch",),
        ("Cedar",),
    ]
    assert set(
        rows(schema.read(EXPECTATION_COUNTS_TABLE), "passed_rows", "failed_rows")
    ) == {(3, 0)}


def test_parsed_replies_persist_across_batch_replay_and_full_refresh(tables, schema):
    tables.add(
        "service_replies",
        [reply(5, "a.pdf", text=""), reply(6, "a.pdf", error="locked")],
    )
    tables.add("service_replies", [reply(9, "a.pdf")])
    assert rows(persist_parsed_replies(schema, max_files=1), "reply_id") == [(5,), (9,)]
    delete_last_commit(schema)
    assert rows(persist_parsed_replies(schema), "reply_id") == [(5,), (9,)]
    tables.add("service_replies", [reply(1, "b.pdf")])
    assert rows(persist_parsed_replies(schema, full_refresh=True), "reply_id") == [
        (1,),
        (5,),
        (9,),
    ]


def test_ingest_folder_preserves_bytes_and_loads_files_exactly_once(
    spark, schema, tmp_path
):
    landing = tmp_path / "landing"
    (landing / "deep").mkdir(parents=True)
    contents = {
        "a.gz": b"\x00\xff",
        "deep/b c.pdf": b"same",
        "twin": b"same",
        "empty": b"",
    }
    for name, content in contents.items():
        (landing / name).write_bytes(content)
    assert ingest_folder(schema, str(landing), max_files=2).count() == 3

    delete_last_commit(schema)
    (landing / "old copy").write_bytes(b"late")
    os.utime(landing / "old copy", (0, time_ago(days=900).timestamp()))
    ingested_df = ingest_folder(schema, str(landing))
    assert rows(ingested_df, "content", "file_size_bytes") == [
        (b"\x00\xff", 2),
        (b"late", 4),
        (b"same", 4),
        (b"same", 4),
    ]
    assert_same_rows(ingested_df.drop("ingested_at"), read_files(spark, str(landing)))


def test_process_folder_builds_gold_with_schema_production_prompt(
    tables, schema, tmp_path
):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "scan.txt").write_text(REPORT_TEMPLATE.format("Alder"))
    prompt_name = f"main.{schema.name}.doc_extractor"
    tables.add(
        "prompt_versions",
        [
            (
                prompt_name,
                1,
                "Doc Type: Compliance Report\n{{doc_text}}",
                None,
                None,
                NOW,
            )
        ],
    )
    with pytest.raises(LookupError, match="no production version"):
        process_folder(schema, str(tmp_path / "landing"), model=Model(echo_model))
    tables.add("prompt_aliases", [(1, prompt_name, "production", 1, NOW, None)])
    gold_df = process_folder(schema, str(tmp_path / "landing"), model=Model(echo_model))
    assert rows(gold_df, "doc_type", "client_name") == [("Compliance Report", "Alder")]


def test_process_folder_upserts_overwritten_files_and_warns_on_hidden_files(
    spark, schema, tmp_path
):
    landing = tmp_path / "landing"
    (landing / "deep").mkdir(parents=True)
    for name, text in {
        "a b.txt": REPORT_TEMPLATE.format("Old"),
        "kept.txt": REPORT_TEMPLATE.format("Kept"),
        "filled.txt": "",
    }.items():
        (landing / name).write_text(text)
    process_folder(schema, str(landing))
    (landing / "a b.txt").write_text(REPORT_TEMPLATE.format("New"))
    os.utime(landing / "a b.txt", (0, time_ago(days=900).timestamp()))
    (landing / "filled.txt").write_text(REPORT_TEMPLATE.format("Filled"))
    assert rows(process_folder(schema, str(landing)), "client_name") == [
        ("Filled",),
        ("Kept",),
        ("New",),
    ]

    (landing / "deep" / "_b.txt").write_text(REPORT_TEMPLATE.format("Hidden"))
    with pytest.warns(UserWarning, match="deep/_b.txt"):
        assert rows(process_folder(schema, str(landing)), "client_name") == [
            ("Filled",),
            ("Kept",),
            ("New",),
        ]
    assert schema.read(BRONZE_TABLE).count() == 4
