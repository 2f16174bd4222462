"""Tests for the command-line interface, using synthetic data."""

import json

import pytest

from folioguard.cli import JOBS, main
from folioguard.plans.catalog import discover_queries
from tests.support import NOW, rows


def test_list_prints_all_query_names(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        main(["run", job.__name__, "--help"])
    assert "--location" in capsys.readouterr().out


def test_query_loads_model_by_name_and_writes_output(spark, tables, tmp_path):
    tables.add("eval_test_corpus", [("d", None, "\nRisk Rating: 3", None)])
    output = str(tmp_path / "out")
    model = "folioguard.models.offline:echo_model"
    assert (
        main(
            [
                "query",
                "batch_model_calls",
                "--tables",
                tables.folder,
                "--model",
                model,
                "--output",
                output,
            ]
        )
        == 0
    )
    ((response,),) = rows(spark.read.parquet(output), "response")
    assert json.loads(response)["risk_rating"] == "3"


def test_quality_gate_prints_result_and_exits_nonzero_below_threshold(
    tables, schema, capsys
):
    tables.add(
        "extracted_entities",
        [{"extracted_at": NOW}, {"extracted_at": NOW, "doc_type": "Other"}],
    )
    schema_args = [
        "--schema",
        schema.name,
        "--location",
        schema.location,
        "--inputs",
        tables.folder,
    ]
    command = ["run", "run_quality_gate", *schema_args, "--as-of", "2025-09-30T12:00"]
    assert main([*command, "--correctness-threshold", "0.5"]) == 0
    assert json.loads(capsys.readouterr().out)["avg_correctness"] == 0.5
    assert main(command) == 1
    assert "Correctness 0.500 < 0.7" in capsys.readouterr().err


def test_new_tenant_pipeline_publishes_extractions_end_to_end(spark, schema, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for country in ("Ireland", "Japan"):
        text = f"Doc Type: Trade Confirmation\nClient Name: Alder\nJurisdiction: {country}\nContact: alder@example.com"
        (landing / f"{country}.txt").write_text(text)

    def run_job(job, *options):
        assert (
            main(
                [
                    "run",
                    job,
                    "--schema",
                    schema.name,
                    "--location",
                    schema.location,
                    *options,
                ]
            )
            == 0
        )

    prompt_args = ["--prompt-name", f"main.{schema.name}.doc_extractor"]
    run_job("register_prompt", *prompt_args, "--tags", '{"use_case": "trades"}')
    run_job("set_alias", *prompt_args, "--alias", "production", "--version", "1")
    run_job(
        "process_folder",
        "--folder",
        str(landing),
        "--model",
        "folioguard.models.offline:echo_model",
    )
    run_job("run_quality_gate")
    run_job("publish_gold")
    run_job(
        "trace_table",
        "--table",
        "gold_extracted_entities",
        "--output",
        str(tmp_path / "lineage"),
    )

    published_df = spark.table(schema.sql_name("gold_governed_entities"))
    assert rows(published_df, "doc_type", "client_name", "jurisdiction_code") == [
        ("Trade Confirmation", "Alder", "EU")
    ]
    assert "full_text" not in published_df.columns
    assert rows(schema.read("quality_gate_history"), "num_records", "gate_passed") == [
        (2, True)
    ]
    assert rows(spark.read.parquet(str(tmp_path / "lineage"))) == [
        ("downstream", schema.full_name("gold_governed_entities"), 1),
        ("upstream", schema.full_name("bronze_raw_documents"), 2),
        ("upstream", schema.full_name("silver_parsed_documents"), 1),
    ]


def test_sql_resolves_tables_by_name_and_enforces_policy_on_governed_copies(
    spark, tables, schema, capsys
):
    clients = [
        {"client_email": "ada@example.com", "jurisdiction": code}
        for code in ("UK", "US")
    ]
    tables.add("client_documents", clients)
    schema_args = [
        "--schema",
        schema.name,
        "--location",
        schema.location,
        "--inputs",
        tables.folder,
    ]
    assert main(["run", "setup_client_tables", *schema_args]) == 0
    capsys.readouterr()
    count_sql = f"SELECT count(*) FROM {schema.name}.client_documents"
    statement = f"SELECT client_email || ' of ' || ({count_sql}) AS shown FROM {schema.name}.client_documents_governed"
    assert main(["sql", *schema_args, "--statement", statement]) == 0
    assert capsys.readouterr().out.count("a***@***.com of 2") == 1
