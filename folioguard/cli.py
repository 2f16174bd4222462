"""Command-line interface to list or run named queries, or run a job or SQL statement on a tenant's schema.

Exits with status 1 on a failed quality gate, a blocked release or an incomplete review, so that a scheduler skips
downstream tasks. Intermediate results are cleaned up when the command finishes.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from folioguard.jobs import (
    alerts,
    client_tables,
    documents,
    evaluation,
    lineage,
    quality_gate,
    reader_view,
    registry,
    registry_reports,
    releases,
    tag_policy,
)
from folioguard.operators.inference import Model
from folioguard.plans.catalog import discover_queries
from folioguard.session import build_session, scratch_run
from folioguard.sources.tenant import TenantSchema
from folioguard.streaming import aliases, audit, gold, monitoring
from folioguard.streaming import documents as document_streams

JOBS = (
    client_tables.setup_client_tables,
    client_tables.publish_client_views,
    client_tables.copy_table,
    tag_policy.set_tag_policy,
    tag_policy.rescan_schema,
    reader_view.publish_reader_view,
    document_streams.ingest_folder,
    document_streams.process_folder,
    document_streams.process_pdf_documents,
    document_streams.process_text_documents,
    document_streams.process_then_gate,
    document_streams.persist_parsed_replies,
    documents.write_review_queue,
    documents.extract_replies,
    documents.publish_gold,
    gold.publish_extractions,
    gold.upsert_current_extractions,
    evaluation.evaluate_prompt,
    evaluation.score_responses,
    evaluation.judge_logged_responses,
    quality_gate.run_quality_gate,
    quality_gate.gate_run,
    quality_gate.gated_gold,
    quality_gate.gate_live_prompts,
    quality_gate.replay_daily_gates,
    releases.review_releases,
    releases.review_with_judge,
    releases.gate_then_promote,
    registry.register_prompt,
    registry.register_versions,
    registry.load_prompt,
    registry.set_alias,
    registry.register_and_promote,
    registry.roll_back,
    registry_reports.list_prompts,
    registry_reports.compare_staging,
    registry_reports.release_history,
    registry_reports.unapproved_releases,
    aliases.apply_alias_moves,
    alerts.run_alerts,
    monitoring.track_quality_drift,
    monitoring.track_parse_failures,
    audit.track_denied_bursts,
    audit.export_audit_trail,
    lineage.trace_table,
)


def _model(name: str) -> Model:
    resolved = resolve_name(name)
    return resolved if isinstance(resolved, Model) else Model(resolved, name=name)


def _file_text(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


# Job and query parameters exposed as CLI options.
OPTIONS = {
    "actor": {"help": "who is recorded as moving aliases"},
    "alias": {"help": "the alias to move, such as staging"},
    "allowed": {"nargs": "+", "help": "the jurisdiction codes that analysts may see"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the moment to take as now; UTC if it has no zone",
    },
    "commit_message": {"help": "why the version was made"},
    "day": {"type": date.fromisoformat, "help": "the one UTC day to replay"},
    "folder": {"help": "the landing folder"},
    "full_refresh": {
        "action": "store_true",
        "help": "read the stream again from its start",
    },
    "judge": {"type": _model, "help": "the judge model, as module:name"},
    "limit": {"type": int, "help": "how many of the newest rows to score"},
    "max_files": {"type": int, "help": "the most files in one batch"},
    "min_correctness": {
        "type": float,
        "help": "the least correctness that may go live",
    },
    "model": {"type": _model, "help": "the language model, as module:name"},
    "model_path": {"help": "a new folder for the learned model"},
    "namespace": {"help": "a tenant's catalog.schema"},
    "origin": {"help": "the table whose data is traced"},
    "parser": {
        "type": resolve_name,
        "help": "the parser for PDFs and scans, as module:name",
    },
    "prompt_name": {"help": "a prompt's full name"},
    "prompt_names": {"nargs": "+", "help": "the prompts' full names; all by default"},
    "retry_failed": {
        "action": "store_true",
        "help": "also try again the files whose parse or extraction failed",
    },
    "run_name": {"help": "the name under which verdicts are stored"},
    "run_number": {"type": int, "help": "a run of the document job"},
    "source": {"help": "the table to copy"},
    "statement": {"help": "a Spark SQL statement"},
    "table": {"help": "a table of the schema"},
    "tag_key": {"help": "the key of the personal-data tags"},
    "tags": {"type": json.loads, "help": "the version's tags, as a JSON object"},
    "target": {"help": "the name of the copy"},
    "template": {
        "type": _file_text,
        "help": "a file with the template; by default one that asks for the gold fields",
    },
    "uri": {"help": "prompts:/<name>/<version> or prompts:/<name>@<alias>"},
    "user": {"help": "the reader's email"},
    "version": {"type": int, "help": "a prompt's version number"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    if options["command"] == "list":
        for name, query in discover_queries().items():
            print(f"{name:30} {_docstring_summary(query)}")
        return 0

    spark = SparkSession.getActiveSession() or build_session()
    with scratch_run(spark):
        return _run(spark, options["function"], options)


def sql(schema: TenantSchema, statement: str) -> DataFrame:
    """Run a SQL statement with the schema's tables exposed as ``<schema>.<table>`` and their policies applied."""
    tag_policy.serve_schema(schema)
    if schema.exists(reader_view.GRANTS_TABLE):
        reader_view.publish_reader_view(schema)
    return schema.spark.sql(statement)


def _run(spark: SparkSession, function: Callable, options: dict) -> int:
    if options["command"] == "query":
        positional_args = (spark, options["tables"])
    else:
        positional_args = (
            TenantSchema(
                spark, options["schema"], options["location"], options["inputs"]
            ),
        )
    try:
        result = function(*positional_args, **_build_kwargs(function, options))
    except (
        quality_gate.QualityGateFailed,
        releases.ReleaseBlocked,
        releases.ReviewIncomplete,
    ) as exc:
        print(exc, file=sys.stderr)
        return 1

    if isinstance(result, quality_gate.GateResult):
        print(json.dumps(asdict(result), default=str))
    elif result is not None and options["output"]:
        result.write.parquet(options["output"])
    elif result is not None:
        result.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="folioguard", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    queries = subparsers.add_parser("query", help="run a named query").add_subparsers(
        metavar="QUERY", required=True
    )
    for query in discover_queries().values():
        command = _add_command(queries, query, leading=2)
        command.add_argument(
            "--tables", required=True, help="the folder of the input tables"
        )

    jobs = subparsers.add_parser("run", help="run a job on a schema").add_subparsers(
        metavar="JOB", required=True
    )
    for job in JOBS:
        _add_schema_command(jobs, job)
    _add_schema_command(subparsers, sql)
    return parser


def _add_schema_command(subparsers, function: Callable) -> None:
    command = _add_command(subparsers, function, leading=1)
    command.add_argument(
        "--schema", required=True, help="the schema's name in the SQL catalog"
    )
    command.add_argument(
        "--location", required=True, help="the shared folder of the schema's tables"
    )
    command.add_argument(
        "--inputs", help="the folder of the input tables, if it is another"
    )


def _add_command(
    subparsers, function: Callable, leading: int
) -> argparse.ArgumentParser:
    """Add a subcommand with an option for each supported function parameter, skipping the first ``leading``."""
    command = subparsers.add_parser(
        function.__name__,
        help=_docstring_summary(function),
        description=function.__doc__,
    )
    command.set_defaults(function=function)
    command.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    for name, parameter in list(inspect.signature(function).parameters.items())[
        leading:
    ]:
        if name in OPTIONS:
            is_required = parameter.default is parameter.empty
            command.add_argument(
                _to_flag(name),
                default=argparse.SUPPRESS,
                required=is_required,
                **OPTIONS[name],
            )
        elif name == "thresholds":
            for kind, value in asdict(parameter.default).items():
                command.add_argument(
                    _to_flag(f"{kind}_threshold"),
                    type=float,
                    default=value,
                    help=f"default {value}",
                )
    return command


def _build_kwargs(function: Callable, options: dict) -> dict:
    parameters = inspect.signature(function).parameters
    kwargs = {
        name: options[name]
        for name in parameters
        if name in OPTIONS and name in options
    }
    if "thresholds" in parameters:
        defaults = parameters["thresholds"].default
        kwargs["thresholds"] = replace(
            defaults,
            **{kind: options[f"{kind}_threshold"] for kind in asdict(defaults)},
        )
    return kwargs


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")
