"""Run prompt versions against the test corpus and score the responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from folioguard.functions.verdicts import CORRECTNESS, GUIDELINES
from folioguard.jobs.model_calls import call_model_cached, judge_responses_cached
from folioguard.jobs.registry_store import PromptRegistry
from folioguard.operators.corpus import (
    RUN_KEY,
    SUMMARY_FIELDS,
    build_judge_cases,
    load_corpus,
    plan_runs,
    review_runs,
    find_unfinished_runs,
    join_documents,
)
from folioguard.operators.extraction import with_parsed_answer
from folioguard.operators.inference import Model
from folioguard.operators.prompts import VERSION_KEY
from folioguard.operators.relational import generate_ids_after
from folioguard.operators.scoring import (
    EVALUATION_GUIDELINES,
    Scorer,
    evaluate,
    compute_pass_rates,
    rule_verdicts,
)
from folioguard.sources.tables import cast_to_table_schema
from folioguard.sources.tenant import TenantSchema

RESPONSES_TABLE = "eval_responses"
REVIEW_TABLE = "prompt_eval_review"
RESULTS_TABLE = "prompt_eval_results"
VERDICTS_TABLE = "rule_verdicts"
JUDGE_VERDICTS_TABLE = "judge_verdicts"


def load_eval_corpus(
    schema: TenantSchema, fallback: DataFrame | None = None
) -> DataFrame:
    """Load the schema's test documents, using ``fallback`` if there are none."""
    read_source = schema.source if fallback is None else schema.optional_source
    return load_corpus(read_source("eval_test_corpus"), fallback)


def evaluate_prompt_versions(
    schema: TenantSchema,
    corpus: DataFrame,
    versions: DataFrame,
    model: Model,
    judge: Model | None = None,
    guidelines: Sequence[str] = EVALUATION_GUIDELINES,
    log_table: str = RESPONSES_TABLE,
) -> None:
    """Run prompt versions on test documents with no response yet, and append the scored responses to ``log_table``.

    Without a ``judge``, verdicts come from the rule-based scorers. Responses are persisted before scoring, and logged
    responses whose judge call failed are rescored, so a rerun only makes the missing and failed calls.
    """
    logged_responses = schema.log(log_table, RESPONSES_TABLE)
    pending_runs = (
        plan_runs(corpus, versions, logged_responses)
        .where("needs_call")
        .select(*RUN_KEY, "prompt_text")
    )
    attempts = call_model_cached(schema, pending_runs, model).withColumnRenamed(
        "called_at", "requested_at"
    )
    if schema.exists(log_table):
        unscored_df = find_unfinished_runs(
            logged_responses.join(versions, VERSION_KEY, "left_semi")
        ).where("response IS NOT NULL")
        attempts = attempts.unionByName(unscored_df.select(*attempts.columns))
    if judge is None:
        scored_df = rule_verdicts(
            with_parsed_answer(join_documents(attempts, corpus), col("response")),
            guidelines,
        )
    else:
        scored_df = judge_responses_cached(
            schema, build_judge_cases(attempts, corpus), judge, guidelines
        )
    schema.append(
        log_table,
        cast_to_table_schema(
            scored_df.withColumn(
                "response_id", generate_ids_after(logged_responses, "response_id")
            ),
            RESPONSES_TABLE,
        ),
    )


def evaluate_prompt(
    schema: TenantSchema,
    prompt_name: str,
    model: Model | None = None,
    judge: Model | None = None,
) -> DataFrame:
    """Evaluate every version of a prompt on every test document, and return the saved field summary.

    Logged responses are reused. If ``model`` is given, missing runs are executed first. The cleaned
    responses, expected facts and judge rationales are saved to a separate review table.
    """
    prompt_filter = col("prompt_name") == prompt_name
    corpus = load_eval_corpus(schema)
    versions = PromptRegistry(schema).versions().where(prompt_filter)
    if model is not None:
        evaluate_prompt_versions(schema, corpus, versions, model, judge)
    review = schema.replace(
        REVIEW_TABLE,
        review_runs(corpus, versions, schema.log(RESPONSES_TABLE).where(prompt_filter)),
    )
    summary = review.select(
        "doc_id", "prompt_version", "doc_type", *SUMMARY_FIELDS, CORRECTNESS, GUIDELINES
    )
    return schema.replace(RESULTS_TABLE, summary)


def score_responses(
    schema: TenantSchema, run_name: str, extra_scorers: Sequence[Scorer] = ()
) -> DataFrame:
    """Apply all scorers to every response, save the verdicts under ``run_name``, and return pass rates per version."""
    responses = join_documents(schema.log(RESPONSES_TABLE), load_eval_corpus(schema))
    verdicts = evaluate(
        with_parsed_answer(responses, col("response")),
        ["response_id", *VERSION_KEY],
        extra_scorers,
    )
    return compute_pass_rates(
        schema.replace_partition(VERDICTS_TABLE, "run_name", run_name, verdicts),
        VERSION_KEY,
    )


def judge_logged_responses(
    schema: TenantSchema, run_name: str, judge: Model
) -> DataFrame:
    """Save the judge model's two verdicts and rationales for each response under ``run_name``, and return them."""
    keys = ["response_id", *RUN_KEY]
    cases = build_judge_cases(
        schema.log(RESPONSES_TABLE).select(*keys, "response"), load_eval_corpus(schema)
    )
    verdicts = (
        judge_responses_cached(schema, cases, judge)
        .select(*keys, inline("verdicts"))
        .drop("score")
    )
    return schema.replace_partition(
        JUDGE_VERDICTS_TABLE, "run_name", run_name, verdicts
    )
