"""Named queries that score and compare prompt versions."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from folioguard.functions.verdicts import GUIDELINES, as_verdict, binary_verdict
from folioguard.jobs.evaluation import (
    evaluate_prompt,
    judge_logged_responses,
    score_responses,
)
from folioguard.models.judge_proxy import JudgeProxy
from folioguard.models.offline import digest_judge, echo_model
from folioguard.operators import comparison, corpus, releases, scoring
from folioguard.operators.corpus import join_documents
from folioguard.operators.extraction import with_parsed_answer
from folioguard.operators.inference import Model
from folioguard.plans.defaults import EXTRACTION_PROMPT
from folioguard.plans.inputs import read_corpus, read_release_state
from folioguard.session import new_scratch_path
from folioguard.sources.tables import read_table
from folioguard.sources.tenant import TenantSchema

TRAINING_END = datetime(2025, 9, 24, tzinfo=UTC)


def evaluate_prompt_versions(
    spark: SparkSession, folder: str, prompt_name: str = EXTRACTION_PROMPT
) -> DataFrame:
    """Return the main fields and both verdicts for each version of a prompt on each test document."""
    return evaluate_prompt(TenantSchema.scratch(spark, folder), prompt_name)


def complete_prompt_evaluation(
    spark: SparkSession,
    folder: str,
    prompt_name: str = EXTRACTION_PROMPT,
    model: Model = Model(echo_model),
    judge: Model | None = None,
) -> DataFrame:
    """Backfill and judge missing or failed runs, then return the same summary as ``evaluate_prompt_versions``."""
    return evaluate_prompt(
        TenantSchema.scratch(spark, folder), prompt_name, model, judge
    )


def load_eval_corpus(
    spark: SparkSession, folder: str, fallback: DataFrame | None = None
) -> DataFrame:
    """Load the test documents with their decoded facts and a flag marking the usable ones."""
    return corpus.load_corpus(_read_raw_corpus(spark, folder), fallback)


def plan_prompt_runs(
    spark: SparkSession, folder: str, prompt_name: str = EXTRACTION_PROMPT
) -> DataFrame:
    """Render each version of a prompt for each test document and flag the runs that still need a model call."""
    prompt_filter = col("prompt_name") == prompt_name
    versions = read_table(spark, folder, "prompt_versions").where(prompt_filter)
    planned = corpus.plan_runs(
        read_corpus(spark, folder),
        versions,
        _read_responses(spark, folder).where(prompt_filter),
    )
    return planned.select(
        "doc_id", "prompt_version", "prompt_text", "attempts", "needs_call"
    )


def clean_model_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Strip code fences from responses and normalize the formatting of valid JSON."""
    cleaned = corpus.clean_responses(_read_responses(spark, folder, spread=True))
    return cleaned.select("response_id", "unfenced", "is_json", "normalized")


def eval_records(spark: SparkSession, folder: str) -> DataFrame:
    """Convert responses to the nested record format that judges expect."""
    return corpus.eval_records(
        _read_responses(spark, folder), read_corpus(spark, folder)
    )


def score_expected_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Score each response against its document's expected facts and list the missing ones."""
    scored = scoring.score_facts(_read_answers(spark, folder)).withColumn(
        "verdict", as_verdict(col("facts_hold"))
    )
    return scored.select(
        "response_id", "fact_count", "supported_share", "missing_facts", "verdict"
    )


def score_format_guidelines(
    spark: SparkSession, folder: str, rules: Sequence[str] = tuple(scoring.FORMAT_RULES)
) -> DataFrame:
    """Check each response against every format guideline, basing the verdict on the selected ``rules``."""
    parsed = with_parsed_answer(
        _read_responses(spark, folder, spread=True), col("response")
    )
    return scoring.score_format(parsed, rules).select(
        "response_id", *scoring.FORMAT_RULES, "verdict"
    )


def score_grounding(spark: SparkSession, folder: str) -> DataFrame:
    """Find the values in each answer that do not appear in its source document."""
    scored = scoring.score_grounding(
        _read_answers(spark, folder).where("answer IS NOT NULL")
    )
    return scored.select(
        "response_id", "checked_values", "ungrounded_fields", "grounded"
    )


def rule_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pass rate of each rule-based scorer per prompt version."""
    return score_responses(TenantSchema.scratch(spark, folder), "rule_breakdown")


def judge_rule_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between the rule-based fact check and the hosted correctness judge per document type."""
    return scoring.compute_judge_agreement(_read_answers(spark, folder), "doc_type")


def model_judge_scoring(
    spark: SparkSession, folder: str, judge: Model = Model(digest_judge)
) -> DataFrame:
    """Return a judge model's verdict and rationale per response and scorer. Uses an offline stub by default."""
    return judge_logged_responses(
        TenantSchema.scratch(spark, folder), "model_judge_scoring", judge
    )


def mean_judge_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the judges' mean correctness and guideline scores per prompt version."""
    return releases.compute_mean_scores(
        _read_responses(spark, folder), _read_raw_corpus(spark, folder)
    )


def diff_prompt_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the values extracted by the production and staging prompts per document and field."""
    return comparison.diff_fields(
        _read_responses(spark, folder), read_release_state(spark, folder)
    )


def prompt_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the test documents whose results regress or improve with a staging prompt."""
    return comparison.find_regressions(
        _read_responses(spark, folder),
        _read_raw_corpus(spark, folder),
        read_release_state(spark, folder),
    )


def rank_versions_by_doc_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each prompt's versions by their performance on each document type."""
    return comparison.rank_versions(
        _read_responses(spark, folder), _read_raw_corpus(spark, folder)
    )


def bootstrap_release_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the confidence that staging is no worse than production, given the size of the test corpus."""
    return comparison.compute_release_confidence(
        _read_responses(spark, folder), read_release_state(spark, folder)
    )


def learn_judge_verdict(
    spark: SparkSession,
    folder: str,
    training_end: datetime = TRAINING_END,
    model_path: str | None = None,
) -> DataFrame:
    """Train a guidelines judge proxy on responses before ``training_end``, save it, and score the later ones."""
    responses = _read_responses(spark, folder).where("response IS NOT NULL")
    judged = responses.withColumn("judge_verdict", binary_verdict(GUIDELINES))
    examples = join_documents(judged, read_corpus(spark, folder), "left")
    in_training_period = col("requested_at") < lit(training_end)
    verdict = col("judge_verdict")
    proxy = JudgeProxy.train(
        examples.where(in_training_period & isnotnull(verdict)), verdict == "yes"
    )
    proxy.save(spark, model_path or new_scratch_path(spark))
    return proxy.score(examples.where(~in_training_period)).select(
        "response_id", "judge_verdict", "yes_probability"
    )


def _read_responses(
    spark: SparkSession, folder: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, folder, "eval_responses", spread)


def _read_raw_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "eval_test_corpus")


def _read_answers(spark: SparkSession, folder: str) -> DataFrame:
    runs = join_documents(_read_responses(spark, folder), read_corpus(spark, folder))
    return with_parsed_answer(runs, col("response"))
