"""Jobs that release staging prompts after a review on the test corpus or after the tenant's quality gate.

Decisions are logged before any alias is updated, and a failure for one prompt does not block the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from folioguard.functions.text import extract_first_group
from folioguard.functions.times import resolve_as_of
from folioguard.jobs.evaluation import (
    RESPONSES_TABLE,
    evaluate_prompt_versions,
    load_eval_corpus,
)
from folioguard.jobs.quality_gate import read_gold_table, judge_gold_rows
from folioguard.jobs.registry_store import DEFAULT_ACTOR, PromptRegistry
from folioguard.operators.corpus import find_unfinished_runs
from folioguard.operators.extraction import EXTRACTOR_NAME_PATTERN
from folioguard.operators.gates import (
    GATE_ROW_LIMIT,
    NO_DATA,
    GateThresholds,
    evaluate_tenant_gates,
    newest,
    get_recent_extractions,
    score_gold,
)
from folioguard.operators.inference import Model
from folioguard.operators.prompts import VERSION_KEY, build_promotion_moves
from folioguard.operators.releases import (
    BLOCK,
    MIN_CORRECTNESS,
    PROMOTE,
    release_decisions,
    compute_version_scores,
)
from folioguard.operators.scoring import RELEASE_GUIDELINES
from folioguard.session import materialize
from folioguard.sources.tenant import TenantSchema

AUDIT_TABLE = "prompt_cicd_audit"
RELEASE_RESPONSES_TABLE = "release_responses"
TENANT_GATES_TABLE = "tenant_gate_history"
GATE_ALERTS_TABLE = "gate_alerts"


class ReleaseBlocked(RuntimeError):
    """Raised when at least one release is blocked. All ``decisions`` are already in the audit table."""

    def __init__(self, decisions: DataFrame, blocked_count: int, example: str):
        super().__init__(f"{blocked_count} release(s) blocked, among them {example}")
        self.decisions = decisions


class ReviewIncomplete(RuntimeError):
    """Raised when failed model or judge calls leave some prompts undecided. A rerun retries only those calls."""


def review_releases(
    schema: TenantSchema,
    prompt_names: Sequence[str] | None = None,
    min_correctness: float = MIN_CORRECTNESS,
    model: Model | None = None,
    judge: Model | None = None,
    actor: str = DEFAULT_ACTOR,
    as_of: datetime | None = None,
    raise_on_block: bool = True,
    fallback_corpus: DataFrame | None = None,
) -> DataFrame:
    """Score staging against production for the given prompts (default: all) and promote or block each.

    Scores are computed from the logged responses; if ``model`` is given, missing runs are executed first. Returns
    the decisions. A prompt stays undecided while this schema has a failed model or judge call for it. Exceptions for
    failed calls or blocked releases are raised only after the decisions are logged and the other prompts promoted.
    ``fallback_corpus`` is used when the test corpus is empty.
    """
    review = _PromptReview(
        schema, prompt_names, load_eval_corpus(schema, fallback_corpus), RESPONSES_TABLE
    )
    if model is not None:
        review.run(model, judge)
    return review.decide(min_correctness, actor, resolve_as_of(as_of), raise_on_block)


def review_with_judge(
    schema: TenantSchema,
    prompt_name: str,
    model: Model,
    judge: Model,
    min_correctness: float = MIN_CORRECTNESS,
    actor: str = DEFAULT_ACTOR,
    as_of: datetime | None = None,
    raise_on_block: bool = True,
) -> DataFrame:
    """Run and judge a prompt's staging and production versions on all valid test documents, then decide its release.

    Works like ``review_releases``, but stores its responses and verdicts in ``release_responses`` and ignores other
    logged responses. The result also includes ``num_documents``.
    """
    corpus = materialize(load_eval_corpus(schema).where("status = 'ok'"))
    review = _PromptReview(schema, [prompt_name], corpus, RELEASE_RESPONSES_TABLE)
    review.run(model, judge)
    decisions = review.decide(
        min_correctness, actor, resolve_as_of(as_of), raise_on_block
    )
    return decisions.withColumn("num_documents", lit(corpus.count()).cast("long"))


def gate_then_promote(
    schema: TenantSchema,
    as_of: datetime | None = None,
    limit: int | None = GATE_ROW_LIMIT,
    thresholds: GateThresholds = GateThresholds(),
    actor: str = DEFAULT_ACTOR,
    judge: Model | None = None,
) -> DataFrame:
    """Run the quality gate on each tenant's latest extractions, then promote its staging extractor or write an alert.

    Scoring is rule-based unless a ``judge`` is given. Returns one row per tenant extractor, with the ``outcome``
    and the updated aliases.
    """
    now = resolve_as_of(as_of)
    registry = PromptRegistry(schema)
    extractors = registry.state().withColumn(
        "tenant", extract_first_group(col("prompt_name"), EXTRACTOR_NAME_PATTERN)
    )
    recent = get_recent_extractions(read_gold_table(schema), now)
    if judge is None:
        scored = newest(score_gold(recent).drop("failed_rules"), limit, per_tenant=True)
    else:
        scored = judge_gold_rows(
            schema, newest(recent, limit, per_tenant=True), judge, now
        )
    gates = evaluate_tenant_gates(scored, thresholds)
    extractor_gates = extractors.dropna(subset=["tenant", "staging_version"]).join(
        gates, "tenant", "left"
    )
    results = materialize(
        extractor_gates.withColumn("eval_timestamp", lit(now)).selectExpr(
            "* EXCEPT (num_records, gate_passed, reason)",
            "coalesce(num_records, 0) AS num_records",
            "gate_passed IS NOT FALSE AS gate_passed",
            f"IF(num_records IS NULL, '{NO_DATA}', reason) AS reason",
            """CASE WHEN NOT gate_passed THEN 'blocked'
                    WHEN production_version = staging_version THEN 'unchanged'
                    ELSE 'promoted' END AS outcome""",
        )
    )
    schema.append(TENANT_GATES_TABLE, results)
    blocked = results.where("outcome = 'blocked'")
    alerts = blocked.select(
        "eval_timestamp", "tenant", "prompt_name", "staging_version", "reason"
    )
    schema.append_new(
        GATE_ALERTS_TABLE, alerts, ["eval_timestamp", "tenant"], "eval_timestamp"
    )
    registry.add_moves(
        build_promotion_moves(results.where("outcome = 'promoted'")), actor, now
    )
    return results.select("prompt_name", "num_records", "gate_passed", "outcome").join(
        registry.state(), "prompt_name"
    )


@dataclass(frozen=True)
class _PromptReview:
    """A release review of the given prompts (all if ``None``) on a corpus, backed by one response log table."""

    schema: TenantSchema
    prompt_names: Sequence[str] | None
    corpus: DataFrame
    log: str

    def run(self, model: Model, judge: Model | None) -> None:
        versions = self._of_contenders(PromptRegistry(self.schema).versions())
        evaluate_prompt_versions(
            self.schema,
            self.corpus,
            materialize(versions),
            model,
            judge,
            RELEASE_GUIDELINES,
            self.log,
        )

    def decide(
        self, min_correctness: float, actor: str, now: datetime, raise_on_block: bool
    ) -> DataFrame:
        schema = self.schema
        state = self._state()
        failed_count = 0
        responses = schema.log(self.log, RESPONSES_TABLE)
        if self.prompt_names is not None:
            responses = responses.where(
                col("prompt_name").isin(list(self.prompt_names))
            )
        if schema.exists(self.log):
            failed = find_unfinished_runs(
                self._of_contenders(schema.read(self.log, responses.schema))
            )
            failed = materialize(
                failed.join(self.corpus, "doc_id", "left_semi").select("prompt_name")
            )
            state = state.join(failed.distinct(), "prompt_name", "left_anti")
            failed_count = failed.count()
        outcomes = release_decisions(
            state, compute_version_scores(responses, self.corpus), min_correctness
        )
        decisions = materialize(outcomes.select(lit(now).alias("decided_at"), "*"))

        schema.append(AUDIT_TABLE, decisions)
        PromptRegistry(schema).add_moves(
            build_promotion_moves(decisions.where(col("decision") == PROMOTE)),
            actor,
            now,
        )
        if failed_count:
            raise ReviewIncomplete(
                f"{failed_count} call(s) failed, among them some for {failed.first().prompt_name}"
            )
        if raise_on_block:
            blocked = decisions.where(col("decision") == BLOCK)
            blocked_count, example = blocked.selectExpr(
                "count(*)", "min(prompt_name || ': ' || reason)"
            ).first()
            if blocked_count:
                raise ReleaseBlocked(decisions, blocked_count, example)
        return decisions

    def _state(self) -> DataFrame:
        return (
            PromptRegistry(self.schema)
            .state(self.prompt_names)
            .where("staging_version IS NOT NULL")
        )

    def _of_contenders(self, df: DataFrame) -> DataFrame:
        unpivot_expr = "stack(2, staging_version, production_version) AS prompt_version"
        return df.join(
            self._state().selectExpr("prompt_name", unpivot_expr),
            VERSION_KEY,
            "left_semi",
        )
