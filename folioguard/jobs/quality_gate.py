"""Quality gates for recent extractions, so downstream tasks only run on output that meets the thresholds."""

from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from folioguard.functions.times import DAY, resolve_as_of
from folioguard.jobs.document_runs import GOLD_SCHEMA
from folioguard.jobs.model_calls import judge_responses_cached
from folioguard.operators.gates import (
    GATE_ROW_LIMIT,
    GateThresholds,
    compute_gate_decisions,
    evaluate_gate_on_latest,
    evaluate_daily_tenant_gates,
    judge_gold,
    newest,
    get_recent_extractions,
    score_gold,
)
from folioguard.operators.inference import Model
from folioguard.operators.parsing import FILE_KEY
from folioguard.operators.prompts import VERSION_KEY
from folioguard.operators.relational import lookup_join, single_row_df
from folioguard.sources.tables import GOLD_TABLE, TABLE_SCHEMAS, cast_to_table_schema
from folioguard.sources.tenant import TenantSchema

HISTORY_TABLE = "quality_gate_history"
DAILY_HISTORY_TABLE = "daily_gate_history"
RUN_HISTORY_TABLE = "run_gate_history"
VERDICTS_TABLE = "gate_verdicts"


@dataclass(frozen=True)
class GateResult:
    """The result of a quality gate evaluation, for use by downstream tasks."""

    eval_timestamp: datetime
    num_records: int
    avg_correctness: float | None
    avg_guidelines: float | None
    correctness_threshold: float
    guidelines_threshold: float
    gate_passed: bool
    reason: str | None
    unjudged_records: int = 0

    def required(self) -> "GateResult":
        """Return this result if the gate passed, otherwise raise ``QualityGateFailed``."""
        if not self.gate_passed:
            raise QualityGateFailed(self)
        return self

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with the gate history columns, then ``reason`` and ``unjudged_records``."""
        result_schema = StructType.fromDDL(
            f"{TABLE_SCHEMAS[HISTORY_TABLE]}, reason string, unjudged_records bigint"
        )
        values = asdict(self)
        columns = (
            lit(values[field.name]).cast(field.dataType).alias(field.name)
            for field in result_schema
        )
        return single_row_df(spark).select(*columns)


class QualityGateFailed(RuntimeError):
    """Raised when quality is below a threshold. ``result`` has already been written to the gate history."""

    def __init__(self, result: GateResult):
        super().__init__(f"Quality gate failed: {result.reason}")
        self.result = result


def read_gold_table(schema: TenantSchema, spread: bool = False) -> DataFrame:
    """Read the document job's gold table if it exists, otherwise the ``extracted_entities`` source table."""
    if schema.exists(GOLD_TABLE):
        return schema.read(GOLD_TABLE, TABLE_SCHEMAS["extracted_entities"])
    return schema.source("extracted_entities", spread)


def run_quality_gate(
    schema: TenantSchema,
    as_of: datetime | None = None,
    limit: int | None = GATE_ROW_LIMIT,
    thresholds: GateThresholds = GateThresholds(),
    judge: Model | None = None,
    raise_on_failure: bool = True,
) -> GateResult:
    """Score the latest ``limit`` extractions from the past day, logging the result before reporting any failure.

    Scoring is rule-based unless a ``judge`` is given. With no extractions, the gate passes and nothing is logged.
    """
    now = resolve_as_of(as_of)
    result = _evaluate_gate(
        schema,
        get_recent_extractions(read_gold_table(schema), now),
        now,
        limit,
        thresholds,
        judge,
    )
    if result.num_records:
        schema.append(
            HISTORY_TABLE,
            cast_to_table_schema(result.to_frame(schema.spark), HISTORY_TABLE),
        )
    return result.required() if raise_on_failure else result


def gate_run(
    schema: TenantSchema,
    run_number: int,
    thresholds: GateThresholds = GateThresholds(),
    judge: Model | None = None,
    raise_on_failure: bool = True,
) -> GateResult:
    """Like ``run_quality_gate``, but score all gold rows from one document job run. Keeps one history row per run."""
    run_gold = schema.read(GOLD_TABLE, GOLD_SCHEMA).where(
        col("run_number") == run_number
    )
    result = _evaluate_gate(schema, run_gold, resolve_as_of(), None, thresholds, judge)
    if result.num_records:
        schema.replace_partition(
            RUN_HISTORY_TABLE, "run_number", run_number, result.to_frame(schema.spark)
        )
    return result.required() if raise_on_failure else result


def gated_gold(schema: TenantSchema) -> DataFrame:
    """Return each gold row's run, prompt version and rule-based scores, joined to the run's stored gate result."""
    scored_df = score_gold(
        schema.read(GOLD_TABLE, GOLD_SCHEMA), [*FILE_KEY, "run_number", *VERSION_KEY]
    ).drop("failed_rules")
    results = schema.read(
        RUN_HISTORY_TABLE, f"{TABLE_SCHEMAS[HISTORY_TABLE]}, run_number int"
    )
    return lookup_join(scored_df, results, ["run_number"], "left").selectExpr(
        *scored_df.columns,
        "num_records AS run_records",
        "avg_correctness",
        "avg_guidelines",
        "gate_passed",
    )


def gate_live_prompts(
    schema: TenantSchema, thresholds: GateThresholds = GateThresholds()
) -> DataFrame:
    """Evaluate the gate for each prompt version on the gold rows it produced in the schema's document job."""
    return compute_gate_decisions(
        score_gold(schema.read(GOLD_TABLE, GOLD_SCHEMA), VERSION_KEY),
        VERSION_KEY,
        thresholds,
    )


def judge_gold_rows(
    schema: TenantSchema, gold: DataFrame, judge: Model, now: datetime
) -> DataFrame:
    """Score gold rows with a judge and save its verdicts and rationales for review, partitioned by gate timestamp."""
    scored_df = judge_gold(
        gold, lambda cases: judge_responses_cached(schema, cases, judge)
    )
    return schema.replace_partition(
        VERDICTS_TABLE,
        "gated_at",
        f"{now.astimezone(UTC):%Y%m%dT%H%M%S.%fZ}",
        scored_df,
    )


def replay_daily_gates(
    schema: TenantSchema,
    day: date | None = None,
    thresholds: GateThresholds = GateThresholds(),
) -> DataFrame:
    """Evaluate each tenant's gate on all rows for one UTC day, or for every day, and return the stored history.

    Only the partitions for the replayed days are overwritten.
    """
    gold = read_gold_table(schema, spread=True)
    if day is None:
        results = evaluate_daily_tenant_gates(gold, thresholds)
        schema.replace_partitions(DAILY_HISTORY_TABLE, results, "eval_day")
    else:
        start = datetime.combine(day, time(), UTC)
        extracted_at = col("extracted_at")
        results = evaluate_daily_tenant_gates(
            gold.where((extracted_at >= start) & (extracted_at < start + DAY)),
            thresholds,
        )
        schema.replace_partition(
            DAILY_HISTORY_TABLE, "eval_day", day.isoformat(), results.drop("eval_day")
        )
    return schema.read(DAILY_HISTORY_TABLE, results.schema).select(*results.columns)


def _evaluate_gate(
    schema: TenantSchema,
    gold: DataFrame,
    now: datetime,
    limit: int | None,
    thresholds: GateThresholds,
    judge: Model | None,
) -> GateResult:
    if judge is None:
        decision = evaluate_gate_on_latest(gold, limit, thresholds)
    else:
        scored_df = judge_gold_rows(schema, newest(gold, limit), judge, now)
        unjudged_count = scored_df.agg(count_if("is_unjudged")).scalar()
        decision = compute_gate_decisions(scored_df, [], thresholds).withColumn(
            "unjudged_records", unjudged_count
        )
    threshold_fields = {
        f"{metric}_threshold": value for metric, value in asdict(thresholds).items()
    }
    return GateResult(
        eval_timestamp=now, **threshold_fields, **decision.first().asDict()
    )
