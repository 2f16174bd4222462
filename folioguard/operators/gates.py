"""Quality gates: rule-based checks on gold rows that need no labels, and the resulting pass/fail decisions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from folioguard.functions.columns import failed_condition_names, is_true, string_array
from folioguard.functions.fields import (
    DOCUMENT_TYPES,
    GOLD_FIELDS,
    JURISDICTION_CODES,
    is_isin,
    iso_date,
    contains_isin,
    contains_long_date,
)
from folioguard.functions.ratios import Ratio
from folioguard.functions.text import preview, extract_tenant
from folioguard.functions.times import DAY, utc_date, within_last
from folioguard.functions.verdicts import CORRECTNESS, GUIDELINES, binary_verdict
from folioguard.operators.extraction import decode_replies
from folioguard.operators.judging import judge_failed
from folioguard.operators.parsing import parse_replies
from folioguard.operators.prompts import VERSION_KEY, resolve_uris
from folioguard.session import materialize

GATE_ROW_LIMIT = 100
NO_DATA = "no_data"
GUIDELINE_RULES = (
    "grounded",
    "no_empty_strings",
    "isin_shape",
    "bare_rating",
    "iso_date",
)
CORRECTNESS_RULES = ("iso_date", "known_type", "isin_found", "known_jurisdiction")
# The expectations and query text sent to an external judge.
GATE_EXPECTATIONS = (
    "doc_type should be one of: KIID, Fund Factsheet, Trade Confirmation, Compliance Report, Other",
    "If ISIN is present in the text, it should be extracted",
    "Dates should be in YYYY-MM-DD format",
    "jurisdiction should be a valid country or region",
)
GATE_QUERY = "Extract structured data from this document: "
GATE_QUERY_LENGTH = 500


@dataclass(frozen=True)
class GateThresholds:
    """Minimum correctness and guideline compliance rates required to pass a gate."""

    correctness: float = 0.7
    guidelines: float = 0.8


def get_recent_extractions(gold: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the rows extracted in the last 24 hours."""
    return gold.where(within_last(col("extracted_at"), DAY, as_of))


def gate_records(gold: DataFrame) -> DataFrame:
    """Add the ``query``, ``response`` and ``expected_facts`` columns required by an external judge."""
    fields = struct(*(expr(f"string({name}) AS {name}") for name in GOLD_FIELDS))
    text_preview = preview(coalesce("full_text", lit("")), GATE_QUERY_LENGTH)
    return gold.select(
        "*",
        concat(lit(GATE_QUERY), text_preview).alias("query"),
        to_json(fields, {"ignoreNullFields": "false"}).alias("response"),
        string_array(GATE_EXPECTATIONS).alias("expected_facts"),
    )


def score_gold(
    gold: DataFrame, keep_cols: Sequence[str] = ("file_path", "extracted_at")
) -> DataFrame:
    """Validate each row against its full text, producing ``failed_rules``, ``correctness`` and ``guidelines``."""
    normalized = gold.withColumn("_text", expr("lower(coalesce(full_text, ''))"))
    rules = _gate_rules()
    rule_results = normalized.select(
        *keep_cols, *(rule.alias(name) for name, rule in rules.items())
    )
    return rule_results.select(
        *keep_cols,
        failed_condition_names({name: col(name) for name in rules}).alias(
            "failed_rules"
        ),
        expr(" AND ".join(CORRECTNESS_RULES)).alias("correctness"),
        expr(" AND ".join(GUIDELINE_RULES)).alias("guidelines"),
    )


def judge_gold(gold: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Score each row with a judge, producing ``verdicts``, ``correctness``, ``guidelines`` and ``is_unjudged``.

    ``judge`` must add ``verdicts``, as ``judge_responses`` does. A missing verdict counts as "no".
    """
    cases = gate_records(gold).selectExpr(
        "file_path",
        "extracted_at",
        "query",
        "response",
        "full_text AS parsed_text",
        "expected_facts AS facts",
    )
    return judge(cases).select(
        "file_path",
        "extracted_at",
        "verdicts",
        binary_verdict(CORRECTNESS).eqNullSafe("yes").alias("correctness"),
        binary_verdict(GUIDELINES).eqNullSafe("yes").alias("guidelines"),
        judge_failed().alias("is_unjudged"),
    )


def newest(df: DataFrame, limit: int | None, per_tenant: bool = False) -> DataFrame:
    """Return the ``limit`` most recently extracted rows, or all rows if ``limit`` is None.

    Rows in a batch share a timestamp, so ties are common. They are broken by the remaining columns in order, ascending.
    """
    if limit is None:
        return df
    sort_order = [
        desc("extracted_at"),
        *map(asc_nulls_last, df.drop("extracted_at").columns),
    ]
    if not per_tenant:
        return df.orderBy(*sort_order).limit(limit)
    # Each task applies the per-tenant limit before the shuffle, so a high-volume tenant does not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(extract_tenant(col("file_path"))).orderBy(*sort_order)
    )
    return (
        df.withColumn("position", row_number)
        .where(col("position") <= limit)
        .drop("position")
    )


def evaluate_gate_on_latest(
    recent: DataFrame,
    limit: int | None = GATE_ROW_LIMIT,
    thresholds: GateThresholds = GateThresholds(),
) -> DataFrame:
    """Evaluate the rule-based gate on the latest ``limit`` rows, or all if None. Failing rows are preferred in ties."""
    if limit is not None:
        # Compute the cutoff from timestamps alone to avoid scoring the text of older rows.
        timestamps = newest(recent.select("extracted_at"), limit)
        recent = recent.where(
            col("extracted_at") >= timestamps.agg(F.min("extracted_at")).scalar()
        )
    return compute_gate_decisions(
        newest(score_gold(recent).drop("failed_rules"), limit), [], thresholds
    )


def evaluate_tenant_gates(
    scored: DataFrame, thresholds: GateThresholds = GateThresholds()
) -> DataFrame:
    """Evaluate the gate for each ``tenant`` on its scored or judged rows."""
    return compute_gate_decisions(
        scored.withColumn("tenant", extract_tenant(col("file_path"))),
        ["tenant"],
        thresholds,
    )


def evaluate_daily_tenant_gates(
    gold: DataFrame, thresholds: GateThresholds = GateThresholds()
) -> DataFrame:
    """Evaluate the gate for each ``tenant`` and UTC ``eval_day``, using all of that day's rows."""
    scored = score_gold(gold.where("extracted_at IS NOT NULL")).withColumns(
        {
            "tenant": extract_tenant(col("file_path")),
            "eval_day": utc_date(col("extracted_at")),
        }
    )
    return compute_gate_decisions(scored, ["tenant", "eval_day"], thresholds)


def gate_prompt_versions(
    replies: DataFrame,
    versions: DataFrame,
    alias_history: DataFrame,
    thresholds: GateThresholds = GateThresholds(),
) -> DataFrame:
    """Evaluate the gate for each prompt version on all its production model calls, including failed ones.

    A version that passed review but fails here should be rolled back. Calls whose prompt cannot be
    resolved are grouped by prompt name under a null version.
    """
    calls = decode_replies(
        parse_replies(replies.where("extraction_result IS NOT NULL"))
    )
    # Reduce each call to two flags before the prompt lookup to avoid rereading or shuffling document text.
    scored = materialize(
        score_gold(calls, ["reply_id", "prompt_uri", "extracted_at"]).drop(
            "failed_rules"
        )
    )
    return compute_gate_decisions(
        resolve_uris(scored, versions, alias_history, "prompt_uri", "extracted_at"),
        VERSION_KEY,
        thresholds,
    )


def compute_gate_decisions(
    scored: DataFrame, group_cols: Sequence[str], thresholds: GateThresholds
) -> DataFrame:
    """Compute both pass rates per group, compare them with the thresholds, and add a ``reason`` on failure.

    A gate with no rows passes, with the reason 'no_data'.
    """
    counts = scored.groupBy(*group_cols).agg(
        count("*").alias("num_records"),
        count_if("correctness").alias("correct"),
        count_if("guidelines").alias("compliant"),
    )
    correctness = Ratio.of("correct", "num_records")
    guidelines = Ratio.of("compliant", "num_records")
    pass_rates = counts.select(
        *group_cols,
        "num_records",
        correctness.value().alias("avg_correctness"),
        guidelines.value().alias("avg_guidelines"),
        concat_ws(
            "; ",
            _threshold_failure_reason(
                "Correctness", correctness, thresholds.correctness
            ),
            _threshold_failure_reason("Guidelines", guidelines, thresholds.guidelines),
        ).alias("shortfalls"),
    )
    return pass_rates.selectExpr(
        "* EXCEPT (shortfalls)",
        "shortfalls = '' AS gate_passed",
        f"IF(num_records = 0, '{NO_DATA}', nullif(shortfalls, '')) AS reason",
    )


def _threshold_failure_reason(
    metric: str, pass_rate: Ratio, threshold: float
) -> Column:
    return when(
        pass_rate.below(threshold),
        format_string(f"{metric} %.3f < {threshold}", pass_rate.rounded()),
    )


def _gate_rules() -> dict[str, Column]:
    def pass_if_null(condition: Column) -> Column:
        return coalesce(condition, lit(True))

    def appears_in_text(*names: str) -> Column:
        return expr(
            " AND ".join(
                f"contains(_text, lower({name})) IS NOT FALSE" for name in names
            )
        )

    date, isin = col("doc_date"), col("isin")
    text_fields = [name for name in GOLD_FIELDS if name != "risk_rating"]
    verbatim_fields = [
        name for name in GOLD_FIELDS if name not in ("doc_type", "doc_date")
    ]
    return {
        "grounded": appears_in_text(*verbatim_fields)
        & (appears_in_text("doc_date") | contains_long_date(col("_text"), date)),
        "no_empty_strings": pass_if_null(expr(f"'' NOT IN ({', '.join(text_fields)})")),
        "isin_shape": pass_if_null(is_isin(isin)),
        "bare_rating": pass_if_null(expr("risk_rating BETWEEN 1 AND 7")),
        "iso_date": isnull(date) | isnotnull(iso_date(date)),
        "known_type": is_true(col("doc_type").isin(*DOCUMENT_TYPES)),
        "isin_found": isnotnull(isin) | ~contains_isin(col("full_text")),
        "known_jurisdiction": pass_if_null(
            col("jurisdiction").isin(*JURISDICTION_CODES)
        ),
    }
