"""Rule-based scorers for model responses: format, grounding in the source, and expected facts.

The scorers need no model calls or shuffles. All of them expect the output of ``with_parsed_answer``; the
grounding and fact checks also require the columns added by ``join_documents``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    col,
    concat,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    map_values,
    size,
    sort_array,
    try_divide,
    when,
)

from folioguard.functions.columns import (
    failed_condition_names,
    is_true,
    named_struct,
    string_array,
)
from folioguard.functions.facts import comparable
from folioguard.functions.fields import (
    is_isin,
    iso_date,
    contains_value,
    contains_long_date,
)
from folioguard.functions.json_text import has_string_value
from folioguard.functions.text import is_full_match
from folioguard.functions.verdicts import (
    CORRECTNESS,
    GUIDELINES,
    as_verdict,
    binary_verdict,
)

# Format guidelines, mapped to their failure messages.
FORMAT_RULES = {
    "valid_json": "not exactly one JSON object",
    "keys_present": "a required key is missing",
    "no_empty_strings": "a value is empty instead of null",
    "iso_date": "doc_date is not a real YYYY-MM-DD date",
    "isin_shape": "isin is not two letters and ten letters or digits",
    "bare_rating": "risk_rating is not a single digit from 1 to 7",
}
# Guidelines applied in a release review, an evaluation of all versions, and the quality gate, respectively.
RELEASE_GUIDELINES = ("valid_json", "grounded", "iso_date", "keys_present")
EVALUATION_GUIDELINES = (*RELEASE_GUIDELINES, "bare_rating")
ALL_GUIDELINES = (*EVALUATION_GUIDELINES, "no_empty_strings", "isin_shape")
# JSON keys that every prompt asks for.
REQUIRED_KEYS = ("fund_name", "isin", "risk_rating", "ongoing_charges", "doc_date")
# Fields that are inferred from a document rather than extracted verbatim.
INFERRED_FIELDS = ("doc_type", "asset_class")


@dataclass(frozen=True)
class Scorer:
    """A named check on a scored response. A null ``passed`` means the response is not evaluated."""

    name: str
    passed: Column
    failure_reason: Column


def format_checks() -> dict[str, Column]:
    """Return a boolean column for each format guideline. A null answer fails every check."""
    answer = col("answer")
    has_answer = isnotnull(answer)

    def is_null_or_valid(key: str, is_valid: Column) -> Column:
        return has_answer & (isnull(answer[key]) | is_valid)

    return {
        "valid_json": has_answer,
        "keys_present": has_answer
        & (size(array_except(string_array(REQUIRED_KEYS), map_keys(answer))) == 0),
        "no_empty_strings": has_answer
        & ~is_true(array_contains(map_values(answer), "")),
        "iso_date": is_null_or_valid(
            "doc_date", isnotnull(iso_date(answer["doc_date"]))
        ),
        "isin_shape": is_null_or_valid("isin", is_isin(answer["isin"])),
        "bare_rating": is_null_or_valid(
            "risk_rating", is_full_match(answer["risk_rating"], "[1-7]")
        ),
    }


def score_format(
    parsed_df: DataFrame, rules: Sequence[str] = tuple(FORMAT_RULES)
) -> DataFrame:
    """Add one flag per format guideline, and a ``verdict`` that is 'yes' if all the selected ``rules`` pass."""
    unknown_rules = set(rules) - FORMAT_RULES.keys()
    if unknown_rules:
        raise ValueError(f"No such format rules: {', '.join(sorted(unknown_rules))}")
    all_passed = reduce(and_, map(col, rules), lit(True))
    return parsed_df.withColumns(format_checks()).withColumn(
        "verdict", as_verdict(all_passed)
    )


def score_grounding(parsed_df: DataFrame) -> DataFrame:
    """Add ``checked_values``, the ``ungrounded_fields`` whose value is not in the document, and ``grounded``.

    Matching is case-insensitive and accepts long-form dates. Arrays and objects are never grounded.
    """
    text = col("lower_text")

    def is_extracted(entry: Column) -> Column:
        return isnotnull(entry["value"]) & ~entry["key"].isin(*INFERRED_FIELDS)

    def is_ungrounded(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        found = contains_value(text, value) | (
            (key == "doc_date") & contains_long_date(text, value)
        )
        return ~found | (_looks_nested(value) & _is_non_string(key))

    ungrounded_fields = sort_array(F.filter("_quoted", is_ungrounded)["key"])
    return (
        parsed_df.withColumn("_quoted", F.filter(map_entries("answer"), is_extracted))
        .withColumns(
            {
                "checked_values": array_size("_quoted"),
                "ungrounded_fields": ungrounded_fields,
            }
        )
        .withColumn("grounded", expr("array_size(ungrounded_fields) <=> 0"))
        .drop("_quoted")
    )


def score_facts(parsed_df: DataFrame) -> DataFrame:
    """Add ``fact_count``, ``missing_facts``, ``supported_share`` and ``facts_hold`` (null if there are no facts).

    A fact is supported if the answer's value for its key is a string or number matching one of the expected values,
    ignoring case and leading or trailing spaces.
    """

    def is_unsupported(claim: Column) -> Column:
        actual = col("answer")[claim["key"]]
        is_expected = is_true(array_contains(claim["values"], comparable(actual)))
        return ~is_expected | (
            (_looks_nested(actual) | actual.isin("true", "false"))
            & _is_non_string(claim["key"])
        )

    claims = col("claims")
    missing_facts = F.filter(claims, is_unsupported)["fact"]
    return parsed_df.withColumns(
        {"fact_count": size(claims), "missing_facts": missing_facts}
    ).selectExpr(
        "*",
        "try_divide(fact_count - size(missing_facts), fact_count) AS supported_share",
        "supported_share = 1 AS facts_hold",
    )


def standard_scorers() -> list[Scorer]:
    """Return the scorers for the format guidelines, the grounding check and the fact check."""

    def build_failure_reason(reason: Column) -> Column:
        return when(col("valid_json"), reason).otherwise(FORMAT_RULES["valid_json"])

    ungrounded_reason = expr(
        "'not in the document: ' || array_join(ungrounded_fields, ', ')"
    )
    return [
        *(
            Scorer(name, col(name), build_failure_reason(lit(reason)))
            for name, reason in FORMAT_RULES.items()
        ),
        Scorer("grounded", col("grounded"), build_failure_reason(ungrounded_reason)),
        Scorer(
            "expected_facts",
            col("facts_hold"),
            expr("'not supported: ' || array_join(missing_facts, '; ')"),
        ),
    ]


def evaluate(
    parsed_df: DataFrame, keys: Sequence[str], extra_scorers: Sequence[Scorer] = ()
) -> DataFrame:
    """Return one row per response and scorer, with the ``keys``, ``rule_name``, ``verdict`` and ``reason``."""
    results = (
        named_struct(
            rule_name=lit(scorer.name),
            passed=scorer.passed,
            failure=scorer.failure_reason,
        )
        for scorer in [*standard_scorers(), *extra_scorers]
    )
    scored_df = score_facts(score_grounding(parsed_df.withColumns(format_checks())))
    return scored_df.select(*keys, inline(array(*results))).select(
        *keys,
        "rule_name",
        as_verdict(col("passed")).alias("verdict"),
        expr(
            "CASE passed WHEN true THEN 'holds' WHEN false THEN failure ELSE 'nothing to check' END AS reason"
        ),
    )


def rule_verdicts(
    parsed_df: DataFrame, guidelines: Sequence[str] = ALL_GUIDELINES
) -> DataFrame:
    """Set ``verdicts`` in the format of the two judges, using the fact check and the selected guidelines."""
    scored_df = score_facts(score_grounding(parsed_df.withColumns(format_checks())))
    failed_guidelines = failed_condition_names({name: col(name) for name in guidelines})

    def build_verdict(scorer: str, passed: Column, failures: Column) -> Column:
        return named_struct(
            scorer=lit(scorer),
            verdict=as_verdict(passed),
            score=lit(None).cast("double"),
            rationale=when(
                ~passed, concat(lit("Failed: "), array_join(failures, "; "))
            ),
        )

    verdicts = array(
        build_verdict(CORRECTNESS, col("facts_hold"), col("missing_facts")),
        build_verdict(GUIDELINES, size(failed_guidelines) == 0, failed_guidelines),
    )
    return scored_df.select(
        *parsed_df.drop("verdicts").columns, verdicts.alias("verdicts")
    )


def compute_pass_rates(verdicts_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the ``evaluated`` and ``passed`` response counts and the ``pass_rate`` per group and rule."""
    counts_df = verdicts_df.groupBy(*group_by, "rule_name").agg(
        count("verdict").alias("evaluated"), expr("count_if(verdict = 'yes') AS passed")
    )
    return counts_df.withColumn("pass_rate", try_divide("passed", "evaluated"))


def compute_judge_agreement(parsed_df: DataFrame, group_by: str) -> DataFrame:
    """Compare the fact check with the correctness judge: confusion matrix, agreement rate and Cohen's kappa."""
    judged_df = parsed_df.withColumn(
        "judge", binary_verdict(CORRECTNESS) == "yes"
    ).where("judge IS NOT NULL")
    counts_df = (
        score_facts(judged_df)
        .groupBy(group_by)
        .agg(
            expr("count_if(judge AND facts_hold) AS both_yes"),
            expr("count_if(NOT judge AND NOT facts_hold) AS both_no"),
            expr("count_if(judge AND NOT facts_hold) AS judge_only"),
            expr("count_if(NOT judge AND facts_hold) AS rule_only"),
        )
    )
    both_yes, both_no, judge_only, rule_only = (
        col(name).cast("double") for name in counts_df.columns[1:]
    )
    total = both_yes + both_no + judge_only + rule_only
    chance_disagreement = (both_yes + judge_only) * (judge_only + both_no) + (
        both_yes + rule_only
    ) * (rule_only + both_no)
    return counts_df.where(total > 0).withColumns(
        {
            "agreement": (both_yes + both_no) / total,
            "kappa": try_divide(
                2 * (both_yes * both_no - judge_only * rule_only), chance_disagreement
            ),
        }
    )


def _looks_nested(value: Column) -> Column:
    return value.startswith("[") | value.startswith("{")


def _is_non_string(key: Column) -> Column:
    """Check that a value resembling another JSON type is not actually a string. This reparses the response."""
    return ~has_string_value(col("unfenced"), key)
