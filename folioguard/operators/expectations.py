"""Data quality rules that record a result on each row without dropping any rows.

Results are appended to the ``expectations`` array column. Counts computed from stored rows stay exact
when tasks are retried, unlike counters updated during the write.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    when,
)

from folioguard.functions.columns import is_true, named_struct
from folioguard.operators.extraction import decode_replies
from folioguard.operators.parsing import (
    FILE_KEY,
    has_text,
    is_extractable,
    get_latest_replies,
    parse_replies,
)


def silver_rules() -> dict[str, Column]:
    """Return the data quality rules for parsed documents."""
    return {
        "valid_parse": col("well_formed"),
        "has_text": has_text(),
        "no_parse_error": isnull("parse_error"),
    }


def gold_rules() -> dict[str, Column]:
    """Return the data quality rules for extractions."""
    return {
        "valid_extraction": isnull("extraction_error"),
        "no_extract_error": isnull("error_message"),
    }


def apply_expectations(
    df: DataFrame, stage: str, rules: Mapping[str, Column], only: Column | None = None
) -> DataFrame:
    """Evaluate a stage's rules on every row, or on rows matching ``only``. A null result counts as a failure."""
    results = array(
        *(
            named_struct(stage=lit(stage), rule_name=lit(name), passed=is_true(rule))
            for name, rule in rules.items()
        )
    )
    if only is not None:
        results = when(only, results).otherwise(array())
    if "expectations" in df.columns:
        results = concat("expectations", results)
    return df.withColumn("expectations", results)


def failed_rules() -> Column:
    """Return the names of the rules that a row failed, in evaluation order."""
    return expr("filter(expectations, outcome -> NOT outcome.passed).rule_name")


def expectation_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the rows that passed and failed each rule, grouped by ``group_cols``."""
    results = df.select(*group_cols, inline_outer("expectations")).where(
        "rule_name IS NOT NULL"
    )
    return results.groupBy(*group_cols, "stage", "rule_name").agg(
        expr("count_if(passed) AS passed_rows"),
        expr("count_if(NOT passed) AS failed_rows"),
    )


def check_replies(replies: DataFrame) -> DataFrame:
    """Apply the silver rules to all stored replies, and the gold rules to extractable ones with a model result."""
    silver = apply_expectations(
        decode_replies(parse_replies(replies)), "silver", silver_rules()
    )
    return apply_expectations(
        silver,
        "gold",
        gold_rules(),
        only=is_extractable() & isnotnull("extraction_result"),
    )


def build_review_queue(replies: DataFrame) -> DataFrame:
    """Return the files whose latest attempt fails a rule. A later passing attempt removes a file from the queue."""
    attempts = check_replies(replies).select(
        *FILE_KEY, "reply_id", "parse_error", failed_rules().alias("failed_rules")
    )
    return get_latest_replies(attempts).where("size(failed_rules) > 0")
