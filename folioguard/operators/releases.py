"""Promotion decisions for staging prompts, and detection of unapproved releases."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    printf,
    when,
)

from folioguard.functions.ratios import Ratio, to_fixed_point
from folioguard.functions.verdicts import CORRECTNESS, GUIDELINES, first_verdict
from folioguard.operators.corpus import RUN_KEY
from folioguard.operators.prompts import VERSION_KEY
from folioguard.operators.relational import lookup_join
from folioguard.operators.sequences import as_of_join

MIN_CORRECTNESS = 0.7
PROMOTE = "PROMOTE"
BLOCK = "BLOCK"
# Some release tools write their audit row just after they move the alias.
AUDIT_DELAY = timedelta(minutes=1)

_SCORERS = {"correctness": CORRECTNESS, "guidelines": GUIDELINES}


def compute_version_scores(responses_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Compute ``num_records`` and the packed ``correctness`` and ``guidelines`` ratios per prompt version.

    Only the latest attempt for each corpus document is used. If a judge returns numeric scores, its result is the
    mean of the non-null scores. Otherwise it is the fraction of all rows with a 'yes' verdict.
    """
    verdicts_df = responses_df.withColumns(
        {name: first_verdict(scorer) for name, scorer in _SCORERS.items()}
    )
    metrics = {
        f"{name}_score": to_fixed_point(col(f"{name}.score")) for name in _SCORERS
    }
    metrics |= {f"{name}_yes": col(f"{name}.verdict") == "yes" for name in _SCORERS}
    latest_attempts_df = verdicts_df.groupBy(*RUN_KEY).agg(
        *(max_by(metric, "response_id").alias(name) for name, metric in metrics.items())
    )
    totals_df = (
        lookup_join(
            latest_attempts_df,
            corpus_df.select("doc_id").distinct(),
            ["doc_id"],
            "left_semi",
        )
        .groupBy(*VERSION_KEY)
        .agg(
            count("*").alias("num_records"),
            *(F.sum(f"{name}_score").alias(f"{name}_total") for name in _SCORERS),
            *(count(f"{name}_score").alias(f"{name}_scored") for name in _SCORERS),
            *(count_if(f"{name}_yes").alias(f"{name}_yes") for name in _SCORERS),
        )
    )

    def compute_score(name: str) -> Column:
        mean = Ratio.mean(f"{name}_total", f"{name}_scored")
        pass_rate = Ratio.of(f"{name}_yes", "num_records")
        return (
            when(col(f"{name}_scored") > 0, mean.pack())
            .otherwise(pass_rate.pack())
            .alias(name)
        )

    return totals_df.select(*VERSION_KEY, "num_records", *map(compute_score, _SCORERS))


def compute_mean_scores(responses_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Unpack ``compute_version_scores`` into numeric ``avg_correctness`` and ``avg_guidelines`` columns."""
    means = (Ratio.unpack(name).value().alias(f"avg_{name}") for name in _SCORERS)
    return compute_version_scores(responses_df, corpus_df).select(
        *VERSION_KEY, "num_records", *means
    )


def release_decisions(
    state_df: DataFrame, scores_df: DataFrame, min_correctness: float = MIN_CORRECTNESS
) -> DataFrame:
    """Return a 'PROMOTE' or 'BLOCK' decision and its reason for each prompt with a staging version.

    Staging must meet the correctness threshold and score no lower than production. A version that was never
    evaluated scores 0.
    """
    # Unpivot the staging and production versions so that one join covers both and the scores are computed once.
    versions_df = state_df.where("staging_version IS NOT NULL").selectExpr(
        "*",
        "stack(2, true, staging_version, false, production_version) AS (is_staging, prompt_version)",
    )
    default_score = Ratio(lit(0), lit(1)).pack()

    def get_score(name: str, condition: str) -> Column:
        return coalesce(expr(f"max({name}) FILTER (WHERE {condition})"), default_score)

    candidates_df = (
        versions_df.join(scores_df, VERSION_KEY, "left")
        .groupBy("prompt_name", "staging_version", "production_version")
        .agg(
            get_score("correctness", "is_staging").alias("staging"),
            get_score("guidelines", "is_staging").alias("guidelines"),
            get_score("correctness", "NOT is_staging").alias("production"),
        )
    )
    staging = Ratio.unpack("staging")
    production = Ratio.unpack("production")
    is_first_release = isnull("production_version")
    is_below_threshold = staging.below(min_correctness)
    is_regression = ~is_first_release & staging.below(production)
    # Audit trail message template. Its arguments are the staging version and score, then those of production.
    template = (
        when(
            is_below_threshold,
            f"Staging v%s correctness (%.3f) below threshold ({min_correctness})",
        )
        .when(
            is_first_release,
            f"No existing production prompt. Staging v%s meets threshold (%.3f >= {min_correctness})",
        )
        .when(
            is_regression,
            "Staging v%s (%.3f) < Production v%s (%.3f). Regression detected.",
        )
        .otherwise("Staging v%s (%.3f) >= Production v%s (%.3f)")
    )
    reason = printf(
        template,
        "staging_version",
        staging.rounded(),
        "production_version",
        production.rounded(),
    )
    return candidates_df.select(
        "prompt_name",
        "staging_version",
        "production_version",
        staging.value().alias("staging_correctness"),
        Ratio.unpack("guidelines").value().alias("staging_guidelines"),
        when(~is_first_release, production.value()).alias("production_correctness"),
        when(is_below_threshold | is_regression, BLOCK)
        .otherwise(PROMOTE)
        .alias("decision"),
        reason.alias("reason"),
    )


def find_unapproved_moves(moves_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Find production alias moves without prior approval, and label each 'blocked' or 'not_reviewed'."""
    reviews_df = audit_df.selectExpr(
        "prompt_name", "staging_version AS prompt_version", "decided_at", "decision"
    ).dropna()
    approvals_df = reviews_df.where(col("decision") == PROMOTE)
    blocked_df = reviews_df.where(col("decision") == BLOCK).withColumn(
        "last_blocked_at", col("decided_at")
    )
    releases_df = moves_df.where("alias_name = 'production'").withColumn(
        "deadline", col("changed_at") + lit(AUDIT_DELAY)
    )

    first_approvals_df = approvals_df.groupBy(*VERSION_KEY).agg(
        F.min("decided_at").alias("approved_at")
    )
    joined_df = lookup_join(releases_df, first_approvals_df, VERSION_KEY, "left")
    unapproved_df = joined_df.where("approved_at IS NULL OR approved_at > deadline")
    return as_of_join(
        unapproved_df,
        blocked_df,
        VERSION_KEY,
        "deadline",
        ["decided_at"],
        "last_blocked_at",
    ).selectExpr(
        "move_id",
        *VERSION_KEY,
        "changed_at",
        "actor",
        "last_blocked_at",
        "IF(last_blocked_at IS NULL, 'not_reviewed', 'blocked') AS finding",
    )
