"""Compare prompt versions on the same test documents, using only the latest attempt of each run."""

from math import pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    atan2,
    ceil,
    coalesce,
    col,
    cos,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    greatest,
    hypot,
    least,
    lit,
    map_keys,
    max_by,
    row_number,
    sequence,
    sin,
    sqrt,
    when,
)

from folioguard.functions.json_text import json_object
from folioguard.functions.text import strip_fences
from folioguard.functions.verdicts import is_correct
from folioguard.operators.corpus import RUN_KEY, get_display_value
from folioguard.operators.relational import lookup_join

COMPARED_ALIASES = ("production", "staging")


def pair_runs(responses: DataFrame, state: DataFrame, value: Column) -> DataFrame:
    """Pivot ``value`` into ``production`` and ``staging`` columns for each prompt and document run by both versions."""
    version_pairs = state.where("staging_version != production_version").drop(
        "previous_version"
    )
    runs = lookup_join(
        responses.select(*RUN_KEY, "response_id", value.alias("value")),
        version_pairs,
        ["prompt_name"],
    )
    return (
        runs.where("prompt_version IN (staging_version, production_version)")
        .groupBy("prompt_name", "doc_id", "production_version", "staging_version")
        .agg(
            *(
                expr(
                    f"max_by(value, response_id) FILTER (WHERE prompt_version = {alias}_version) AS {alias}"
                )
                for alias in COMPARED_ALIASES
            ),
            expr("min(prompt_version) < max(prompt_version) AS has_both"),
        )
        .where("has_both")
        .drop("has_both")
    )


def diff_fields(responses: DataFrame, state: DataFrame) -> DataFrame:
    """Compare production and staging values for each document and each field present in either answer."""
    pairs = pair_runs(responses, state, col("response"))
    answers = pairs.withColumns(
        {alias: strip_fences(col(alias)) for alias in COMPARED_ALIASES}
    ).withColumns(
        {
            alias: coalesce(json_object(col(alias)), create_map())
            for alias in COMPARED_ALIASES
        }
    )
    fields = answers.withColumn(
        "field_name", explode(array_union(*map(map_keys, COMPARED_ALIASES)))
    )
    return fields.select(
        "prompt_name",
        "doc_id",
        "field_name",
        *(
            get_display_value(col(alias), col("field_name")).alias(f"{alias}_value")
            for alias in COMPARED_ALIASES
        ),
        expr("production_value IS DISTINCT FROM staging_value AS differs"),
    )


def find_regressions(
    responses: DataFrame, corpus: DataFrame, state: DataFrame
) -> DataFrame:
    """Return the test documents on which staging 'regressed' or 'improved' relative to production."""
    changed = pair_runs(responses, state, is_correct()).where("production != staging")
    return lookup_join(changed, _get_document_types(corpus), ["doc_id"]).selectExpr(
        "prompt_name",
        "doc_id",
        "doc_type",
        "production_version",
        "staging_version",
        "IF(production, 'regressed', 'improved') AS outcome",
    )


def rank_versions(responses: DataFrame, corpus: DataFrame) -> DataFrame:
    """Rank each prompt's versions per document type by accuracy, then document count, then version, all descending."""
    scored = responses.withColumn("correct", is_correct())
    latest_attempts = scored.groupBy(*RUN_KEY).agg(
        max_by("correct", "response_id").alias("correct")
    )
    counts = (
        lookup_join(latest_attempts, _get_document_types(corpus), ["doc_id"])
        .groupBy("prompt_name", "doc_type", "prompt_version")
        .agg(count("*").alias("num_documents"), count_if("correct").alias("correct"))
    )
    # 25 decimal places are enough to distinguish any two ratios over up to a trillion documents.
    accuracy = expr(
        "CAST(correct AS decimal(24, 12)) / CAST(num_documents AS decimal(12, 0))"
    )
    rank_window = Window.partitionBy("prompt_name", "doc_type").orderBy(
        accuracy.desc(), desc("num_documents"), desc("prompt_version")
    )
    return counts.withColumns(
        {
            "correct_share": expr("correct / num_documents"),
            "version_rank": row_number().over(rank_window),
        }
    ).drop("correct")


def compute_release_confidence(responses: DataFrame, state: DataFrame) -> DataFrame:
    """Compute, per prompt, the probability that staging wins at least as often as production on resampled documents.

    This is a closed-form paired bootstrap, so no rows are sampled and the result is deterministic.
    """
    counts = (
        pair_runs(responses, state, is_correct())
        .groupBy("prompt_name")
        .agg(
            count("*").alias("paired_documents"),
            expr("count_if(staging AND NOT production) AS staging_wins"),
            expr("count_if(production AND NOT staging) AS production_wins"),
        )
    )
    return counts.withColumn(
        "confidence", probability_no_worse(*map(col, counts.columns[1:]))
    )


def probability_no_worse(sample_size: Column, wins: Column, losses: Column) -> Column:
    """Return the probability of at least as many wins as losses in a bootstrap resample of ``sample_size`` outcomes.

    The margin is a sum of i.i.d. steps of +1, 0 or -1, so its characteristic function is a power of a single
    step's. Inverting it at ``num_points`` angles is exact except for margins beyond ``2 * num_points``.
    ``num_points`` covers eight standard deviations; a larger observed margin is treated as a certain outcome.
    """
    non_tie_rate = (wins + losses) / sample_size
    mean_margin = (wins - losses) / sample_size
    num_points = ceil(8 * sqrt(wins + losses)) + 8

    def add_term(acc: Column, index: Column) -> Column:
        angle = (index - 0.5) * pi / num_points
        real = 1 - non_tie_rate * (1 - cos(angle))
        imaginary = mean_margin * sin(angle)
        phase = sample_size * atan2(imaginary, real) + angle / 2
        return acc + F.pow(hypot(real, imaginary), sample_size) * sin(phase) / sin(
            angle / 2
        )

    probability = 0.5 + aggregate(sequence(lit(1), num_points), lit(0.0), add_term) / (
        2 * num_points
    )
    return (
        when((losses == 0) | (wins - losses >= num_points), 1.0)
        .when(losses - wins >= num_points, 0.0)
        .otherwise(least(greatest(F.round(probability, 9), lit(0.0)), lit(1.0)))
    )


def _get_document_types(corpus: DataFrame) -> DataFrame:
    return corpus.select("doc_id", "doc_type").distinct()
