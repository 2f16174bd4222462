"""A low-cost proxy model for the guidelines judge, trained on its past verdicts."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from folioguard.operators.extraction import with_parsed_answer
from folioguard.operators.relational import single_row_df
from folioguard.operators.scoring import FORMAT_RULES, format_checks, score_grounding

FEATURES = (*FORMAT_RULES, "grounded", "is_fenced", "has_document")
_INTERCEPT = "intercept"
_L2_PENALTY = 1.0
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class JudgeProxy:
    """Logistic regression on the results of the rule-based checks. Expects rows from ``join_documents``."""

    weights: dict[str, float]

    @classmethod
    def train(cls, responses: DataFrame, is_positive: Column) -> "JudgeProxy":
        """Train on responses with a known verdict.

        Spark counts the verdicts for each combination of the nine boolean features in one pass. The result (at most
        512 rows) is a sufficient statistic, so the fit never rescans the data and is deterministic.
        """
        verdict_counts = (
            _with_features(responses)
            .groupBy(*FEATURES)
            .agg(count_if(is_positive), count("*"))
        )
        stats = np.array(sorted(verdict_counts.collect()), dtype=float).reshape(
            -1, len(FEATURES) + 2
        )
        design_matrix = np.column_stack([np.ones(len(stats)), stats[:, :-2]])
        weights = _fit_logistic(design_matrix, yes=stats[:, -2], total=stats[:, -1])
        return cls(dict(zip((_INTERCEPT, *FEATURES), weights.tolist(), strict=True)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "JudgeProxy":
        """Load a model written by ``save``."""
        return cls(spark.read.parquet(path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights to a new directory as a single Parquet row."""
        single_row_df(spark).withColumns(
            {name: lit(weight) for name, weight in self.weights.items()}
        ).write.parquet(path)

    def score(self, responses: DataFrame) -> DataFrame:
        """Add a ``yes_probability`` column. Responses near 0.5 are uncertain and worth sending to the judge."""
        terms = " + ".join(
            f"IF({name}, {self.weights[name]!r}D, 0D)" for name in FEATURES
        )
        probability = expr(f"1 / (1 + exp(-({self.weights[_INTERCEPT]!r}D + {terms})))")
        return _with_features(responses).select(
            *responses.columns, probability.alias("yes_probability")
        )


def _with_features(responses: DataFrame) -> DataFrame:
    checked = score_grounding(
        with_parsed_answer(responses, col("response")).withColumns(format_checks())
    )
    return checked.withColumns(
        {
            "is_fenced": expr("unfenced IS DISTINCT FROM response"),
            "has_document": col("lower_text") != "",
        }
    )


def _fit_logistic(
    design_matrix: np.ndarray, yes: np.ndarray, total: np.ndarray
) -> np.ndarray:
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (yes - total * probs) - _L2_PENALTY * weights
        hessian = (
            design_matrix.T * (total * probs * (1 - probs))
        ) @ design_matrix + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return weights
