"""Column helpers for the judges' ``verdicts``, an array of ``(scorer, verdict, score, rationale)`` structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import elt, get, lit, nanvl, when

from folioguard.functions.columns import is_true, let

CORRECTNESS = "correctness"
GUIDELINES = "extraction_quality"
PASS_SCORE = 0.5


def first_verdict(scorer: str) -> Column:
    """Return the first entry for ``scorer``, or null if there is none."""
    return get(F.filter("verdicts", lambda entry: entry["scorer"] == scorer), 0)


def binary_verdict(scorer: str) -> Column:
    """Return the scorer's verdict if it is exactly 'yes' or 'no', otherwise null."""
    return let(
        first_verdict(scorer)["verdict"],
        lambda verdict: when(verdict.isin("yes", "no"), verdict),
    )


def is_correct() -> Column:
    """Return whether the correctness judge gave a 'yes' verdict or a passing score."""
    return let(
        first_verdict(CORRECTNESS),
        lambda entry: is_true(
            (entry["verdict"] == "yes")
            | (nanvl(entry["score"], lit(0.0)) >= PASS_SCORE)
        ),
    )


def as_verdict(passed: Column) -> Column:
    """Map true to 'yes' and false to 'no', preserving nulls."""
    return elt(passed.cast("int") + 1, lit("no"), lit("yes"))
