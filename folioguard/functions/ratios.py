"""Exact arithmetic for ratios and means.

In floating point, the mean of three scores of 0.7 is less than 0.7, and results depend on the order in which
partitions are summed. Gates and alerts therefore use ratios of integers for comparison and reporting.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    least,
    lit,
    signum,
    try_divide,
    try_multiply,
    when,
)

from folioguard.functions.columns import named_struct

SCORE_SCALE = 10**9
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
# At or above this magnitude, a double lacks the precision for three decimal places.
_ROUNDING_LIMIT = 1e13


def to_fixed_point(score: Column) -> Column:
    """Clamp a score to [-1e18, 1e18] and convert it to an integer scaled by 1e9. Returns null if it is not finite."""
    clamped = when(
        _is_finite(score), signum(score) * least(F.abs(score), lit(1e18))
    ).cast("decimal(28,9)")
    scaled_candidates = _round_half_up(score * SCORE_SCALE), clamped * lit(
        SCORE_SCALE
    ).cast("decimal(10,0)")
    return coalesce(*(number.cast("decimal(28,0)") for number in scaled_candidates))


def round_score(score: Column) -> Column:
    """Round a score half up to three decimal places. Returns null if it is not finite."""
    rounded = (
        _round_half_up(_round_half_up(score * SCORE_SCALE) / (SCORE_SCALE // 1000))
        / 1000
    )
    return coalesce(rounded, when(_is_finite(score), F.round(score, 3)))


def _is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def _round_half_up(number: Column) -> Column:
    # Much cheaper than Spark's built-in rounding or a cast to decimal, both of which convert via strings.
    return (number + signum(number) / 2).try_cast("long")


@dataclass(frozen=True)
class Ratio:
    """A ratio of two integer columns. Its value is null when the denominator is zero."""

    numerator: Column
    denominator: Column

    @classmethod
    def of(cls, numerator: str, denominator: str) -> "Ratio":
        """Build a ratio from two column names."""
        return cls(
            col(numerator).cast(_INTEGER_DECIMAL_TYPE),
            col(denominator).cast(_INTEGER_DECIMAL_TYPE),
        )

    @classmethod
    def mean(cls, sum_col: str, count_col: str) -> "Ratio":
        """Compute the mean of ``to_fixed_point`` values from their sum and count columns."""
        return cls(
            col(sum_col).cast(_INTEGER_DECIMAL_TYPE),
            col(count_col).cast(_INTEGER_DECIMAL_TYPE) * SCORE_SCALE,
        )

    @classmethod
    def unpack(cls, column: str) -> "Ratio":
        """Read a ratio from a struct column created by ``pack``."""
        return cls(col(f"{column}.numerator"), col(f"{column}.denominator"))

    def pack(self) -> Column:
        """Pack the numerator and denominator into one struct column to carry the ratio through joins."""
        return named_struct(numerator=self.numerator, denominator=self.denominator)

    def value(self) -> Column:
        """Return the ratio as a double."""
        return try_divide(
            self.numerator.cast("double"), self.denominator.cast("double")
        )

    def rounded(self) -> Column:
        """Return the ratio rounded half up to three decimal places."""
        half_up = call_function(
            "div", F.abs(self.numerator) * 2000 + self.denominator, self.denominator * 2
        )
        thousandths = signum(self.numerator).cast("long") * half_up
        return when(
            F.abs(self.value()) < _ROUNDING_LIMIT, thousandths / 1000.0
        ).otherwise(self.value())

    def below(self, bound: "Ratio | float") -> Column:
        """Check whether the ratio is less than another ratio or a threshold, which is treated as an exact decimal."""
        if not isinstance(bound, Ratio):
            bound = Ratio(*map(lit, Fraction(str(bound)).as_integer_ratio()))
        exact_result = try_multiply(self.numerator, bound.denominator) < try_multiply(
            self.denominator, bound.numerator
        )
        return coalesce(exact_result, self.value() < bound.value())
