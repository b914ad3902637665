"""Half-up rounding of ratios using integer arithmetic.

A floating-point average depends on the order in which partitions are summed, so a table near a
tier threshold could change tier between runs. Integer sums are deterministic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, or null if the divisor is 0."""
    return F.call_function("div", dividend, F.nullifzero(divisor))


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative integers, rounding half up to an integer."""
    return integer_divide(dividend * 2 + divisor, divisor * 2)


def rounded_ratio(dividend: Column, divisor: Column, decimals: int) -> Column:
    """Return the ratio of two non-negative bigints as a double, rounded half up."""
    scale = 10**decimals
    return divide_half_up(dividend * scale, divisor) / scale


def percentage(part: Column, total: Column, decimals: int = 1) -> Column:
    """Return `part` as a rounded percentage of `total`, or null if `total` is 0."""
    return rounded_ratio(part * 100, total, decimals)


def to_hundredths(score: Column) -> Column:
    """Convert a two-decimal score to an exact integer number of hundredths."""
    return F.rint(score * 100).cast("bigint")


def ceil_to_hundredths(threshold: float) -> int:
    """Return the lowest two-decimal score that meets the threshold, in hundredths."""
    return math.ceil(round(threshold * 100, 6))


def mean_table_score(score_col: str = "table_completeness_pct") -> Column:
    """Aggregate two-decimal table scores into an unweighted mean, rounded to one decimal."""
    return rounded_ratio(
        F.sum(to_hundredths(F.col(score_col))), F.count(score_col) * 100, 1
    )
