"""Percentages and means that round deterministically regardless of partitioning.

Means of one-decimal scores often fall exactly on a rounding tie. With a floating-point sum, the result
would depend on summation order, so these expressions sum integers or decimals instead.
"""

from __future__ import annotations

# Spark SQL functions that round ties to even and away from zero, respectively.
HALF_EVEN = "bround"
HALF_UP = "round"


def rounded_quotient(
    numerator: str, denominator: str, scale: int, mode: str = HALF_EVEN
) -> str:
    """Return SQL that divides two integers and rounds in decimal arithmetic; null if the denominator is zero."""
    return f"CAST({mode}(try_divide(CAST({numerator} AS DECIMAL(20, 0)), {denominator}), {scale}) AS DOUBLE)"


def percentage(count: str, total: str, mode: str = HALF_EVEN) -> str:
    """Return SQL for ``count`` as a percentage of ``total``, to one decimal place; null if ``total`` is zero."""
    return rounded_quotient(f"100 * ({count})", total, 1, mode)


def to_tenths(score: str) -> str:
    """Return SQL that converts a one-decimal score to integer tenths for exact summation."""
    return f"CAST(rint(10 * ({score})) AS BIGINT)"


def mean_score(score: str, mode: str = HALF_EVEN) -> str:
    """Return a SQL aggregate for the mean of a one-decimal score, rounded to one decimal place."""
    return rounded_quotient(f"sum({to_tenths(score)})", f"10 * count({score})", 1, mode)


def decimal_mean(column: str, scale: int, mode: str = HALF_EVEN) -> str:
    """Return a SQL aggregate for the rounded mean of a double column, using decimal arithmetic.

    Falls back to the floating-point mean for groups whose values overflow 20 integer digits.
    """
    total = f"try_sum(try_cast({column} AS DECIMAL(38, 18)))"
    exact_mean = (
        f"CAST({mode}(try_divide({total}, count({column})), {scale}) AS DOUBLE)"
    )
    return f"coalesce(IF(max(abs({column})) < 1e20, {exact_mean}, NULL), {mode}(avg({column}), {scale}))"
