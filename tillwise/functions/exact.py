"""Deterministic sums, means and rounding that do not depend on row order.

Reports round their metrics, and floating-point error must not decide which way a tie such as 2.675
is rounded. Amounts are therefore summed and divided as decimals, and only the rounded result is cast
to double. Arguments are column names or SQL expressions with at most four decimal places.

Spark reduces the scale to six when it multiplies or divides maximum-precision decimals, so operands
are cast to a lower precision first. Values too large for that (1e17 and up) fall back to doubles.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import expr


class RoundingMode(StrEnum):
    """Tie-breaking rule for rounding. The values are Spark SQL function names."""

    AWAY_FROM_ZERO = "round"
    TO_EVEN = "bround"


def money_sum(amount: str, where: str | None = None) -> Column:
    """Return the exact sum of ``amount``, optionally filtered by ``where``, or 0 if no rows match."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return expr(f"CAST(coalesce(sum({amount}){filter_clause}, 0) AS DECIMAL(38, 4))")


def _decimal_sum(value: str) -> str:
    return f"sum(CAST({value} AS DECIMAL(38, 4)))"


def round_to_double(
    value: str, scale: int, halves: RoundingMode = RoundingMode.AWAY_FROM_ZERO
) -> Column:
    """Round ``value`` to ``scale`` decimal places and cast it to double."""
    return expr(f"double({halves}({value}, {scale}))")


def ratio(
    numerator: str,
    denominator: str,
    scale: int,
    halves: RoundingMode = RoundingMode.AWAY_FROM_ZERO,
) -> Column:
    """Return the exact quotient rounded to ``scale`` decimal places, or null if the denominator is 0."""
    decimal_expr = f"try_divide(try_cast({numerator} AS DECIMAL(24, 4)), {denominator})"
    fallback_expr = f"try_divide(double({numerator}), {denominator})"
    return expr(
        f"coalesce(double({halves}({decimal_expr}, {scale})), {halves}({fallback_expr}, {scale}))"
    )


def mean(
    value: str,
    scale: int = 15,
    per: float = 1,
    halves: RoundingMode = RoundingMode.AWAY_FROM_ZERO,
) -> Column:
    """Return the mean of the non-null values divided by ``per``, e.g. 365 to convert days to years.

    The default ``scale`` is precise enough for threshold comparisons.
    """
    return ratio(_decimal_sum(value), f"count({value}) * {per}", scale, halves)


def mean_of_quotients(value: str, scale: int) -> Column:
    """Return the rounded mean of doubles that approximate exact quotients, such as per-customer means.

    Values are summed as decimals with scale 14. The mean is first rounded to 10 places to remove the
    floating-point and cast error, so that exact ties are rounded correctly.
    """
    return round_to_double(
        f"round(try_divide(sum(CAST({value} AS DECIMAL(38, 14))), count({value})), 10)",
        scale,
    )


def percentage(
    flag: str, scale: int, halves: RoundingMode = RoundingMode.AWAY_FROM_ZERO
) -> Column:
    """Return the rounded percentage of rows in which a 0/1 flag is set."""
    return ratio(f"100 * sum({flag})", f"count({flag})", scale, halves)


def weighted_amount(amount: str, weight: str, per_row: bool = False) -> Column:
    """Return the total amount times the mean weight, rounded half up to a whole number.

    With ``per_row``, the mean amount is used instead of the total. Weights must be between 0 and 1 and
    amounts non-negative. The product needs more precision than ``ratio`` supports, so it is rounded
    using integer division in units of 0.5.
    """
    divisor = "count(*) * count(*)" if per_row else "count(*)"
    product = f"try_cast(sum({amount}) AS DECIMAL(21, 4)) * try_cast({_decimal_sum(weight)} AS DECIMAL(16, 4))"
    decimal_expr = f"(({product}) DIV (0.5 * {divisor}) + 1) DIV 2"
    fallback_expr = (
        f"round(double(sum({amount})) * {_decimal_sum(weight)} / (1D * {divisor}))"
    )
    return expr(f"coalesce(double({decimal_expr}), {fallback_expr})")
