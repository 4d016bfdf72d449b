"""Rates, means and percentages, rounded to two decimal places using exact half-even rounding.

Means are computed over integer basis points (hundredths of a per cent). A floating-point mean would
depend on row order, and an error of 0.01 is enough to change a ranking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    lit,
    rint,
    try_divide,
    try_mod,
    when,
)

# Largest day count for which double arithmetic gives a rate's basis points exactly.
_DOUBLE_EXACT_LIMIT = 10**9


def _hundredths_as_double(available_days: Column, horizon: int) -> Column:
    return rint((float(horizon) - available_days) * 10_000 / horizon)


def unavailability_rate(availability_column: str, horizon: int) -> Column:
    """Return the percentage of the next ``horizon`` days that are unavailable, not clamped to 0..100.

    The 30-day rate is used as the estimated booking rate, although it also includes blocked days.
    """
    return _hundredths_as_double(col(availability_column), horizon) / 100


def rate_hundredths(availability_column: str, horizon: int) -> Column:
    """Return :func:`unavailability_rate` in basis points, as a decimal so that sums cannot overflow."""
    available_days = col(availability_column)
    is_exact_as_double = available_days.between(
        -_DOUBLE_EXACT_LIMIT, _DOUBLE_EXACT_LIMIT
    )
    decimal_rate = bround(
        (horizon - available_days.cast("decimal(19,0)")) * 10_000 / horizon
    )
    return when(
        is_exact_as_double,
        _hundredths_as_double(available_days, horizon).cast("bigint"),
    ).otherwise(decimal_rate)


def mean_of_hundredths(total: Column, count: Column) -> Column:
    """Convert ``total / count`` from hundredths to a two-decimal number; null if ``count`` is 0."""
    # Subtracting a multiple of 2 * count removes an even integer from the quotient. What remains is
    # below 2, where a double can distinguish an exact tie from a near tie for any row count.
    remainder = try_mod(total, count * 2)
    even_part = try_divide(total - remainder, count).cast("double")
    return (even_part + rint(try_divide(remainder.cast("double"), count))) / 100


def mean_rate(availability_column: str, horizon: int) -> Column:
    """Aggregate the rounded per-row rates into a rounded mean; null if there are no rates."""
    return mean_of_hundredths(
        F.sum(rate_hundredths(availability_column, horizon)),
        F.count(availability_column),
    )


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, both integer counts; 0 if ``total`` is 0."""
    return coalesce(mean_of_hundredths(count * 10_000, total), lit(0.0))
