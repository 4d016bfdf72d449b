"""Lenient parsing of raw string columns: malformed values become null.

Spark's built-in casts trim whitespace and accept partial dates, so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trunc, when

# Accepted formats for integers, numbers and dates. Year 0000 is rejected.
INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def _cast_if_matching(column: str, pattern: str, data_type: str) -> Column:
    text = col(column)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_long(column: str) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; null if malformed or out of range."""
    return _cast_if_matching(column, INTEGER_PATTERN, "bigint")


def parse_int_or_zero(column: str) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; 0 if null, malformed or out of range."""
    return coalesce(_cast_if_matching(column, INTEGER_PATTERN, "int"), lit(0))


def parse_double(column: str) -> Column:
    """Parse a decimal number with an optional exponent; null if malformed."""
    return _cast_if_matching(column, NUMBER_PATTERN, "double")


def parse_date(column: str) -> Column:
    """Parse a year-month-day date, with month and day optionally zero-padded; null if invalid."""
    return _cast_if_matching(column, DATE_PATTERN, "date")


def parse_month(column: str) -> Column:
    """Parse a date with :func:`parse_date` and truncate it to the first day of the month."""
    return trunc(parse_date(column), "month")


def parse_review_count() -> Column:
    """Parse a listing's review count for use in estimates; null if malformed or negative."""
    count = parse_long("number_of_reviews")
    return when(count >= 0, count)
