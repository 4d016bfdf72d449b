"""Boolean flags and category labels parsed from raw string columns.

The reports use three flag conventions, none of which trims whitespace: :func:`is_set` accepts only
``t``, :func:`host_category` accepts ``t`` or ``f`` in either case, and :func:`is_truthy` accepts
any of ``TRUTHY_WORDS``.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

# The label for a missing category, and the strings treated as true.
UNKNOWN = "inconnu"
TRUTHY_WORDS = ("t", "true", "1", "yes", "y")


def _isin_ignore_case(column: str, *values: str) -> Column:
    """Match against every case variant, which unlike ``lower`` allows Parquet predicate pushdown."""
    case_variants = {
        "".join(chars)
        for value in values
        for chars in product(*zip(value, value.upper()))
    }
    return col(column).isin(sorted(case_variants))


def is_set(column: str) -> Column:
    """Return true for exactly ``t`` and false for anything else, including null."""
    return col(column).eqNullSafe("t")


def is_truthy(column: str) -> Column:
    """Return true for ``TRUTHY_WORDS``, ignoring case, and false for anything else, including null."""
    return isnotnull(column) & _isin_ignore_case(column, *TRUTHY_WORDS)


def is_present(column: str) -> Column:
    """Return true if the string is neither null nor empty."""
    return isnotnull(column) & (col(column) != "")


def parse_flag(column: str) -> Column:
    """Parse ``t`` as true and ``f`` as false, ignoring case; anything else becomes null."""
    return when(_isin_ignore_case(column, "t"), True).when(
        _isin_ignore_case(column, "f"), False
    )


def host_category(column: str = "host_is_superhost") -> Column:
    """Map the result of :func:`parse_flag` to ``superhost``, ``non_superhost`` or ``UNKNOWN``."""
    flag = parse_flag(column)
    return when(flag, "superhost").when(~flag, "non_superhost").otherwise(UNKNOWN)


def or_unknown(column: str) -> Column:
    """Replace null categories with ``UNKNOWN``."""
    return coalesce(column, lit(UNKNOWN))


def neighbourhood() -> Column:
    """Return the listing's neighbourhood, aliased to the report column name ``quartier``."""
    return or_unknown("neighbourhood_cleansed").alias("quartier")
