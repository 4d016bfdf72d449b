"""Key-based deduplication, uniqueness checks and change detection."""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    isnull,
    struct,
    when,
)

INSERTED, REPLACED, UNCHANGED = CHANGES = ("inserted", "replaced", "unchanged")


class Precedence(NamedTuple):
    """Conflict resolution for rows sharing a key. Columns compare left to right, nulls lowest.

    ``choose`` selects one incoming row, and ``replaces`` decides if it overwrites the stored row.
    """

    choose: Callable[[Column], Column]
    replaces: Callable[[Column, Column], Column]


INCOMING_WINS = Precedence(F.max, operator.ne)
GREATEST_WINS = Precedence(F.max, operator.gt)
LEAST_WINS = Precedence(F.min, operator.lt)


class InvalidKeyError(ValueError):
    """Raised when a key that must be unique is null or duplicated."""


def deduplicate_by_precedence(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    precedence: Precedence,
) -> DataFrame:
    """Return ``keys`` and ``order_cols`` of the row that ``precedence`` selects for each key.

    Uses an aggregate, so partial aggregation reduces hot keys before the shuffle.
    """
    deduplicated = df.groupBy(*keys).agg(
        precedence.choose(struct(*order_cols)).alias("_winner")
    )
    return deduplicated.select(*keys, "_winner.*")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and the maximum ``order_cols`` per key, compared left to right, nulls lowest."""
    return deduplicate_by_precedence(df, keys, order_cols, GREATEST_WINS)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return :func:`max_row_per_key` for duplicate keys, with ``copies`` and ``variants`` counts."""
    variants = df.groupBy(*keys, *order_cols).count()
    per_key = variants.groupBy(*keys).agg(
        F.max(struct(*order_cols)).alias("_winner"),
        F.sum("count").alias("copies"),
        count("*").alias("variants"),
    )
    return per_key.filter(col("copies") > 1).select(
        *keys, "_winner.*", "copies", "variants"
    )


def require_unique_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`InvalidKeyError`, with an example, if a key is duplicated or contains a null."""
    has_null = array_contains(array(*map(isnull, keys)), True)
    invalid_keys = df.groupBy(*keys).count().filter((col("count") > 1) | has_null)
    example = invalid_keys.orderBy(*keys).first()
    if example is not None:
        raise InvalidKeyError(f"Null or repeated key: {example.asDict()}")


def change_type(
    incoming: Column, stored: Column, precedence: Precedence = INCOMING_WINS
) -> Column:
    """Classify ``incoming`` against ``stored`` as one of ``CHANGES``; null ``stored`` is an insert."""
    return (
        when(stored.isNull(), INSERTED)
        .when(precedence.replaces(incoming, stored), REPLACED)
        .otherwise(UNCHANGED)
    )


def change_counts(column: str = "change") -> list[Column]:
    """Return aggregates that count the rows with each of ``CHANGES`` in ``column``."""
    return [count_if(col(column) == change).alias(change) for change in CHANGES]


def classify_changes(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    precedence: Precedence = INCOMING_WINS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Add the ``change`` type and a ``stored`` struct of existing values to each incoming row.

    Both sides must be unique by key, and neither is broadcast. By default any null-safe difference
    counts as a replacement. The stored row's ``carried`` columns are passed through unchanged.
    """
    existing = stored.select(
        *keys, struct(*compare_cols).alias("stored"), *carried
    ).hint("merge")
    change = change_type(struct(*compare_cols), col("stored"), precedence)
    return incoming.join(existing, list(keys), "left").withColumn("change", change)
