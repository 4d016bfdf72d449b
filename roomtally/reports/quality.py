"""Data quality checks for values that the reports' lenient parsing would silently drop or misread."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    struct,
    when,
)

from roomtally.functions.labels import is_present
from roomtally.functions.parsing import parse_date, parse_long
from roomtally.schema import AVAILABILITY_COLUMNS
from roomtally.sources.tables import write_table

MISSING, MALFORMED, OUT_OF_RANGE, VALID = VERDICTS = (
    "missing",
    "malformed",
    "out_of_range",
    "valid",
)

_ID_COLUMNS = ("id", "host_id")
_FLAG_COLUMNS = ("has_availability", "host_is_superhost", "instant_bookable")
# Upper bound for each count column. Review counts that overflow a 32-bit integer would rank as 0.
_MAX_VALUES = {name: days for days, name in AVAILABILITY_COLUMNS.items()} | {
    "number_of_reviews": 2**31 - 1
}


class _ValidationRule(NamedTuple):
    """A column's format check (``well_formed``) and full validity check (``valid``)."""

    well_formed: Column
    valid: Column


def _build_validation_rules() -> dict[str, _ValidationRule]:
    format_checks = {name: col(name).rlike(r"\A[0-9]+\z") for name in _ID_COLUMNS}
    format_checks |= {name: col(name).isin("t", "f") for name in _FLAG_COLUMNS}
    format_checks["calendar_last_scraped"] = parse_date(
        "calendar_last_scraped"
    ).isNotNull()
    rules = {
        name: _ValidationRule(check, check) for name, check in format_checks.items()
    }
    for name, max_value in _MAX_VALUES.items():
        parsed = parse_long(name)
        rules[name] = _ValidationRule(parsed.isNotNull(), parsed.between(0, max_value))
    return rules


def _validation_status(column: str, rule: _ValidationRule) -> Column:
    return (
        when(rule.valid, VALID)
        .when(rule.well_formed, OUT_OF_RANGE)
        .when(is_present(column), MALFORMED)
        .otherwise(MISSING)
    )


def verdict_counts(listings: DataFrame) -> DataFrame:
    """Count listings by validation status (see ``VERDICTS``), with one row per audited column."""
    status_cols = {
        name: _validation_status(name, rule).alias(name)
        for name, rule in _build_validation_rules().items()
    }
    status_counts_df = listings.groupBy(*status_cols.values()).count()

    def count_by_status(name: str) -> Column:
        sums = [
            F.sum(when(col(name) == status, col("count"))).alias(status)
            for status in VERDICTS
        ]
        return struct(lit(name).alias("column_name"), *sums)

    audit_df = status_counts_df.agg(
        array(*map(count_by_status, status_cols)).alias("columns")
    )
    return audit_df.select(inline("columns")).fillna(0)


def faulty_listings(listings: DataFrame) -> DataFrame:
    """Return listings with malformed or out-of-range values.

    ``columns_at_fault`` is a comma-separated list of the columns that failed validation.
    """
    failure_conditions = {
        name: is_present(name) & ~rule.valid.eqNullSafe(True)
        for name, rule in _build_validation_rules().items()
    }
    failed_columns = concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )
    # explode drops the rows with no failures. A filter would evaluate every rule a second time.
    return listings.withColumn(
        "columns_at_fault", explode(array_remove(array(failed_columns), ""))
    )


def audit_listings(listings: DataFrame, quarantine_table: str) -> DataFrame:
    """Write invalid listings to ``quarantine_table`` and return :func:`verdict_counts`."""
    write_table(faulty_listings(listings), quarantine_table)
    return verdict_counts(listings)
