"""Materialized room-type report over the full history, refreshed incrementally from its changes.

The table stores the exact sum and count behind each mean. A refresh adds inserted rows and
subtracts deleted rows, so its cost scales with the number of changes rather than partition size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl2
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from roomtally.functions.parsing import parse_month
from roomtally.functions.rates import mean_of_hundredths, rate_hundredths
from roomtally.operators.upsert import get_pending_changes
from roomtally.schema import AVAILABILITY_COLUMNS, HORIZONS, MEAN_RATE_COLUMNS, fields
from roomtally.sources.versioned import SIGN_COLUMN, VersionedTable

MONTHLY_REPORT_SCHEMA = StructType(
    fields(DateType(), "mois_scraping")
    + fields(StringType(), "room_type")
    + fields(LongType(), "nombre_annonces")
    + fields(DoubleType(), *MEAN_RATE_COLUMNS.values())
)

_KEY_COLUMNS = ("mois_scraping", "room_type")
_RATE_SUM_COLUMNS = {days: f"hundredths_{days}" for days in HORIZONS}
_RATE_COUNT_COLUMNS = {days: f"rated_{days}" for days in HORIZONS}
_ADDITIVE_COLUMNS = (
    "nombre_annonces",
    *_RATE_SUM_COLUMNS.values(),
    *_RATE_COUNT_COLUMNS.values(),
)
_STORED_SCHEMA = StructType(
    MONTHLY_REPORT_SCHEMA.fields
    + fields(DecimalType(38, 0), *_RATE_SUM_COLUMNS.values())
    + fields(LongType(), *_RATE_COUNT_COLUMNS.values())
)


def open_monthly_report(spark: SparkSession, location: str) -> VersionedTable:
    """Open the report table at ``location``, partitioned by month like the history."""
    return VersionedTable(spark, location, _STORED_SCHEMA, col("mois_scraping"))


def read_monthly_report(report: VersionedTable) -> DataFrame:
    """Read the report without its internal sum and count columns."""
    return report.read().select(MONTHLY_REPORT_SCHEMA.names)


def _compute_aggregate_deltas(changes: DataFrame) -> DataFrame:
    """Return each changed row's signed delta to ``_ADDITIVE_COLUMNS``, with its grouping key."""
    sign = col(SIGN_COLUMN)
    delta_columns = {
        "mois_scraping": parse_month("calendar_last_scraped"),
        "nombre_annonces": sign,
    }
    for days, availability_col in AVAILABILITY_COLUMNS.items():
        delta_columns[_RATE_SUM_COLUMNS[days]] = sign * rate_hundredths(
            availability_col, days
        )
        delta_columns[_RATE_COUNT_COLUMNS[days]] = nvl2(availability_col, sign, lit(0))
    return changes.withColumns(delta_columns).select(*_KEY_COLUMNS, *_ADDITIVE_COLUMNS)


def refresh_monthly_report(report: VersionedTable, history: VersionedTable) -> set[str]:
    """Apply the history changes since the last refresh and return the affected months."""
    base_version = report.version().widened(_STORED_SCHEMA)
    _, changes, notes = get_pending_changes(base_version, history)
    if months := changes.continued | changes.rewritten:
        previous_totals = report.read(base_version, changes.continued).select(
            *_KEY_COLUMNS, *_ADDITIVE_COLUMNS
        )
        grouped = previous_totals.union(
            _compute_aggregate_deltas(changes.rows)
        ).groupBy(*_KEY_COLUMNS)
        sums = grouped.agg(*(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS))
        means = {
            MEAN_RATE_COLUMNS[days]: mean_of_hundredths(
                sums[_RATE_SUM_COLUMNS[days]], sums[_RATE_COUNT_COLUMNS[days]]
            )
            for days in HORIZONS
        }
        updated_rows = (
            sums.filter(sums.nombre_annonces > 0)
            .withColumns(means)
            .select(_STORED_SCHEMA.names)
        )
        report.commit(base_version, updated_rows, replacing=months, notes=notes)
    return months
