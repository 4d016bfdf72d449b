"""Derive calendar rows from listings and preview the changes they would make to the history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    isnotnull,
    lit,
    when,
)

from roomtally.functions.fingerprint import with_fingerprint
from roomtally.functions.parsing import parse_long
from roomtally.functions.rates import unavailability_rate
from roomtally.operators.keyed import (
    REPLACED,
    classify_changes,
    max_row_per_key,
    find_duplicate_keys,
)
from roomtally.schema import (
    AVAILABILITY_COLUMNS,
    CALENDAR_KEY,
    CALENDAR_PAYLOAD,
    CALENDARS_SCHEMA,
    HASH_COLUMN,
    HISTORY_SCHEMA,
    HORIZONS,
    RATE_COLUMNS,
)


def has_calendar_key() -> Column:
    """Return true if both history key columns, ``id`` and ``calendar_last_scraped``, are non-null."""
    return isnotnull("id") & isnotnull("calendar_last_scraped")


def document_counts() -> list[Column]:
    """Return aggregates that count all listings in a snapshot and those with a calendar key."""
    return [
        count("*").alias("source_documents"),
        count_if(has_calendar_key()).alias("calendar_documents"),
    ]


def select_calendar_rows(listings_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the eight calendar columns, plus those in ``keep``, from listings that have a key."""
    return listings_df.filter(has_calendar_key()).select(
        col("id").alias("listing_id"),
        "room_type",
        "property_type",
        "calendar_last_scraped",
        *(parse_long(name).alias(name) for name in AVAILABILITY_COLUMNS.values()),
        *keep,
    )


def with_rates_and_hash(calendars: DataFrame) -> DataFrame:
    """Add the rates and row hash, returning the thirteen history columns followed by any extras."""
    rates = {
        RATE_COLUMNS[days]: unavailability_rate(AVAILABILITY_COLUMNS[days], days)
        for days in HORIZONS
    }
    extra_columns = [
        name for name in calendars.columns if name not in HISTORY_SCHEMA.names
    ]
    hashed_df = with_fingerprint(
        calendars.withColumns(rates), [*CALENDARS_SCHEMA.names, *rates], HASH_COLUMN
    )
    return hashed_df.select(*HISTORY_SCHEMA.names, *extra_columns)


def derive_calendars(listings_df: DataFrame) -> DataFrame:
    """Return a history row for every listing that has a key, without deduplicating."""
    return with_rates_and_hash(select_calendar_rows(listings_df))


def deduplicate_calendars(listings_df: DataFrame) -> DataFrame:
    """Keep the calendar row with the greatest payload per key, independent of row order."""
    return max_row_per_key(
        select_calendar_rows(listings_df), CALENDAR_KEY, CALENDAR_PAYLOAD
    )


def duplicate_calendar_keys(listings_df: DataFrame) -> DataFrame:
    """Return the row a merge would keep for each duplicate key, with its copy and variant counts."""
    duplicates_df = find_duplicate_keys(
        select_calendar_rows(listings_df), CALENDAR_KEY, CALENDAR_PAYLOAD
    )
    return duplicates_df.select(*CALENDARS_SCHEMA.names, "copies", "variants")


def compare_calendars(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the ``change`` type of each incoming key, with ``changed_columns`` for replaced rows."""
    column_diffs = [
        when(~equal_null(name, f"stored.{name}"), lit(name))
        for name in CALENDAR_PAYLOAD
    ]
    changed_columns = when(col("change") == REPLACED, concat_ws(",", *column_diffs))
    changes_df = classify_changes(
        incoming_df, stored_df, CALENDAR_KEY, CALENDAR_PAYLOAD
    )
    return changes_df.select(
        *CALENDAR_KEY, "change", changed_columns.alias("changed_columns")
    )


def detect_calendar_changes(listings_df: DataFrame, calendars: DataFrame) -> DataFrame:
    """Preview the merge of a snapshot without writing anything."""
    return compare_calendars(deduplicate_calendars(listings_df), calendars)
