"""Per-listing time series analysis of the calendar history."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    row_number,
    try_subtract,
)

from roomtally.functions.parsing import parse_date


def select_dated_scrapes(calendars: DataFrame) -> DataFrame:
    """Parse ``calendar_last_scraped`` into ``scrape_date`` and drop rows without a valid date."""
    parsed = calendars.withColumn("scrape_date", parse_date("calendar_last_scraped"))
    return parsed.dropna(subset="scrape_date")


def listing_timeline_window() -> WindowSpec:
    """Return a per-listing window that orders :func:`select_dated_scrapes` rows by date.

    The history's unique key allows one row per listing and date string, so partition size is
    bounded by the date range and does not grow with the number of listings.
    """
    return Window.partitionBy("listing_id").orderBy(
        "scrape_date", "calendar_last_scraped"
    )


def listing_availability_changes(calendars: DataFrame) -> DataFrame:
    """Compute the change in each listing's availability between consecutive scrapes."""
    days_since_previous = datediff(
        "scrape_date", lag("scrape_date").over(listing_timeline_window())
    )
    changes = {
        f"change_{days}": try_subtract(
            column, lag(column).over(listing_timeline_window())
        )
        for days, column in ((30, "availability_30"), (365, "availability_365"))
    }
    return select_dated_scrapes(calendars).select(
        "listing_id",
        "calendar_last_scraped",
        "scrape_date",
        days_since_previous.cast("bigint").alias("days_since_previous"),
        *(change.alias(name) for name, change in changes.items()),
    )


def closed_calendar_spells(calendars: DataFrame, min_scrapes: int = 2) -> DataFrame:
    """Find runs of consecutive scrapes in which a listing had zero 365-day availability.

    Such a calendar is closed rather than sold out, yet it counts as fully booked in the rates.
    """
    is_closed = col("availability_365").eqNullSafe(0)
    # Gaps and islands: the running count of open scrapes is constant within a closed run.
    scrapes = select_dated_scrapes(calendars).select(
        "*",
        count_if(~is_closed).over(listing_timeline_window()).alias("run"),
        lead("scrape_date").over(listing_timeline_window()).isNull().alias("is_last"),
    )
    runs = (
        scrapes.filter(is_closed)
        .groupBy("listing_id", "run")
        .agg(
            F.min("scrape_date").alias("first_date"),
            F.max("scrape_date").alias("last_date"),
            count("*").alias("scrapes"),
            bool_or("is_last").alias("is_ongoing"),
        )
    )
    spell_no = row_number().over(Window.partitionBy("listing_id").orderBy("run"))
    return runs.filter(runs.scrapes >= min_scrapes).select(
        "listing_id",
        spell_no.cast("bigint").alias("spell_no"),
        "first_date",
        "last_date",
        "scrapes",
        "is_ongoing",
    )


def delisted_listings(calendars: DataFrame, listings: DataFrame) -> DataFrame:
    """Return listings in the history that are missing from the snapshot, and thus its rankings."""
    scrapes = calendars.select(
        "listing_id", parse_date("calendar_last_scraped").alias("date")
    )
    listing_stats = scrapes.groupBy("listing_id").agg(
        count("*").alias("history_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    active_ids = listings.select(col("id").alias("listing_id")).distinct()
    return listing_stats.join(active_ids, "listing_id", "left_anti")
