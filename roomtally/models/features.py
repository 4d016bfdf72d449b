"""Model features. Unlike the reports, models exclude out-of-range availability values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from roomtally.history.timelines import select_dated_scrapes


def valid_unavailability_rate(available_days: Column, horizon: int) -> Column:
    """Return the unrounded unavailability percentage, or null if it is outside [0, 100]."""
    return when(
        available_days.between(0, horizon), (horizon - available_days) / horizon * 100
    )


def scrapes_with_valid_rate(calendars: DataFrame) -> DataFrame:
    """Return the dated history rows that have a valid 30-day ``rate``."""
    rate = valid_unavailability_rate(col("availability_30"), 30)
    return (
        select_dated_scrapes(calendars).withColumn("rate", rate).dropna(subset="rate")
    )
