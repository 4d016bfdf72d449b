"""Market-level aggregates over the history: month-end listing inventory and booking curves."""

from datetime import date
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    lead,
    least,
    lit,
    trunc,
    try_subtract,
    when,
)

from roomtally.functions.parsing import parse_month
from roomtally.functions.rates import mean_of_hundredths, rate_hundredths
from roomtally.history.observation import (
    SCRAPE_VALID_DAYS,
    OUTLIER_PERIOD_SHARE,
    assign_observation_periods,
)
from roomtally.history.timelines import listing_timeline_window
from roomtally.schema import AVAILABILITY_COLUMNS, HORIZONS

# Lead-time buckets: the day ranges between consecutive horizons, keyed by output column name.
LEAD_TIMES = {
    f"taken_{start + 1}_{end}_pct": (start, end)
    for start, end in pairwise((0, *HORIZONS))
}


def month_end_market(
    calendars_df: DataFrame,
    valid_days: int = SCRAPE_VALID_DAYS,
    window: tuple[date, date] | None = None,
    stray_share: float = OUTLIER_PERIOD_SHARE,
) -> DataFrame:
    """Aggregate active listings by room type as of each month end, using their latest scrape by then.

    Grouping by scrape month would count only the listings that happened to be scraped that month.
    Instead, each scrape is forward-filled until the listing's next one, for at most ``valid_days``.
    The series covers each period from :func:`assign_observation_periods`, and every row reports the
    number of scrapes outside those periods. Months in a gap between periods are omitted, since they
    would show missing data as a drop in listings.
    """
    observation = assign_observation_periods(
        calendars_df, valid_days, window, stray_share
    )
    expiry_date = date_add("scrape_date", valid_days + 1)
    valid_until = least(
        lead("scrape_date").over(listing_timeline_window()), expiry_date
    )
    scrapes_df = observation.scrapes.withColumns(
        {"since": trunc("scrape_date", "month"), "until": trunc(valid_until, "month")}
    )
    # Pre-aggregate scrapes that cover the same month range before exploding to one row per month.
    intervals_df = scrapes_df.groupBy("since", "until", "period_last", "room_type").agg(
        count("*").alias("listings"),
        count_if(scrapes_df.availability_365 == 0).alias("closed_calendars"),
        count("availability_30").alias("rated"),
        F.sum(rate_hundredths("availability_30", 30)).alias("hundredths"),
    )
    months_df = intervals_df.withColumn(
        "mois", explode(expr("sequence(since, until, INTERVAL 1 MONTH)"))
    )
    active_df = months_df.filter(
        (months_df.mois < months_df.until) & (months_df.mois <= months_df.period_last)
    )
    return active_df.groupBy("mois", "room_type").agg(
        F.sum("listings").alias("listings"),
        F.sum("closed_calendars").alias("closed_calendars"),
        mean_of_hundredths(F.sum("hundredths"), F.sum("rated")).alias(
            "mean_rate_30_pct"
        ),
        lit(observation.outside).cast("bigint").alias("scrapes_outside_window"),
    )


def _free_days_between(start: int, end: int) -> Column:
    return try_subtract(
        AVAILABILITY_COLUMNS[end], AVAILABILITY_COLUMNS[start] if start else lit(0)
    )


def booking_curve(calendars_df: DataFrame) -> DataFrame:
    """Compute the percentage of unavailable days per ``LEAD_TIMES`` bucket, scrape month and room type.

    The four horizons overlap, so their rates hide how bookings decline with lead time. Scrapes with
    missing or inconsistent availability values are counted, but excluded from the percentages.
    """
    available_days = {
        name: _free_days_between(start, end)
        for name, (start, end) in LEAD_TIMES.items()
    }
    bucket_sizes = {name: end - start for name, (start, end) in LEAD_TIMES.items()}
    is_consistent = reduce(
        and_, (col(name).between(0, bucket_sizes[name]) for name in LEAD_TIMES)
    )
    scrapes_df = calendars_df.withColumns(available_days).withColumn(
        "consistent", is_consistent
    )
    scrape_month = parse_month("calendar_last_scraped").alias("mois_scraping")
    unavailable_days = {
        name: when(scrapes_df.consistent, bucket_sizes[name] - scrapes_df[name])
        for name in available_days
    }
    totals_df = scrapes_df.groupBy(scrape_month, "room_type").agg(
        count("*").alias("scrapes"),
        count_if("consistent").alias("consistent_scrapes"),
        *(F.sum(days).alias(name) for name, days in unavailable_days.items()),
    )
    return totals_df.withColumns(
        {
            name: mean_of_hundredths(
                totals_df[name] * 10_000, totals_df.consistent_scrapes * days
            )
            for name, days in bucket_sizes.items()
        }
    )
