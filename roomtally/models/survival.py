"""Kaplan-Meier estimate of how long new listings stay on the market.

The mean duration of delisted listings is biased low, because the longest-lived are still active.
Active listings are therefore treated as right-censored at the end of their follow-up.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    floor,
    least,
    lit,
    product,
    struct,
)

from roomtally.history.observation import (
    SCRAPE_VALID_DAYS,
    OUTLIER_PERIOD_SHARE,
    ObservedScrapes,
    assign_observation_periods,
)

DAYS_PER_STEP = 30


def _listing_durations(observed: ObservedScrapes, valid_days: int) -> DataFrame:
    """Return each new listing's first room type, ``has_left`` flag and duration in ``days``."""
    entry_cutoff = date_add("period_first", valid_days)
    # Delisting is only detectable after valid_days without a scrape, so follow-up ends here.
    censor_date = date_sub("period_last", valid_days)
    listings = observed.scrapes.groupBy("listing_id").agg(
        F.min(struct("scrape_date", "room_type")).alias("arrival"),
        F.max("scrape_date").alias("last_seen"),
        F.min("period_first").alias("period_first"),
        F.min("period_last").alias("period_last"),
    )
    first_seen = listings.arrival.scrape_date
    return listings.filter(
        (first_seen > entry_cutoff) & (first_seen < censor_date)
    ).select(
        "arrival.room_type",
        (listings.last_seen < censor_date).alias("has_left"),
        datediff(least(listings.last_seen, censor_date), first_seen).alias("days"),
    )


def listing_survival(
    calendars: DataFrame,
    valid_days: int = SCRAPE_VALID_DAYS,
    window: tuple[date, date] | None = None,
    outlier_share: float = OUTLIER_PERIOD_SHARE,
) -> DataFrame:
    """Return the share of new listings surviving each ``DAYS_PER_STEP`` interval, by room type.

    A listing is tracked through the period in which it first appears (see
    :func:`assign_observation_periods`). It is new if absent from that period's first
    ``valid_days``, and delisted if absent from its last ``valid_days`` and all later periods.
    There is one row per interval, starting at ``from_day``, in which a listing is delisted or
    censored. Every row also reports the number of scrapes outside the periods.
    """
    observed = assign_observation_periods(calendars, valid_days, window, outlier_share)
    from_day = (floor(col("days") / DAYS_PER_STEP) * DAYS_PER_STEP).alias("from_day")
    durations = _listing_durations(observed, valid_days)
    interval_counts = durations.groupBy("room_type", from_day).agg(
        count("*").alias("ended"), count_if("has_left").alias("departed")
    )
    room_type_window = Window.partitionBy("room_type")
    at_risk = F.sum("ended").over(room_type_window.orderBy(desc("from_day")))
    survival_prob = product(1 - col("departed") / col("at_risk"))
    return interval_counts.withColumn("at_risk", at_risk).select(
        "room_type",
        "from_day",
        "at_risk",
        "departed",
        (survival_prob.over(room_type_window.orderBy("from_day")) * 100).alias(
            "surviving_pct"
        ),
        lit(observed.outside).cast("bigint").alias("scrapes_outside_window"),
    )
