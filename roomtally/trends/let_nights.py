"""Estimate how many nights per year listings are let, based on growth in their review counts.

An unavailable day may be blocked rather than booked, whereas every review corresponds to a stay.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, floor, least, lit, struct

from roomtally.functions.labels import neighbourhood, or_unknown
from roomtally.functions.parsing import parse_date, parse_review_count
from roomtally.functions.rates import mean_of_hundredths, percentage
from roomtally.schema import DELIVERY_ORDER

# Assumes three nights per stay and a 50% review rate.
NIGHTS_PER_REVIEW = 6
# Many cities limit how long a home may be let in a year.
YEARLY_NIGHT_LIMIT = 120
# Shorter observation periods would be biased by seasonality.
MIN_OBSERVED_DAYS = 180


def estimate_yearly_nights(
    feed: DataFrame, nights_per_review: int = NIGHTS_PER_REVIEW
) -> DataFrame:
    """Estimate each listing's ``nights`` per year from its first and last valid scrapes.

    Estimates are rounded down. Neighbourhood and room type come from the last scrape. Listings
    observed for less than ``MIN_OBSERVED_DAYS``, or whose review count decreased, are excluded.
    """
    records = feed.select(
        "id",
        parse_date("calendar_last_scraped").alias("day"),
        *DELIVERY_ORDER,
        parse_review_count().alias("reviews"),
        neighbourhood(),
        or_unknown("room_type").alias("room_type"),
    ).dropna()
    order_columns = ("day", *DELIVERY_ORDER, "reviews")
    bounds = records.groupBy("id").agg(
        F.min(struct(*order_columns)).alias("earliest"),
        F.max(struct(*order_columns, "quartier", "room_type")).alias("latest"),
    )
    observed_days = datediff(bounds.latest.day, bounds.earliest.day)
    # Cap at one review per day to avoid overflow below; that rate already reaches 365 nights.
    new_reviews = least(bounds.latest.reviews - bounds.earliest.reviews, observed_days)
    nights = least(
        floor(new_reviews * nights_per_review * 365 / observed_days), lit(365)
    )
    return bounds.filter(
        (observed_days >= MIN_OBSERVED_DAYS) & (new_reviews >= 0)
    ).select("id", "latest.quartier", "latest.room_type", nights.alias("nights"))


def summarize_let_nights(
    feed: DataFrame,
    limit: int = YEARLY_NIGHT_LIMIT,
    nights_per_review: int = NIGHTS_PER_REVIEW,
) -> DataFrame:
    """Aggregate :func:`estimate_yearly_nights` by neighbourhood and room type.

    Report the mean nights and the count and percentage of listings over ``limit``.
    """
    estimates = estimate_yearly_nights(feed, nights_per_review)
    listing_count = count("*")
    over_limit_count = count_if(estimates.nights > limit)
    return estimates.groupBy("quartier", "room_type").agg(
        listing_count.alias("listings"),
        mean_of_hundredths(F.sum("nights") * 100, listing_count).alias("mean_nights"),
        over_limit_count.alias("over_limit"),
        percentage(over_limit_count, listing_count).alias("over_limit_pct"),
    )
