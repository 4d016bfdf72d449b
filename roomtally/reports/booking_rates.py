"""Monthly booking rates by room type and by neighbourhood.

Actual bookings are not in the data, so the booking rate is estimated as the share of upcoming days
that are unavailable. Rows are assigned to the month in which they were scraped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, lit, year

from roomtally.functions.labels import neighbourhood
from roomtally.functions.parsing import parse_long, parse_month
from roomtally.functions.rates import (
    mean_of_hundredths,
    mean_rate,
    rate_hundredths,
    unavailability_rate,
)
from roomtally.operators.ranking import top_n_per_group
from roomtally.operators.skew import repeat_rows
from roomtally.schema import AVAILABILITY_COLUMNS, HORIZONS, MEAN_RATE_COLUMNS

ROOM_TYPE_ORDER = ("mois_scraping", "room_type")


def monthly_room_type_rates(calendars: DataFrame) -> DataFrame:
    """Compute row counts and mean booking rates by month and room type.

    The availability columns must already be integers. Rows with an invalid date or a missing room
    type are kept as separate groups.
    """
    month = parse_month("calendar_last_scraped").alias("mois_scraping")
    return calendars.groupBy(month, "room_type").agg(
        count("*").alias("nombre_annonces"),
        *(
            mean_rate(AVAILABILITY_COLUMNS[days], days).alias(MEAN_RATE_COLUMNS[days])
            for days in HORIZONS
        ),
    )


def unavailability_by_room_type(listings: DataFrame) -> DataFrame:
    """Compute :func:`monthly_room_type_rates` for a snapshot, sorted by month and room type."""
    typed_df = listings.withColumns(
        {name: parse_long(name) for name in AVAILABILITY_COLUMNS.values()}
    )
    return monthly_room_type_rates(typed_df).orderBy(*ROOM_TYPE_ORDER)


def _current_neighbourhoods(listings: DataFrame) -> DataFrame:
    """Map each listing id to its current neighbourhood.

    Duplicate rows are collapsed into a ``copies`` count to avoid join key skew. The snapshot and
    the history both grow with the market, so the merge hint stops Spark from broadcasting either
    side based on its small compressed file size.
    """
    grouped = listings.groupBy(col("id").alias("listing_id"), neighbourhood())
    return grouped.agg(count("*").alias("copies")).hint("merge")


def history_with_neighbourhood(calendars: DataFrame, listings: DataFrame) -> DataFrame:
    """Enrich each history row with its listing's current neighbourhood, or null if delisted.

    Duplicate ids in the snapshot produce duplicate history rows.
    """
    neighbourhoods_df = _current_neighbourhoods(listings.dropna(subset="id"))
    # Spark infers no filters from a null-safe join, so both branches of repeat_rows can reuse the
    # history's shuffle.
    join_condition = col("listing_id").eqNullSafe(col("id"))
    joined_df = calendars.join(
        neighbourhoods_df.withColumnRenamed("listing_id", "id"), join_condition, "left"
    ).select(
        "listing_id",
        "calendar_last_scraped",
        parse_month("calendar_last_scraped").alias("mois"),
        "quartier",
        unavailability_rate("availability_30", 30).alias("taux_reservation_estime_pct"),
        coalesce("copies", lit(1)).alias("copies"),
    )
    return repeat_rows(joined_df, "copies")


def monthly_neighbourhood_rates(calendars: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the history's mean 30-day booking rate by current neighbourhood and month.

    Rows with an invalid date, a null rate or no matching listing in the snapshot are dropped. Each
    row is weighted by the number of times its id occurs in the snapshot.
    """
    month = parse_month("calendar_last_scraped").alias("mois")
    history_df = calendars.select("listing_id", month, "availability_30").dropna()
    joined_df = history_df.join(_current_neighbourhoods(listings), "listing_id")
    # availability_30 has low cardinality, so pre-aggregating avoids per-row decimal arithmetic.
    counts_df = joined_df.groupBy("quartier", "mois", "availability_30").agg(
        F.sum("copies").alias("rows")
    )
    weighted_sum = F.sum(rate_hundredths("availability_30", 30) * counts_df.rows)
    return counts_df.groupBy("quartier", "mois").agg(
        F.sum("rows").alias("nombre_logements"),
        mean_of_hundredths(weighted_sum, F.sum("rows")).alias("mean_rate_30_pct"),
    )


def rank_neighbourhoods(monthly_rates: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` neighbourhoods by rounded mean rate, breaking ties by name."""
    sort_order = [desc("mean_rate_30_pct"), asc("quartier")]
    ranked_df = top_n_per_group(
        monthly_rates, ["mois"], sort_order, top_n, "rang_mois"
    ).select(
        "mois",
        "quartier",
        "nombre_logements",
        col("mean_rate_30_pct").alias("taux_moyen_reservation_estime_pct"),
        "rang_mois",
    )
    return ranked_df.orderBy("mois", "rang_mois")


def top_neighbourhoods_by_month(
    calendars: DataFrame, listings: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the neighbourhoods with the highest estimated booking rate in each month."""
    return rank_neighbourhoods(monthly_neighbourhood_rates(calendars, listings), top_n)


def neighbourhood_rate_trend(calendars: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the month-over-month and year-over-year change in each neighbourhood's rate.

    A change is null if the neighbourhood has no rate for the exact comparison month.
    """
    month_window = Window.partitionBy("quartier").orderBy(
        year("mois") * 12 + F.month("mois")
    )
    rate = col("mean_rate_30_pct")

    def compute_change(lag_months: int) -> Column:
        return F.round(
            rate
            - F.max(rate).over(month_window.rangeBetween(-lag_months, -lag_months)),
            2,
        )

    return monthly_neighbourhood_rates(calendars, listings).withColumns(
        {"month_change": compute_change(1), "year_change": compute_change(12)}
    )
