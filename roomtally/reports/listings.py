"""Listing counts and breakdowns for a snapshot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, lit

from roomtally.functions.labels import host_category, is_set, is_truthy, neighbourhood
from roomtally.functions.parsing import (
    parse_date,
    parse_double,
    parse_int_or_zero,
    parse_long,
    parse_month,
)
from roomtally.functions.rates import percentage
from roomtally.operators.aggregates import share_of_total
from roomtally.schema import AVAILABILITY_COLUMNS

AVAILABLE_LABEL = "Logements avec dispo"


def sample_listing(listings: DataFrame) -> DataFrame:
    """Return one arbitrary listing with all its columns, to preview the snapshot."""
    return listings.limit(1)


def listing_totals(
    listings: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute listing metrics per group, along with any ``extra_aggs``.

    The metrics are ``listing_rows``, ``available_rows``, ``instant_rows`` and ``instant_pct``.
    """
    totals_df = listings.groupBy(*group_cols).agg(
        count("*").alias("listing_rows"),
        count_if(is_set("has_availability")).alias("available_rows"),
        count_if(is_truthy("instant_bookable")).alias("instant_rows"),
        *extra_aggs,
    )
    return totals_df.withColumn(
        "instant_pct", percentage(totals_df.instant_rows, totals_df.listing_rows)
    )


def listing_count(listings: DataFrame) -> DataFrame:
    """The number of listings."""
    return listings.agg(count("*").alias("count"))


def available_listing_count(listings: DataFrame) -> DataFrame:
    """The number of listings whose calendar is open."""
    available_df = listings.filter(is_set("has_availability"))
    return available_df.agg(
        lit(AVAILABLE_LABEL).alias("label"), count("*").alias("count")
    )


def instant_bookable_share(listings: DataFrame) -> DataFrame:
    """Compute the count and percentage of listings that can be booked without host approval."""
    return listing_totals(listings).select(
        col("listing_rows").alias("total_annonces"),
        col("instant_rows").alias("instant_bookable_annonces"),
        col("instant_pct").alias("pourcentage_instant_bookable"),
    )


def listings_by_property_type(listings: DataFrame) -> DataFrame:
    """Count listings by property type, most common first. Nulls form a separate group."""
    return (
        listings.groupBy("property_type")
        .count()
        .orderBy(desc("count"), "property_type")
    )


def listings_by_neighbourhood(listings: DataFrame) -> DataFrame:
    """Compute the count and percentage of listings by neighbourhood, largest first."""
    counts_df = listings.groupBy(neighbourhood()).agg(
        count("*").alias("nombre_logements")
    )
    shares_df = counts_df.withColumn(
        "pourcentage_logements", share_of_total(counts_df, "nombre_logements")
    )
    return shares_df.orderBy(desc("nombre_logements"), "quartier")


def typed_listings(listings: DataFrame) -> DataFrame:
    """Parse the numeric, date and boolean columns using the same rules as the reports."""
    return listings.select(
        "id",
        parse_date("calendar_last_scraped").alias("scrape_date"),
        parse_month("calendar_last_scraped").alias("scrape_month"),
        *(
            parse_long(name).alias(name)
            for name in (*AVAILABILITY_COLUMNS.values(), "number_of_reviews")
        ),
        parse_int_or_zero("number_of_reviews").alias("number_of_reviews_int"),
        parse_double("price").alias("price"),
        is_set("has_availability").alias("is_available"),
        is_truthy("instant_bookable").alias("is_instant"),
        host_category().alias("categorie_hote"),
    )
