"""Rankings and medians of review counts.

Missing or malformed counts are treated as 0 in rankings and excluded from medians.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from roomtally.functions.labels import host_category
from roomtally.functions.parsing import parse_int_or_zero, parse_long
from roomtally.operators.aggregates import exact_median
from roomtally.operators.ranking import number_rows, top_n_per_group
from roomtally.reports.hosts import listings_with_host

_MEDIAN_ALIASES = {"count": "nombre_logements", "median": "mediane_nombre_avis"}


def _review_count() -> Column:
    return parse_int_or_zero("number_of_reviews").alias("number_of_reviews_int")


def _review_sort_order(*tie_breakers: str) -> list[Column]:
    return [desc("number_of_reviews_int"), *map(asc_nulls_last, tie_breakers)]


def most_reviewed_listings(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` listings with the most reviews, breaking ties lexicographically by id."""
    output_cols = ("id", "name", "listing_url", "number_of_reviews")
    return (
        listings.select(*output_cols, _review_count())
        .orderBy(_review_sort_order(*output_cols))
        .limit(k)
    )


def most_reviewed_per_host(listings: DataFrame, n: int = 5) -> DataFrame:
    """Return each host's ``n`` most reviewed listings."""
    review_counts_df = listings_with_host(listings).select(
        "host_id", "id", _review_count()
    )
    ranked_df = top_n_per_group(
        review_counts_df, ["host_id"], _review_sort_order("id"), n, "host_rank"
    )
    return ranked_df.select("host_id", "host_rank", "id", "number_of_reviews_int")


def listings_ranked_by_reviews(listings: DataFrame) -> DataFrame:
    """Assign each listing a unique global rank by descending review count."""
    review_counts_df = listings.select("id", _review_count())
    return number_rows(review_counts_df, _review_sort_order("id"), "review_rank")


def median_reviews(listings: DataFrame) -> DataFrame:
    """The exact median number of reviews, and the number of listings behind it."""
    return exact_median(listings, parse_long("number_of_reviews")).withColumnsRenamed(
        _MEDIAN_ALIASES
    )


def median_reviews_by_host_category(listings: DataFrame) -> DataFrame:
    """Compute the exact median review count by listing-level superhost flag, highest first."""
    categorised_df = listings.withColumn("categorie_hote", host_category())
    medians_df = exact_median(
        categorised_df, parse_long("number_of_reviews"), ["categorie_hote"]
    )
    return medians_df.orderBy(desc("median"), "categorie_hote").withColumnsRenamed(
        _MEDIAN_ALIASES
    )
