"""Entry points that run the approximate queries on the input tables in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.sketches import distinct, distributions
from roomtally.sources.tables import read_input, write_table
from roomtally.workspace import new_temp_path


def approx_distinct_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct hosts per snapshot and neighbourhood, with a total for each snapshot."""
    return distinct.approx_distinct_hosts(read_input(spark, sf_dir, "listing_feed"))


def approx_listings_seen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write monthly sketches, then estimate distinct listings per month and trailing 12 months."""
    sketches = distinct.monthly_listing_sketches(read_input(spark, sf_dir, "calendars"))
    return distinct.approx_listings_seen(
        write_table(sketches, new_temp_path(spark, "sketches"))
    )


def approx_review_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of review counts per snapshot and host category."""
    return distributions.approx_review_quantiles(
        read_input(spark, sf_dir, "listing_feed")
    )


def approx_dominant_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hosts with at least 0.1% of all feed records, along with their estimated counts."""
    return distributions.approx_dominant_hosts(
        read_input(spark, sf_dir, "listing_feed")
    )
