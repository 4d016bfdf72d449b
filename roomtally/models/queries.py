"""Query entry points that fit each model to the input tables in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.models import forecast, rate_index, segments, superhost, survival
from roomtally.sources.tables import read_input


def like_for_like_rate_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the monthly booking rate, adjusted for changes in the set of scraped listings."""
    return rate_index.like_for_like_rate_index(read_input(spark, sf_dir, "calendars"))


def availability_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster calendars into four segments based on the four unavailability rates."""
    return segments.availability_segments(read_input(spark, sf_dir, "calendars"))


def predict_superhost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each host's superhost probability, to classify hosts whose category is unknown."""
    return superhost.predict_superhost(read_input(spark, sf_dir, "listings"))


def forecast_booking_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each listing's booking rate, holding out its latest scrape for evaluation."""
    return forecast.forecast_booking_rate(read_input(spark, sf_dir, "calendars"))


def listing_survival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how long new listings stay on the market, accounting for right censoring."""
    return survival.listing_survival(read_input(spark, sf_dir, "calendars"))
