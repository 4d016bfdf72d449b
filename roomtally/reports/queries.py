"""Entry points that run each report on the input tables in ``sf_dir``.

Jobs that write output use a new path under the shared working directory.
"""

from pyspark.sql import DataFrame, SparkSession

from roomtally.reports import (
    booking_rates,
    drift,
    hosts,
    listings,
    prices,
    quality,
    questions,
    reviews,
    scorecards,
)
from roomtally.sources.archive import restore_folder
from roomtally.sources.csv_writer import publish_csv, read_published
from roomtally.sources.drop_folder import read_snapshot
from roomtally.sources.tables import read_input
from roomtally.workspace import new_temp_path


def _read_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "listings")


def _read_history_and_snapshot(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, sf_dir, "calendars"), _read_snapshot(spark, sf_dir)


def sample_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one listing with all its columns."""
    return listings.sample_listing(_read_snapshot(spark, sf_dir))


def listing_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of listings in the snapshot."""
    return listings.listing_count(_read_snapshot(spark, sf_dir))


def available_listing_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of listings that have availability."""
    return listings.available_listing_count(_read_snapshot(spark, sf_dir))


def instant_bookable_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and percentage of instantly bookable listings."""
    return listings.instant_bookable_share(_read_snapshot(spark, sf_dir))


def listings_by_property_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of listings of each property type."""
    return listings.listings_by_property_type(_read_snapshot(spark, sf_dir))


def listings_by_neighbourhood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and percentage of listings by neighbourhood."""
    return listings.listings_by_neighbourhood(_read_snapshot(spark, sf_dir))


def typed_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the snapshot with numeric, date and boolean columns parsed for analysis."""
    return listings.typed_listings(_read_snapshot(spark, sf_dir))


def distinct_host_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact number of distinct hosts."""
    return hosts.distinct_host_count(_read_snapshot(spark, sf_dir))


def superhost_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct superhosts."""
    return hosts.superhost_count(_read_snapshot(spark, sf_dir))


def superhost_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the percentage of hosts that are superhosts."""
    return hosts.superhost_share(_read_snapshot(spark, sf_dir))


def large_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hosts with more than 100 listings, largest first."""
    return hosts.large_hosts(_read_snapshot(spark, sf_dir))


def large_host_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the percentage of hosts with more than 100 listings."""
    return hosts.large_host_share(_read_snapshot(spark, sf_dir))


def large_host_facets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the large hosts and their share of all hosts as a single nested row."""
    return hosts.large_host_facets(_read_snapshot(spark, sf_dir))


def host_size_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distribution of hosts and listings across host size bands."""
    return hosts.host_size_bands(_read_snapshot(spark, sf_dir))


def host_concentration_by_neighbourhood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each neighbourhood's top host and the share of its listings owned by large hosts."""
    return hosts.host_concentration_by_neighbourhood(_read_snapshot(spark, sf_dir))


def host_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each host's portfolio."""
    return hosts.host_profiles(_read_snapshot(spark, sf_dir))


def most_reviewed_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five listings with the most reviews."""
    return reviews.most_reviewed_listings(_read_snapshot(spark, sf_dir))


def most_reviewed_per_host(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each host's five most reviewed listings."""
    return reviews.most_reviewed_per_host(_read_snapshot(spark, sf_dir))


def listings_ranked_by_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all listings in the snapshot by review count."""
    return reviews.listings_ranked_by_reviews(_read_snapshot(spark, sf_dir))


def median_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact median review count."""
    return reviews.median_reviews(_read_snapshot(spark, sf_dir))


def median_reviews_by_host_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact median review count for superhost and non-superhost listings."""
    return reviews.median_reviews_by_host_category(_read_snapshot(spark, sf_dir))


def unavailability_by_room_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the booking rate by scrape month and room type, over four horizons."""
    return booking_rates.unavailability_by_room_type(_read_snapshot(spark, sf_dir))


def publish_unavailability_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the room type report as a single sorted CSV file and read it back."""
    report_df = booking_rates.unavailability_by_room_type(_read_snapshot(spark, sf_dir))
    output_dir = new_temp_path(spark, "published")
    filename = "unavailability_by_room_type.csv"
    publication = publish_csv(
        report_df, booking_rates.ROOM_TYPE_ORDER, output_dir, filename
    )
    return read_published(spark, publication, report_df.schema)


def top_neighbourhoods_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten neighbourhoods with the highest estimated booking rate in each month."""
    return booking_rates.top_neighbourhoods_by_month(
        *_read_history_and_snapshot(spark, sf_dir)
    )


def neighbourhood_rate_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year booking rate changes by neighbourhood."""
    return booking_rates.neighbourhood_rate_trend(
        *_read_history_and_snapshot(spark, sf_dir)
    )


def history_with_neighbourhood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich the history with current neighbourhoods, keeping rows for delisted listings."""
    return booking_rates.history_with_neighbourhood(
        *_read_history_and_snapshot(spark, sf_dir)
    )


def neighbourhood_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the standard listing, host, review and booking metrics for each neighbourhood."""
    return scorecards.neighbourhood_scorecard(_read_snapshot(spark, sf_dir))


def market_subtotals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate listings, hosts and median reviews by neighbourhood and room type, with subtotals."""
    return scorecards.market_subtotals(_read_snapshot(spark, sf_dir))


def price_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact nightly price quartiles by neighbourhood and room type."""
    return prices.price_quartiles(_read_snapshot(spark, sf_dir))


def delivery_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure category and flag drift between the current snapshot and the drop folder."""
    drop_folder = restore_folder(read_input(spark, sf_dir, "drop_files"))
    incoming_df = read_snapshot(spark, drop_folder, columns=drift.MONITORED_COLUMNS)
    return drift.delivery_drift(_read_snapshot(spark, sf_dir), incoming_df)


def listing_quality_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each column's values by validation status and quarantine the invalid rows."""
    return quality.audit_listings(
        _read_snapshot(spark, sf_dir), new_temp_path(spark, "faulty-listings")
    )


def question_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a report answering the nine standard questions and read it back."""
    return questions.write_question_report(
        _read_snapshot(spark, sf_dir), new_temp_path(spark, "answers")
    )
