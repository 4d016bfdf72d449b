"""Entry points that run the trend queries on the ``listing_feed`` table in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession

from roomtally.sources.tables import read_input, write_table
from roomtally.trends import host_groups, let_nights, snapshots, turnover
from roomtally.workspace import new_temp_path


def snapshot_question_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the summary metrics for each snapshot."""
    return snapshots.compute_snapshot_metrics(read_input(spark, sf_dir, "listing_feed"))


def listing_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the version history of each listing's host, neighbourhood and room type."""
    versions = snapshots.listing_versions(read_input(spark, sf_dir, "listing_feed"))
    return write_table(versions, new_temp_path(spark, "listing-versions"))


def top_neighbourhoods_as_scraped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each month's ten most-booked neighbourhoods, using locations as of scrape time."""
    return snapshots.top_neighbourhoods_as_scraped(
        read_input(spark, sf_dir, "listing_feed")
    )


def snapshot_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the new, retained, returning and removed listings in each snapshot."""
    return turnover.snapshot_churn(read_input(spark, sf_dir, "listing_feed"))


def listing_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of each snapshot's new listings that appear in later snapshots."""
    return turnover.listing_retention(read_input(spark, sf_dir, "listing_feed"))


def superhost_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the hosts that gain, keep or lose superhost status between consecutive snapshots."""
    return turnover.superhost_transitions(read_input(spark, sf_dir, "listing_feed"))


def linked_host_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find groups of host accounts linked by listing transfers."""
    return host_groups.find_linked_host_groups(
        read_input(spark, sf_dir, "listing_feed")
    )


def host_handovers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count listing transfers per snapshot by the size bands of the old and new hosts."""
    return host_groups.count_host_transfers(read_input(spark, sf_dir, "listing_feed"))


def estimated_let_nights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate nights let per year from new reviews, and count the listings over 120 nights."""
    return let_nights.summarize_let_nights(read_input(spark, sf_dir, "listing_feed"))
