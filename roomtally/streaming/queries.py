"""Entry points that run the streaming jobs by replaying the input tables in ``sf_dir``.

Each job writes its tables to new paths in the shared working directory and returns the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if

from roomtally.functions.labels import is_set
from roomtally.history.merge import import_history, open_history
from roomtally.history.monthly_report import open_monthly_report, read_monthly_report
from roomtally.schema import DELIVERY_ORDER
from roomtally.session import in_background, with_shuffle_partitions
from roomtally.sources.csv_reader import SOURCE_FILE
from roomtally.sources.tables import read_input
from roomtally.streaming.arrivals import (
    STATE_PARTITIONS,
    daily_arrivals_writer,
    open_daily_arrivals,
)
from roomtally.streaming.current_listings import (
    CURRENT_COLUMNS,
    current_listings_writer,
    open_current_listings,
)
from roomtally.streaming.history import HISTORY_INPUT_COLUMNS, history_writer
from roomtally.streaming.landing import read_landing
from roomtally.streaming.large_hosts import (
    large_hosts_writer,
    open_host_listings,
    open_large_hosts,
)
from roomtally.streaming.replay import replay_drop_folder, replay_feed
from roomtally.workspace import new_temp_path


def _read_feed(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return read_input(spark, sf_dir, "listing_feed").select(*columns)


def stream_load_drop_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each new CSV file exactly once and summarize the landing table by source file."""
    table_path = new_temp_path(spark, "landing")
    replay_drop_folder(read_input(spark, sf_dir, "drop_files"), table_path)
    by_file = read_landing(spark, table_path).groupBy(SOURCE_FILE)
    return by_file.agg(
        count("*").alias("record_count"),
        count_distinct("id").alias("distinct_ids"),
        count_if(is_set("has_availability")).alias("available_rows"),
    )


def stream_merge_calendars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into the history; late or duplicate records never overwrite newer values."""
    calendars = read_input(spark, sf_dir, "calendars")
    location = new_temp_path(spark, "history")
    records = _read_feed(spark, sf_dir, *HISTORY_INPUT_COLUMNS)
    # The first feed files are staged during the import; the stream starts once it completes.
    with in_background(
        spark, lambda: import_history(calendars, location)
    ) as history_future:
        replay_feed(records, lambda feed: history_writer(feed, history_future.result()))
    return history_future.result().read().select(calendars.columns)


def stream_unavailability_by_room_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the monthly room-type report, with corrections replacing the original records."""
    history = open_history(spark, new_temp_path(spark, "history"))
    report = open_monthly_report(spark, new_temp_path(spark, "monthly-report"))
    records = _read_feed(spark, sf_dir, *HISTORY_INPUT_COLUMNS)
    replay_feed(records, lambda feed: history_writer(feed, history, report))
    return read_monthly_report(report)


def stream_current_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest row per listing as records arrive."""
    table = open_current_listings(spark, new_temp_path(spark, "current-listings"))
    records = _read_feed(spark, sf_dir, "id", *CURRENT_COLUMNS)
    replay_feed(records, lambda feed: current_listings_writer(feed, table))
    return table.read()


def stream_large_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hosts with over 100 listings in a snapshot and when each crossed the threshold."""
    host_listings = open_host_listings(spark, new_temp_path(spark, "holdings"))
    large_hosts = open_large_hosts(spark, new_temp_path(spark, "large-hosts"))
    records = _read_feed(spark, sf_dir, "id", "host_id", *DELIVERY_ORDER)
    replay_feed(
        records, lambda feed: large_hosts_writer(feed, host_listings, large_hosts)
    )
    return large_hosts.read().drop("earliest")


def stream_daily_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records delivered per day, and how many are stale or unusable for the history."""
    spark = with_shuffle_partitions(spark, STATE_PARTITIONS)
    table = open_daily_arrivals(spark, new_temp_path(spark, "daily-arrivals"))
    records = _read_feed(spark, sf_dir, "id", "calendar_last_scraped", "delivered_at")
    replay_feed(records, lambda feed: daily_arrivals_writer(feed, table))
    return table.read()
