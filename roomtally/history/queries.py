"""History jobs that run on the input tables in the ``sf_dir`` directory.

Input tables are read-only: each job that writes uses its own history table at a new path in the
shared working directory.
"""

from pyspark.sql import DataFrame, SparkSession

from roomtally.history import calendars, market, timelines, withdrawal
from roomtally.history.backfill import backfill, merged_snapshots
from roomtally.history.deliveries import merge_in_order, upsert_deliveries
from roomtally.history.merge import (
    MergeCounts,
    import_history,
    merge_snapshot,
    open_history,
)
from roomtally.history.monthly_report import (
    open_monthly_report,
    read_monthly_report,
    refresh_monthly_report,
)
from roomtally.operators.compaction import compact
from roomtally.schema import CALENDARS_SCHEMA
from roomtally.sources.tables import create_counters_df, read_input
from roomtally.sources.versioned import VersionedTable
from roomtally.workspace import new_temp_path


def _import_input_history(spark: SparkSession, sf_dir: str) -> VersionedTable:
    return import_history(
        read_input(spark, sf_dir, "calendars"), new_temp_path(spark, "history")
    )


def derive_calendars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the snapshot to typed calendar rows with four unavailability rates and a hash."""
    return calendars.derive_calendars(read_input(spark, sf_dir, "listings"))


def duplicate_calendar_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the snapshot's duplicate keys and the row that deduplication keeps for each."""
    return calendars.duplicate_calendar_keys(read_input(spark, sf_dir, "listings"))


def detect_calendar_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview a merge: classify each key as new, changed or unchanged, and list changed columns."""
    listings = read_input(spark, sf_dir, "listings")
    return calendars.detect_calendar_changes(
        listings, read_input(spark, sf_dir, "calendars")
    )


def import_calendar_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import an existing history, adding the rates and payload hash to every row."""
    return _import_input_history(spark, sf_dir).read()


def merge_calendars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the snapshot into the history and return the merge counts."""
    counts = merge_snapshot(
        read_input(spark, sf_dir, "listings"), _import_input_history(spark, sf_dir)
    )
    return create_counters_df(spark, [counts._asdict()], MergeCounts._fields)


def upsert_calendar_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the snapshot into the history and return the full table without the payload hash."""
    history = _import_input_history(spark, sf_dir)
    merge_snapshot(read_input(spark, sf_dir, "listings"), history)
    return history.read().drop("payload_hash")


def merge_calendars_from_scratch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts for an initial merge, then for a rerun and an empty snapshot (both no-ops)."""
    listings = read_input(spark, sf_dir, "listings")
    history = open_history(spark, new_temp_path(spark, "history"))
    runs = []
    for run_no, snapshot in enumerate((listings, listings, listings.limit(0)), start=1):
        counts = merge_snapshot(snapshot, history)._asdict()
        runs.append({"run_no": run_no, **counts, "rows_stored": history.read().count()})
    return create_counters_df(
        spark, runs, ["run_no", *MergeCounts._fields, "rows_stored"]
    )


def backfill_calendars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the feed's snapshots in order, stopping halfway and resuming; return their counts."""
    feed = read_input(spark, sf_dir, "listing_feed")
    history = _import_input_history(spark, sf_dir)
    backfill(feed, history, stop_after=lambda pending_count: pending_count // 2)
    backfill(feed, history)
    return merged_snapshots(history)


def refresh_monthly_unavailability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the room-type report, merge the snapshot, and refresh the changed months."""
    history = _import_input_history(spark, sf_dir)
    report = open_monthly_report(spark, new_temp_path(spark, "monthly-report"))
    refresh_monthly_report(report, history)
    merge_snapshot(read_input(spark, sf_dir, "listings"), history)
    refresh_monthly_report(report, history)
    return read_monthly_report(report)


def compact_calendar_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the feed in order, compact, and return each row with the snapshot that wrote it."""
    feed = read_input(spark, sf_dir, "listing_feed")
    history = _import_input_history(spark, sf_dir)
    merge_in_order(feed, history)
    compact(history)
    rows = history.read(history.version().widened(feed.select("snapshot_no").schema))
    return rows.select(*CALENDARS_SCHEMA.names, rows.snapshot_no.alias("written_in"))


def withdraw_snapshot(
    spark: SparkSession, sf_dir: str, snapshot_no: int = 2
) -> DataFrame:
    """Merge the whole feed, roll back one snapshot, and return the keys changed by the rollback."""
    feed = read_input(spark, sf_dir, "listing_feed")
    history = _import_input_history(spark, sf_dir)
    upsert_deliveries(feed, history)
    imported_calendars = read_input(spark, sf_dir, "calendars")
    return withdrawal.withdraw_snapshot(history, snapshot_no, feed, imported_calendars)


def listing_availability_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the change in each listing's availability between consecutive scrapes."""
    return timelines.listing_availability_changes(
        read_input(spark, sf_dir, "calendars")
    )


def closed_calendar_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of scrapes with zero 365-day availability, which the rates miscount as booked."""
    return timelines.closed_calendar_spells(read_input(spark, sf_dir, "calendars"))


def delisted_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return listings that are in the history but missing from the snapshot."""
    listings = read_input(spark, sf_dir, "listings")
    return timelines.delisted_listings(read_input(spark, sf_dir, "calendars"), listings)


def month_end_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the active listings at each month end, including those not scraped that month."""
    return market.month_end_market(read_input(spark, sf_dir, "calendars"))


def booking_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of unavailable days by lead time, from the next month to a year ahead."""
    return market.booking_curve(read_input(spark, sf_dir, "calendars"))
