"""Upsert feed records into the history, using the conflict resolution rule shared by all writers.

When two rows share a key, the greater by ``PRECEDENCE_COLUMNS`` is kept: the newer snapshot, then
the later arrival, then a merged row over a feed row, then the greater payload. Imported rows have no
snapshot number, so any feed record supersedes them. A snapshot merge overwrites the existing row and
inherits its snapshot number and arrival time. Late or duplicate deliveries therefore never overwrite
newer values, whether those were written by a stream, a backfill or a merge.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roomtally.history.calendars import select_calendar_rows, has_calendar_key
from roomtally.operators.keyed import GREATEST_WINS, Precedence
from roomtally.operators.upsert import UpsertCounts, upsert, collect_key_stats
from roomtally.schema import CALENDAR_KEY, CALENDAR_PAYLOAD, DELIVERY_ORDER
from roomtally.sources.versioned import PARTITION, Version, VersionedTable

IS_MERGED = "is_merged"
ORIGIN_COLUMNS = (*DELIVERY_ORDER, IS_MERGED)
PRECEDENCE_COLUMNS = (*ORIGIN_COLUMNS, *CALENDAR_PAYLOAD)
# Commit metadata key listing the snapshots that were withdrawn from the history.
WITHDRAWN_SNAPSHOTS_KEY = "withdrawn_snapshots"


def extract_payload(precedence_struct: Column) -> Column:
    """Extract the payload fields from a struct of ``PRECEDENCE_COLUMNS``."""
    return precedence_struct.dropFields(*ORIGIN_COLUMNS)


def delivered_rows(feed_df: DataFrame, version: Version) -> DataFrame:
    """Convert feed records to calendar rows with ``ORIGIN_COLUMNS``, excluding withdrawn snapshots."""
    active_df = feed_df.filter(
        ~col("snapshot_no").isin(version.notes.get(WITHDRAWN_SNAPSHOTS_KEY, []))
    )
    return select_calendar_rows(active_df, keep=DELIVERY_ORDER).withColumn(
        IS_MERGED, lit(False)
    )


def upsert_deliveries(feed_df: DataFrame, history: VersionedTable) -> UpsertCounts:
    """Upsert the latest record per key, regardless of input order, unless the stored row is newer."""
    incoming_df = delivered_rows(feed_df, history.version())
    return upsert(history, incoming_df, CALENDAR_KEY, PRECEDENCE_COLUMNS, GREATEST_WINS)


def collect_snapshot_stats(
    feed_df: DataFrame,
    history: VersionedTable,
    *aggregates: Column,
    finished: Collection[int] = ()
) -> dict[int, list[Row]]:
    """Return :func:`collect_key_stats` for each snapshot, oldest first, in one pass over the feed.

    Records without a key, and records of ``finished`` snapshots, have a null partition.
    """
    key_columns = ["id", "calendar_last_scraped"]
    is_pending = has_calendar_key() & ~col("snapshot_no").isin(list(finished))
    partition_stats = collect_key_stats(
        history, feed_df, key_columns, *aggregates, by=["snapshot_no"], only=is_pending
    )
    stats_by_snapshot = {}
    for stats in partition_stats:
        stats_by_snapshot.setdefault(stats.snapshot_no, []).append(stats)
    return dict(sorted(stats_by_snapshot.items()))


def merge_in_order(
    feed_df: DataFrame, history: VersionedTable
) -> dict[int, UpsertCounts]:
    """Merge complete snapshots sequentially, oldest first, writing only new keys and changed payloads.

    Records with an unchanged payload are not written, so a row's ``snapshot_no`` is the snapshot
    that last changed it. If late records may still arrive for these snapshots, use
    :func:`upsert_deliveries`, which also writes newer records whose payload is unchanged.
    """
    newer_and_changed = Precedence(
        F.max,
        lambda new, old: (new > old) & (extract_payload(new) != extract_payload(old)),
    )
    incoming_df = delivered_rows(feed_df, history.version())
    counts = {}
    for snapshot_no, partition_stats in collect_snapshot_stats(
        feed_df, history
    ).items():
        snapshot_df = incoming_df.filter(col("snapshot_no") == snapshot_no)
        key_stats = [stats for stats in partition_stats if stats[PARTITION]]
        counts[snapshot_no] = upsert(
            history,
            snapshot_df,
            CALENDAR_KEY,
            PRECEDENCE_COLUMNS,
            newer_and_changed,
            weights=key_stats,
        )
    return counts
