"""Backfill the history from a backlog of snapshots.

Merging snapshots one at a time would rescan the recent months for every snapshot. Instead,
consecutive snapshots are merged in batches: a window over each key's few versions computes the
counts each snapshot would have had if merged separately, and only the latest version is written.
It keeps its snapshot number and arrival time, so that a streaming job can take over afterwards.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, struct, unix_micros, when

from roomtally.history.calendars import document_counts
from roomtally.history.deliveries import (
    PRECEDENCE_COLUMNS,
    delivered_rows,
    extract_payload,
    collect_snapshot_stats,
)
from roomtally.history.merge import MergeCounts
from roomtally.operators.keyed import (
    CHANGES,
    GREATEST_WINS,
    INSERTED,
    UNCHANGED,
    change_counts,
    change_type,
    classify_changes,
    max_row_per_key,
)
from roomtally.operators.upsert import apply_changes, read_candidate_rows, upsert
from roomtally.schema import CALENDAR_KEY, CALENDAR_PAYLOAD
from roomtally.sources.tables import create_counters_df
from roomtally.sources.versioned import (
    PARTITION,
    POSITION_COLUMNS,
    Version,
    VersionedTable,
)
from roomtally.workspace import cached

log = logging.getLogger(__name__)

LEDGER_COLUMNS = ("snapshot_no", *MergeCounts._fields, "rows_stored")

# Commit metadata keys for each completed snapshot's merge counts and its watermark.
_LEDGER = "merged_snapshots"
_SEEN = "records_seen"
# Commit metadata key for the table version that the last ledger entry's row count refers to.
_COUNTED_VERSION_KEY = "counted_version"


def _sum_snapshot_counts(snapshot_no: int, partition_stats: Sequence[Row]) -> Row:
    arrival_times = [
        stats.last_arrival
        for stats in partition_stats
        if stats.last_arrival is not None
    ]
    return Row(
        snapshot_no=snapshot_no,
        source_documents=sum(stats.source_documents for stats in partition_stats),
        calendar_documents=sum(stats.calendar_documents for stats in partition_stats),
        last_arrival=max(arrival_times, default=None),
    )


def _get_stored_row_count(history: VersionedTable, base_version: Version) -> int:
    """Return the row count from the ledger, or recount if another writer has committed since."""
    if base_version.notes.get(_COUNTED_VERSION_KEY) == base_version.number:
        return base_version.notes[_LEDGER][-1]["rows_stored"]
    return history.read(base_version).count()


def _get_snapshot_watermark(snapshot: Row) -> list[int]:
    return [snapshot.source_documents, snapshot.last_arrival]


def _merge_seen_watermarks(
    base_version: Version, snapshots: Sequence[Row] = ()
) -> dict[str, list[int]]:
    return base_version.notes.get(_SEEN, {}) | {
        str(s.snapshot_no): _get_snapshot_watermark(s) for s in snapshots
    }


def _select_snapshot_rows(
    feed_df: DataFrame, base_version: Version, snapshots: Sequence[Row]
) -> DataFrame:
    snapshot_numbers = [snapshot.snapshot_no for snapshot in snapshots]
    return delivered_rows(
        feed_df.filter(col("snapshot_no").isin(snapshot_numbers)), base_version
    )


def _build_key_versions(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the highest-precedence row for each key and snapshot.

    ``change`` compares it with the stored row, and ``step`` with the state after earlier snapshots.
    """
    deduplicated_df = max_row_per_key(
        incoming_df, [*CALENDAR_KEY, "snapshot_no"], PRECEDENCE_COLUMNS[1:]
    )
    key_window = Window.partitionBy(*CALENDAR_KEY).orderBy("snapshot_no")
    stored_payload = extract_payload(col("stored"))
    is_newer = col("change") != UNCHANGED
    payload = when(is_newer, struct(*CALENDAR_PAYLOAD)).otherwise(stored_payload)
    previous_payload = coalesce(lag(payload).over(key_window), stored_payload)
    versions_df = classify_changes(
        deduplicated_df,
        stored_df,
        CALENDAR_KEY,
        PRECEDENCE_COLUMNS,
        GREATEST_WINS,
        POSITION_COLUMNS,
    )
    return versions_df.select(
        "*",
        change_type(payload, previous_payload).alias("step"),
        lead("snapshot_no").over(key_window).isNull().alias("is_last"),
    )


def _merge_snapshot_batch(
    feed_df: DataFrame,
    history: VersionedTable,
    snapshots: Sequence[Row],
    key_stats: Collection[Row],
) -> None:
    base_version = history.version()
    incoming_df = _select_snapshot_rows(feed_df, base_version, snapshots)
    base_version, ledger = base_version.widened(incoming_df.schema), list(
        base_version.notes.get(_LEDGER, [])
    )
    rows_stored = _get_stored_row_count(history, base_version)
    versions_df = _build_key_versions(
        incoming_df,
        read_candidate_rows(
            history, base_version, incoming_df, CALENDAR_KEY, key_stats
        ),
    )
    with cached(versions_df):
        count_rows = (
            versions_df.groupBy("snapshot_no").agg(*change_counts("step")).collect()
        )
        counts_by_snapshot = {row.snapshot_no: row.asDict() for row in count_rows}
        for snapshot in snapshots:
            entry = snapshot.asDict() | counts_by_snapshot.get(
                snapshot.snapshot_no, dict.fromkeys(CHANGES, 0)
            )
            rows_stored += entry[INSERTED]
            ledger.append(entry | {"rows_stored": rows_stored})
        latest_df = versions_df.filter("is_last").drop("step", "is_last")
        metadata = {
            _LEDGER: ledger,
            _SEEN: _merge_seen_watermarks(base_version, snapshots),
            _COUNTED_VERSION_KEY: base_version.number + 1,
        }
        apply_changes(history, base_version, latest_df, CALENDAR_KEY, notes=metadata)


def _merge_late_records(
    feed_df: DataFrame, history: VersionedTable, completed_snapshots: Sequence[Row]
) -> None:
    """Re-merge completed snapshots that received late records; already merged rows are no-ops."""
    base_version = history.version()
    if stale_snapshots := [
        s
        for s in completed_snapshots
        if _merge_seen_watermarks(base_version).get(str(s.snapshot_no))
        != _get_snapshot_watermark(s)
    ]:
        incoming_df = _select_snapshot_rows(feed_df, base_version, stale_snapshots)
        metadata = {_SEEN: _merge_seen_watermarks(base_version, stale_snapshots)}
        counts = upsert(
            history,
            incoming_df,
            CALENDAR_KEY,
            PRECEDENCE_COLUMNS,
            GREATEST_WINS,
            notes=metadata,
        )
        log.warning(
            "Late records of snapshots %s: %s",
            [s.snapshot_no for s in stale_snapshots],
            counts,
        )


def backfill(
    feed_df: DataFrame,
    history: VersionedTable,
    *,
    stop_after: int | Callable[[int], int] | None = None,
    snapshots_per_commit: int = 8,
) -> list[int]:
    """Merge the feed's pending snapshots in order and return their snapshot numbers.

    Completed snapshots are recorded in the same commit as their rows, so an interrupted backfill
    resumes where it left off. ``stop_after`` limits the number of snapshots merged per call, to fit
    a backlog into maintenance windows; it may be a function of the number of pending snapshots.
    Late-arriving records for a completed snapshot are merged and logged, but do not update its
    merge counts.
    """
    completed_numbers = {
        entry["snapshot_no"] for entry in history.version().notes.get(_LEDGER, [])
    }
    last_arrival = unix_micros(F.max("delivered_at")).alias("last_arrival")
    stats_by_snapshot = collect_snapshot_stats(
        feed_df, history, *document_counts(), last_arrival, finished=completed_numbers
    )
    snapshots = [
        _sum_snapshot_counts(snapshot_no, stats_by_snapshot[snapshot_no])
        for snapshot_no in stats_by_snapshot
    ]
    _merge_late_records(
        feed_df, history, [s for s in snapshots if s.snapshot_no in completed_numbers]
    )
    pending = [s for s in snapshots if s.snapshot_no not in completed_numbers]
    pending = pending[
        : stop_after(len(pending)) if callable(stop_after) else stop_after
    ]
    for batch in batched(pending, snapshots_per_commit):
        key_stats = [
            stats
            for s in batch
            for stats in stats_by_snapshot[s.snapshot_no]
            if stats[PARTITION]
        ]
        _merge_snapshot_batch(feed_df, history, batch, key_stats)
    return [snapshot.snapshot_no for snapshot in pending]


def merged_snapshots(history: VersionedTable) -> DataFrame:
    """Return the merge counts of every snapshot that :func:`backfill` has completed."""
    return create_counters_df(
        history.spark, history.version().notes.get(_LEDGER, []), LEDGER_COLUMNS
    )
