"""Open, import and upsert snapshots into the calendar history table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roomtally.functions.parsing import parse_month
from roomtally.history.calendars import (
    select_calendar_rows,
    document_counts,
    with_rates_and_hash,
)
from roomtally.history.deliveries import IS_MERGED
from roomtally.operators.keyed import (
    classify_changes,
    max_row_per_key,
    require_unique_key,
)
from roomtally.operators.upsert import (
    apply_changes,
    read_candidate_rows,
    collect_key_stats,
)
from roomtally.schema import (
    CALENDAR_KEY,
    CALENDAR_PAYLOAD,
    CALENDARS_SCHEMA,
    DELIVERY_ORDER,
    HISTORY_SCHEMA,
)
from roomtally.sources.versioned import POSITION_COLUMNS, VersionedTable
from roomtally.workspace import cached


class MergeCounts(NamedTuple):
    """Merge metrics: total source rows, rows with a non-null key, and distinct keys per outcome."""

    source_documents: int
    calendar_documents: int
    inserted: int
    replaced: int
    unchanged: int


def open_history(spark: SparkSession, location: str) -> VersionedTable:
    """Open the history table at ``location``. It is empty until the first write.

    The table is partitioned by scrape month, so a merge only touches months present in its input.
    Writers supply the eight calendar columns; the rates and payload hash are generated columns.
    """
    scrape_month = parse_month("calendar_last_scraped")
    return VersionedTable(
        spark, location, HISTORY_SCHEMA, scrape_month, generate=with_rates_and_hash
    )


def import_history(calendars: DataFrame, location: str) -> VersionedTable:
    """Overwrite the history with ``calendars``, adding the rates and hashes that merges need.

    Fails before writing if any key is null or duplicated.
    """
    require_unique_key(calendars, CALENDAR_KEY)
    history = open_history(calendars.sparkSession, location)
    history.overwrite(calendars.select(CALENDARS_SCHEMA.names))
    return history


def merge_snapshot(
    listings: DataFrame,
    history: VersionedTable,
    before_commit: Callable[[], None] | None = None,
) -> MergeCounts:
    """Upsert a snapshot: insert new keys and replace rows whose payload hash would change.

    The hash is derived from the key and payload, so payloads are compared directly: they are much
    smaller, and unchanged rows are never hashed. Only new and changed rows are written, in one
    atomic commit, so merging the same snapshot again is a no-op. A row that replaces a delivered
    row inherits its precedence, so only a newer delivery can supersede it.
    """
    base_version = history.version()
    source_rows = select_calendar_rows(listings)
    month_stats = collect_key_stats(
        history, listings, ["id", "calendar_last_scraped"], *document_counts()
    )
    keyed_stats = [stats for stats in month_stats if stats.calendar_documents]
    inherited_columns = [
        name for name in DELIVERY_ORDER if name in base_version.schema.names
    ]
    changes = classify_changes(
        max_row_per_key(source_rows, CALENDAR_KEY, CALENDAR_PAYLOAD),
        read_candidate_rows(
            history, base_version, source_rows, CALENDAR_KEY, keyed_stats
        ),
        CALENDAR_KEY,
        CALENDAR_PAYLOAD,
        carried=[*inherited_columns, *POSITION_COLUMNS],
    )
    with cached(
        changes.withColumn(IS_MERGED, lit(True)) if inherited_columns else changes
    ) as changes:
        counts = apply_changes(
            history, base_version, changes, CALENDAR_KEY, before_commit=before_commit
        )
    source_documents = sum(stats.source_documents for stats in month_stats)
    return MergeCounts(
        source_documents,
        sum(stats.calendar_documents for stats in keyed_stats),
        *counts
    )
