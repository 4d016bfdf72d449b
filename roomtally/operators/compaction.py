"""Compaction of versioned tables: rewrite changed partitions without altering their contents."""

import logging
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import dataclass, replace

from roomtally.sources.files import list_child_names
from roomtally.sources.versioned import ConcurrentWriteError, Version, VersionedTable

log = logging.getLogger(__name__)

# Writers compact a partition with at least MIN_FOLDERS folders once its appended bytes reach
# MAX_APPENDED_RATIO of the first folder's size, which bounds write amplification. MAX_FOLDERS
# bounds the file listing cost for readers.
MIN_FOLDERS, MAX_FOLDERS = 16, 256
MAX_APPENDED_RATIO = 0.5


@dataclass(frozen=True)
class TableStats:
    """File count, size in bytes and row count of a version, including superseded rows."""

    files: int
    bytes: int
    stored_rows: int


@dataclass(frozen=True)
class CompactionResult:
    """Table statistics before and after compaction, and the files no longer referenced."""

    before: TableStats
    after: TableStats
    unused_files: list[str]


def get_table_stats(
    table: VersionedTable, version: Version, live_rows: int | None = None
) -> TableStats:
    """Compute a version's statistics from file listings and Parquet footers.

    If ``live_rows`` is given, no file is opened: the total is the live plus the deleted row count.
    """
    file_sizes = table.file_sizes(
        [
            folder
            for partition in version.folders
            for folder in version.folders_of(partition)
        ]
    )
    if live_rows is None:
        stored_rows = table.read(replace(version, retired={})).count()
    else:
        stored_rows = live_rows + sum(version.retired_rows.values())
    return TableStats(len(file_sizes), sum(file_sizes), stored_rows)


def _rewrite_partitions(
    table: VersionedTable,
    base: Version,
    partitions: Collection[str],
    before_commit: Callable[[], None] | None = None,
) -> Version:
    if not partitions:
        return base
    df = table.read(base, partitions)
    return table.commit(base, df, replacing=partitions, before_commit=before_commit)


def compact(
    table: VersionedTable, before_commit: Callable[[], None] | None = None
) -> CompactionResult:
    """Rewrite each changed partition so that its files contain each live row exactly once.

    The commit is atomic, so a failure leaves the table unchanged. A second call writes nothing.
    """
    base = table.version()
    changed_partitions = [
        partition for partition in base.folders if len(base.folders_of(partition)) > 1
    ]
    compacted = _rewrite_partitions(table, base, changed_partitions, before_commit)
    unused_files = [
        f"{folder}/{name}"
        for folder in table.unused_folders()
        for name in list_child_names(table.spark, folder)
    ]
    stats_after = get_table_stats(table, compacted)
    result = CompactionResult(
        get_table_stats(table, base, live_rows=stats_after.stored_rows),
        stats_after,
        unused_files,
    )
    log.info("Compacted %s from %s to %s", table.location, result.before, result.after)
    return result


def compact_if_needed(
    table: VersionedTable, base: Version, partitions: Collection[str]
) -> None:
    """Compact any of ``partitions`` that has reached the appended-size or folder-count threshold."""

    def needs_compaction(folders: list[str]) -> bool:
        if not MIN_FOLDERS <= len(folders) < MAX_FOLDERS:
            return len(folders) >= MAX_FOLDERS
        base_bytes = sum(table.file_sizes(folders[:1]))
        appended_bytes = sum(table.file_sizes(folders[1:]))
        return appended_bytes >= MAX_APPENDED_RATIO * base_bytes

    # A write conflict is safe to ignore: the partitions remain eligible at the next commit.
    with suppress(ConcurrentWriteError):
        _rewrite_partitions(
            table,
            base,
            [
                partition
                for partition in partitions
                if needs_compaction(base.folders_of(partition))
            ],
        )
