"""Incremental updates to versioned tables: upserts by key and change tracking of source tables."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from roomtally.operators.compaction import compact_if_needed
from roomtally.operators.keyed import (
    CHANGES,
    INCOMING_WINS,
    INSERTED,
    REPLACED,
    Precedence,
    change_counts,
    classify_changes,
    deduplicate_by_precedence,
)
from roomtally.sources.versioned import (
    PARTITION,
    POSITION_COLUMNS,
    ChangeSet,
    RowDeletes,
    Version,
    VersionedTable,
)
from roomtally.workspace import cached

DELETED = "deleted"
# A partition with more changed rows than this is written by several tasks.
LARGE_PARTITION_ROWS = 100_000
# Size limit for broadcasting keys, and the estimated overhead per key beyond its string length.
MAX_BROADCAST_BYTES = 32 << 20
_KEY_OVERHEAD_BYTES = 64
# Maximum Bloom filter size in 64-bit words, and the target and maximum number of keys per word.
MAX_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 10, 32
_SOURCE_VERSION = "source_version"


class UpsertCounts(NamedTuple):
    """The number of incoming keys that were inserted, replaced or unchanged."""

    inserted: int
    replaced: int
    unchanged: int


def collect_key_stats(
    table: VersionedTable,
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    by: Sequence[str] = (),
    only: Column | None = None,
) -> list[Row]:
    """Collect ``key_count``, ``key_bytes`` and ``aggregates`` for each table partition in ``df``.

    ``by`` adds grouping columns, so that one pass can cover several batches. Rows that do not
    satisfy the ``only`` predicate are grouped under a null partition.
    """
    key_bytes = F.sum(octet_length(concat_ws("", *keys)) + _KEY_OVERHEAD_BYTES)
    key_stats = (count("*").alias("key_count"), key_bytes.alias("key_bytes"))
    partition = (
        table.partition
        if only is None
        else when(only, table.partition).alias(PARTITION)
    )
    return df.groupBy(*by, partition).agg(*key_stats, *aggregates).collect()


def _bloom_filter_rows(
    stored: DataFrame, keys_df: DataFrame, key_count: int
) -> DataFrame:
    """Filter ``stored`` to the rows whose key is in ``keys_df``, allowing false positives.

    A bounded-size Bloom filter avoids shuffling ``stored``. Filtering is skipped if ``key_count``
    exceeds its capacity, or if the key types differ and would therefore hash differently.
    """
    keys = keys_df.columns
    if (
        key_count > _MOST_KEYS_PER_WORD * MAX_FILTER_WORDS
        or keys_df.dtypes != stored[keys].dtypes
    ):
        return stored
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    word_index = shiftrightunsigned(key_hash, 18) % min(
        key_count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS
    )
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_masks = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (col("_word") == word_index) & (
        bitwise_not("_bits").bitwiseAND(key_mask) == 0
    )
    return stored.join(broadcast(bloom_filter), might_contain, "left_semi")


def read_candidate_rows(
    table: VersionedTable,
    base: Version,
    df: DataFrame,
    keys: Sequence[str],
    weights: Collection[Row] | None = None,
    *,
    only_matches: bool = False,
) -> DataFrame:
    """Read the stored rows that may match ``df``, with row positions, pruning other partitions.

    Keys small enough to broadcast filter the scan with a semi join, so a small batch never shuffles
    a large table. Larger key sets use a Bloom filter, unless they outnumber the stored rows.
    ``only_matches`` forces an exact semi join regardless of size. Pass the result of
    :func:`collect_key_stats` as ``weights`` to avoid an extra pass.
    """
    if not base.folders:
        return table.read(base, positions=True)
    weights = collect_key_stats(table, df, keys) if weights is None else weights
    partitions = {row[PARTITION] for row in weights}
    stored = table.read(base, partitions, positions=True)
    keys_df = df.select(*keys)
    if 0 < sum(row.key_bytes for row in weights) <= MAX_BROADCAST_BYTES:
        return stored.join(broadcast(keys_df), list(keys), "left_semi")
    if only_matches:
        return stored.join(keys_df, list(keys), "left_semi")
    key_count = sum(row.key_count for row in weights)
    # Including deleted rows lets this count read only the Parquet footers.
    use_bloom_filter = (
        0 < key_count < table.read(replace(base, retired={}), partitions).count()
    )
    return (
        _bloom_filter_rows(stored, keys_df, key_count) if use_bloom_filter else stored
    )


def upsert(
    table: VersionedTable,
    df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    precedence: Precedence = INCOMING_WINS,
    *,
    notes: Mapping[str, Any] | None = None,
    weights: Collection[Row] | None = None,
) -> UpsertCounts:
    """Insert new keys and fully replace changed rows in one commit, without deleting any keys.

    A row consists of ``keys``, which determine its partition, and ``compare_cols``. Duplicate keys
    are allowed. Only new and changed rows are written, so the upsert is idempotent. To avoid an
    extra pass, supply :func:`collect_key_stats` for every partition of ``df`` as ``weights``.
    """
    deduplicated = deduplicate_by_precedence(df, keys, compare_cols, precedence)
    base = table.version().widened(deduplicated.schema)
    stored = read_candidate_rows(table, base, df, keys, weights)
    changes = classify_changes(
        deduplicated, stored, keys, compare_cols, precedence, carried=POSITION_COLUMNS
    )
    with cached(changes):
        return apply_changes(table, base, changes, keys, notes=notes)


def apply_changes(
    table: VersionedTable,
    base: Version,
    changes: DataFrame,
    keys: Sequence[str],
    *,
    notes: Mapping[str, Any] | None = None,
    before_commit: Callable[[], None] | None = None,
) -> UpsertCounts:
    """Commit ``changes``, whose ``change`` column describes how each row differs from ``base``.

    Inserted and replaced rows are appended. Replaced and ``DELETED`` rows produce position deletes
    for their ``stored`` values. All other rows in the table are unaffected.
    """
    deleted_count = count_if(col("change") == DELETED).alias(DELETED)
    partition_counts = (
        changes.groupBy(table.partition).agg(*change_counts(), deleted_count).collect()
    )
    counts = UpsertCounts(
        *(sum(row[change] for row in partition_counts) for change in CHANGES)
    )
    append_counts = {
        row[PARTITION]: n
        for row in partition_counts
        if (n := row[INSERTED] + row[REPLACED])
    }
    delete_counts = {
        row[PARTITION]: n
        for row in partition_counts
        if (n := row[REPLACED] + row[DELETED])
    }
    if append_counts or delete_counts or notes or base.number == 0:
        appends_df = changes.filter(col("change").isin(INSERTED, REPLACED))
        deletes_df = changes.filter(col("change").isin(REPLACED, DELETED))
        committed = table.commit(
            base,
            (
                appends_df.drop("change", "stored", *POSITION_COLUMNS)
                if append_counts
                else None
            ),
            retiring=RowDeletes(
                deletes_df.select(*keys, "stored.*", *POSITION_COLUMNS), delete_counts
            ),
            large=[
                partition
                for partition, row_count in append_counts.items()
                if row_count > LARGE_PARTITION_ROWS
            ],
            notes=notes,
            before_commit=before_commit,
        )
        compact_if_needed(table, committed, append_counts | delete_counts)
    return counts


class PendingChanges(NamedTuple):
    """A source's ``changes`` ``since`` a version, and the commit ``notes`` marking them applied."""

    since: Version
    changes: ChangeSet
    notes: dict[str, int]


def get_pending_changes(derived: Version, source: VersionedTable) -> PendingChanges:
    """Return the source changes not yet applied to a derived table, across any number of commits.

    The notes are committed atomically with the derived rows, so each change is applied exactly once.
    """
    since = source.version(derived.notes.get(_SOURCE_VERSION, 0))
    until = source.version()
    changes = source.changes(since, until)
    if not since.number:
        changes = ChangeSet(
            changes.rows, set(), changes.continued | derived.folders.keys()
        )
    return PendingChanges(since, changes, {_SOURCE_VERSION: until.number})
