"""A versioned Parquet table with atomic commits and incremental writes.

Overwriting Parquet files in place loses rows if the job fails between the delete and the rename.
Instead, Spark writes each change to new folders, and the change is committed by creating a small
manifest that lists the current folders of every partition::

    <table>/data/<version>-<token>/_partition=2024-03-01/part-*.parquet
    <table>/versions/0000000007.json

Updates and deletes are merge-on-read: the old row stays in its file until compaction and is
*retired* by writing a copy, with its position, to a delete file. Readers skip those positions, and
derived tables subtract those values. Files are never deleted, so running readers and older versions
stay valid.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from roomtally.schema import fields
from roomtally.session import run_concurrently
from roomtally.sources import files

PARTITION = "_partition"
# A stored row's position: a hash of its file name and its row index in that file.
POSITION_COLUMNS = ("_file", "_row")
# In a change set, 1 marks an inserted row and -1 a deleted row.
SIGN_COLUMN = "_sign"
# Subfolders of the table's root folder.
TABLE_SUBFOLDERS = ("data", "versions")
# Maximum number of deleted row positions that a reader broadcasts.
MAX_BROADCAST_POSITIONS = 2_000_000

_DEFAULT_PARTITION = "all"
_SALT_BUCKETS = 16

PartitionFolders = dict[str, list[str]]


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed since this writer read the table."""


@dataclass(frozen=True)
class Version:
    """A snapshot of a table. Version 0 is the empty table before its first commit.

    For each partition, ``folders`` lists the data folders, ``retired`` lists the delete folders,
    and ``retired_rows`` counts the deleted rows. ``notes`` is commit metadata where jobs record
    their progress, so that progress and data are committed atomically.
    """

    number: int
    schema: StructType
    folders: PartitionFolders = field(default_factory=dict)
    retired: PartitionFolders = field(default_factory=dict)
    retired_rows: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def widened(self, schema: StructType) -> "Version":
        """Return a copy with any new columns of ``schema`` appended; they read as null."""
        new_fields = [
            column for column in schema if column.name not in self.schema.names
        ]
        return replace(self, schema=StructType(self.schema.fields + new_fields))

    def without(self, partitions: Collection[str]) -> "Version":
        """Return a copy with the given partitions dropped."""
        partition_attrs = ("folders", "retired", "retired_rows")
        remaining = {
            name: {
                key: value
                for key, value in getattr(self, name).items()
                if key not in partitions
            }
            for name in partition_attrs
        }
        return replace(self, **remaining)

    def folders_of(self, partition: str) -> list[str]:
        """Return a partition's data folders, oldest first, followed by its delete folders."""
        return self.folders.get(partition, []) + self.retired.get(partition, [])


class RowDeletes(NamedTuple):
    """The ``rows`` to delete, with their ``POSITION_COLUMNS``, and their ``counts`` by partition."""

    rows: DataFrame
    counts: Mapping[str, int]


class ChangeSet(NamedTuple):
    """The changes between two versions, as ``rows`` with a ``SIGN_COLUMN``.

    The rows are an incremental delta for the ``continued`` partitions and the full contents of the
    ``rewritten`` partitions.
    """

    rows: DataFrame
    continued: set[str]
    rewritten: set[str]


def _append_folders(
    existing: PartitionFolders, new_folders: Mapping[str, str]
) -> PartitionFolders:
    return existing | {
        key: [*existing.get(key, []), folder] for key, folder in new_folders.items()
    }


class VersionedTable:
    """A versioned table at ``location``, optionally partitioned by the ``partition`` expression.

    The partition value must be a low-cardinality date or number. ``generate`` adds derived columns
    to new rows. It runs last, so those columns are never shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition: Column | None = None,
        generate: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self._is_partitioned = partition is not None
        partition_value = (
            partition.cast("string")
            if self._is_partitioned
            else lit(_DEFAULT_PARTITION)
        )
        self.partition = coalesce(partition_value, lit("none")).alias(PARTITION)
        self._generate = generate
        self._empty = Version(0, schema)

    def version(self, number: int | None = None) -> Version:
        """Load the version with the given number, or the latest by default."""
        number = self._newest() if number is None else number
        if number == 0:
            return self._empty
        manifest = json.loads(files.read_bytes(self.spark, self._version_file(number)))
        schema = StructType.fromJson(manifest["schema"])
        return Version(**manifest | {"number": number, "schema": schema})

    def read(
        self,
        version: Version | None = None,
        partitions: Collection[str] | None = None,
        *,
        positions: bool = False,
    ) -> DataFrame:
        """Read a version, the latest by default, optionally restricted to ``partitions``.

        There is no shuffle unless the deletes are too large to broadcast, and then only partitions
        with deletes are shuffled. Set ``positions`` to include the ``POSITION_COLUMNS``.
        """
        version = version or self.version()
        selected_keys = [
            key for key in version.folders if partitions is None or key in partitions
        ]
        keys_with_deletes = [key for key in selected_keys if key in version.retired]
        keys_without_deletes = [
            key for key in selected_keys if key not in keys_with_deletes
        ]

        def scan_partitions(keys: list[str], with_positions: bool) -> DataFrame:
            folders = [folder for key in keys for folder in version.folders[key]]
            return self._scan(version.schema, folders, with_positions)

        if not keys_with_deletes:
            return scan_partitions(keys_without_deletes, positions)
        schema = StructType(fields(LongType(), *POSITION_COLUMNS))
        deletes_df = self._scan(
            schema,
            [folder for key in keys_with_deletes for folder in version.retired[key]],
        )
        can_broadcast = (
            sum(version.retired_rows[key] for key in keys_with_deletes)
            <= MAX_BROADCAST_POSITIONS
        )
        deletes_df = deletes_df.hint("broadcast" if can_broadcast else "merge")
        live_df = scan_partitions(keys_with_deletes, True).join(
            deletes_df, list(POSITION_COLUMNS), "left_anti"
        )
        return scan_partitions(keys_without_deletes, positions).unionByName(
            live_df if positions else live_df.drop(*POSITION_COLUMNS)
        )

    def changes(self, since: Version, until: Version) -> ChangeSet:
        """Return the changes from ``since`` to ``until``, reading only files written in between.

        Generated columns are null in deleted rows.
        """
        changed_keys = {
            key
            for key in since.folders.keys() | until.folders.keys()
            if since.folders_of(key) != until.folders_of(key)
        }
        incremental_keys = {
            key
            for key in changed_keys
            if {*since.folders_of(key)} <= {*until.folders_of(key)}
        }
        seen_folders = {
            folder for key in incremental_keys for folder in since.folders_of(key)
        }

        def scan_changes(folders: PartitionFolders, sign: int) -> DataFrame:
            new_folders = [
                folder
                for key in changed_keys
                for folder in folders.get(key, [])
                if folder not in seen_folders
            ]
            return self._scan(until.schema, sorted(new_folders)).withColumn(
                SIGN_COLUMN, lit(sign)
            )

        changes_df = scan_changes(until.folders, 1).union(
            scan_changes(until.retired, -1)
        )
        return ChangeSet(changes_df, incremental_keys, changed_keys - incremental_keys)

    def commit(
        self,
        base: Version,
        df: DataFrame | None,
        *,
        retiring: RowDeletes | None = None,
        replacing: Collection[str] = (),
        large: Collection[str] = (),
        notes: Mapping[str, Any] | None = None,
        before_commit: Callable[[], None] | None = None,
    ) -> Version:
        """Commit the version after ``base``: drop the ``replacing`` partitions and append ``df``.

        New columns are added to the schema and are null in existing rows. ``before_commit`` is
        called after the files are written but before they are visible; if it raises, the commit is
        aborted. If two writers share a ``base``, the second gets a :class:`ConcurrentWriteError`.
        """
        next_version = replace(base.without(replacing), number=base.number + 1)
        pending_writes = {}
        if df is not None:
            next_version = next_version.widened(df.schema)
            pending_writes["folders"] = self._generate(self._clustered(df, large))
        if retiring and any(retiring.counts.values()):
            pending_writes["retired"] = self._clustered(retiring.rows, large)
            delete_counts = {
                key: next_version.retired_rows.get(key, 0) + n
                for key, n in retiring.counts.items()
            }
            next_version = replace(
                next_version, retired_rows=next_version.retired_rows | delete_counts
            )

        def write_pending(name: str) -> PartitionFolders:
            return _append_folders(
                getattr(next_version, name),
                self._write(pending_writes[name], next_version.number),
            )

        updated_folders = dict(
            zip(
                pending_writes,
                run_concurrently(self.spark, write_pending, pending_writes),
            )
        )
        if before_commit:
            before_commit()
        return self._publish(
            replace(
                next_version, **updated_folders, notes={**base.notes, **(notes or {})}
            )
        )

    def overwrite(self, df: DataFrame) -> Version:
        """Overwrite the table with ``df``, discarding the existing rows and ``notes``.

        An unpartitioned table is written without a shuffle.
        """
        empty_base = replace(self._empty, number=self._newest())
        if self._is_partitioned:
            return self.commit(empty_base, df)
        folders = _append_folders(
            {}, self._write(self._generate(df), empty_base.number + 1)
        )
        return self._publish(
            Version(
                empty_base.number + 1, empty_base.widened(df.schema).schema, folders
            )
        )

    def file_sizes(self, folders: Collection[str]) -> list[int]:
        """Return the size in bytes of each Parquet file in the given table folders."""
        folder_entries = (
            files.entries(self.spark, f"{self.location}/{folder}") for folder in folders
        )
        return [
            file.size
            for entries in folder_entries
            for file in entries
            if file.name.endswith(".parquet")
        ]

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the latest version, for a retention job to expire."""
        latest = self.version()
        referenced_folders = {
            folder for key in latest.folders for folder in latest.folders_of(key)
        }
        return [
            f"{self.location}/{folder}"
            for write_id in files.list_child_names(self.spark, f"{self.location}/data")
            if int(write_id.partition("-")[0]) <= latest.number
            for folder in self._partition_folders(f"data/{write_id}").values()
            or [f"data/{write_id}"]
            if folder not in referenced_folders
        ]

    def _scan(
        self, schema: StructType, folders: list[str], positions: bool = False
    ) -> DataFrame:
        if not folders:
            columns = schema.fields + fields(LongType(), *POSITION_COLUMNS) * positions
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name) for column in columns
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.location}/{f}" for f in folders)
        )
        if not positions:
            return df
        file_hash = xxhash64(substring_index("_metadata.file_path", "/", -2))
        return df.withColumns(
            dict(zip(POSITION_COLUMNS, (file_hash, col("_metadata.row_index"))))
        )

    def _clustered(self, df: DataFrame, large: Collection[str]) -> DataFrame:
        """Rebalance ``df`` so that small partitions get one file and large ones span many tasks.

        Spark splits partitions that exceed its advisory partition size. Partitions listed in
        ``large`` are also salted, which splits them sooner.
        """
        if not self._is_partitioned:
            return df.hint("rebalance")
        salt = pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS))
        keyed_df = df.withColumn(PARTITION, self.partition)
        salted_df = keyed_df.withColumn(
            "_salt", when(keyed_df[PARTITION].isin(list(large)), salt)
        )
        return salted_df.hint("rebalance", PARTITION, "_salt").drop("_salt")

    def _write(self, df: DataFrame, version_number: int) -> dict[str, str]:
        write_folder = f"data/{version_number:010d}-{uuid.uuid4().hex[:8]}"
        if not self._is_partitioned:
            df.write.parquet(f"{self.location}/{write_folder}")
            return {_DEFAULT_PARTITION: write_folder}
        # Unlike the default codec, zstd halves the size of the fingerprints, which make up most of
        # a history table.
        df.write.partitionBy(PARTITION).parquet(
            f"{self.location}/{write_folder}", compression="zstd"
        )
        return self._partition_folders(write_folder)

    def _partition_folders(self, write_folder: str) -> dict[str, str]:
        prefix = f"{PARTITION}="
        return {
            name.removeprefix(prefix): f"{write_folder}/{name}"
            for name in files.list_child_names(
                self.spark, f"{self.location}/{write_folder}"
            )
            if name.startswith(prefix)
        }

    def _publish(self, version: Version) -> Version:
        manifest = json.dumps(asdict(version) | {"schema": version.schema.jsonValue()})
        try:
            files.create_file_atomically(
                self.spark, self._version_file(version.number), manifest.encode()
            )
        except FileExistsError:
            message = f"{self.location} already has version {version.number}"
            raise ConcurrentWriteError(message) from None
        return version

    def _newest(self) -> int:
        """Return the latest version number.

        Version numbers are contiguous, so an exponential search avoids listing thousands of files.
        """
        if not files.exists(self.spark, self._version_file(1)):
            names = files.list_child_names(self.spark, f"{self.location}/versions")
            return max(
                (int(name[:-5]) for name in names if name.endswith(".json")), default=0
            )
        latest, step = 1, 1
        while files.exists(self.spark, self._version_file(latest + step)):
            latest, step = latest + step, step * 2
        while step := step // 2:
            latest += step * files.exists(self.spark, self._version_file(latest + step))
        return latest

    def _version_file(self, number: int) -> str:
        return f"{self.location}/versions/{number:010d}.json"
