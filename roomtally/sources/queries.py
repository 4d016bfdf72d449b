"""Load, validation and export jobs over the input tables in ``sf_dir``.

Jobs that write output use a new path in the shared workspace.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from roomtally.functions.labels import is_present, is_set, neighbourhood
from roomtally.schema import LISTING_COLUMNS
from roomtally.sources import drop_folder
from roomtally.sources.archive import restore_folder
from roomtally.sources.csv_reader import SOURCE_FILE
from roomtally.sources.csv_writer import export_csv
from roomtally.sources.dialect import CsvDialect
from roomtally.sources.shards import SHARD_COLUMN, write_sharded
from roomtally.sources.tables import (
    count_rows,
    create_counters_df,
    extract_columns,
    input_location,
    read_input,
    overwrite_table,
)
from roomtally.workspace import new_temp_path

LEGACY_DIALECT = CsvDialect(delimiter=";", encoding="iso-8859-1")


def _restore_drop_folder(spark: SparkSession, sf_dir: str) -> str:
    return restore_folder(read_input(spark, sf_dir, "drop_files"))


def _load_listings(spark: SparkSession, folder: str, dialect: CsvDialect) -> DataFrame:
    table_path = new_temp_path(spark, "listings")
    drop_folder.load_snapshot(spark, folder, table_path, dialect, allow_empty=True)
    return extract_columns(spark, table_path, [SOURCE_FILE, *LISTING_COLUMNS])


def list_drop_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the CSV files in the drop folder with their load order and record counts."""
    return drop_folder.list_drop_folder(
        spark, _restore_drop_folder(spark, sf_dir)
    ).drop("full_path")


def count_file_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the physical lines of every delivered file, to reconcile deliveries with loads."""
    return drop_folder.count_file_lines(spark, _restore_drop_folder(spark, sf_dir))


def validate_drop_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each file's header and record lengths before loading."""
    return drop_folder.validate_drop_files(
        spark, _restore_drop_folder(spark, sf_dir)
    ).drop("is_decodable")


def load_snapshot_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the drop folder into a listings table, mapping columns by each file's own header."""
    return _load_listings(spark, _restore_drop_folder(spark, sf_dir), CsvDialect())


def load_legacy_dialect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the semicolon-delimited, ISO-8859-1 files under ``legacy/``."""
    archive_df = read_input(spark, sf_dir, "drop_files")
    return _load_listings(spark, restore_folder(archive_df, "legacy"), LEGACY_DIALECT)


def replace_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the listings, overwrite them from the drop folder, and return row counts per load."""
    table_path = new_temp_path(spark, "listings")
    snapshots = (
        read_input(spark, sf_dir, "listings"),
        drop_folder.read_snapshot(spark, _restore_drop_folder(spark, sf_dir)),
    )
    load_stats = []
    for load_no, snapshot_df in enumerate(snapshots, start=1):
        counts = asdict(overwrite_table(snapshot_df, table_path))
        load_stats.append(
            {"load_no": load_no, **counts, "rows_stored": count_rows(spark, table_path)}
        )
    return create_counters_df(
        spark, load_stats, ["load_no", "deleted", "inserted", "rows_stored"]
    )


def export_listings_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all listings to CSV files and read them back."""
    folder = new_temp_path(spark, "export")
    export_csv(read_input(spark, sf_dir, "listings"), folder)
    return drop_folder.read_snapshot(spark, folder).drop(SOURCE_FILE)


def extract_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select a subset of columns from the available listings that have an id and a host id."""
    columns = [col("id").alias("listing_id"), "host_id", neighbourhood()]
    return extract_columns(
        spark,
        input_location(sf_dir, "listings"),
        [*columns, "room_type", "availability_30"],
        is_set("has_availability") & isnotnull("id") & is_present("host_id"),
    )


def shard_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash-partition the listings by id into two shards; return each id's row count and shard."""
    listings_df = read_input(spark, sf_dir, "listings")
    sharded_df = write_sharded(listings_df, new_temp_path(spark, "shards"), shards=2)
    counts_df = sharded_df.groupBy("id", SHARD_COLUMN).agg(
        count("*").alias("row_count")
    )
    return counts_df.select("id", "row_count", SHARD_COLUMN)
