"""List, validate and load the CSV snapshot files delivered to the drop folder."""

from collections.abc import Sequence
from fnmatch import fnmatchcase
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    asc,
    col,
    explode,
    lit,
    regexp_replace,
    size,
    sort_array,
)
from pyspark.sql.types import StructType

from roomtally.operators.ranking import number_rows
from roomtally.schema import LISTING_COLUMNS, REQUIRED_LISTING_COLUMNS
from roomtally.sources.blocks import BLOCK_BYTES, split_into_byte_blocks, map_blocks
from roomtally.sources.csv_reader import (
    SOURCE_FILE,
    profile_files,
    read_headers,
    read_records,
)
from roomtally.sources.dialect import CsvDialect
from roomtally.sources.storage import FileInfo, list_files, get_storage
from roomtally.sources.tables import LoadCounts, overwrite_table

SNAPSHOT_FILE_PATTERN = "*.csv"


def list_snapshot_files(
    spark: SparkSession, folder: str, pattern: str = SNAPSHOT_FILE_PATTERN
) -> list[FileInfo]:
    """List the top-level files in ``folder`` that match ``pattern``, in load order."""
    return [
        file for file in list_files(spark, folder) if fnmatchcase(file.name, pattern)
    ]


def list_drop_folder(
    spark: SparkSession, folder: str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Return one row per snapshot file, with its load order and record count."""
    profiles_df = profile_files(
        spark, list_snapshot_files(spark, folder), dialect
    ).drop("header")
    return number_rows(profiles_df, [asc("name")], "file_no").select(
        col("name").alias("file_name"),
        regexp_replace("name", r"\.csv\z", "").alias("file_stem"),
        "file_no",
        "record_count",
        col("location").alias("full_path"),
    )


def count_file_lines(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Count the physical lines of every file under a folder, regardless of name or encoding.

    A line ends at a line feed, even inside a quoted field, or at the end of the file.
    """

    def count_block_lines(
        name: str, file: pa.NativeFile, start: int, end: int
    ) -> dict[str, Any]:
        data = file.read_at(end - start, start)
        has_unterminated_line = 0 < end == file.size() and not data.endswith(b"\n")
        return {"file_path": name, "lines": data.count(b"\n") + has_unterminated_line}

    files = list_files(spark, folder, recursive=True)
    blocks = split_into_byte_blocks(spark, files, block_bytes)
    schema = "file_path string, lines bigint"
    block_counts_df = map_blocks(
        blocks, get_storage(spark, files), count_block_lines, StructType.fromDDL(schema)
    )
    return block_counts_df.groupBy("file_path").agg(F.sum("lines").alias("line_count"))


def _join_sorted_names(names: Column) -> Column:
    return array_join(sort_array(names), ",")


def validate_drop_files(
    spark: SparkSession,
    folder: str,
    expected_fields: Sequence[str] = REQUIRED_LISTING_COLUMNS,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Validate each file's header against the expected fields, and its records against the header.

    A file is valid if no expected field is missing and every record has as many fields as the
    header. Loading also requires every file to be decodable in the dialect's encoding.
    """
    expected = lit(list(expected_fields))
    missing = array_except(expected, "header")
    error_count = size(missing) + col("short_records") + col("long_records")
    return profile_files(spark, list_snapshot_files(spark, folder), dialect).select(
        col("name").alias("file_name"),
        size("header").cast("bigint").alias("field_count"),
        _join_sorted_names(missing).alias("missing_fields"),
        _join_sorted_names(array_except("header", expected)).alias("extra_fields"),
        "short_records",
        "long_records",
        (error_count == 0).alias("is_valid"),
        "is_decodable",
    )


def _map_headers_to_columns(
    headers_df: DataFrame, max_columns: int | None
) -> dict[str, str]:
    """Map each listing field and each extra header name to a unique column name.

    Spark column names are case-insensitive, so empty or colliding names get trailing underscores.
    """
    names_df = headers_df.select(explode("header").alias("name")).distinct()
    name_rows = (
        names_df.collect() if max_columns is None else names_df.take(max_columns + 1)
    )
    if max_columns is not None and len(name_rows) > max_columns:
        raise ValueError(
            f"The files name more than {max_columns} columns; do they have headers?"
        )
    header_names = {row.name for row in name_rows}
    columns = {name: name for name in LISTING_COLUMNS}
    used_names = {"", SOURCE_FILE, *LISTING_COLUMNS}
    for name in sorted(header_names - columns.keys()):
        column = name
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        columns[name] = column
    return columns


def read_snapshot(
    spark: SparkSession,
    folder: str,
    dialect: CsvDialect = CsvDialect(),
    pattern: str = SNAPSHOT_FILE_PATTERN,
    columns: Sequence[str] | None = None,
    max_columns: int | None = None,
) -> DataFrame:
    """Read all snapshot records as strings: source file, listing columns, then any extra columns.

    Passing ``columns`` skips the header scan and prunes the other columns. Files without a header
    inflate the column count; set ``max_columns`` to reject such a delivery.
    """
    files = list_snapshot_files(spark, folder, pattern)
    if columns is not None:
        return read_records(spark, files, {name: name for name in columns}, dialect)
    column_mapping = _map_headers_to_columns(
        read_headers(spark, files, dialect), max_columns
    )
    return read_records(spark, files, column_mapping, dialect)


def load_snapshot(
    spark: SparkSession,
    folder: str,
    table_path: str,
    dialect: CsvDialect = CsvDialect(),
    pattern: str = SNAPSHOT_FILE_PATTERN,
    *,
    max_columns: int | None = None,
    allow_empty: bool = False,
) -> LoadCounts:
    """Overwrite the listings table with the snapshot, creating the table if it does not exist.

    An empty snapshot usually indicates a failed delivery, so it is rejected unless ``allow_empty``
    is set. On any failure the table keeps its existing rows.
    """
    snapshot_df = read_snapshot(
        spark, folder, dialect, pattern, max_columns=max_columns
    )
    if not allow_empty and snapshot_df.isEmpty():
        raise ValueError(f"No records in {folder}")
    return overwrite_table(snapshot_df, table_path)
