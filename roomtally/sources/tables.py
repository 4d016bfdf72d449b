"""Table-level operations: read, extract, overwrite and purge."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomtally.schema import INPUT_TABLES
from roomtally.sources import files
from roomtally.sources.versioned import TABLE_SUBFOLDERS, VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadCounts:
    """The number of rows deleted and inserted by a load."""

    deleted: int
    inserted: int


def input_location(folder: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of ``INPUT_TABLES`` from ``folder`` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(input_location(folder, name))


def read_stored(
    spark: SparkSession, location: str, fallback_schema: str | None = None
) -> DataFrame:
    """Read the latest version of a versioned table, falling back to plain Parquet."""
    table = VersionedTable(spark, location, StructType())
    latest_version = table.version()
    if latest_version.number:
        return table.read(latest_version)
    return spark.read.load(location, "parquet", fallback_schema)


def extract_columns(
    spark: SparkSession,
    location: str,
    columns: Sequence[Column | str],
    condition: Column | str | None = None,
) -> DataFrame:
    """Select ``columns`` from a stored table, optionally filtered by ``condition``."""
    df = read_stored(spark, location)
    return (df if condition is None else df.filter(condition)).select(*columns)


def count_rows(spark: SparkSession, location: str) -> int:
    """Count the rows of :func:`read_stored` from Parquet footers; 0 if the table does not exist."""
    if not files.exists(spark, location):
        return 0
    # Counting reads no columns, and a placeholder schema also handles a folder with no files.
    return read_stored(spark, location, "unread string").count()


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite a plain Parquet table in place and read it back. Use for recomputable results."""
    files.require_safe_to_overwrite(df.sparkSession, location)
    df.write.parquet(location, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(location)


def overwrite_table(df: DataFrame, location: str) -> LoadCounts:
    """Atomically overwrite the table with ``df`` and return the deleted and inserted row counts.

    The new rows are written before the commit, so a failure leaves the old rows readable.
    """
    spark = df.sparkSession
    files.require_safe_to_overwrite(spark, location, *TABLE_SUBFOLDERS)
    deleted = count_rows(spark, location)
    table = VersionedTable(spark, location, df.schema)
    counts = LoadCounts(deleted, inserted=table.read(table.overwrite(df)).count())
    log.info("Loaded %s: %s", location, counts)
    return counts


def purge(spark: SparkSession, location: str) -> int:
    """Truncate a table, keeping its schema, and return the number of rows deleted."""
    return overwrite_table(read_stored(spark, location).limit(0), location).deleted


def create_counters_df(
    spark: SparkSession, records: Iterable[Mapping[str, int]], columns: Sequence[str]
) -> DataFrame:
    """Create a DataFrame of 64-bit integer columns from a job's counters."""
    schema = pa.schema([(column, pa.int64()) for column in columns])
    return spark.createDataFrame(pa.Table.from_pylist(list(records), schema))
