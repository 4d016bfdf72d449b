"""Watch the drop folder and append each new CSV file to a landing table exactly once."""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructType

from roomtally.schema import LISTING_COLUMNS, fields
from roomtally.sources.arriving_files import stream_new_files
from roomtally.sources.csv_reader import SOURCE_FILE, read_records
from roomtally.sources.dialect import CsvDialect
from roomtally.sources.drop_folder import SNAPSHOT_FILE_PATTERN
from roomtally.sources.storage import FileInfo

LANDING_SCHEMA = StructType(fields(StringType(), SOURCE_FILE, *LISTING_COLUMNS))


def landing_writer(
    spark: SparkSession,
    folder: str,
    table: str,
    dialect: CsvDialect = CsvDialect(),
    files_per_batch: int = 10_000,
) -> DataStreamWriter:
    """Return a writer that ingests new ``*.csv`` files in ``folder`` (non-recursively).

    The stream carries only file names and sizes; contents are read in blocks and parsed as in a
    batch snapshot load. Each batch of ``files_per_batch`` files overwrites its own table partition,
    so retries are idempotent. Files must appear atomically: upload under a temporary name, then
    rename.
    """
    column_mapping = {name: name for name in LISTING_COLUMNS}

    def write_batch(new_files: DataFrame, _batch_id: int) -> None:
        for batch_no, rows in groupby(sorted(new_files.collect()), lambda row: row.lot):
            records = read_records(
                spark, [FileInfo(*row[1:]) for row in rows], column_mapping, dialect
            )
            records.write.parquet(f"{table}/batch_no={batch_no}", mode="overwrite")

    new_files = stream_new_files(
        spark, folder, SNAPSHOT_FILE_PATTERN, f"{table}/_arrivals", files_per_batch
    )
    return new_files.writeStream.foreachBatch(write_batch)


def read_landing(spark: SparkSession, table: str) -> DataFrame:
    """Read the landing table, with the source file name as the first column."""
    return spark.read.schema(LANDING_SCHEMA).parquet(table).select(LANDING_SCHEMA.names)
