"""Helpers for reading the feed as a stream and running streaming queries on a schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from roomtally.schema import LISTING_FEED_SCHEMA


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a file stream reader that includes every file regardless of modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_feed_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that arrive in ``folder`` as a stream of feed records."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(LISTING_FEED_SCHEMA)
        .parquet(folder)
    )


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume from ``checkpoint``, process all available data, then stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
