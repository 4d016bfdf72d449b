"""Replay stored deliveries through a streaming job to rebuild its tables or test it.

A feed replay simulates two scheduled runs. The first processes half of the deliveries in a few
micro-batches and stops. The second starts a new query that resumes from the checkpoint and
processes the rest.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    lit,
    percentile_approx,
    pmod,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from roomtally.sources.archive import unpack_files
from roomtally.sources.files import list_child_names
from roomtally.streaming.feed import run_until_caught_up, read_feed_stream
from roomtally.streaming.landing import landing_writer
from roomtally.workspace import new_temp_path

BATCHES_PER_RUN = 2
# Each row group is read by a single task, and at the default size holds millions of feed records.
_ROW_GROUP_BYTES = 2 << 20


def _files_per_batch(new_file_count: int) -> int:
    return max(1, math.ceil(new_file_count / BATCHES_PER_RUN))


def replay_feed(
    feed: DataFrame, writer_factory: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Stream a stored feed, earlier deliveries first, into the writer from ``writer_factory``.

    ``feed`` must contain ``delivered_at`` and the columns that the job reads.
    """
    spark = feed.sparkSession
    source_dir = new_temp_path(spark, "feed")
    checkpoint = new_temp_path(spark, "progress")
    delivery_time = unix_seconds("delivered_at")
    row_count, median_time = feed.agg(
        count("*"), percentile_approx(delivery_time, 0.5, 100)
    ).first()
    rows_per_file = math.ceil(row_count / (2 * BATCHES_PER_RUN))
    prev_file_count = 0
    for predicate in (
        delivery_time < lit(median_time),
        delivery_time >= lit(median_time),
    ):
        writer = feed.filter(predicate).write.option("maxRecordsPerFile", rows_per_file)
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            source_dir, mode="append"
        )
        file_count = sum(
            name.endswith(".parquet") for name in list_child_names(spark, source_dir)
        )
        stream = read_feed_stream(
            spark, source_dir, _files_per_batch(file_count - prev_file_count)
        )
        run_until_caught_up(writer_factory(stream), checkpoint)
        prev_file_count = file_count


def replay_drop_folder(archive: DataFrame, landing_table: str) -> None:
    """Unpack an archived drop folder in three hash buckets, resuming the stream after each."""
    spark = archive.sparkSession
    folder = new_temp_path(spark, "drop")
    checkpoint = new_temp_path(spark, "progress")
    bucket = pmod(xxhash64("file_path"), lit(3))
    writer = landing_writer(spark, folder, landing_table)
    for bucket_id in range(3):
        unpack_files(archive.filter(bucket == bucket_id), folder)
        run_until_caught_up(writer, checkpoint)
