"""Maintain the latest row per listing with streaming upserts instead of full reloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from roomtally.operators.keyed import GREATEST_WINS
from roomtally.operators.upsert import upsert
from roomtally.schema import DELIVERY_ORDER, LISTING_FEED_SCHEMA
from roomtally.sources.versioned import VersionedTable

# Columns stored per listing. The current row is the greatest by these columns, compared in order.
CURRENT_COLUMNS = (
    *DELIVERY_ORDER,
    "calendar_last_scraped",
    "host_id",
    "neighbourhood_cleansed",
    "room_type",
    "availability_30",
    "number_of_reviews",
)


def open_current_listings(spark: SparkSession, location: str) -> VersionedTable:
    """Open the current listings table at ``location``."""
    schema = StructType(
        [LISTING_FEED_SCHEMA[name] for name in ("id", *CURRENT_COLUMNS)]
    )
    return VersionedTable(spark, location, schema)


def current_listings_writer(feed: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Return a writer that upserts the latest record for each id.

    Listings missing from later snapshots are not deleted.
    """

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        upsert(table, batch, ["id"], CURRENT_COLUMNS, GREATEST_WINS)

    return (
        feed.select("id", *CURRENT_COLUMNS)
        .dropna(subset="id")
        .writeStream.foreachBatch(write_batch)
    )
