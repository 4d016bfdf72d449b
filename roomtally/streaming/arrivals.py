"""Daily feed monitoring: counts of delivered records and of those usable for the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_if,
    date_from_unix_date,
    datediff,
    floor,
    unix_seconds,
    when,
    year,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType, StructType

from roomtally.functions.parsing import parse_date
from roomtally.history.calendars import has_calendar_key
from roomtally.schema import fields
from roomtally.sources.versioned import VersionedTable

STALE_AFTER_DAYS = 7
# Spark keeps one state store per shuffle partition. Counts are partially aggregated before the
# shuffle, so this many partitions are enough for the monitoring session at any feed size.
STATE_PARTITIONS = 4

_RECORD_CATEGORIES = ("keyless", "undated", "stale", "fresh")
_ARRIVALS_SCHEMA = StructType(
    fields(DateType(), "delivery_day")
    + fields(LongType(), "delivered", *_RECORD_CATEGORIES)
)
_SECONDS_PER_DAY = 86_400


def daily_arrivals(
    feed: DataFrame, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Count the records delivered per UTC day, by category, in a batch or streaming feed.

    A record is ``keyless`` if its id or scrape date is missing, ``undated`` if the scrape date
    cannot be parsed, ``stale`` if it was scraped more than ``stale_after_days`` before delivery,
    and ``fresh`` otherwise.
    """
    epoch_day = floor(unix_seconds("delivered_at") / _SECONDS_PER_DAY).cast("int")
    delivery_day = date_from_unix_date(epoch_day)
    age_days = datediff(delivery_day, parse_date("calendar_last_scraped"))
    category = (
        when(~has_calendar_key(), "keyless")
        .when(age_days <= stale_after_days, "fresh")
        .when(age_days > stale_after_days, "stale")
        .otherwise("undated")
    )
    records = feed.select(delivery_day.alias("delivery_day"), category.alias("kind"))
    return records.groupBy("delivery_day").agg(
        count("*").alias("delivered"),
        *(count_if(records.kind == name).alias(name) for name in _RECORD_CATEGORIES),
    )


def open_daily_arrivals(spark: SparkSession, location: str) -> VersionedTable:
    """Open the daily arrivals table at ``location``."""
    return VersionedTable(spark, location, _ARRIVALS_SCHEMA, year("delivery_day"))


def daily_arrivals_writer(feed: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Return a writer that overwrites ``table`` with all daily counts on each micro-batch.

    The running counts are kept in Spark's state store, which holds one row per day.
    """
    writer = daily_arrivals(feed).writeStream.outputMode("complete")
    return writer.foreachBatch(
        lambda daily_counts, _batch_id: table.overwrite(daily_counts)
    )
