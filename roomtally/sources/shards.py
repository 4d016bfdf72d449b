"""Listings hash-partitioned by id, so that a lookup by id reads a single shard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from roomtally.sources.files import require_safe_to_overwrite

SHARD_COLUMN = "shard"


def shard_for_id(listing_id: Column | str, shards: int) -> Column:
    """Return the shard, from 0 to ``shards - 1``, of a string id. All nulls share one shard."""
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}")
    return pmod(xxhash64(listing_id), lit(shards))


def write_sharded(listings_df: DataFrame, location: str, shards: int) -> DataFrame:
    """Overwrite the table with ``listings_df``, partitioned by shard, and read it back.

    There is no shuffle: each task writes a file per shard, so skewed ids do not slow the write.
    The shard count is stored in the ``id`` column's metadata for :func:`find_listing`.
    """
    require_safe_to_overwrite(listings_df.sparkSession, location)
    df = listings_df.withMetadata("id", {"shards": shards})
    writer = df.withColumn(SHARD_COLUMN, shard_for_id("id", shards)).write.partitionBy(
        SHARD_COLUMN
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        location, mode="overwrite"
    )
    schema = StructType([*df.schema, StructField(SHARD_COLUMN, LongType())])
    return listings_df.sparkSession.read.schema(schema).parquet(location)


def find_listing(
    spark: SparkSession, location: str, listing_id: str | None
) -> DataFrame:
    """Return the rows for one id, using partition pruning to read only its shard."""
    df = spark.read.parquet(location)
    lookup_id = lit(listing_id).cast("string")
    shard = shard_for_id(lookup_id, df.schema["id"].metadata["shards"])
    return df.filter(
        (col(SHARD_COLUMN) == shard) & col("id").eqNullSafe(lookup_id)
    ).drop(SHARD_COLUMN)
