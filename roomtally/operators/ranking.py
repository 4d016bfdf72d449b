"""Row numbering, per group or across a whole table."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from roomtally.sources.tables import create_counters_df
from roomtally.workspace import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the new column ``rank_col``.

    For ``n`` up to 1000, Spark's window group limit keeps only ``n`` rows per group before the
    shuffle, so skewed groups add no cost. For larger ``n``, each partition is pre-filtered first.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_rank = F.row_number().over(
            Window.partitionBy(*keys, "_origin").orderBy(*order_by)
        )
        with_partition_id = df.withColumn("_origin", spark_partition_id())
        df = (
            with_partition_id.withColumn(rank_col, local_rank)
            .filter(col(rank_col) <= n)
            .drop("_origin")
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
    return top_df.withColumn(rank_col, col(rank_col).cast("bigint"))


def number_rows(df: DataFrame, order_by: Sequence[Column], rank_col: str) -> DataFrame:
    """Sort globally and add consecutive row numbers, starting at 1, as ``rank_col``.

    An unpartitioned window would run in a single task. Instead, the table is range-partitioned and
    each partition is offset by the row count of those before it. Ties are broken by source
    partition id, so that many equal rows can be spread across range partitions.
    """
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    sorted_df = checkpoint(
        with_partition_id.orderBy(*order_by, "_origin").drop("_origin")
    ).select(
        "*",
        spark_partition_id().alias("_range"),
        monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("_row"),
    )
    # Safe to collect: one row per shuffle partition, regardless of table size.
    partition_sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    offset_rows = [
        {"_range": partition_id, "_first": offset}
        for partition_id, offset in zip(
            partition_sizes, accumulate(partition_sizes.values(), initial=1)
        )
    ]
    offsets = create_counters_df(df.sparkSession, offset_rows, ["_range", "_first"])
    row_number = (col("_first") + col("_row")).alias(rank_col)
    return sorted_df.join(broadcast(offsets), "_range", "left").select(
        row_number, *df.columns
    )
