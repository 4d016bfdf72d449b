"""Operators for heavily skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_set,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# A hot key is split into at most SALT_BUCKETS buckets. Rows are replicated in slices of at most
# COPIES_PER_SLICE copies.
SALT_BUCKETS = 4096
COPIES_PER_SLICE = 1024


def with_group_aggregates(
    df: DataFrame, key: str, salt_col: str, *aggregates: Column
) -> DataFrame:
    """Add the ``aggregates`` of each non-null ``key`` to its rows, like a window over the key.

    A window sends a whole group to one task. Instead, rows are salted by a hash of ``salt_col``,
    which should vary within a group, and the group's aggregates are replicated to each salt in use.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(salt_col), lit(SALT_BUCKETS)))
    aggregated = salted.groupBy(key).agg(
        *aggregates, collect_set("_salt").alias("_salt")
    )
    per_salt = aggregated.withColumn("_salt", explode("_salt"))
    return salted.join(per_salt, [key, "_salt"]).drop("_salt")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its positive ``count_col`` value, then drop that column.

    This restores rows that were pre-aggregated before a join. The first slice of copies is exploded
    in place. Only the remaining slices are shuffled, so no single task has to produce every copy.
    """
    count = col(count_col)
    remaining_counts = sequence(
        count - COPIES_PER_SLICE, lit(1), lit(-COPIES_PER_SLICE)
    )
    extra_slices = df.filter(count > COPIES_PER_SLICE).withColumn(
        count_col, explode(remaining_counts)
    )
    slices = df.unionByName(extra_slices.repartition(*df.columns))
    slice_size = least(count, lit(COPIES_PER_SLICE)).cast("int")
    return slices.withColumn(count_col, explode(array_repeat(lit(0), slice_size))).drop(
        count_col
    )
