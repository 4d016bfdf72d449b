"""Exact medians, quantiles and shares of a total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile

from roomtally.functions.rates import percentage


def histogram(df: DataFrame, value: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``frequency`` of each non-null ``value`` in each group."""
    values = df.select(*keys, value.alias("value")).dropna(subset="value")
    return values.groupBy(*keys, "value").agg(F.count("*").alias("frequency"))


def histogram_quantiles(probabilities: float | list[float]) -> Column:
    """Return an aggregate for exact, linearly interpolated quantiles of a :func:`histogram`."""
    return percentile("value", probabilities, col("frequency"))


def exact_median(df: DataFrame, value: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` and exact ``median`` of each group's non-null values.

    Rows are pre-aggregated by value in parallel, so the final aggregation sees only a group's
    distinct values. For low-cardinality columns such as review counts, this scales to any group size.
    """
    count = coalesce(F.sum("frequency"), lit(0)).alias("count")
    grouped = histogram(df, value, keys).groupBy(*keys)
    return grouped.agg(count, histogram_quantiles(0.5).alias("median"))


def share_of_total(grouped_df: DataFrame, count_col: str) -> Column:
    """Return each group's ``count_col`` as a percentage of its sum over ``grouped_df``."""
    return percentage(col(count_col), grouped_df.select(F.sum(count_col)).scalar())
