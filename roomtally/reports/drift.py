"""Data drift checks to run before an incoming snapshot replaces the current one.

A scraper that renames a category or omits a district still produces well-formed files, so these
errors can only be detected by comparing value distributions.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count_if,
    lit,
    nullif,
    rint,
    try_divide,
    when,
)

from roomtally.schema import AVAILABILITY_COLUMNS

MONITORED_COLUMNS = (
    "neighbourhood_cleansed",
    "property_type",
    "room_type",
    "host_is_superhost",
    "has_availability",
    "instant_bookable",
    AVAILABILITY_COLUMNS[30],
)


def _value_counts(
    baseline_df: DataFrame, incoming_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count rows per column and value in the baseline (``before``) and incoming (``after``) data."""
    # A zero-weight placeholder row keeps every column in the result when both inputs are empty.
    placeholder_df = baseline_df.sparkSession.range(1).select(
        *(lit("").alias(name) for name in columns)
    )
    tagged_dfs = [
        df.select(*columns, lit(before).alias("before"), lit(after).alias("after"))
        for df, before, after in (
            (baseline_df, 1, 0),
            (incoming_df, 0, 1),
            (placeholder_df, 0, 0),
        )
    ]
    combined_df = reduce(DataFrame.unionByName, tagged_dfs)
    unpivoted_df = combined_df.unpivot(
        ["before", "after"], list(columns), "column_name", "value"
    )
    return unpivoted_df.groupBy(
        "column_name", nullif("value", lit("")).alias("value")
    ).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))


def delivery_drift(
    baseline_df: DataFrame,
    incoming_df: DataFrame,
    columns: Sequence[str] = MONITORED_COLUMNS,
) -> DataFrame:
    """Count the added and removed values in each column and measure its distribution drift.

    ``drift_pct`` is the total variation distance: the percentage of incoming rows that would have
    to change value to match the baseline distribution. It is null if either snapshot is empty.
    Nulls and empty strings are treated as the same value.
    """
    counts_df = _value_counts(baseline_df, incoming_df, columns)
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("before").alias("loaded_rows"), F.sum("after").alias("delivered_rows")
    )
    # The totals are safe to broadcast: there is only one row per column.
    joined_df = counts_df.join(broadcast(totals_df), "column_name")
    share_increased = try_divide("after", "delivered_rows") > try_divide(
        "before", "loaded_rows"
    )
    share_before = try_divide(
        F.sum(when(share_increased, joined_df.before).otherwise(0)), "loaded_rows"
    )
    share_after = try_divide(
        F.sum(when(share_increased, joined_df.after).otherwise(0)), "delivered_rows"
    )
    return joined_df.groupBy(totals_df.columns).agg(
        count_if((joined_df.before == 0) & (joined_df.after > 0)).alias("new_values"),
        count_if((joined_df.before > 0) & (joined_df.after == 0)).alias("lost_values"),
        (rint((share_after - share_before) * 10_000) / 100).alias("drift_pct"),
    )
