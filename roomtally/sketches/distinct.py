"""Approximate distinct counts of hosts and listings using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from roomtally.functions.labels import neighbourhood
from roomtally.functions.parsing import parse_month
from roomtally.reports.hosts import listings_with_host

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def _estimate_cardinality(sketch: Column) -> Column:
    # The estimate of an unmerged sketch depends on insertion order. A self-union makes it depend
    # only on the values, regardless of input partitioning or duplicates.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_distinct_hosts(
    feed: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate distinct hosts per snapshot and neighbourhood; a null neighbourhood is the total."""
    by_neighbourhood = listings_with_host(feed).groupBy("snapshot_no", neighbourhood())
    sketches = by_neighbourhood.agg(
        count("*").alias("rows"), hll_sketch_agg("host_id", precision).alias("hosts")
    )
    group_keys = ["snapshot_no", "quartier"]
    return sketches.groupingSets([group_keys, ["snapshot_no"]], *group_keys).agg(
        F.sum("rows").alias("listing_rows"),
        _estimate_cardinality(hll_union_agg("hosts")).alias("approx_hosts"),
    )


def monthly_listing_sketches(
    calendars: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Return the row count and an HLL sketch of listing IDs for each month of history."""
    listing_months = calendars.select(
        "listing_id", parse_month("calendar_last_scraped").alias("mois")
    )
    by_month = listing_months.dropna().groupBy("mois")
    return by_month.agg(
        count("*").alias("history_rows"),
        hll_sketch_agg("listing_id", precision).alias("listings"),
    )


def approx_listings_seen(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct listings per month and trailing 12 months from the monthly sketches."""
    exploded = monthly_sketches.withColumn("age", explode(sequence(lit(0), lit(11))))
    is_current_month = exploded.age == 0
    rolling_counts = exploded.groupBy(add_months("mois", "age").alias("mois")).agg(
        F.sum(when(is_current_month, exploded.history_rows)).alias("history_rows"),
        F.max(when(is_current_month, _estimate_cardinality(exploded.listings))).alias(
            "approx_month"
        ),
        _estimate_cardinality(hll_union_agg("listings")).alias("approx_year"),
    )
    return rolling_counts.dropna(subset="history_rows")
