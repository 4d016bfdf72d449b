"""Summary metrics by market segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    get,
    grouping_id,
    lit,
    struct,
    when,
)

from roomtally.functions.labels import is_present, neighbourhood, or_unknown
from roomtally.functions.parsing import parse_long
from roomtally.functions.rates import mean_rate
from roomtally.operators.aggregates import exact_median, histogram, histogram_quantiles
from roomtally.reports.hosts import host_totals
from roomtally.reports.listings import listing_totals

# Aggregation levels of the neighbourhood and room type cube, indexed by grouping id.
_GRAINS = ("both", "quartier", "room_type", "total")


def build_scorecard(
    listings: DataFrame, group_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute listing totals, host totals and ``median_reviews`` by a non-null ``group_col``.

    Each of the three aggregations reads only the columns it needs and is reduced to one row per
    key before the join.
    """
    medians_df = exact_median(listings, parse_long("number_of_reviews"), [group_col])
    host_totals_df = host_totals(listings, [group_col])
    return (
        listing_totals(listings, [group_col], *extra_aggs)
        .join(host_totals_df, group_col, "left")
        .fillna(0, host_totals_df.drop(group_col).columns)
        .join(
            medians_df.select(group_col, col("median").alias("median_reviews")),
            group_col,
            "left",
        )
    )


def neighbourhood_scorecard(listings: DataFrame) -> DataFrame:
    """Compute the standard listing, host, review and booking metrics for each neighbourhood."""
    enriched_df = listings.select(
        "*", neighbourhood(), parse_long("availability_30").alias("free_days")
    )
    scorecard_df = build_scorecard(
        enriched_df, "quartier", mean_rate("free_days", 30).alias("mean_rate_30_pct")
    )
    return scorecard_df.select(
        "quartier",
        "listing_rows",
        "available_rows",
        "instant_pct",
        "hosts",
        "superhost_pct",
        "median_reviews",
        "mean_rate_30_pct",
    )


def _market_cube(df: DataFrame, *aggs: Column) -> DataFrame:
    """Aggregate at all four cube levels, packing the keys into a struct for null-safe joins."""
    grain = get(lit(list(_GRAINS)), grouping_id().cast("int")).alias("grain")
    key_cols = ("grain", "quartier", "room_type")
    cube_df = df.cube("quartier", "room_type").agg(grain, *aggs)
    return cube_df.withColumn("cell", struct(*key_cols)).drop(*key_cols)


def market_subtotals(listings: DataFrame) -> DataFrame:
    """Aggregate listings, hosts and median reviews by neighbourhood and room type, with subtotals.

    Distinct counts and medians are non-additive, so every level is precomputed for dashboards.
    """
    enriched_df = listings.withColumns(
        {"quartier": neighbourhood(), "room_type": or_unknown("room_type")}
    )
    per_host_df = enriched_df.groupBy("quartier", "room_type", "host_id").count()
    counts_df = _market_cube(
        per_host_df,
        F.sum("count").alias("listing_rows"),
        count_distinct(when(is_present("host_id"), col("host_id"))).alias("hosts"),
    )
    review_histogram_df = histogram(
        enriched_df, parse_long("number_of_reviews"), ["quartier", "room_type"]
    )
    medians_df = _market_cube(
        review_histogram_df, histogram_quantiles(0.5).alias("median_reviews")
    )
    joined_df = counts_df.join(medians_df, "cell", "left")
    return joined_df.select("cell.*", "listing_rows", "hosts", "median_reviews")
