"""Host counts, portfolio sizes and market concentration.

``host_id`` can be heavily skewed, so every report starts with an aggregation that Spark can
partially compute before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from roomtally.functions.labels import is_present, is_set, is_truthy, neighbourhood
from roomtally.functions.parsing import parse_long
from roomtally.functions.rates import mean_rate, percentage
from roomtally.operators.aggregates import exact_median
from roomtally.sources.tables import create_counters_df

# Hosts with strictly more listings than this are classified as large.
LARGE_HOST_THRESHOLD = 100
# Maximum number of large host ids to broadcast for the name lookup.
MAX_BROADCAST_HOSTS = 200_000


def listings_with_host(listings: DataFrame) -> DataFrame:
    """Filter to listings that have a ``host_id``."""
    return listings.filter(is_present("host_id"))


def _is_superhost() -> Column:
    return bool_or(is_set("host_is_superhost")).alias("is_superhost")


def host_sizes(
    listings: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Count listings per group and host, setting ``is_superhost`` if any of them has the flag."""
    grouped = listings_with_host(listings).groupBy(*group_cols, "host_id")
    return grouped.agg(count("*").alias("listing_rows"), _is_superhost())


def _host_counts(threshold: int) -> list[Column]:
    return [
        count("*").alias("hosts"),
        count_if(col("listing_rows") > threshold).alias("large_hosts"),
        count_if("is_superhost").alias("superhosts"),
    ]


def _with_host_percentages(totals_df: DataFrame) -> DataFrame:
    return totals_df.select(
        "*",
        percentage(totals_df.large_hosts, totals_df.hosts).alias("large_pct"),
        percentage(totals_df.superhosts, totals_df.hosts).alias("superhost_pct"),
    )


def host_totals(
    listings: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: int = LARGE_HOST_THRESHOLD,
) -> DataFrame:
    """Compute host metrics per group.

    The metrics are ``hosts``, ``large_hosts``, ``superhosts``, ``large_pct`` and ``superhost_pct``.
    """
    return _with_host_percentages(
        host_sizes(listings, group_cols)
        .groupBy(*group_cols)
        .agg(*_host_counts(threshold))
    )


def distinct_host_count(listings: DataFrame) -> DataFrame:
    """Return the exact number of distinct hosts."""
    return listings_with_host(listings).agg(count_distinct("host_id").alias("count"))


def superhost_count(listings: DataFrame) -> DataFrame:
    """Count the hosts flagged as a superhost on at least one listing."""
    return distinct_host_count(listings.filter(is_set("host_is_superhost"))).toDF(
        "nb_hotes_superhost"
    )


def superhost_share(listings: DataFrame) -> DataFrame:
    """Compute the percentage of hosts that are superhosts."""
    return host_totals(listings).select(
        col("hosts").alias("total_hotes"),
        col("superhosts").alias("hotes_superhost"),
        col("superhost_pct").alias("pourcentage_superhost"),
    )


def _large_host_details(listings: DataFrame, threshold: int) -> DataFrame:
    first_listing = F.min(struct(isnull("id"), "id", "host_name", "host_url")).alias(
        "first"
    )
    listing_count = count("*").alias("annonces_dans_collection")
    return (
        listings_with_host(listings)
        .groupBy("host_id")
        .agg(first_listing, listing_count)
        .filter(col("annonces_dans_collection") > threshold)
        .select(
            "host_id", "first.host_name", "first.host_url", "annonces_dans_collection"
        )
    )


def large_hosts(
    listings: DataFrame, threshold: int = LARGE_HOST_THRESHOLD
) -> DataFrame:
    """Return the hosts with more than ``threshold`` listings, largest first.

    The name and URL are both taken from the host's listing with the smallest id.
    """
    details_df = _large_host_details(listings, threshold)
    return details_df.orderBy(desc("annonces_dans_collection"), "host_id")


def host_totals_and_large_hosts(
    listings: DataFrame, threshold: int = LARGE_HOST_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`host_totals` and unsorted :func:`large_hosts` from a shared per-host count.

    The count runs eagerly. Names and URLs are then aggregated only for the large hosts, unless
    there are too many to broadcast.
    """
    large_host_id = when(col("listing_rows") > threshold, col("host_id")).alias(
        "host_id"
    )
    # One row per large host, plus a single null-keyed row for all other hosts.
    counts_df = (
        host_sizes(listings).groupBy(large_host_id).agg(*_host_counts(threshold))
    )
    arrow_table = counts_df.limit(MAX_BROADCAST_HOSTS + 1).toArrow()
    if len(arrow_table) > MAX_BROADCAST_HOSTS:
        return host_totals(listings, threshold=threshold), _large_host_details(
            listings, threshold
        )
    spark = listings.sparkSession
    counts = arrow_table.drop_columns("host_id")
    totals = {name: sum(values) for name, values in counts.to_pydict().items()}
    large_host_ids_df = broadcast(
        spark.createDataFrame(arrow_table.select(["host_id"]))
    )
    details_df = _large_host_details(
        listings.join(large_host_ids_df, "host_id", "left_semi"), threshold
    )
    return (
        _with_host_percentages(create_counters_df(spark, [totals], list(totals))),
        details_df,
    )


def large_host_share(
    listings: DataFrame, threshold: int = LARGE_HOST_THRESHOLD
) -> DataFrame:
    """Compute the percentage of hosts with more than ``threshold`` listings."""
    return host_totals(listings, threshold=threshold).select(
        col("hosts").alias("total_hotes"),
        col("large_hosts").alias("hotes_plus_100"),
        col("large_pct").alias("pourcentage_hotes_plus_100"),
    )


def large_host_facets(
    listings: DataFrame, threshold: int = LARGE_HOST_THRESHOLD
) -> DataFrame:
    """Return the large hosts and their share of all hosts as a single nested row for dashboards.

    Only hosts above the threshold are collected into the array. If that is still too large for one
    row, use :func:`large_hosts` and :func:`large_host_share` to get the same data as flat tables.
    """
    listing_count = col("listing_rows")
    entries = collect_list(
        when(
            listing_count > threshold, struct(-listing_count, "host_id", listing_count)
        )
    )
    summary_df = host_sizes(listings).agg(
        sort_array(entries).alias("entries"), count("*").alias("total_hotes")
    )
    host_structs = transform(
        "entries",
        lambda entry: struct(
            entry.host_id.alias("host_id"),
            entry.listing_rows.alias("annonces_dans_collection"),
        ),
    )
    large_host_count = size("entries").cast("bigint")
    return summary_df.select(
        host_structs.alias("hotes"),
        "total_hotes",
        large_host_count.alias("hotes_plus_100"),
        percentage(large_host_count, summary_df.total_hotes).alias(
            "pourcentage_hotes_plus_100"
        ),
    )


def size_band(listing_count: Column) -> Column:
    """Bucket a host's listing count into a size band."""
    band = (
        when(listing_count == 1, "1")
        .when(listing_count <= 10, "2-10")
        .when(listing_count <= 100, "11-100")
    )
    return band.otherwise("101+")


def host_size_bands(listings: DataFrame) -> DataFrame:
    """Compute the distribution of hosts, superhosts and listings across host size bands."""
    listing_count = col("listing_rows")
    grouped = host_sizes(listings).groupBy(size_band(listing_count).alias("size_band"))
    bands_df = grouped.agg(
        count("*").alias("hosts"),
        F.sum(listing_count).alias("listing_rows"),
        count_if("is_superhost").alias("superhosts"),
    )
    all_bands_window = (
        Window.partitionBy()
    )  # At most four rows, so a single partition is safe.
    return bands_df.select(
        "*",
        percentage(bands_df.hosts, F.sum("hosts").over(all_bands_window)).alias(
            "hosts_pct"
        ),
        percentage(listing_count, F.sum(listing_count).over(all_bands_window)).alias(
            "listings_pct"
        ),
    )


def host_concentration_by_neighbourhood(
    listings: DataFrame, threshold: int = LARGE_HOST_THRESHOLD
) -> DataFrame:
    """Return each neighbourhood's top host and the share of its listings owned by large hosts.

    Hosts are classified as large by their listing count across all neighbourhoods.
    """
    listing_count = col("listing_rows")
    # The window runs on pre-aggregated rows (one per host and neighbourhood), not raw listings.
    is_large = F.sum(listing_count).over(Window.partitionBy("host_id")) > threshold
    host_sizes_df = host_sizes(listings, [neighbourhood()]).withColumn(
        "is_large", is_large
    )
    totals_df = host_sizes_df.groupBy("quartier").agg(
        F.sum(listing_count).alias("listing_rows"),
        count("*").alias("hosts"),
        F.sum(when(host_sizes_df.is_large, listing_count).otherwise(0)).alias(
            "large_host_rows"
        ),
        F.min(struct(-listing_count, "host_id", listing_count)).alias("leader"),
    )
    return totals_df.select(
        "quartier",
        "listing_rows",
        "hosts",
        "large_host_rows",
        percentage(totals_df.large_host_rows, listing_count).alias("large_host_pct"),
        col("leader.host_id").alias("top_host_id"),
        col("leader.listing_rows").alias("top_host_rows"),
    )


def host_profiles(listings: DataFrame) -> DataFrame:
    """Summarise each host's listings, neighbourhoods, superhost status, reviews and booking rate."""
    typed_df = listings_with_host(listings).withColumn(
        "availability_30", parse_long("availability_30")
    )
    portfolios_df = typed_df.groupBy("host_id").agg(
        count("*").alias("listing_rows"),
        count_distinct("id").alias("distinct_listings"),
        count_distinct(neighbourhood()).alias("neighbourhoods"),
        count_if(is_truthy("instant_bookable")).alias("instant_rows"),
        _is_superhost(),
        mean_rate("availability_30", 30).alias("mean_rate_30_pct"),
    )
    medians_df = exact_median(typed_df, parse_long("number_of_reviews"), ["host_id"])
    return portfolios_df.join(medians_df, "host_id", "left").select(
        "host_id",
        "listing_rows",
        "distinct_listings",
        "neighbourhoods",
        "instant_rows",
        "is_superhost",
        col("median").alias("median_reviews"),
        "mean_rate_30_pct",
    )
