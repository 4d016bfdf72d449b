"""Approximate review quantiles and heavy-hitter hosts in the listing feed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from roomtally.functions.labels import host_category
from roomtally.functions.parsing import parse_long
from roomtally.reports.hosts import listings_with_host

REVIEW_QUANTILES = {"reviews_p50": 0.5, "reviews_p90": 0.9, "reviews_p99": 0.99}

# A frequent-items sketch with m counters over n rows overcounts by at most this factor * n / m.
_OVERCOUNT_FACTOR = 3.5
# Number of per-task sketches combined in each partial merge, before the final merge.
_MERGE_FAN_IN = 1024


def approx_review_quantiles(feed: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median and upper quantiles of review counts per snapshot and host category.

    Each estimate is a value from the group, with a relative rank error of at most ``rank_error``.
    """
    review_counts = feed.select(
        "snapshot_no",
        host_category().alias("categorie_hote"),
        parse_long("number_of_reviews").alias("reviews"),
    ).dropna()
    accuracy = math.ceil(1 / rank_error)
    group_stats = review_counts.groupBy("snapshot_no", "categorie_hote").agg(
        count("*").alias("nombre_logements"),
        percentile_approx("reviews", list(REVIEW_QUANTILES.values()), accuracy).alias(
            "found"
        ),
    )
    quantile_columns = {
        name: group_stats.found[index] for index, name in enumerate(REVIEW_QUANTILES)
    }
    return group_stats.withColumns(quantile_columns).drop("found")


def approx_dominant_hosts(
    feed: DataFrame, min_share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find hosts with at least ``min_share`` of all records in a single pass, without sorting.

    Counts are upper bounds that overestimate by at most ``error`` times the total record count.
    There are no false negatives, and no host with a share below ``min_share - error`` is returned.
    """
    if not 0 < error < min_share:
        raise ValueError("The error must be positive and smaller than the share")
    max_hosts = math.ceil(1 / (min_share - error))
    num_counters = lit(max(math.ceil(_OVERCOUNT_FACTOR / error), max_hosts))
    partition_groups = listings_with_host(feed).groupBy(
        floor(spark_partition_id() / _MERGE_FAN_IN)
    )
    partial_sketches = partition_groups.agg(
        count("*").alias("rows"),
        call_function("approx_top_k_accumulate", col("host_id"), num_counters).alias(
            "sketch"
        ),
    )
    # Group by a constant: a global aggregate would try to combine zero sketches on empty input.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("rows"),
        call_function(
            "approx_top_k_combine", partial_sketches.sketch, num_counters
        ).alias("sketch"),
    )
    top_hosts = call_function("approx_top_k_estimate", merged.sketch, lit(max_hosts))
    return (
        merged.select("rows", inline(top_hosts))
        .filter(col("count") / col("rows") >= min_share)
        .select(col("item").alias("host_id"), col("count").alias("approx_rows"))
    )
