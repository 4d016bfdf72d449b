"""Listing churn and retention, and superhost status transitions.

Each listing or host is first reduced to one row per snapshot, so window partition sizes are
bounded by the number of snapshots, regardless of how many records a listing or host has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from roomtally.functions.rates import percentage
from roomtally.reports.hosts import host_sizes, listings_with_host

ABSENT = "absent"


def _sum_if(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def _get_snapshot_sequence(feed: DataFrame) -> DataFrame:
    """Return one row per snapshot in the feed, with its ``predecessor`` and ``successor``."""
    snapshot_window = Window.orderBy("snapshot_no")
    snapshots = feed.select("snapshot_no").distinct()
    return snapshots.select(
        "snapshot_no",
        lag("snapshot_no").over(snapshot_window).alias("predecessor"),
        lead("snapshot_no").over(snapshot_window).alias("successor"),
    )


def snapshot_churn(feed: DataFrame) -> DataFrame:
    """Count the distinct retained, new, returning and removed listings in each snapshot."""
    listing_snapshots = feed.select("id", "snapshot_no").distinct()
    last_seen = lag("snapshot_no").over(Window.partitionBy("id").orderBy("snapshot_no"))
    grouped = listing_snapshots.withColumn("last_seen", last_seen).groupBy(
        "snapshot_no", "last_seen"
    )
    # Null ids are kept but not counted, so a snapshot with only null ids still gets a result row.
    counts = grouped.agg(count("id").alias("count")).join(
        _get_snapshot_sequence(feed), "snapshot_no"
    )
    churn = counts.groupBy("snapshot_no").agg(
        F.sum("count").alias("listed"),
        _sum_if(counts.last_seen == counts.predecessor).alias("kept"),
        _sum_if(counts.last_seen.isNull()).alias("added"),
        _sum_if(counts.last_seen < counts.predecessor).alias("returned"),
    )
    prev_listing_count = lag("listed", default=0).over(Window.orderBy("snapshot_no"))
    return churn.withColumn("removed", prev_listing_count - churn.kept)


def listing_retention(feed: DataFrame) -> DataFrame:
    """Compute listing retention per snapshot for each first-snapshot cohort, including zeros."""
    listing_snapshots = feed.dropna(subset="id").select("id", "snapshot_no").distinct()
    first_snapshot = F.min("snapshot_no").over(Window.partitionBy("id"))
    with_cohort = listing_snapshots.withColumn("first_snapshot", first_snapshot)
    cohort_counts = with_cohort.groupBy("first_snapshot", "snapshot_no").count()
    counts_by_snapshot = map_from_entries(
        collect_list(struct("snapshot_no", "count"))
    ).alias("counts")
    all_snapshots = feed.select(collect_set("snapshot_no")).scalar()
    cohorts = (
        cohort_counts.groupBy("first_snapshot")
        .agg(counts_by_snapshot)
        .withColumn("all", all_snapshots)
    )
    retention = (
        cohorts.withColumn("snapshot_no", explode("all"))
        .filter(col("snapshot_no") >= col("first_snapshot"))
        .withColumn(
            "listings", coalesce(try_element_at("counts", "snapshot_no"), lit(0))
        )
        .drop("counts", "all")
    )
    cohort_size = F.max("listings").over(Window.partitionBy("first_snapshot"))
    return retention.withColumn(
        "retained_pct", percentage(retention.listings, cohort_size)
    )


def _transition_struct(
    snapshot: Column, from_status: Column, to_status: Column
) -> Column:
    return struct(
        snapshot.alias("snapshot_no"),
        from_status.alias("from_status"),
        to_status.alias("to_status"),
    )


def superhost_transitions(feed: DataFrame) -> DataFrame:
    """Count host transitions between ``superhost``, ``other`` and ``absent`` per snapshot."""
    status = when(col("is_superhost"), "superhost").otherwise("other")
    host_window = Window.partitionBy("host_id").orderBy("snapshot_no")
    host_statuses = host_sizes(feed, ["snapshot_no"]).select(
        "snapshot_no",
        status.alias("status"),
        lag(status).over(host_window).alias("last_status"),
        lag("snapshot_no").over(host_window).alias("last_seen"),
        lead("snapshot_no").over(host_window).alias("next_seen"),
    )
    snapshot_sequence = _get_snapshot_sequence(listings_with_host(feed))
    counts = (
        host_statuses.groupBy(host_statuses.columns)
        .count()
        .join(snapshot_sequence, "snapshot_no")
    )

    prev_status = when(
        counts.last_seen == counts.predecessor, counts.last_status
    ).otherwise(ABSENT)
    transition_to_current = _transition_struct(
        counts.snapshot_no, prev_status, counts.status
    )
    transition_to_absent = _transition_struct(
        counts.successor, counts.status, lit(ABSENT)
    )
    transitions = array(
        when(counts.predecessor.isNotNull(), transition_to_current),
        when(~counts.next_seen.eqNullSafe(counts.successor), transition_to_absent),
    )
    return (
        counts.select(inline(array_compact(transitions)), "count")
        .groupBy("snapshot_no", "from_status", "to_status")
        .agg(F.sum("count").alias("hosts"))
    )
