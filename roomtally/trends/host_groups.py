"""Analyze listing transfers between hosts and use them to identify multi-account operators."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, struct, when

from roomtally.functions.labels import is_present
from roomtally.operators.components import connected_components
from roomtally.operators.keyed import max_row_per_key
from roomtally.operators.skew import with_group_aggregates
from roomtally.reports.hosts import LARGE_HOST_THRESHOLD, listings_with_host, size_band
from roomtally.workspace import materialize


def find_linked_host_groups(
    feed: DataFrame, threshold: int = LARGE_HOST_THRESHOLD
) -> DataFrame:
    """Group hosts into connected components, linking hosts that have had the same listing.

    Return one row per host with its group id (the smallest host id in the group), the group's host
    and distinct listing counts, and whether the listing count exceeds ``threshold``.
    """
    records = listings_with_host(feed).filter(is_present("id")).select("id", "host_id")
    host_listings = materialize(records.distinct(), "holdings")
    # Link each host to the listing's smallest host id (its anchor) to avoid generating all pairs.
    with_anchor = with_group_aggregates(
        host_listings, "id", "host_id", F.min("host_id").alias("anchor")
    )
    edges = materialize(with_anchor.groupBy("host_id", "anchor").count(), "host-links")

    components = connected_components(edges, "host_id", "anchor")
    # Attribute each listing to its anchor host only, to avoid double counting.
    anchor_listing_count = when(edges.host_id == edges.anchor, col("count")).otherwise(
        0
    )
    members = (
        edges.groupBy("host_id")
        .agg(F.sum(anchor_listing_count).alias("listings"))
        .join(components.withColumnRenamed("node", "host_id"), "host_id", "left")
        .withColumn("group_id", coalesce("component", "host_id"))
    )
    groups = with_group_aggregates(
        members,
        "group_id",
        "host_id",
        count("*").alias("group_hosts"),
        F.sum("listings").alias("group_listings"),
    )
    is_large = (groups.group_listings > threshold).alias("is_large")
    return groups.select(
        "host_id", "group_id", "group_hosts", "group_listings", is_large
    )


def count_host_transfers(feed: DataFrame) -> DataFrame:
    """Count the listings that changed host in each snapshot, by old and new host size band.

    Within a snapshot, a listing belongs to the host in its latest delivery. The old host's size
    is taken from the last snapshot in which it had the listing.
    """
    records = listings_with_host(feed).filter(is_present("id"))
    latest_records = max_row_per_key(
        records, ["id", "snapshot_no"], ["delivered_at", "host_id"]
    )
    host_listings = materialize(latest_records.drop("delivered_at"), "holdings")
    with_host_key = host_listings.withColumn(
        "portfolio", struct("snapshot_no", "host_id")
    )
    with_host_size = with_group_aggregates(
        with_host_key, "portfolio", "id", count("*").alias("size")
    )
    listing_window = Window.partitionBy("id").orderBy("snapshot_no")
    transitions = with_host_size.withColumn("to_band", size_band(col("size"))).select(
        "snapshot_no",
        lag("to_band").over(listing_window).alias("from_band"),
        "to_band",
        (lag("host_id").over(listing_window) != col("host_id")).alias("changed_hands"),
    )
    transfers = transitions.filter("changed_hands").groupBy(
        "snapshot_no", "from_band", "to_band"
    )
    return transfers.agg(count("*").alias("listings"))
