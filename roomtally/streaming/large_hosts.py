"""Incrementally track the hosts that exceed the listing threshold within a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from roomtally.operators.keyed import LEAST_WINS
from roomtally.operators.ranking import top_n_per_group
from roomtally.operators.upsert import (
    MAX_BROADCAST_BYTES,
    get_pending_changes,
    read_candidate_rows,
    upsert,
    collect_key_stats,
)
from roomtally.reports.hosts import LARGE_HOST_THRESHOLD, listings_with_host
from roomtally.sources.versioned import SIGN_COLUMN, VersionedTable
from roomtally.workspace import cached

_HOST_KEY = ["snapshot_no", "host_id"]
_HOST_LISTING_KEY = [*_HOST_KEY, "id"]
_HOST_LISTINGS_SCHEMA = (
    "snapshot_no bigint, host_id string, id string, first_seen timestamp"
)
_METRIC_COLUMNS = ["distinct_listings", "crossed_at", "earliest"]
_LARGE_HOSTS_SCHEMA = """
    snapshot_no bigint, host_id string, distinct_listings bigint, crossed_at timestamp,
    earliest array<struct<first_seen: timestamp, id: string>>"""


def open_host_listings(spark: SparkSession, location: str) -> VersionedTable:
    """Open the table of first-seen timestamps per snapshot, host and listing."""
    return VersionedTable(
        spark, location, StructType.fromDDL(_HOST_LISTINGS_SCHEMA), col("snapshot_no")
    )


def open_large_hosts(spark: SparkSession, location: str) -> VersionedTable:
    """Open the table of large hosts per snapshot.

    ``earliest`` holds each host's first listings, up to the one that exceeded the threshold.
    """
    return VersionedTable(
        spark, location, StructType.fromDDL(_LARGE_HOSTS_SCHEMA), col("snapshot_no")
    )


def _hosts_above_threshold(
    changed_hosts: DataFrame, prior_listings: DataFrame, threshold: int
) -> DataFrame:
    """Return the changed hosts above ``threshold``, with their counts and ``earlier`` listings.

    Hosts already in the large hosts table use their stored count and earliest listings. For all
    other hosts, both are derived from ``prior_listings``.
    """
    prior_listings = prior_listings.groupBy(_HOST_KEY).agg(
        collect_list(struct("first_seen", "id")).alias("held")
    )
    listing_count = coalesce("distinct_listings", array_size("held"), lit(0)) + col(
        "added"
    )
    large_hosts_df = changed_hosts.join(prior_listings, _HOST_KEY, "left").filter(
        listing_count > threshold
    )
    earlier_listings = coalesce("earliest", "held").alias("earlier")
    return large_hosts_df.select(
        *_HOST_KEY, listing_count.alias("distinct_listings"), earlier_listings
    )


def threshold_crossings(
    large_hosts_df: DataFrame, listings: DataFrame, threshold: int
) -> DataFrame:
    """Add the delivery time at which each large host exceeded ``threshold`` listings.

    Each host's earliest listings are recomputed from its ``earlier`` column and the new or updated
    rows in ``listings``.
    """
    prior_listings = large_hosts_df.select(*_HOST_KEY, inline("earlier"))
    listings = prior_listings.unionByName(listings.select(prior_listings.columns))
    deduplicated = listings.groupBy(_HOST_LISTING_KEY).agg(
        F.min("first_seen").alias("first_seen")
    )
    sort_order = [asc("first_seen"), asc("id")]
    earliest_listings = top_n_per_group(
        deduplicated, _HOST_KEY, sort_order, threshold + 1, "place"
    )
    crossings = earliest_listings.groupBy(_HOST_KEY).agg(
        F.max("first_seen").alias("crossed_at"),
        sort_array(collect_list(struct("first_seen", "id"))).alias("earliest"),
    )
    # Every host has a match, but a left join can be optimized away when only host columns are read.
    return large_hosts_df.drop("earlier").join(crossings, _HOST_KEY, "left")


def refresh_large_hosts(
    large_hosts: VersionedTable, host_listings: VersionedTable, threshold: int
) -> None:
    """Recompute the hosts whose listings have changed since the last refresh.

    ``first_seen`` can only decrease, so an existing large host can be updated from its stored
    count, its stored earliest listings and the changes. Any other host had at most ``threshold``
    listings. Counts are computed first so that only the listings of large hosts need sorting.
    """
    base_version = large_hosts.version().widened(
        StructType.fromDDL(_LARGE_HOSTS_SCHEMA)
    )
    since_version, changes, commit_metadata = get_pending_changes(
        base_version, host_listings
    )
    if not changes.continued | changes.rewritten:
        return
    changed_listings = changes.rows.dropna(subset=_HOST_KEY)
    prior_version = since_version.without(changes.rewritten)
    count_deltas = changed_listings.groupBy(_HOST_KEY).agg(
        F.sum(SIGN_COLUMN).alias("added")
    )
    existing_hosts = (
        large_hosts.read(base_version, changes.continued)
        .drop("crossed_at")
        .hint("merge")
    )
    with cached(count_deltas.join(existing_hosts, _HOST_KEY, "left")) as changed_hosts:
        key_stats = (
            collect_key_stats(host_listings, changed_hosts, _HOST_KEY)
            if changes.continued
            else []
        )
        unmatched_hosts = changed_hosts.filter(isnull("distinct_listings"))
        prior_listings = read_candidate_rows(
            host_listings,
            prior_version,
            unmatched_hosts,
            _HOST_KEY,
            key_stats,
            only_matches=True,
        )
        with cached(
            _hosts_above_threshold(changed_hosts, prior_listings, threshold)
        ) as large_hosts_df:
            key_stats = collect_key_stats(large_hosts, large_hosts_df, _HOST_KEY)
            if sum(row.key_bytes for row in key_stats) <= MAX_BROADCAST_BYTES:
                changed_listings = changed_listings.join(
                    broadcast(large_hosts_df.select(_HOST_KEY)), _HOST_KEY
                )
            crossings = threshold_crossings(large_hosts_df, changed_listings, threshold)
            upsert(
                large_hosts,
                crossings,
                _HOST_KEY,
                _METRIC_COLUMNS,
                notes=commit_metadata,
                weights=key_stats,
            )


def large_hosts_writer(
    feed: DataFrame,
    host_listings: VersionedTable,
    large_hosts: VersionedTable,
    threshold: int = LARGE_HOST_THRESHOLD,
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch and refreshes the affected large hosts.

    A late-arriving record can move a listing's ``first_seen``, and therefore its host's
    ``crossed_at``, to an earlier time.
    """

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        upsert(host_listings, batch, _HOST_LISTING_KEY, ["first_seen"], LEAST_WINS)
        refresh_large_hosts(large_hosts, host_listings, threshold)

    listings = (
        listings_with_host(feed)
        .dropna(subset="id")
        .withColumnRenamed("delivered_at", "first_seen")
    )
    return listings.select(*_HOST_LISTING_KEY, "first_seen").writeStream.foreachBatch(
        write_batch
    )
