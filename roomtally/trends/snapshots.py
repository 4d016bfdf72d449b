"""Point-in-time queries on the feed, which retains history that listings table reloads discard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lag, lead, row_number, struct

from roomtally.functions.labels import neighbourhood
from roomtally.functions.parsing import parse_long, parse_month
from roomtally.functions.rates import mean_rate
from roomtally.operators.keyed import max_row_per_key
from roomtally.reports.booking_rates import rank_neighbourhoods
from roomtally.reports.scorecards import build_scorecard
from roomtally.schema import DELIVERY_ORDER

# A change in any of these columns starts a new version of a listing.
TRACKED_COLUMNS = ("host_id", "neighbourhood_cleansed", "room_type")


def compute_snapshot_metrics(feed: DataFrame) -> DataFrame:
    """Compute the summary metrics for each snapshot, using only that snapshot's records."""
    return build_scorecard(feed, "snapshot_no").select(
        "snapshot_no",
        "listing_rows",
        "available_rows",
        "instant_pct",
        "hosts",
        "large_hosts",
        "superhost_pct",
        "median_reviews",
    )


def listing_versions(feed: DataFrame) -> DataFrame:
    """Build each listing's SCD Type 2 history, with the snapshot range of each version.

    Within a snapshot, the latest delivery is used. Absence from a snapshot does not close a
    version.
    """
    latest_records = max_row_per_key(
        feed.dropna(subset="id"),
        ["id", "snapshot_no"],
        ["delivered_at", *TRACKED_COLUMNS],
    )
    listing_window = Window.partitionBy("id").orderBy("snapshot_no")
    state = struct(*TRACKED_COLUMNS)
    with_change_flag = latest_records.withColumn(
        "is_new", ~state.eqNullSafe(lag(state).over(listing_window))
    )
    return with_change_flag.filter("is_new").select(
        "id",
        row_number().over(listing_window).cast("bigint").alias("version_no"),
        *TRACKED_COLUMNS,
        col("snapshot_no").alias("from_snapshot"),
        lead("snapshot_no").over(listing_window).alias("to_snapshot"),
    )


def top_neighbourhoods_as_scraped(feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each month's most-booked neighbourhoods, using listing locations as of scrape time.

    Unlike the history-based ranking, this includes listings that later moved or were removed.
    Records are deduplicated to the latest valid one per listing and scrape date.
    """
    valid_records = feed.select(
        "id",
        "calendar_last_scraped",
        parse_month("calendar_last_scraped").alias("mois"),
        *DELIVERY_ORDER,
        parse_long("availability_30").alias("free_days"),
        neighbourhood(),
    ).dropna()
    latest_records = max_row_per_key(
        valid_records,
        ["id", "calendar_last_scraped", "mois"],
        [*DELIVERY_ORDER, "free_days", "quartier"],
    )
    monthly_rates = latest_records.groupBy("mois", "quartier").agg(
        count("*").alias("nombre_logements"),
        mean_rate("free_days", 30).alias("mean_rate_30_pct"),
    )
    return rank_neighbourhoods(monthly_rates, top_n)
