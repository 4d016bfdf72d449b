"""Summary report that answers the nine standard questions about a snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    inline,
    lit,
    struct,
    to_json,
)

from roomtally.reports.hosts import host_totals_and_large_hosts
from roomtally.reports.listings import listing_totals, sample_listing
from roomtally.reports.reviews import most_reviewed_listings
from roomtally.sources.files import require_safe_to_overwrite

QUESTIONS = {
    1: "What does a listing look like?",
    2: "How many listings are there?",
    3: "How many listings have availability?",
    4: "How many listings has each property type?",
    5: "Which five listings have the most reviews?",
    6: "How many different hosts are there?",
    7: "How many listings are instantly bookable, and what share is that?",
    8: "Which hosts have more than 100 listings, and what share of hosts are they?",
    9: "How many superhosts are there, and what share of hosts are they?",
}


def _metric_row(
    question_id: int,
    measure: str,
    value_col: str,
    item_col: str | None = None,
    shown: tuple[str, ...] = (),
) -> Column:
    """Build the struct for one report row.

    ``detail`` holds the ``shown`` columns as JSON, or the question text if none are given.
    """
    return struct(
        lit(question_id).cast("bigint").alias("question"),
        lit(measure).alias("measure"),
        (col(item_col) if item_col else lit(None).cast("string")).alias("item"),
        col(value_col).cast("double").alias("value"),
        (to_json(struct(*shown)) if shown else lit(QUESTIONS[question_id])).alias(
            "detail"
        ),
    )


def _explode_metrics(df: DataFrame, *metrics: Column) -> DataFrame:
    return df.select(inline(array(*metrics)))


def answer_questions(listings: DataFrame) -> DataFrame:
    """Return one row per metric (question, measure, item, value, detail), sorted by question."""
    sample_df = sample_listing(listings).select(
        struct("*").alias("listing"), lit(1).alias("one")
    )
    # Collect the sample separately so it reads one file; inside the union it would open them all.
    sample_table = _explode_metrics(
        sample_df, _metric_row(1, "shown", "one", shown=("listing.*",))
    ).toArrow()
    host_totals_df, large_hosts_df = host_totals_and_large_hosts(listings)
    metric_dfs = [
        _explode_metrics(
            listing_totals(listings),
            _metric_row(2, "listings", "listing_rows"),
            _metric_row(3, "available", "available_rows"),
            _metric_row(7, "instant", "instant_rows"),
            _metric_row(7, "instant_pct", "instant_pct"),
        ),
        _explode_metrics(
            listings.groupBy("property_type").count(),
            _metric_row(4, "listings", "count", "property_type"),
        ),
        _explode_metrics(
            most_reviewed_listings(listings),
            _metric_row(
                5, "reviews", "number_of_reviews_int", "id", ("name", "listing_url")
            ),
        ),
        _explode_metrics(
            large_hosts_df.withColumnRenamed("annonces_dans_collection", "size"),
            _metric_row(8, "listings", "size", "host_id", ("host_name", "host_url")),
        ),
        _explode_metrics(
            host_totals_df,
            _metric_row(6, "hosts", "hosts"),
            _metric_row(8, "large_hosts", "large_hosts"),
            _metric_row(8, "large_pct", "large_pct"),
            _metric_row(9, "superhosts", "superhosts"),
            _metric_row(9, "superhost_pct", "superhost_pct"),
        ),
    ]
    report_df = listings.sparkSession.createDataFrame(sample_table)
    for metric_df in metric_dfs:
        report_df = report_df.unionByName(metric_df)
    return sort_by_question(report_df)


def sort_by_question(report_df: DataFrame) -> DataFrame:
    """Sort a report by question, measure and descending value, breaking ties by item."""
    return report_df.orderBy(
        "question", "measure", desc("value"), asc_nulls_last("item")
    )


def write_question_report(listings: DataFrame, location: str) -> DataFrame:
    """Overwrite ``location`` with the report as JSON Lines, one per metric, and read it back."""
    require_safe_to_overwrite(listings.sparkSession, location)
    report_df = answer_questions(listings)
    report_df.write.json(location, mode="overwrite", ignoreNullFields=False)
    return sort_by_question(listings.sparkSession.read.json(location, report_df.schema))
