"""Test reports, timelines and trends on small datasets against hand-computed results."""

from collections import Counter
from datetime import UTC, date, datetime

from roomtally.history import calendars, timelines
from roomtally.reports import booking_rates, hosts, scorecards
from roomtally.trends import host_groups, snapshots, turnover
from tests.support import bag, create_input_df, rows

COLUMN_ALIASES = {
    "host": "host_id",
    "place": "neighbourhood_cleansed",
    "room": "room_type",
    "day": "calendar_last_scraped",
    "free": "availability_30",
    "free_year": "availability_365",
    "reviews": "number_of_reviews",
    "super": "host_is_superhost",
    "instant": "instant_bookable",
    "open": "has_availability",
    "no": "snapshot_no",
}


def create_example_df(spark, table_name, columns, *records):
    """Create an input DataFrame from tuples and space-separated column names or aliases.

    The optional ``hour`` column sets the hour of the ``delivered_at`` timestamp.
    """
    column_names = [COLUMN_ALIASES.get(column, column) for column in columns.split()]
    row_dicts = [dict(zip(column_names, record)) for record in records]
    timestamps = [
        datetime(2025, 1, 1, record.get("hour", 0), tzinfo=UTC) for record in row_dicts
    ]
    return create_input_df(
        spark,
        table_name,
        [r | {"delivered_at": ts} for r, ts in zip(row_dicts, timestamps)],
    )


def assert_rows_equal(actual_df, *expected_rows):
    assert bag(actual_df) == Counter(expected_rows)


def test_host_concentration_uses_total_listing_count_and_breaks_ties_by_smallest_id(
    spark,
):
    large_host_rows = [("big", "A")] * 99 + [("big", None)] * 2
    small_host_rows = [("9", None)] * 2 + [("10", None)] * 2 + [("just 100", "A")] * 100
    listings_df = create_example_df(
        spark,
        "listings",
        "host place",
        *large_host_rows,
        *small_host_rows,
        ("", "A"),
        (None, "B"),
    )
    assert_rows_equal(
        hosts.host_concentration_by_neighbourhood(listings_df),
        ("A", 199, 2, 99, 49.75, "just 100", 100),
        ("inconnu", 6, 3, 2, 33.33, "10", 2),
    )


SAMPLE_LISTINGS = (
    "id host place room super instant open reviews free",
    ("1", "a", "A", "Flat", "t", "Yes", "t", "1", "10"),
    ("1", "a", None, "Flat", "f", " t", "T", "4", "29"),
    (None, "a", "inconnu", None, None, "1", "t", "4.0", "n/a"),
    ("2", "b", "A", "Flat", "T", "f", "t", None, None),
    ("3", "", "B", "Room", "t", None, None, "10", "45"),
)


def test_host_profiles(spark):
    assert_rows_equal(
        hosts.host_profiles(create_example_df(spark, "listings", *SAMPLE_LISTINGS)),
        ("a", 3, 1, 2, 2, True, 2.5, 35.0),
        ("b", 1, 1, 1, 0, False, None, None),
    )


def test_scorecard_counts_superhost_only_in_neighbourhoods_where_flagged(spark):
    null_metrics_row = ("4", None, "C")
    assert_rows_equal(
        scorecards.neighbourhood_scorecard(
            create_example_df(spark, "listings", *SAMPLE_LISTINGS, null_metrics_row)
        ),
        ("A", 2, 2, 50.0, 2, 50.0, 1.0, 66.67),
        ("inconnu", 2, 1, 50.0, 1, 0.0, 4.0, 3.33),
        ("B", 1, 0, 0.0, 0, 0.0, 10.0, -50.0),
        ("C", 1, 0, 0.0, 0, 0.0, None, None),
    )


def test_subtotals_recompute_distinct_hosts_and_medians_per_grouping_level(spark):
    assert_rows_equal(
        scorecards.market_subtotals(
            create_example_df(spark, "listings", *SAMPLE_LISTINGS)
        ),
        ("both", "A", "Flat", 2, 2, 1.0),
        ("both", "inconnu", "Flat", 1, 1, 4.0),
        ("both", "inconnu", "inconnu", 1, 1, None),
        ("both", "B", "Room", 1, 0, 10.0),
        ("quartier", "A", None, 2, 2, 1.0),
        ("quartier", "inconnu", None, 2, 1, 4.0),
        ("quartier", "B", None, 1, 0, 10.0),
        ("room_type", None, "Flat", 3, 2, 2.5),
        ("room_type", None, "inconnu", 1, 1, None),
        ("room_type", None, "Room", 1, 0, 10.0),
        ("total", None, None, 5, 2, 4.0),
    )


def test_month_over_month_change_is_null_when_previous_month_is_missing(spark):
    scrapes = [("1", "2023-3-9", 30), ("1", "2023-12-31", 15), ("1", "2024-01-01", 12)]
    scrapes += [
        ("1", "2024-03-01", 27),
        ("gone", "2024-02-01", 0),
        ("1", "2024-02-30", 0),
    ]
    history_df = create_example_df(spark, "calendars", "listing_id day free", *scrapes)
    listings_df = create_example_df(
        spark, "listings", "id place", ("1", "A"), ("1", "A")
    )
    assert_rows_equal(
        booking_rates.neighbourhood_rate_trend(history_df, listings_df),
        ("A", date(2023, 3, 1), 2, 0.0, None, None),
        ("A", date(2023, 12, 1), 2, 50.0, None, None),
        ("A", date(2024, 1, 1), 2, 60.0, 10.0, None),
        ("A", date(2024, 3, 1), 2, 10.0, None, 10.0),
    )


def test_duplicate_detection_normalizes_numbers_but_not_date_strings(spark):
    duplicate_rows = [
        ("1", "2024-01-09", availability) for availability in ("007", "7", "10", "n/a")
    ]
    other_rows = [
        ("1", "2024-1-9", "30"),
        (None, "2024-01-09", "1"),
        (None, "2024-01-09", "1"),
    ]
    listings_df = create_example_df(
        spark, "listings", "id day free", *duplicate_rows, *other_rows
    )
    retained_row = ("1", None, None, "2024-01-09", 10, None, None, None)
    assert_rows_equal(
        calendars.duplicate_calendar_keys(listings_df), (*retained_row, 4, 3)
    )


def test_delisted_listings_match_ids_exactly_and_compare_parsed_dates(spark):
    scrapes = [
        ("07", "2024-10-01"),
        ("07", "2024-9-30"),
        ("07", "2025"),
        ("8", "unknown"),
    ]
    history_df = create_example_df(
        spark, "calendars", "listing_id day", *scrapes, ("7", "2024-01-01")
    )
    listings_df = create_example_df(spark, "listings", "id", ("7",), ("7",), (None,))
    assert_rows_equal(
        timelines.delisted_listings(history_df, listings_df),
        ("07", 3, date(2024, 9, 30), date(2024, 10, 1)),
        ("8", 1, None, None),
    )


def test_closed_period_ends_on_null_availability_but_not_on_invalid_date_or_gap(spark):
    monthly_availability = zip(range(1, 8), (0, 0, None, 0, 9, 0, 0))
    scrapes = [
        ("a", f"2024-{month}-1", availability)
        for month, availability in monthly_availability
    ]
    scrapes += [("a", "2024-06-31", 50), ("a", "2027-01-01", 0), ("b", "2024-01-01", 0)]
    history_df = create_example_df(
        spark, "calendars", "listing_id day free_year", *scrapes
    )
    assert_rows_equal(
        timelines.closed_calendar_spells(history_df),
        ("a", 1, date(2024, 1, 1), date(2024, 2, 1), 2, False),
        ("a", 2, date(2024, 6, 1), date(2027, 1, 1), 3, True),
    )


def test_same_date_in_two_formats_yields_consecutive_rows_zero_days_apart(spark):
    scrapes = [
        ("a", "2024-2-9", 40, None),
        ("a", "2024-02-09", 10, 100),
        ("a", "2024-10-1", 5, 7),
    ]
    history_df = create_example_df(
        spark, "calendars", "listing_id day free free_year", *scrapes, ("a", "2024", 0)
    )
    assert_rows_equal(
        timelines.listing_availability_changes(history_df).drop("listing_id"),
        ("2024-02-09", date(2024, 2, 9), None, None, None),
        ("2024-2-9", date(2024, 2, 9), 0, 30, None),
        ("2024-10-1", date(2024, 10, 1), 235, -35, None),
    )


def test_metrics_are_computed_per_snapshot_without_deduplication(spark):
    records = [(1, "a", "t", "y", "t", "3")] * 101 + [
        (4, "a", "f", "f", "f", "2")
    ] * 100
    records += [(4, "b", "t", "TRUE", "t", "9")] * 100 + [(6, None)]
    feed_df = create_example_df(
        spark, "listing_feed", "no host super instant open reviews", *records
    )
    assert_rows_equal(
        snapshots.compute_snapshot_metrics(feed_df),
        (1, 101, 101, 100.0, 1, 1, 100.0, 3.0),
        (4, 200, 100, 50.0, 2, 0, 50.0, 5.5),
        (6, 1, 0, 0.0, 0, 0, 0.0, None),
    )


def test_reverting_to_earlier_state_creates_new_version_but_absence_does_not(spark):
    records = [("1", 1, 0, "a"), ("1", 3, 0, "z"), ("1", 3, 1, "a"), (None, 2, 0, "a")]
    rows_with_tie = [("1", 4, 0, "b"), ("1", 4, 0, None), ("1", 7, 0, "a")]
    feed_df = create_example_df(
        spark, "listing_feed", "id no hour host", *records, *rows_with_tie
    )
    assert_rows_equal(
        snapshots.listing_versions(feed_df),
        ("1", 1, "a", None, None, 1, 4),
        ("1", 2, "b", None, None, 4, 7),
        ("1", 3, "a", None, None, 7, None),
    )


def test_scrape_is_attributed_to_neighbourhood_of_latest_valid_record(spark):
    corrected_rows = [
        ("1", 1, "2024-01-09", "0", "Old"),
        ("1", 2, "2024-01-09", "15", "B"),
    ]
    other_rows = [("1", 3, "2024-01-09", "n/a", "C"), ("1", 1, "2024-1-9", "15", "B")]
    other_rows += [("2", 1, "2024-01-20", "15", "A"), ("3", 1, "2024-01-20", "3", None)]
    feed_df = create_example_df(
        spark, "listing_feed", "id no day free place", *corrected_rows, *other_rows
    )
    expected_ranking = [("inconnu", 1, 90.0, 1), ("A", 1, 50.0, 2), ("B", 2, 50.0, 3)]
    assert (
        rows(snapshots.top_neighbourhoods_as_scraped(feed_df).drop("mois"))
        == expected_ranking
    )


def test_churn_compares_with_previous_available_snapshot(spark):
    ids_by_snapshot = {
        1: ["a", "a", "b"],
        4: ["a", "c"],
        5: ["b", "c", None],
        9: [None],
    }
    records = [
        (snapshot_no, listing_id)
        for snapshot_no, ids in ids_by_snapshot.items()
        for listing_id in ids
    ]
    assert_rows_equal(
        turnover.snapshot_churn(
            create_example_df(spark, "listing_feed", "no id", *records)
        ),
        (1, 2, 0, 2, 0, 0),
        (4, 2, 1, 1, 0, 1),
        (5, 2, 1, 0, 1, 1),
        (9, 0, 0, 0, 0, 2),
    )


def test_superhost_transitions_exclude_hosts_absent_from_both_snapshots(spark):
    records = [(1, "a", "t"), (1, "a", "f"), (1, "b", "T"), (2, "", "t"), (3, "a", "f")]
    records += [(3, "c", "t"), (8, "a", None), (8, "c", "t")]
    assert_rows_equal(
        turnover.superhost_transitions(
            create_example_df(spark, "listing_feed", "no host super", *records)
        ),
        (3, "superhost", "other", 1),
        (3, "other", "absent", 1),
        (3, "absent", "superhost", 1),
        (8, "other", "other", 1),
        (8, "superhost", "superhost", 1),
    )


def test_hosts_are_linked_transitively_but_not_through_empty_listing_id(spark):
    shared_listings = [
        ("x", "9"),
        ("x", "m"),
        ("y", "m"),
        ("y", "10"),
        ("", "9"),
        ("", "alone"),
    ]
    single_host_listings = [(f"m{n}", "m") for n in range(99)] + [
        (f"a{n}", "alone") for n in range(100)
    ]
    assert_rows_equal(
        host_groups.find_linked_host_groups(
            create_example_df(
                spark,
                "listing_feed",
                "id host",
                *shared_listings,
                *single_host_listings,
            )
        ),
        *((host_id, "10", 3, 101, True) for host_id in ("9", "10", "m")),
        ("alone", "alone", 1, 100, False),
    )


def test_transfer_uses_previous_host_size_as_of_last_snapshot_with_listing(spark):
    records = [("x", 1, 0, "a"), ("y", 1, 0, "a"), ("y", 2, 0, "b"), ("y", 2, 1, "a")]
    records += [("x", 5, 0, "b"), ("y", 5, 0, None), ("y", 6, 0, "b"), ("x", 6, 0, "b")]
    assert_rows_equal(
        host_groups.count_host_transfers(
            create_example_df(spark, "listing_feed", "id no hour host", *records)
        ),
        (5, "2-10", "1", 1),
        (6, "1", "2-10", 1),
    )
