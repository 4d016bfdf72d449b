"""Tests for price, supply, booking, retention and drift reports, using hand-calculated results."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest

from roomtally.history.market import booking_curve, month_end_market
from roomtally.reports import queries
from roomtally.reports.drift import MONITORED_COLUMNS, delivery_drift
from roomtally.reports.prices import price_quartiles
from roomtally.schema import AVAILABILITY_COLUMNS
from roomtally.trends.let_nights import summarize_let_nights, estimate_yearly_nights
from roomtally.trends.turnover import listing_retention
from tests.support import (
    read_csv_files,
    parse_csv_records,
    create_input_df,
    read_table,
    rows,
)


def history(spark, *scrapes):
    columns = ("listing_id", "calendar_last_scraped", *AVAILABILITY_COLUMNS.values())
    return create_input_df(
        spark, "calendars", [dict(zip(columns, scrape)) for scrape in scrapes]
    )


def feed(spark, *records):
    columns = (
        "id",
        "snapshot_no",
        "calendar_last_scraped",
        "number_of_reviews",
        "room_type",
    )
    delivery_metadata = {"delivered_at": datetime(2025, 1, 1, tzinfo=UTC)}
    return create_input_df(
        spark,
        "listing_feed",
        [dict(zip(columns, row)) | delivery_metadata for row in records],
    )


def test_price_quartiles_interpolate_and_skip_invalid_prices(spark):
    prices = ["10", "20.0", "3e1", "50.004", "0", "-1", "1e999", "€90", None]
    listings_df = create_input_df(
        spark, "listings", [{"price": price} for price in prices]
    )
    assert rows(price_quartiles(listings_df)) == [
        ("inconnu", "inconnu", 4, 5, 17.5, 25.0, 35.0)
    ]


def test_price_quartiles_include_high_prices_unless_limit_is_set(spark):
    listings_df = create_input_df(
        spark, "listings", [{"price": f"{n}000"} for n in (90, 120, 150, 200)]
    )
    assert rows(price_quartiles(listings_df))[0][2:] == (
        4,
        0,
        112_500,
        135_000,
        162_500,
    )
    assert rows(price_quartiles(listings_df, highest_price=50_000))[0][2:] == (
        0,
        4,
        None,
        None,
        None,
    )


@pytest.mark.parametrize("mistyped", [[], ["2042-02-09"], ["1924-02-09", "0024-2-9"]])
def test_month_end_market_forward_fills_scrapes_until_superseded_or_stale(
    spark, mistyped
):
    calendars_df = history(
        spark,
        ("stays", "2024-01-10", 30),
        ("stays", "2024-03-01", 3),
        ("stays", "2024-03-31", 0, 0, 0, 0),
        ("120 days before April ends", "2024-01-01", 15),
        ("121 days before April ends", "2023-12-31", None),
        ("new", "2024-05-02", 30),
        *(("stays", scrape_date, 30) for scrape_date in mistyped),
    )
    market_rows = sorted(rows(month_end_market(calendars_df).drop("room_type")))
    assert {row[-1] for row in market_rows} == {len(mistyped)}
    assert [row[:-1] for row in market_rows] == [
        (date(2023, 12, 1), 1, 0, None),
        (date(2024, 1, 1), 3, 0, 25.0),
        (date(2024, 2, 1), 3, 0, 25.0),
        (date(2024, 3, 1), 3, 1, 75.0),
        (date(2024, 4, 1), 2, 1, 75.0),
        (date(2024, 5, 1), 2, 1, 50.0),
    ]


def test_month_end_market_reports_months_before_and_after_long_gap(spark):
    before_gap = [(listing_id, "2023-01-10", 30) for listing_id in "abc"]
    after_gap = [("a", "2024-01-10", 0), ("d", "2024-02-10", 0)]
    calendars_df = history(spark, *before_gap, *after_gap, ("a", "2042-02-09", 0))
    months = [(date(2023, 1, 1), 3), (date(2024, 1, 1), 1), (date(2024, 2, 1), 2)]
    columns = ("mois", "listings", "scrapes_outside_window")
    assert sorted(rows(month_end_market(calendars_df)[columns])) == [
        (*month, 1) for month in months
    ]
    with_outliers_df = month_end_market(calendars_df, stray_share=0)[columns]
    assert sorted(rows(with_outliers_df)) == [
        (*month, 0) for month in [*months, (date(2042, 2, 1), 1)]
    ]


def test_month_end_market_accepts_explicit_observation_window(spark):
    calendars_df = history(
        spark, ("a", "2024-1-9", 30), ("a", "2024-2-9", 0), ("b", "2030-1-1", 0)
    )
    market_df = month_end_market(
        calendars_df, window=(date(2030, 1, 1), date(2030, 2, 1))
    )
    assert sorted(rows(market_df)) == [
        (date(2030, n, 1), None, 1, 0, 100.0, 2) for n in (1, 2)
    ]


def test_booking_curve_computes_rates_for_non_overlapping_horizons(spark):
    calendars_df = history(
        spark,
        ("a", "2024-01-10", 0, 15, 45, 320),
        ("b", "2024-01-11", 15, 30, 45, 45),
        ("fewer free days in more time", "2024-01-12", 20, 10, 30, 100),
        ("overflowing", "2024-02-01", -(2**63), 2**63 - 1, 0, None),
    )
    assert sorted(rows(booking_curve(calendars_df).drop("room_type"))) == [
        (date(2024, 1, 1), 3, 2, 75.0, 50.0, 25.0, 50.0),
        (date(2024, 2, 1), 1, 0, None, None, None, None),
    ]


def test_retention_includes_returning_listings_and_fully_churned_cohorts(spark):
    feed_df = feed(
        spark, ("a", 1), ("a", 1), ("b", 1), ("a", 2), ("c", 2), ("a", 5), ("b", 5)
    )
    expected = [(1, 1, 2, 100.0), (1, 2, 1, 50.0), (1, 5, 2, 100.0), (2, 2, 1, 100.0)]
    assert sorted(rows(listing_retention(feed_df))) == [*expected, (2, 5, 0, 0.0)]


def test_let_nights_are_estimated_from_yearly_review_delta(spark):
    review_deltas = {
        "at limit": 20,
        "over": 21,
        "beyond a year": 100,
        "lost reviews": -1,
    }
    first_scrapes = [
        (listing_id, 1, "2023-01-01", "10", "Room")
        for listing_id in [*review_deltas, "brief"]
    ]
    last_scrapes = [
        (listing_id, 5, "2024-1-1", str(10 + delta), "Flat")
        for listing_id, delta in review_deltas.items()
    ]
    unusable_scrapes = [
        ("over", 6, "2024-04-01", "n/a"),
        ("brief", 2, "2023-06-29", "90"),
    ]
    feed_df = feed(spark, *first_scrapes, *last_scrapes, *unusable_scrapes)

    nights_by_listing = dict(
        rows(estimate_yearly_nights(feed_df).select("id", "nights"))
    )
    assert nights_by_listing == {"at limit": 120, "over": 126, "beyond a year": 365}
    assert rows(summarize_let_nights(feed_df)) == [
        ("inconnu", "Flat", 3, 203.67, 2, 66.67)
    ]


def test_yearly_nights_handles_review_counts_up_to_int64_max(spark):
    scrapes = [("a", 1, "2023-01-01", "200000"), ("a", 2, "2024-01-01", "200020")]
    scrapes += [("b", 1, "2023-01-01", "0"), ("b", 2, "2024-01-01", str(2**63 - 1))]
    assert dict(
        rows(estimate_yearly_nights(feed(spark, *scrapes))["id", "nights"])
    ) == {"a": 120, "b": 365}


def test_drift_detects_renamed_category_but_ignores_volume_change(spark):
    def create_listings_df(*room_types):
        return create_input_df(
            spark, "listings", [{"room_type": value} for value in room_types]
        )

    loaded_df = create_listings_df("Flat", "Flat", "Room", "")
    additional_df = create_listings_df("Flat", "Flat", "Room", None)
    renamed_df = create_listings_df("flat", "flat", "Room", "")
    no_drift_df = delivery_drift(
        loaded_df, additional_df.union(loaded_df), ["room_type"]
    )
    assert rows(no_drift_df) == [("room_type", 4, 8, 0, 0, 0.0)]
    assert rows(delivery_drift(loaded_df, renamed_df, ["room_type"])) == [
        ("room_type", 4, 4, 1, 1, 50.0)
    ]


def test_drift_equals_total_variation_distance(spark, tables):
    loaded = read_table(tables, "listings")
    delivered = [
        record
        for content in read_csv_files(tables).values()
        for record in parse_csv_records(content)
    ]

    def compute_expected_drift(column):
        loaded_counts = Counter(record[column] or None for record in loaded)
        delivered_counts = Counter(record.get(column) for record in delivered)
        share_diffs = [
            abs(loaded_counts[v] / len(loaded) - delivered_counts[v] / len(delivered))
            for v in loaded_counts | delivered_counts
        ]
        distance = (
            pytest.approx(50 * sum(share_diffs), abs=0.0051) if share_diffs else None
        )
        num_added = len(delivered_counts.keys() - loaded_counts.keys())
        num_removed = len(loaded_counts.keys() - delivered_counts.keys())
        return column, len(loaded), len(delivered), num_added, num_removed, distance

    expected = [compute_expected_drift(column) for column in sorted(MONITORED_COLUMNS)]
    assert sorted(rows(queries.delivery_drift(spark, tables))) == expected
