"""Tests for the reports against hand-computed expected results."""

import json
from collections import Counter
from datetime import date

import pytest

from roomtally.history.calendars import derive_calendars
from roomtally.reports import booking_rates, hosts, listings, queries, reviews, sql
from roomtally.reports.quality import audit_listings
from roomtally.reports.questions import write_question_report
from tests import small_snapshot
from tests.support import bag, create_input_df, read_table, rows, run_sql

JUNE, JULY = date(2024, 6, 1), date(2024, 7, 1)

EXPECTED_RESULTS = {
    listings.listing_count: [(10,)],
    listings.available_listing_count: [("Logements avec dispo", 6)],
    listings.instant_bookable_share: [(10, 5, 50.0)],
    listings.listings_by_property_type: [
        ("Flat", 6),
        ("House", 2),
        (None, 1),
        ("Boat", 1),
    ],
    listings.listings_by_neighbourhood: [
        ("Louvre", 4, 40.0),
        ("Temple", 3, 30.0),
        ("Opéra", 2, 20.0),
        ("inconnu", 1, 10.0),
    ],
    hosts.distinct_host_count: [(5,)],
    hosts.superhost_count: [(2,)],
    hosts.superhost_share: [(5, 2, 40.0)],
    reviews.median_reviews: [(7, 4.0)],
    reviews.median_reviews_by_host_category: [
        ("superhost", 3, 10.0),
        ("non_superhost", 3, 4.0),
        ("inconnu", 1, 3.0),
    ],
    booking_rates.unavailability_by_room_type: [
        (None, "Entire", 2, 85.0, 85.0, 85.0, 90.0),
        (JUNE, "Entire", 3, 83.34, 80.56, 80.0, 86.3),
        (JUNE, "Private", 2, 41.67, 25.0, 33.34, 40.0),
        (JULY, None, 1, 50.0, 50.0, 50.0, 60.0),
        (JULY, "Entire", 1, -50.0, 0.0, 0.0, 0.0),
        (JULY, "Private", 1, 0.0, 0.0, 0.0, 0.0),
    ],
}


@pytest.fixture
def snapshot(spark):
    return create_input_df(spark, "listings", small_snapshot.RECORDS)


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("report", EXPECTED_RESULTS)
def test_report_on_small_snapshot(snapshot, report, partitions):
    assert rows(report(snapshot.repartition(partitions))) == EXPECTED_RESULTS[report]


def test_most_reviewed_breaks_ties_by_id(snapshot):
    top_df = reviews.most_reviewed_listings(snapshot).select(
        "id", "number_of_reviews_int"
    )
    assert rows(top_df) == [("3", 100), ("1", 10), ("2", 9), (None, 4), ("7", 3)]
    assert reviews.most_reviewed_listings(snapshot, k=50).count() == 10


def test_large_hosts_with_lower_threshold(snapshot):
    expected = [("10", "Ana", "h10", 3), ("20", None, "h20", 2), ("50", "Ed", "h50", 2)]
    assert rows(hosts.large_hosts(snapshot, threshold=1)) == expected
    assert rows(hosts.large_host_share(snapshot, threshold=1)) == [(5, 3, 60.0)]


def test_host_with_exactly_100_listings_is_not_large(spark):
    df = create_input_df(
        spark, "listings", [{"host_id": "a"}] * 100 + [{"host_id": "b"}] * 101
    )
    assert rows(hosts.large_host_facets(df)) == [((("b", 101),), 2, 1, 50.0)]


def test_neighbourhood_ranking_on_small_snapshot(snapshot):
    ranking = booking_rates.top_neighbourhoods_by_month(
        derive_calendars(snapshot), snapshot
    )
    assert rows(ranking) == [
        (JUNE, "Louvre", 2, 83.34, 1),
        (JUNE, "Opéra", 1, 66.67, 2),
        (JUNE, "inconnu", 1, 16.67, 3),
        (JULY, "Louvre", 1, 50.0, 1),
        (JULY, "Temple", 1, -50.0, 2),
    ]


def test_tied_neighbourhoods_are_ranked_by_name(spark):
    scrape = {"calendar_last_scraped": "2024-06-01", "availability_30": "3"}
    tied_records = [
        scrape | {"id": name, "neighbourhood_cleansed": name} for name in "lkjihgfedcba"
    ]
    df = create_input_df(spark, "listings", tied_records)
    ranking = booking_rates.top_neighbourhoods_by_month(derive_calendars(df), df)
    assert rows(ranking.select("rang_mois", "quartier")) == list(
        enumerate("abcdefghij", start=1)
    )


def test_sample_listing_returns_one_complete_row(spark, tables):
    stored = read_table(tables, "listings")
    sample = queries.sample_listing(spark, tables).toArrow().to_pylist()
    assert len(sample) == min(1, len(stored))
    assert all(listing in stored for listing in sample)


def test_audit_quarantines_invalid_rows_with_failing_columns(spark, snapshot, tmp_path):
    audit_listings(snapshot, str(tmp_path))
    invalid_df = spark.read.parquet(str(tmp_path))
    assert invalid_df.columns == [*snapshot.columns, "columns_at_fault"]
    assert dict(rows(invalid_df.select("id", "columns_at_fault"))) == {
        "2": "instant_bookable",
        "3": "has_availability,host_is_superhost",
        "4": "instant_bookable,number_of_reviews",
        "5": "availability_30",
        "6": "instant_bookable",
        "7": "instant_bookable,availability_30",
        "8": "instant_bookable,calendar_last_scraped",
        "9": "instant_bookable,number_of_reviews",
    }


def test_question_report_matches_individual_reports(spark, tables):
    def fetch_rows(statement):
        return rows(run_sql(tables, statement))

    ((total, instant, instant_pct),) = fetch_rows(sql.INSTANT_BOOKABLE_SHARE)
    ((host_count, large_hosts, large_pct),) = fetch_rows(sql.LARGE_HOST_SHARE)
    ((_, superhosts, superhost_pct),) = fetch_rows(sql.SUPERHOST_SHARE)
    expected = [
        *[(1, "shown", None, 1)] * min(1, total),
        (2, "listings", None, total),
        (3, "available", None, fetch_rows(sql.AVAILABLE_LISTING_COUNT)[0][1]),
        *((4, "listings", *row) for row in fetch_rows(sql.LISTINGS_BY_PROPERTY_TYPE)),
        *(
            (5, "reviews", row[0], row[-1])
            for row in fetch_rows(sql.MOST_REVIEWED_LISTINGS)
        ),
        (6, "hosts", None, host_count),
        (7, "instant", None, instant),
        (7, "instant_pct", None, instant_pct),
        *((8, "listings", row[0], row[-1]) for row in fetch_rows(sql.LARGE_HOSTS)),
        (8, "large_hosts", None, large_hosts),
        (8, "large_pct", None, large_pct),
        (9, "superhosts", None, superhosts),
        (9, "superhost_pct", None, superhost_pct),
    ]
    assert bag(queries.question_report(spark, tables).drop("detail")) == Counter(
        expected
    )


def test_written_report_is_sorted_and_includes_names_and_urls(
    spark, snapshot, tmp_path
):
    large_host = {"host_id": "7", "host_name": "Keys & Co", "host_url": "h7"}
    write_question_report(snapshot, str(tmp_path))
    write_question_report(
        snapshot.union(create_input_df(spark, "listings", [large_host] * 101)),
        str(tmp_path),
    )

    lines = "".join(
        file.read_text() for file in sorted(tmp_path.glob("*.json"))
    ).splitlines()
    report = [json.loads(line) for line in lines]
    questions = [record["question"] for record in report]
    assert questions == sorted(questions)
    assert set(questions) == set(range(1, 10))
    details = {
        (record["question"], record["item"]): record["detail"] for record in report
    }
    assert json.loads(details[5, "3"]) == {"name": "C", "listing_url": "u3"}
    assert json.loads(details[8, "7"]) == {"host_name": "Keys & Co", "host_url": "h7"}
