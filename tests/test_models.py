"""Tests for the models: held-out accuracy, data leakage and edge-case input."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, rand, when

from roomtally.models import queries
from roomtally.models.forecast import forecast_booking_rate
from roomtally.models.rate_index import like_for_like_rate_index
from roomtally.models.segments import availability_segments
from roomtally.models.superhost import predict_superhost
from roomtally.models.survival import listing_survival
from roomtally.schema import AVAILABILITY_COLUMNS, CALENDAR_KEY
from roomtally.sources.tables import read_input
from roomtally.sql import SCRAPE_DATE
from tests.support import bag, create_input_df, rows, run_sql

SCRAPES_SQL = f"""(
    SELECT listing_id, calendar_last_scraped, {SCRAPE_DATE} AS day,
        (30 - availability_30) / 30 * 100 AS rate
    FROM calendars WHERE day IS NOT NULL AND availability_30 BETWEEN 0 AND 30)"""
DATA_POINTS_SQL = f"""
    SELECT listing_id, calendar_last_scraped,
        {", ".join(f"({n} - {name}) / {n} * 100 AS rate_{n}" for n, name in AVAILABILITY_COLUMNS.items())}
    FROM calendars
    WHERE {" AND ".join(f"{name} BETWEEN 0 AND {n}" for n, name in AVAILABILITY_COLUMNS.items())}"""


def calendars(spark, scrapes):
    records = [
        {"listing_id": listing_id, "calendar_last_scraped": f"2024-{month}-1"}
        | dict.fromkeys(AVAILABILITY_COLUMNS.values(), free_days)
        for listing_id, month, free_days in scrapes
    ]
    return create_input_df(spark, "calendars", records)


def test_index_matches_listing_and_month_fixed_effects_regression(spark, odd_tables):
    scrapes = rows(
        run_sql(odd_tables, f"SELECT listing_id, day, rate FROM {SCRAPES_SQL}")
    )
    listings, days, rates = zip(*scrapes)
    months, month_idx = np.unique(
        [day.replace(day=1) for day in days], return_inverse=True
    )
    listing_idx = np.unique(listings, return_inverse=True)[1]
    design = np.hstack(
        [np.eye(len(months))[month_idx], np.eye(len(set(listings)))[listing_idx]]
    )
    effects = np.linalg.lstsq(design, rates)[0][: len(months)]
    index = np.mean(rates, where=month_idx == 0) + effects - effects[0]

    expected = zip(months, np.bincount(month_idx), map(pytest.approx, index))
    assert rows(queries.like_for_like_rate_index(spark, odd_tables)) == list(expected)


def test_index_residuals_sum_to_zero_per_month(spark, sample_tables):
    scrapes = run_sql(sample_tables, f"SELECT * FROM {SCRAPES_SQL}").to_pandas()
    index = {
        row[0]: row[2]
        for row in rows(queries.like_for_like_rate_index(spark, sample_tables))
    }
    month = scrapes.day.map(lambda day: day.replace(day=1))
    detrended = scrapes.rate - month.map(index)
    residuals = detrended - detrended.groupby(scrapes.listing_id).transform("mean")
    assert residuals.notna().all()
    assert residuals.groupby(month).sum().abs().max() < 1e-6


def test_index_links_months_by_shared_listings_and_is_null_if_disconnected(spark):
    scrapes = [
        ("a", 1, 30),
        ("a", 2, 27),
        ("b", 2, 3),
        ("b", 4, 0),
        ("c", 3, 0),
        ("c", 5, 9),
    ]
    index = rows(like_for_like_rate_index(calendars(spark, scrapes)).drop("mois"))
    approx_10 = pytest.approx(10)
    approx_20 = pytest.approx(20)
    assert index == [(1, 0.0), (2, approx_10), (1, None), (1, approx_20), (1, None)]
    single_month_df = like_for_like_rate_index(calendars(spark, scrapes[:1]))
    assert rows(single_month_df) == [(date(2024, 1, 1), 1, 0.0)]
    assert rows(like_for_like_rate_index(calendars(spark, []))) == []


@pytest.mark.parametrize("months_per_listing", [2, 4097])
def test_index_scales_to_thousands_of_months(spark, months_per_listing):
    records = [
        {
            "listing_id": str(start),
            "calendar_last_scraped": f"{1700 + n // 12}-{n % 12 + 1}-1",
        }
        | {"availability_30": 30 - n % 7 * 3 - start % 5}
        for start in range(4098 - months_per_listing)
        for n in range(start, start + months_per_listing)
    ]
    index = rows(like_for_like_rate_index(create_input_df(spark, "calendars", records)))
    assert [row[2] for row in index] == pytest.approx(
        [n % 7 * 10 for n in range(4097)], abs=1e-6
    )


def test_every_valid_row_is_assigned_a_segment(spark, tables):
    segments = queries.availability_segments(spark, tables)
    assert bag(segments.drop("segment")) == bag(
        run_sql(tables, DATA_POINTS_SQL).select(CALENDAR_KEY)
    )
    assert {row[2] for row in rows(segments)} <= {1, 2, 3, 4}


def test_segments_have_low_inertia_and_are_ordered_by_yearly_rate(spark, sample_tables):
    segments = queries.availability_segments(spark, sample_tables).toPandas()
    points = run_sql(sample_tables, DATA_POINTS_SQL).to_pandas().merge(segments)
    rates = points.filter(like="rate_")
    centroids = rates.groupby(points.segment).mean()
    distances = ((rates.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), points.segment - 1]

    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids.rate_365.is_monotonic_increasing
    assert np.mean(assigned_distances == distances.min(axis=1)) >= 0.98
    assert (
        assigned_distances.sum()
        <= 0.16 * ((rates - rates.mean()) ** 2).to_numpy().sum()
    )


def test_segments_are_independent_of_row_order(spark, sample_tables):
    history = read_input(spark, sample_tables, "calendars")
    shuffled = history.repartition(5).sortWithinPartitions(rand(0))
    assert bag(availability_segments(shuffled)) == bag(availability_segments(history))


def test_fewer_points_than_segments(spark):
    history = calendars(spark, [("a", 1, 0), ("b", 1, 0), ("c", 1, 30)])
    assert sorted(
        rows(availability_segments(history).select("listing_id", "segment"))
    ) == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
    ]


def test_every_host_is_scored(spark, tables):
    labels_sql = """
        SELECT host_id,
            bool_or(CASE lower(host_is_superhost) WHEN 't' THEN true WHEN 'f' THEN false END)
        FROM listings WHERE host_id <> '' GROUP BY host_id"""
    scored = queries.predict_superhost(spark, tables)
    assert bag(scored.drop("score")) == bag(run_sql(tables, labels_sql))
    assert all(0 <= score <= 1 for *_, score in rows(scored))


def test_superhost_scores_meet_minimum_auc(spark, sample_tables):
    scored = queries.predict_superhost(spark, sample_tables).dropna().toPandas()
    positives = scored.score[scored.is_superhost]
    negatives = scored.score[~scored.is_superhost]
    concordance = np.sign(np.subtract.outer(positives.to_numpy(), negatives.to_numpy()))
    assert (concordance.mean() + 1) / 2 >= 0.72


def test_host_label_does_not_leak_into_its_own_score(spark, odd_tables):
    listings = read_input(spark, odd_tables, "listings")
    is_target_host = col("host_id") == "101"

    def score_with_flag(flag):
        flags = when(is_target_host, lit(flag)).otherwise(listings.host_is_superhost)
        scored = predict_superhost(listings.withColumn("host_is_superhost", flags))
        return scored.where(is_target_host).first().score

    scores = [score_with_flag(flag) for flag in ("t", "f", None)]
    assert scores == pytest.approx([scores[0]] * 3)


@pytest.mark.parametrize(("flag", "score"), [("t", 1.0), ("f", 0.0), (None, 0.5)])
def test_scores_when_all_hosts_have_the_same_label(spark, flag, score):
    records = [{"host_id": str(host), "host_is_superhost": flag} for host in range(20)]
    scores = predict_superhost(create_input_df(spark, "listings", records)).select(
        "score"
    )
    assert bag(scores) == {(score,): 20}


def test_forecast_targets_latest_scrape_per_listing(spark, tables):
    latest_sql = f"""
        SELECT listing_id, day, round(rate, 2), round(lag(rate) OVER w, 2) AS previous
        FROM {SCRAPES_SQL} WINDOW w AS (PARTITION BY listing_id ORDER BY day, calendar_last_scraped)
        QUALIFY lead(day) OVER w IS NULL AND previous IS NOT NULL"""
    forecast = queries.forecast_booking_rate(spark, tables)
    assert bag(forecast.drop("predicted_pct")) == bag(run_sql(tables, latest_sql))
    assert all(0 <= predicted <= 100 for *_, predicted in rows(forecast))


def test_forecast_beats_naive_baseline(spark, sample_tables):
    forecast = queries.forecast_booking_rate(spark, sample_tables).toPandas()
    error = np.linalg.norm(forecast.predicted_pct - forecast.actual_pct)
    assert error <= 0.94 * np.linalg.norm(forecast.previous_pct - forecast.actual_pct)


def test_latest_scrapes_do_not_leak_into_forecast(spark):
    rng = random.Random(0)
    earlier = [
        (str(n), month, rng.randint(0, 30)) for n in range(30) for month in (1, 4, 7)
    ]

    def get_predictions(latest_free_days):
        latest = [(str(n), 10, latest_free_days) for n in range(31)]
        forecast = forecast_booking_rate(calendars(spark, earlier + latest))
        return dict(rows(forecast.select("listing_id", "predicted_pct")))

    assert get_predictions(0) == pytest.approx(get_predictions(30))


@pytest.mark.parametrize("free_days", [15, 30])
@pytest.mark.parametrize("scrapes", [2, 3, 4])
def test_constant_history_gives_constant_forecast(spark, scrapes, free_days):
    history = calendars(
        spark, [("a", month + 1, free_days) for month in range(scrapes)]
    )
    forecast = forecast_booking_rate(history).first()
    assert forecast.predicted_pct == pytest.approx(forecast.actual_pct)


def test_survival_matches_reference_kaplan_meier(spark, tables):
    dated_sql = f"(SELECT *, {SCRAPE_DATE} AS day FROM calendars WHERE day IS NOT NULL)"
    margin, periods = timedelta(days=120), [[]]
    for (day,) in rows(run_sql(tables, f"SELECT day FROM {dated_sql} ORDER BY day")):
        if periods[-1] and day > periods[-1][-1] + margin:
            periods.append([])
        periods[-1].append(day)
    scrape_count = sum(map(len, periods))
    max_size = max(map(len, periods))
    observed = [
        days
        for days in periods
        if len(days) > -(-scrape_count // 1000) or len(days) == max_size
    ]
    excluded_count = scrape_count - sum(map(len, observed))
    period_by_day = {day: days for days in observed for day in days}
    scrapes_by_listing = {}
    ordered_sql = f"SELECT listing_id, day, room_type FROM {dated_sql} ORDER BY day, room_type NULLS FIRST"
    for listing, day, room_type in rows(run_sql(tables, ordered_sql)):
        if day in period_by_day:
            scrapes_by_listing.setdefault(listing, []).append((day, room_type))
    lifetimes = []
    for scrapes in scrapes_by_listing.values():
        (first, room_type), (last, _) = scrapes[0], scrapes[-1]
        window_start = period_by_day[first][0] + margin
        window_end = period_by_day[first][-1] - margin
        if window_start < first < window_end:
            lifetimes.append(
                (
                    room_type,
                    (min(last, window_end) - first).days // 30 * 30,
                    last < window_end,
                )
            )
    expected, survival_pct = {}, {}
    for room_type, day in sorted(
        {lifetime[:2] for lifetime in lifetimes}, key=lambda step: step[1]
    ):
        at_risk = sum(
            other_type == room_type and duration >= day
            for other_type, duration, _ in lifetimes
        )
        departed = lifetimes.count((room_type, day, True))
        survival_pct[room_type] = (
            survival_pct.get(room_type, 100) * (at_risk - departed) / at_risk
        )
        expected[room_type, day] = (
            at_risk,
            departed,
            pytest.approx(survival_pct[room_type]),
            excluded_count,
        )
    assert {
        row[:2]: row[2:] for row in rows(queries.listing_survival(spark, tables))
    } == expected


def test_survival_includes_lifetimes_before_and_after_a_long_scrape_gap(spark):
    scrape_days_by_listing = {
        "always there": [*range(0, 601, 50), *range(1000, 1601, 100)],
        "leaves before the pause": [200, 230],
        "there until the pause": [390, 490, 590],
        "back after the pause": [390, 1300],
        "came during the pause": [1010],
        "leaves after the pause": [1200, 1260],
    }
    scrapes = [
        {
            "listing_id": name,
            "calendar_last_scraped": str(date(2020, 1, 1) + timedelta(days=day)),
        }
        for name, days in scrape_days_by_listing.items()
        for day in days
    ]
    curve = listing_survival(create_input_df(spark, "calendars", scrapes)).drop(
        "room_type"
    )
    approx_50 = pytest.approx(50)
    assert sorted(rows(curve)) == [
        (30, 4, 1, 75, 0),
        (60, 3, 1, approx_50, 0),
        (90, 2, 0, approx_50, 0),
    ]


def test_survival_recovers_known_churn_rate_under_heavy_censoring(spark):
    rng, scrapes = random.Random(0), []
    for listing in range(4000):
        day = rng.randrange(900)
        while day < 900:
            scrape_date = str(date(2022, 1, 1) + timedelta(days=day))
            scrapes.append(
                {"listing_id": str(listing), "calendar_last_scraped": scrape_date}
            )
            day += 90 if rng.random() < 0.9 else 900
    curve = listing_survival(create_input_df(spark, "calendars", scrapes))
    survival_pct = dict(rows(curve.select("from_day", "surviving_pct")))
    assert [survival_pct[day] for day in (0, 90, 180)] == pytest.approx(
        [90, 81, 72.9], abs=2
    )

    outliers = [
        {"listing_id": "0", "calendar_last_scraped": f"{y}-02-09"} for y in (1924, 2042)
    ]
    curve_with_outliers = listing_survival(
        create_input_df(spark, "calendars", scrapes + outliers)
    )
    assert bag(curve_with_outliers) == bag(
        curve.withColumn("scrapes_outside_window", lit(2))
    )
