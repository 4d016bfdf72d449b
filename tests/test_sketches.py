"""Tests for sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, rand

from roomtally.sketches import distinct, distributions, queries
from roomtally.sql import HOST_CATEGORY, QUARTIER, SCRAPE_MONTH, with_integer_columns
from tests.support import rows, run_sql


def approx_count(exact):
    return pytest.approx(exact, abs=max(3, 0.05 * exact))


def collect_by_key(result, num_key_columns):
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows(result)}


def test_distinct_hosts(spark, tables):
    exact = run_sql(
        tables,
        f"""SELECT snapshot_no, {QUARTIER} AS quartier, count(*), count(DISTINCT host_id)
            FROM listing_feed WHERE host_id <> '' GROUP BY snapshot_no, ROLLUP (quartier)""",
    )
    expected = {
        key: (count, approx_count(hosts))
        for key, (count, hosts) in collect_by_key(exact, 2).items()
    }
    assert collect_by_key(queries.approx_distinct_hosts(spark, tables), 2) == expected


@pytest.mark.parametrize("hosts", [1_000, 5_000, 200_000])
def test_estimate_is_invariant_to_duplicates_partitioning_and_order(spark, hosts):
    feed = spark.range(0, hosts, 1, 1).selectExpr(
        "1 AS snapshot_no", "'a' AS neighbourhood_cleansed", "string(id) AS host_id"
    )
    estimates = {
        row.approx_hosts
        for variant in (
            feed,
            feed.union(feed),
            feed.repartition(5),
            feed.orderBy("host_id"),
        )
        for row in distinct.approx_distinct_hosts(variant).collect()
    }
    assert list(estimates) == [approx_count(hosts)]


def test_listings_seen(spark, tables):
    exact = run_sql(
        tables,
        f"""WITH seen AS (SELECT listing_id, {SCRAPE_MONTH} AS seen_in FROM calendars)
            SELECT mois, count(*) FILTER (seen_in = mois),
                count(DISTINCT listing_id) FILTER (seen_in = mois), count(DISTINCT listing_id)
            FROM (SELECT DISTINCT seen_in AS mois FROM seen)
            JOIN seen ON seen_in BETWEEN mois - INTERVAL 11 MONTH AND mois GROUP BY mois""",
    )
    expected = {
        key: (count, approx_count(month_count), approx_count(year_count))
        for key, (count, month_count, year_count) in collect_by_key(exact, 1).items()
    }
    assert collect_by_key(queries.approx_listings_seen(spark, tables), 1) == expected


def test_review_quantiles(spark, tables):
    exact = run_sql(
        tables,
        f"""SELECT snapshot_no, {HOST_CATEGORY}, list_sort(list(number_of_reviews))
            FROM {with_integer_columns("listing_feed")} WHERE number_of_reviews IS NOT NULL
            GROUP BY 1, 2""",
    )
    groups = collect_by_key(exact, 2)
    estimates = collect_by_key(queries.approx_review_quantiles(spark, tables), 2)
    assert estimates.keys() == groups.keys()
    for key, (values,) in groups.items():
        count, *quantiles = estimates[key]
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.005) * count + 1
            assert bisect_right(values, value) >= (probability - 0.005) * count - 1


def assert_heavy_hitters(estimates, exact):
    total = sum(exact.values())
    assert estimates.keys() >= {
        host for host, count in exact.items() if count * 1000 >= total
    }
    for host, estimate in estimates.items():
        assert exact[host] >= 0.0008 * total
        assert 0 <= estimate - exact[host] <= 0.0002 * total


def test_dominant_hosts(spark, tables):
    exact_sql = (
        "SELECT host_id, count(*) FROM listing_feed WHERE host_id <> '' GROUP BY 1"
    )
    estimates = queries.approx_dominant_hosts(spark, tables)
    assert_heavy_hitters(dict(rows(estimates)), dict(rows(run_sql(tables, exact_sql))))


def test_dominant_hosts_when_cardinality_exceeds_sketch_size(spark):
    zipf_host_id = floor(F.pow(lit(1e9), rand(0))).cast("string").alias("host_id")
    feed = spark.range(0, 600_000, 1, 3).select(zipf_host_id)
    exact = Counter(feed.toArrow()["host_id"].to_pylist())
    assert len(exact) > 250_000
    assert_heavy_hitters(dict(rows(distributions.approx_dominant_hosts(feed))), exact)
