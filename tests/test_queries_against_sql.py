"""Compare each query that has a reference SQL statement with DuckDB's result for that SQL."""

from importlib import import_module
from inspect import getmembers, isfunction

import pytest

from tests.support import bag, rows, run_cases_concurrently, run_sql

ORDERED_QUERIES = {
    "large_hosts",
    "listings_by_neighbourhood",
    "listings_ranked_by_reviews",
    "median_reviews_by_host_category",
    "most_reviewed_listings",
    "publish_unavailability_report",
    "top_neighbourhoods_as_scraped",
    "top_neighbourhoods_by_month",
    "unavailability_by_room_type",
}


def iter_queries_with_sql():
    for package in ("sources", "reports", "history", "trends", "streaming"):
        sql_module = import_module(f"roomtally.{package}.sql")
        for name, query in getmembers(
            import_module(f"roomtally.{package}.queries"), isfunction
        ):
            if sql := getattr(sql_module, name.upper(), None):
                yield query, sql


SQL_BY_QUERY = dict(iter_queries_with_sql())


@pytest.fixture(scope="module")
def result_of(request, spark, markets):
    def run(query, market):
        return query(spark, markets[market]).toArrow()

    return run_cases_concurrently(request, test_query_matches_sql, run)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(result_of, query, market, tables):
    result = result_of(query, market)
    expected = run_sql(tables, SQL_BY_QUERY[query])
    assert result.column_names == expected.column_names
    normalize = rows if query.__name__ in ORDERED_QUERIES else bag
    assert normalize(result) == normalize(expected)
