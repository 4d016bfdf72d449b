"""Tests for the reports' physical plans when the tables are too large to broadcast."""

import io
import re
from contextlib import redirect_stdout

import pytest

from roomtally.history import queries as history
from roomtally.reports import queries as reports
from roomtally.reports.quality import faulty_listings, verdict_counts
from roomtally.reports.questions import answer_questions
from roomtally.sketches import queries as sketches
from roomtally.sources import queries as sources
from roomtally.sources.tables import read_input
from roomtally.trends import queries as trends
from tests.support import LARGE_DATA_CONF, bag, settings

# Maps each query to (maximum shuffles, maximum columns read per scan).
PLAN_BUDGETS = {
    sources.extract_listings: (0, 6),
    reports.typed_listings: (0, 11),
    reports.most_reviewed_listings: (0, 4),
    reports.listing_count: (1, 0),
    reports.instant_bookable_share: (1, 1),
    reports.most_reviewed_per_host: (1, 3),
    reports.large_hosts: (2, 4),
    reports.large_host_share: (2, 1),
    reports.superhost_share: (2, 2),
    reports.median_reviews: (2, 1),
    reports.price_quartiles: (2, 3),
    reports.unavailability_by_room_type: (2, 6),
    reports.top_neighbourhoods_by_month: (7, 3),
    reports.history_with_neighbourhood: (5, 3),
    history.derive_calendars: (0, 8),
    history.listing_availability_changes: (1, 4),
    history.closed_calendar_spells: (1, 3),
    history.booking_curve: (1, 6),
    history.detect_calendar_changes: (2, 8),
    trends.estimated_let_nights: (2, 7),
    sketches.approx_distinct_hosts: (2, 3),
    sketches.approx_review_quantiles: (1, 3),
}
# The JVM does not JIT-compile methods larger than this.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture(autouse=True)
def planned_as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}):
        yield


def explain_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def get_max_method_size(df):
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")))
    )


@pytest.mark.parametrize("query", PLAN_BUDGETS)
def test_query_stays_within_plan_budget_and_jit_limit(spark, sample_tables, query):
    result, (max_shuffles, max_columns) = (
        query(spark, sample_tables),
        PLAN_BUDGETS[query],
    )
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", explain_plan(result))
    assert max(schema.count(":") for schema in read_schemas) <= max_columns
    assert get_plan_operators(result).count("Exchange") <= max_shuffles
    assert not re.search(
        "Python|Arrow|Cartesian|Broadcast", " ".join(get_plan_operators(result))
    )
    assert get_max_method_size(result) <= MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    "query", [reports.neighbourhood_scorecard, trends.snapshot_question_trends]
)
def test_scorecard_scans_once_each_for_totals_hosts_and_medians(
    spark, sample_tables, query
):
    operators = get_plan_operators(query(spark, sample_tables))
    assert operators.count("Scan") == 3 and operators.count("Exchange") <= 5


def test_answer_questions_broadcasts_large_hosts_only_within_limit(
    spark, sample_tables, monkeypatch
):
    listings = read_input(spark, sample_tables, "listings")
    answers = answer_questions(listings)
    assert (
        explain_plan(answers).count("ReadSchema") <= 4
        and get_plan_operators(answers).count("Exchange") <= 4
    )
    assert "BroadcastHashJoin LeftSemi" in explain_plan(answers)

    monkeypatch.setattr("roomtally.reports.hosts.MAX_BROADCAST_HOSTS", 1)
    fallback_answers = answer_questions(listings)
    assert "Broadcast" not in explain_plan(fallback_answers) and bag(
        fallback_answers
    ) == bag(answers)


@pytest.mark.parametrize("audit", [faulty_listings, verdict_counts])
def test_audit_codegen_stays_within_jit_limit(spark, sample_tables, audit):
    listings = read_input(spark, sample_tables, "listings")
    assert get_max_method_size(audit(listings)) <= MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (sources.extract_listings, "IsNotNull(id)"),
        (reports.available_listing_count, "EqualNullSafe(has_availability,t)"),
        (reports.superhost_count, "EqualNullSafe(host_is_superhost,t)"),
        (history.derive_calendars, "IsNotNull(calendar_last_scraped)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_tables, query, condition):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", explain_plan(query(spark, sample_tables))
    )
    assert condition in pushed_filters


def test_top_n_limit_is_applied_before_shuffle(spark, sample_tables):
    per_host_operators = get_plan_operators(
        reports.most_reviewed_per_host(spark, sample_tables)
    )
    assert per_host_operators.index("WindowGroupLimit") < per_host_operators.index(
        "Exchange"
    )
    global_operators = get_plan_operators(
        reports.most_reviewed_listings(spark, sample_tables)
    )
    assert "TakeOrderedAndProject" in global_operators


@pytest.mark.parametrize(
    "query", [reports.top_neighbourhoods_by_month, history.detect_calendar_changes]
)
def test_snapshot_and_history_are_never_broadcast(spark, sample_tables, query):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        assert "BroadcastExchange" not in get_plan_operators(
            query(spark, sample_tables)
        )
