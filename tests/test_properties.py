"""Property-based tests for invariants that must hold for any snapshot."""

from hypothesis import given, settings
from hypothesis import strategies as st

from roomtally.history.calendars import detect_calendar_changes, deduplicate_calendars
from roomtally.reports import booking_rates, hosts, listings
from roomtally.reports.quality import VERDICTS, verdict_counts
from tests.odd_market import COLUMN_VALUE_POOLS
from tests.support import bag, create_input_df, rows

RECORD_STRATEGY = st.fixed_dictionaries(
    {name: st.sampled_from(pool) for name, pool in COLUMN_VALUE_POOLS.items()}
)
SNAPSHOTS = st.lists(RECORD_STRATEGY, max_size=30)

property_test_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def total(report, *columns):
    return sum(map(sum, rows(report.select(*columns))))


@property_test_settings
@given(SNAPSHOTS)
def test_every_breakdown_sums_to_listing_count(spark, records):
    snapshot = create_input_df(spark, "listings", records)
    assert {
        total(listings.listings_by_property_type(snapshot), "count"),
        total(listings.listings_by_neighbourhood(snapshot), "nombre_logements"),
        total(booking_rates.unavailability_by_room_type(snapshot), "nombre_annonces"),
        *map(sum, rows(verdict_counts(snapshot).select(*VERDICTS))),
    } == {len(records)}


@property_test_settings
@given(SNAPSHOTS)
def test_host_counts_are_consistent_and_ignore_duplicate_rows(spark, records):
    df = create_input_df(spark, "listings", records)
    duplicated_df = create_input_df(spark, "listings", records * 2)
    ((host_count, superhost_count, _),) = rows(hosts.superhost_share(duplicated_df))
    assert rows(hosts.distinct_host_count(df)) == [(host_count,)]
    assert rows(hosts.superhost_count(df)) == [(superhost_count,)]
    assert total(hosts.host_size_bands(df), "hosts") == host_count


@property_test_settings
@given(SNAPSHOTS)
def test_reordered_snapshot_produces_no_changes(spark, records):
    stored = deduplicate_calendars(create_input_df(spark, "listings", records))
    changes = detect_calendar_changes(
        create_input_df(spark, "listings", records[::-1]), stored
    )
    assert bag(changes.select("change")).keys() <= {("unchanged",)}
