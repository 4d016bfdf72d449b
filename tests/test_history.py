"""Tests for the history table: merges, failure recovery, backfills and report refreshes."""

import hashlib
import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from roomtally.history.backfill import backfill, merged_snapshots
from roomtally.history.deliveries import merge_in_order, upsert_deliveries
from roomtally.history.merge import import_history, merge_snapshot, open_history
from roomtally.history.monthly_report import (
    open_monthly_report,
    read_monthly_report,
    refresh_monthly_report,
)
from roomtally.history.withdrawal import withdraw_snapshot
from roomtally.operators.compaction import compact
from roomtally.operators.keyed import InvalidKeyError
from roomtally.reports.booking_rates import monthly_room_type_rates
from roomtally.schema import CALENDARS_SCHEMA, HISTORY_SCHEMA
from roomtally.sources.tables import read_input
from roomtally.streaming.sql import STREAM_MERGE_CALENDARS
from tests.small_snapshot import RECORDS
from tests.support import (
    bag,
    with_scan_counter,
    create_input_df,
    rows,
    count_parquet_rows,
    run_sql,
    list_parquet_files,
)


def snapshot(spark, overrides=None, without=()):
    records = [record for record in RECORDS if record.get("id") not in without]
    return create_input_df(
        spark, "listings", [r | (overrides or {}).get(r.get("id"), {}) for r in records]
    )


@pytest.fixture
def history(spark, mounted):
    table = open_history(spark, f"{mounted}/history")
    assert merge_snapshot(snapshot(spark), table) == (10, 8, 8, 0, 0)
    return table


def test_merge_is_noop_for_rerun_or_empty_snapshot(spark, history, tmp_path):
    files_before = list_parquet_files(tmp_path)
    assert merge_snapshot(snapshot(spark).repartition(3), history) == (10, 8, 0, 0, 8)
    assert merge_snapshot(create_input_df(spark, "listings", []), history) == (
        0,
        0,
        0,
        0,
        0,
    )
    assert merge_snapshot(
        create_input_df(spark, "listings", [{"id": "1"}]), history
    ) == (1, 0, 0, 0, 0)
    assert list_parquet_files(tmp_path) == files_before
    assert history.version().number == 1


def test_merge_upserts_changes_without_deleting_rows(spark, history):
    overrides = {
        "1": {"availability_30": "10", "room_type": None},
        "2": {"calendar_last_scraped": "2024-07-11"},
        "3": {"name": "A new name is not a change"},
    }
    assert merge_snapshot(snapshot(spark, overrides, without=["4"]), history) == (
        9,
        7,
        1,
        1,
        5,
    )
    stored_rows = sorted(
        rows(history.read().select("listing_id", "availability_30", "room_type"))
    )
    assert [row[0] for row in stored_rows] == list("122345678")
    assert stored_rows[0] == ("1", 10, None)


def test_merge_appends_changes_without_rewriting_partitions(spark, history, tmp_path):
    old_folders = history.version().folders
    old_files = list_parquet_files(tmp_path)
    overrides = {
        "1": {"availability_30": "10"},
        "7": {"calendar_last_scraped": "2024-7-2"},
    }
    merge_snapshot(snapshot(spark, overrides), history)
    new_version = history.version()
    assert all(
        set(new_version.folders[month]) > set(old_folders[month])
        for month in old_folders.keys() - {"none"}
    )
    assert new_version.folders["none"] == old_folders[
        "none"
    ] and new_version.retired_rows == {"2024-06-01": 1}
    assert count_parquet_rows(list_parquet_files(tmp_path) - old_files) == 3


def test_stored_payload_hash_matches_hash_of_other_columns(spark, history, tmp_path):
    stored_df = spark.read.parquet(*map(str, list_parquet_files(tmp_path)))
    assert stored_df.columns == HISTORY_SCHEMA.names
    for row in stored_df.toArrow().to_pylist():
        stored_hash = row.pop("payload_hash")
        payload = json.dumps(row, sort_keys=True, ensure_ascii=False)
        assert stored_hash == hashlib.sha256(payload.encode()).hexdigest()


def test_merge_handles_availability_at_int64_limits(spark, history):
    overrides = {
        "1": {"availability_30": str(2**63 - 1), "availability_60": str(-(2**63))}
    }
    assert merge_snapshot(snapshot(spark, overrides), history).replaced == 1
    assert merge_snapshot(snapshot(spark, overrides), history).replaced == 0


def test_interrupted_merge_is_atomic_and_retryable(spark, history):
    def interrupt_commit():
        raise InterruptedError

    rows_before = bag(history.read())
    updated_df = snapshot(spark, {"1": {"availability_30": "10"}})
    with pytest.raises(InterruptedError):
        merge_snapshot(updated_df, history, before_commit=interrupt_commit)
    assert bag(history.read()) == rows_before
    assert merge_snapshot(updated_df, history) == (10, 8, 0, 1, 7)
    assert history.read().count() == 8


@pytest.mark.parametrize("ids", [["1", "1"], [None]])
def test_import_with_duplicate_or_null_key_writes_nothing(spark, tmp_path, ids):
    records = [
        {"listing_id": value, "calendar_last_scraped": "2024-01-01"} for value in ids
    ]
    with pytest.raises(InvalidKeyError):
        import_history(create_input_df(spark, "calendars", records), str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_report_refresh_recomputes_only_changed_months(spark, history, tmp_path):
    report = open_monthly_report(spark, str(tmp_path / "report"))
    assert refresh_monthly_report(report, history) == {
        "2024-06-01",
        "2024-07-01",
        "none",
    }
    assert refresh_monthly_report(report, history) == set()

    june_folders = report.version().folders["2024-06-01"]
    merge_snapshot(
        snapshot(spark, {"8": {"calendar_last_scraped": "unknown"}}), history
    )
    merge_snapshot(snapshot(spark, {"7": {"room_type": "Shared"}}), history)
    assert refresh_monthly_report(report, history) == {"2024-07-01", "none"}
    assert report.version().folders["2024-06-01"] == june_folders
    assert bag(read_monthly_report(report)) == bag(
        monthly_room_type_rates(history.read())
    )


def test_report_refresh_is_incremental_and_correct_after_compaction(
    spark, history, tmp_path
):
    report = open_monthly_report(spark, str(tmp_path / "report"))
    refresh_monthly_report(report, history)
    original_contents = {
        file: file.read_bytes() for file in list_parquet_files(tmp_path / "history")
    }
    merge_snapshot(
        snapshot(spark, {"1": {"availability_30": "1", "room_type": "Tent"}}), history
    )
    for file in original_contents:
        file.write_bytes(b"unreadable on purpose")
    refresh_monthly_report(report, history)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert bag(read_monthly_report(report)) == bag(
        monthly_room_type_rates(history.read())
    )

    compact(history)
    merge_snapshot(snapshot(spark), history)
    refresh_monthly_report(report, history)
    assert bag(read_monthly_report(report)) == bag(
        monthly_room_type_rates(history.read())
    )


def test_batched_backfill_matches_per_snapshot_backfill(spark, odd_tables, tmp_path):
    feed_df = read_input(spark, odd_tables, "listing_feed")
    calendars_df = read_input(spark, odd_tables, "calendars")
    batched_history = import_history(calendars_df, str(tmp_path / "together"))
    sequential_history = import_history(calendars_df, str(tmp_path / "singly"))

    assert backfill(feed_df, batched_history) == [2, 3, 5, 7, 10]
    assert backfill(
        feed_df, sequential_history, snapshots_per_commit=1, stop_after=3
    ) == [2, 3, 5]
    assert backfill(feed_df, sequential_history, snapshots_per_commit=1) == [7, 10]
    assert backfill(feed_df, sequential_history) == []

    assert rows(merged_snapshots(batched_history)) == rows(
        merged_snapshots(sequential_history)
    )
    assert bag(batched_history.read()) == bag(sequential_history.read())
    expected = run_sql(odd_tables, STREAM_MERGE_CALENDARS)
    assert bag(batched_history.read().select(CALENDARS_SCHEMA.names)) == bag(expected)


def test_backfill_of_older_snapshot_does_not_overwrite_newer_one(
    spark, odd_tables, tmp_path
):
    feed_df = read_input(spark, odd_tables, "listing_feed")
    history = import_history(read_input(spark, odd_tables, "calendars"), str(tmp_path))
    backfill(feed_df.filter(col("snapshot_no") == 7), history)
    assert backfill(feed_df, history) == [2, 3, 5, 10]
    expected = run_sql(odd_tables, STREAM_MERGE_CALENDARS)
    assert bag(history.read().select(CALENDARS_SCHEMA.names)) == bag(expected)


def create_delivery_df(spark, snapshot_no, free_days, day=1, listing_id="1"):
    record = {"id": listing_id, "calendar_last_scraped": "2024-06-10"}
    ordering_fields = {
        "snapshot_no": snapshot_no,
        "delivered_at": datetime(2025, 1, day, tzinfo=UTC),
    }
    return create_input_df(
        spark,
        "listing_feed",
        [record | ordering_fields | {"availability_30": str(free_days)}],
    )


def read_availability(history):
    return sorted(rows(history.read().select("listing_id", "availability_30")))


def test_backfill_does_not_overwrite_newer_streamed_rows(spark, tmp_path):
    history = open_history(spark, str(tmp_path))
    upsert_deliveries(create_delivery_df(spark, 5, free_days=25), history)
    backfill(create_delivery_df(spark, 1, free_days=1), history)
    assert read_availability(history) == [("1", 25)]
    assert rows(merged_snapshots(history)) == [(1, 1, 1, 0, 0, 1, 1)]


def test_only_newer_delivery_overwrites_merged_row(spark, tmp_path):
    history = open_history(spark, str(tmp_path))
    upsert_deliveries(create_delivery_df(spark, 1, free_days=20), history)
    assert (
        merge_snapshot(create_delivery_df(spark, 1, free_days=17), history).replaced
        == 1
    )
    upsert_deliveries(create_delivery_df(spark, 1, free_days=20), history)
    assert read_availability(history) == [("1", 17)]
    upsert_deliveries(create_delivery_df(spark, 1, free_days=3, day=2), history)
    assert read_availability(history) == [("1", 3)]


def test_backfill_merges_late_records_of_completed_snapshot_once(
    spark, tmp_path, caplog
):
    history = open_history(spark, str(tmp_path))
    feed_df = create_delivery_df(spark, 1, free_days=10)
    backfill(feed_df, history)
    counts_before = rows(merged_snapshots(history))
    feed_df = feed_df.union(create_delivery_df(spark, 1, 4, day=2)).union(
        create_delivery_df(spark, 1, 6, listing_id="2")
    )
    assert backfill(feed_df, history) == backfill(feed_df, history) == []
    assert read_availability(history) == [("1", 4), ("2", 6)]
    assert rows(merged_snapshots(history)) == counts_before
    assert caplog.text.count("Late records of snapshots [1]") == 1


def test_merge_in_order_skips_rows_with_unchanged_payload(spark, tmp_path):
    history = open_history(spark, str(tmp_path))
    feed_df = (
        create_delivery_df(spark, 1, 10)
        .union(create_delivery_df(spark, 2, 12))
        .union(create_delivery_df(spark, 4, 12))
    )
    assert merge_in_order(feed_df, history) == {
        1: (1, 0, 0),
        2: (0, 1, 0),
        4: (0, 0, 1),
    }
    assert rows(history.read().select("availability_30", "snapshot_no")) == [(12, 2)]


def test_merge_in_order_estimates_all_snapshot_sizes_in_one_scan(spark, history):
    feed_df = (
        create_delivery_df(spark, 1, 10)
        .union(create_delivery_df(spark, 2, 12))
        .union(create_delivery_df(spark, 4, 12))
    )
    feed_df, get_scan_count = with_scan_counter(feed_df)
    assert merge_in_order(feed_df, history) == {
        1: (0, 1, 0),
        2: (0, 1, 0),
        4: (0, 0, 1),
    }
    # After the initial scan, each of the three merges scans once for keys and once for rows.
    assert get_scan_count() <= 1 + 3 * 2


def create_edge_case_deliveries(spark):
    """Build a feed with a duplicate, a null-key snapshot, an invalid date and an invalid number."""
    valid_df = create_delivery_df(spark, 1, 10)
    null_key_df = create_delivery_df(spark, 2, 5, listing_id=None)
    invalid_date_df = create_delivery_df(spark, 3, 7).withColumn(
        "calendar_last_scraped", lit("")
    )
    last_snapshot_df = invalid_date_df.union(
        create_delivery_df(spark, 3, "many")
    ).union(create_delivery_df(spark, 3, 1, listing_id=None))
    return last_snapshot_df.union(null_key_df).union(valid_df).union(valid_df)


def test_merge_in_order_reports_every_snapshot_despite_invalid_records(spark, tmp_path):
    history = open_history(spark, str(tmp_path))
    assert merge_in_order(create_input_df(spark, "listing_feed", []), history) == {}
    counts = merge_in_order(create_edge_case_deliveries(spark), history)
    assert list(counts.items()) == [(1, (1, 0, 0)), (2, (0, 0, 0)), (3, (1, 1, 0))]
    stored_df = history.read().select("calendar_last_scraped", "availability_30")
    assert bag(stored_df) == {("2024-06-10", None): 1, ("", 7): 1}


def test_backfill_estimates_key_sizes_and_counts_snapshots_in_one_scan(spark, history):
    feed_df, get_scan_count = with_scan_counter(
        create_delivery_df(spark, 1, 10).union(create_delivery_df(spark, 2, 12))
    )
    assert backfill(feed_df, history) == [1, 2]
    # After the initial scan, the merge scans once for keys and once for rows.
    assert get_scan_count() <= 1 + 2


def test_backfill_counts_edge_case_records_across_stop_and_resume(
    spark, tmp_path, caplog
):
    history = open_history(spark, str(tmp_path))
    null_timestamp_df = create_delivery_df(spark, 4, 9).withColumn(
        "delivered_at", lit(None).cast("timestamp")
    )
    feed_df = create_edge_case_deliveries(spark).union(null_timestamp_df)
    assert (
        backfill(
            feed_df.limit(0),
            history,
            stop_after=lambda pending_count: pending_count // 2,
        )
        == []
    )
    assert backfill(
        feed_df, history, stop_after=lambda pending_count: pending_count // 2
    ) == [1, 2]
    assert backfill(feed_df, history) == [3, 4]
    assert rows(merged_snapshots(history)) == [
        (1, 2, 2, 1, 0, 0, 1),
        (2, 1, 0, 0, 0, 0, 1),
        (3, 3, 2, 1, 1, 0, 2),
        (4, 1, 1, 0, 1, 0, 2),
    ]
    assert "Late records" not in caplog.text


def test_backfill_recounts_history_only_after_another_writer_commits(
    spark, history, tmp_path
):
    backfill(create_delivery_df(spark, 1, 10), history)
    (july_file,) = list_parquet_files(
        tmp_path / "history" / history.version().folders["2024-07-01"][0]
    )
    original_content = july_file.read_bytes()
    # Deliberately corrupt the July partition: a June backfill should not need to read it.
    july_file.write_bytes(b"unreadable on purpose")
    backfill(create_delivery_df(spark, 2, 10, listing_id="backfilled"), history)
    july_file.write_bytes(original_content)
    upsert_deliveries(create_delivery_df(spark, 3, 10, listing_id="streamed"), history)
    backfill(create_delivery_df(spark, 3, 11), history)
    assert rows(merged_snapshots(history).select("rows_stored")) == [(8,), (9,), (10,)]


def test_withdraw_snapshot_rolls_back_its_rows_and_preserves_later_writes(
    spark, tmp_path
):
    def interrupt_commit():
        raise InterruptedError

    key = {"listing_id": "imported", "calendar_last_scraped": "2024-06-10"}
    calendars_df = create_input_df(spark, "calendars", [key | {"availability_30": 7}])
    feed_df = create_delivery_df(spark, 1, 11, listing_id="older").union(
        create_delivery_df(spark, 3, 13, 1, "newer")
    )
    feed_df = feed_df.union(create_delivery_df(spark, 1, 12, listing_id="same"))
    for listing_id in ("imported", "older", "newer", "same", "only", "merged"):
        feed_df = feed_df.union(create_delivery_df(spark, 2, 12, listing_id=listing_id))
    history = import_history(calendars_df, str(tmp_path))
    upsert_deliveries(feed_df, history)
    merge_snapshot(create_delivery_df(spark, 2, 30, listing_id="merged"), history)
    rows_before = bag(history.read())
    with pytest.raises(InterruptedError):
        withdraw_snapshot(
            history, 2, feed_df, calendars_df, before_commit=interrupt_commit
        )
    assert bag(history.read()) == rows_before

    changes_df = withdraw_snapshot(history, 2, feed_df, calendars_df)
    changes_df = changes_df.select("listing_id", "availability_30", "change")
    expected_changes = [
        ("imported", 7, "restored"),
        ("older", 11, "restored"),
        ("only", None, "deleted"),
    ]
    assert sorted(rows(changes_df)) == expected_changes
    version = history.version()
    assert [
        withdraw_snapshot(history, n, feed_df, calendars_df).count() for n in (2, 9)
    ] == [0, 0]
    upsert_deliveries(feed_df, history)
    assert history.version() == version
    expected = [
        ("imported", 7),
        ("merged", 30),
        ("newer", 13),
        ("older", 11),
        ("same", 12),
    ]
    assert read_availability(history) == expected


@pytest.mark.parametrize("free_days_before", [7, 20])
def test_late_delivery_does_not_overwrite_backfilled_row(
    spark, tmp_path, free_days_before
):
    key = {"listing_id": "1", "calendar_last_scraped": "2024-06-10"}
    calendars_df = create_input_df(
        spark, "calendars", [key | {"availability_30": free_days_before}]
    )
    history = import_history(calendars_df, str(tmp_path))
    backfill(create_delivery_df(spark, 2, free_days=20), history)
    upsert_deliveries(create_delivery_df(spark, 1, free_days=10), history)
    assert rows(history.read().select("availability_30")) == [(20,)]


def test_import_resets_backfill_progress(spark, history):
    assert backfill(create_delivery_df(spark, 1, free_days=10), history) == [1]
    import_history(create_input_df(spark, "calendars", []), history.location)
    assert backfill(create_delivery_df(spark, 1, free_days=10), history) == [1]
    assert history.read().count() == 1
