"""Tests for the end-to-end snapshot pipeline, restart recovery, and the CLI."""

from pathlib import Path

import pytest

from roomtally.cli import available_queries, main
from roomtally.history.merge import merge_snapshot
from roomtally.history.sql import UPSERT_CALENDAR_HISTORY
from roomtally.plans import queries
from roomtally.plans.snapshot_run import PUBLISHED_OBJECT, Step, run_snapshot
from roomtally.plans.warehouse import Warehouse
from roomtally.reports.sql import PUBLISH_UNAVAILABILITY_REPORT
from roomtally.schema import CALENDARS_SCHEMA
from tests import small_snapshot
from tests.support import (
    bag,
    read_csv_files,
    parse_csv_records,
    create_input_df,
    read_table,
    rows,
    run_cases_concurrently,
    run_sql,
    list_parquet_files,
    write_files,
    write_tables,
)


@pytest.fixture
def after_load(tables, tmp_path):
    """Return the input tables with listings replaced by the drop folder's records."""
    records = [
        record
        for content in read_csv_files(tables).values()
        for record in parse_csv_records(content)
    ]
    return write_tables(
        tmp_path, listings=records, calendars=read_table(tables, "calendars")
    )


@pytest.fixture(scope="module")
def published_report(request, spark, markets):
    def run_case(market):
        return rows(queries.snapshot_run(spark, markets[market]))

    return run_cases_concurrently(
        request, test_the_run_publishes_the_report_of_the_drop_folder, run_case
    )


def test_the_run_publishes_the_report_of_the_drop_folder(
    published_report, market, after_load
):
    expected_df = run_sql(after_load, PUBLISH_UNAVAILABILITY_REPORT)
    assert published_report(market) == rows(expected_df)


@pytest.fixture(scope="module")
def final_history(request, spark, markets):
    def run_case(market):
        return bag(queries.snapshot_run_restart(spark, markets[market]))

    return run_cases_concurrently(
        request, test_a_restarted_run_ends_with_the_merged_history, run_case
    )


def test_a_restarted_run_ends_with_the_merged_history(
    final_history, market, after_load
):
    expected_df = run_sql(after_load, UPSERT_CALENDAR_HISTORY).select(
        CALENDARS_SCHEMA.names
    )
    assert final_history(market) == bag(expected_df)


@pytest.fixture(scope="module")
def drop_folder(tmp_path_factory):
    return write_files(
        tmp_path_factory.mktemp("drop"), {"snapshot.csv": small_snapshot.CSV}
    )


def create_warehouse_with_history(spark, warehouse_dir):
    warehouse = Warehouse(spark, str(warehouse_dir))
    seed_records = [
        {"id": "1", "calendar_last_scraped": day}
        for day in ("2024-03-10", "2024-06-10")
    ]
    merge_snapshot(
        create_input_df(spark, "listings", seed_records), warehouse.history()
    )
    return warehouse


def run_and_collect_outputs(warehouse, drop_folder):
    result = run_snapshot(warehouse, drop_folder, warehouse.location("published"))
    output_dfs = [warehouse.listings(), warehouse.history().read(), result.answers]
    published_files = Path(warehouse.root, "published").iterdir()
    published_contents = {file.name: file.read_text() for file in published_files}
    return [*map(bag, [*output_dfs, *result.reports.values()]), published_contents]


@pytest.fixture(scope="module")
def uninterrupted(spark, drop_folder, tmp_path_factory):
    warehouse = create_warehouse_with_history(
        spark, tmp_path_factory.mktemp("warehouse")
    )
    return run_and_collect_outputs(warehouse, drop_folder)


@pytest.fixture(scope="module")
def restarted(request, spark, drop_folder, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("restarts")

    def interrupt_and_restart(stop_at):
        warehouse = create_warehouse_with_history(spark, base_dir / stop_at.name)

        def inject_failure(step):
            if step is stop_at:
                raise InterruptedError

        with pytest.raises(InterruptedError):
            run_snapshot(
                warehouse,
                drop_folder,
                warehouse.location("published"),
                on_step=inject_failure,
            )
        return warehouse.history().read().count(), run_and_collect_outputs(
            warehouse, drop_folder
        )

    return run_cases_concurrently(
        request, test_a_restart_ends_like_an_uninterrupted_run, interrupt_and_restart
    )


@pytest.mark.parametrize("stop_at", Step)
def test_a_restart_ends_like_an_uninterrupted_run(restarted, uninterrupted, stop_at):
    history_count_at_stop, outputs = restarted(stop_at)
    was_merged = stop_at in (Step.MERGED, Step.REPORTED, Step.PUBLISHED)
    assert history_count_at_stop == (9 if was_merged else 2)
    assert outputs == uninterrupted


def test_empty_input_fails_before_writing_to_warehouse(spark, tmp_path):
    input_dir = write_files(tmp_path / "drop", {"header.csv": "id,name\n,\n"})
    with pytest.raises(ValueError, match="No records"):
        run_snapshot(
            Warehouse(spark, str(tmp_path / "warehouse")), input_dir, str(tmp_path)
        )
    assert not (tmp_path / "warehouse").exists()


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a function that runs a CLI command on a temporary warehouse and returns its stdout."""
    (tmp_path / "arguments").write_text(f"--warehouse={tmp_path / 'warehouse'}\n")

    def run_command(*args):
        assert main([*args, f"@{tmp_path / 'arguments'}"]) == 0
        return capsys.readouterr().out

    return run_command


def test_snapshot_commands(command, drop_folder, tmp_path):
    assert "deleted=0, inserted=10" in command("load", "--drop-folder", drop_folder)
    assert "How many listings are there?" in command("questions")
    assert "inserted=8" in command("merge")
    assert "mediane_nombre_avis" in command("reports")
    assert "drift_pct" in command("drift", "--drop-folder", drop_folder)
    stdout = command("run", "--drop-folder", drop_folder, "--publish-to", str(tmp_path))
    assert "deleted=10, inserted=10" in stdout
    assert "unchanged=8" in stdout
    assert (
        (tmp_path / PUBLISHED_OBJECT).read_text().startswith("mois_scraping,room_type,")
    )
    assert command("purge") == "10 rows deleted\n"
    assert command("unused").count("/listings/data/") == 2


def test_backfill_and_maintenance_commands(command, odd_tables):
    feed_arg = f"--feed={odd_tables}/listing_feed.parquet"
    calendars_arg = f"--calendars={odd_tables}/calendars.parquet"
    assert "imported" in command("import-history", calendars_arg)
    assert command("backfill", feed_arg, "--stop-after=1").count("\n|") == 2
    assert "restored" in command("withdraw", "2", feed_arg, calendars_arg)
    assert "/reports/monthly_unavailability/data/" in command("unused")
    stored_row_count = len(read_table(odd_tables, "calendars"))
    assert f"stored_rows={stored_row_count})" in command("compact").splitlines()[1]
    assert "calendars/data/0000000001-" in command("unused")


def test_unused_command_lists_idle_work_dirs_of_other_runs(
    command, tmp_path, monkeypatch, spark
):
    monkeypatch.setattr("roomtally.workspace.shared_root", lambda _: str(tmp_path))
    for name in (
        "roomtally-ended",
        f"roomtally-{spark.sparkContext.applicationId}",
        "foreign",
    ):
        (tmp_path / name).mkdir()
    assert command("unused") == ""
    assert command("unused", "--idle-hours=0") == f"{tmp_path}/roomtally-ended\n"


@pytest.mark.parametrize(
    "job", ["landing", "history", "current-listings", "large-hosts", "daily-arrivals"]
)
def test_stream_command_processes_each_file_exactly_once(
    command, odd_tables, tmp_path, job
):
    feed_files = {"a.parquet": Path(odd_tables, "listing_feed.parquet").read_bytes()}
    input_files = {"a.csv": small_snapshot.CSV} if job == "landing" else feed_files
    inbox = write_files(tmp_path / "inbox", input_files)
    command("stream", job, "--inbox", inbox)
    first_run_files = list_parquet_files(tmp_path / "warehouse")
    command("stream", job, "--inbox", inbox)
    assert first_run_files
    assert list_parquet_files(tmp_path / "warehouse") == first_run_files


def test_check_command_fails_on_invalid_file(spark, drop_folder, tmp_path):
    assert main(["check", "--drop-folder", drop_folder]) == 0
    assert (
        main(["check", "--drop-folder", write_files(tmp_path, {"a.csv": "id\n1\n"})])
        == 1
    )


def test_check_command_reports_every_file_that_load_would_reject(
    spark, tmp_path, capsys
):
    # Inject a synthetic invalid UTF-8 byte.
    content = small_snapshot.CSV.encode().replace(b"2024", b"\xe9")
    input_dir = write_files(
        tmp_path / "drop", {f"{n}.csv": content for n in range(120)}
    )
    assert (
        main(
            [
                "check",
                "--drop-folder",
                input_dir,
                "--output",
                str(tmp_path / "verdicts"),
            ]
        )
        == 1
    )
    assert capsys.readouterr().out.count("is_valid=True, is_decodable=False") == 120
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == 120


def test_query_commands_list_queries_and_write_results(
    spark, sample_tables, tmp_path, capsys
):
    main(["queries"])
    assert "listing_count: The number of listings" in capsys.readouterr().out
    assert all(query.__doc__ for query in available_queries().values())
    main(
        [
            "query",
            "listing_count",
            "--tables",
            sample_tables,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    expected_count = len(read_table(sample_tables, "listings"))
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [(expected_count,)]
