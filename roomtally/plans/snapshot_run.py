"""The end-to-end snapshot pipeline: load, answer questions, merge, report and publish.

Each step either replaces its output or leaves it unchanged, and the history is updated in a single
commit. To recover from a failure at any point, rerun the pipeline.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from enum import StrEnum
from functools import cache, partial

from pyspark.sql import DataFrame

from roomtally.history.merge import MergeCounts, merge_snapshot
from roomtally.plans.warehouse import Warehouse
from roomtally.reports.booking_rates import (
    ROOM_TYPE_ORDER,
    top_neighbourhoods_by_month,
    unavailability_by_room_type,
)
from roomtally.reports.listings import listings_by_neighbourhood
from roomtally.reports.questions import write_question_report
from roomtally.reports.reviews import median_reviews, median_reviews_by_host_category
from roomtally.session import in_background, run_concurrently
from roomtally.sources.csv_writer import PublishedObject, publish_csv
from roomtally.sources.dialect import CsvDialect
from roomtally.sources.drop_folder import SNAPSHOT_FILE_PATTERN, load_snapshot
from roomtally.sources.tables import LoadCounts, write_table

log = logging.getLogger(__name__)

PUBLISHED_REPORT = "unavailability_by_room_type"
PUBLISHED_OBJECT = f"{PUBLISHED_REPORT}.csv"


class Step(StrEnum):
    """Progress events emitted during a run, in execution order."""

    LOADED = "listings replaced"
    ANSWERED = "questions answered"
    MERGING = "history rows written, not yet committed"
    MERGED = "history merged"
    REPORTED = "reports stored"
    PUBLISHED = "report published"


@dataclass(frozen=True)
class RunResult:
    """The outcome of a run, including its persisted answers and reports."""

    load: LoadCounts
    answers: DataFrame
    merge: MergeCounts
    reports: dict[str, DataFrame]
    publication: PublishedObject


def build_standard_reports(
    listings: DataFrame, history: DataFrame
) -> dict[str, DataFrame]:
    """Build the five standard reports, keyed by output name."""
    return {
        PUBLISHED_REPORT: unavailability_by_room_type(listings),
        "median_reviews": median_reviews(listings),
        "median_reviews_by_host_category": median_reviews_by_host_category(listings),
        "listings_by_neighbourhood": listings_by_neighbourhood(listings),
        "top_neighbourhoods_by_month": top_neighbourhoods_by_month(history, listings),
    }


def write_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the reports from :func:`build_standard_reports` and read them back from storage."""
    reports = build_standard_reports(warehouse.listings(), warehouse.history().read())

    def write_report(name: str) -> DataFrame:
        return write_table(reports[name], warehouse.report_location(name))

    return dict(zip(reports, run_concurrently(warehouse.spark, write_report, reports)))


def run_snapshot(
    warehouse: Warehouse,
    drop_folder: str,
    destination: str,
    *,
    object_name: str = PUBLISHED_OBJECT,
    dialect: CsvDialect = CsvDialect(),
    pattern: str = SNAPSHOT_FILE_PATTERN,
    max_columns: int | None = None,
    allow_empty: bool = False,
    on_step: Callable[[Step], None] = log.info,
) -> RunResult:
    """Run the pipeline on the snapshot in ``drop_folder`` and publish to ``destination``.

    ``max_columns`` and ``allow_empty`` control which inputs :func:`load_snapshot` rejects.
    ``on_step`` is a progress callback and may raise to abort the run.
    """
    spark = warehouse.spark
    listings_location = warehouse.listings_location
    validation_options = {"max_columns": max_columns, "allow_empty": allow_empty}
    load_counts = load_snapshot(
        spark, drop_folder, listings_location, dialect, pattern, **validation_options
    )
    on_step(Step.LOADED)

    # Write the question report concurrently with the merge, which waits for it before committing.
    listings = warehouse.listings()
    write_answers = partial(
        write_question_report, listings, warehouse.report_location("questions")
    )
    with in_background(spark, write_answers) as answers_future:

        @cache
        def wait_for_answers() -> DataFrame:
            answers_df = answers_future.result()
            on_step(Step.ANSWERED)
            return answers_df

        def before_commit() -> None:
            wait_for_answers()
            on_step(Step.MERGING)

        merge_counts = merge_snapshot(listings, warehouse.history(), before_commit)
    answers = wait_for_answers()
    on_step(Step.MERGED)

    reports = write_reports(warehouse)
    on_step(Step.REPORTED)

    publication = publish_csv(
        reports[PUBLISHED_REPORT], ROOM_TYPE_ORDER, destination, object_name
    )
    on_step(Step.PUBLISHED)
    return RunResult(load_counts, answers, merge_counts, reports, publication)
