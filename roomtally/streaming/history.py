"""Upsert streaming records into the availability history and refresh its monthly report."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from roomtally.history.deliveries import upsert_deliveries
from roomtally.history.monthly_report import refresh_monthly_report
from roomtally.schema import CALENDAR_PAYLOAD, DELIVERY_ORDER
from roomtally.sources.versioned import VersionedTable

# Feed columns required to build the history.
HISTORY_INPUT_COLUMNS = (
    "id",
    "calendar_last_scraped",
    *DELIVERY_ORDER,
    *CALENDAR_PAYLOAD,
)


def history_writer(
    feed: DataFrame,
    history: VersionedTable,
    monthly_report: VersionedTable | None = None,
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch into the history.

    If ``monthly_report`` is given, it is refreshed incrementally after each upsert. A correction
    replaces the original row, so the report never counts both.
    """

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        upsert_deliveries(batch, history)
        if monthly_report is not None:
            refresh_monthly_report(monthly_report, history)

    return feed.select(*HISTORY_INPUT_COLUMNS).writeStream.foreachBatch(write_batch)
