"""End-to-end pipeline jobs that read the drop folder and history from the tables in ``sf_dir``.

Each job builds its own warehouse in the shared working directory.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from roomtally.history.merge import import_history
from roomtally.plans.snapshot_run import PUBLISHED_REPORT, Step, run_snapshot
from roomtally.plans.warehouse import Warehouse
from roomtally.schema import CALENDARS_SCHEMA
from roomtally.sources.archive import restore_folder
from roomtally.sources.csv_writer import read_published
from roomtally.sources.tables import read_input
from roomtally.workspace import new_temp_path


class _SimulatedFailure(Exception):
    """Raised to abort a run deliberately."""


def _prepare_run(spark: SparkSession, sf_dir: str) -> tuple[Warehouse, str, str]:
    """Return a warehouse seeded with the history, the drop folder and the publish destination."""
    warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"))
    import_history(read_input(spark, sf_dir, "calendars"), warehouse.history().location)
    drop_folder = restore_folder(read_input(spark, sf_dir, "drop_files"))
    return warehouse, drop_folder, warehouse.location("published")


def _fail_during_merge(step: Step) -> None:
    if step is Step.MERGING:
        raise _SimulatedFailure


def snapshot_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full snapshot pipeline and return the published report."""
    result = run_snapshot(*_prepare_run(spark, sf_dir), allow_empty=True)
    return read_published(
        spark, result.publication, result.reports[PUBLISHED_REPORT].schema
    )


def snapshot_run_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a failure during the merge, rerun the pipeline and return the recovered history."""
    warehouse, drop_folder, destination = _prepare_run(spark, sf_dir)
    with suppress(_SimulatedFailure):
        run_snapshot(
            warehouse,
            drop_folder,
            destination,
            allow_empty=True,
            on_step=_fail_during_merge,
        )
    run_snapshot(warehouse, drop_folder, destination, allow_empty=True)
    return warehouse.history().read().select(CALENDARS_SCHEMA.names)
