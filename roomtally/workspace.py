"""Temporary storage that is shared by all executors and survives executor loss."""

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roomtally.sources import files

_RUN_PREFIX = "roomtally-"


def shared_root(spark: SparkSession) -> str:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix=_RUN_PREFIX))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _get_run_folder_name(spark: SparkSession) -> str:
    return f"{_RUN_PREFIX}{spark.sparkContext.applicationId}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path under the shared directory."""
    return f"{shared_root(spark)}/{_get_run_folder_name(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def find_idle_run_folders(spark: SparkSession, idle_hours: float) -> list[str]:
    """List the run folders of other applications with no new table in the last ``idle_hours``."""
    root = shared_root(spark)
    cutoff = time.time() - idle_hours * 3600
    runs = (
        run for run in files.entries(spark, root) if run.name.startswith(_RUN_PREFIX)
    )
    other_runs = (run for run in runs if run.name != _get_run_folder_name(spark))
    return [f"{root}/{run.name}" for run in other_runs if run.modified <= cutoff]


def _read_materialized(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, truncating the lineage."""
    return _read_materialized(rows, new_temp_path(rows.sparkSession, prefix))


def iterate_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
    prefix: str,
) -> DataFrame:
    """Apply ``step`` until ``is_done``, materializing each result and deleting the previous one."""
    spark, remove_previous = rows.sparkSession, None
    while True:
        folder = new_temp_path(spark, prefix)
        remove_current = files.create_folder_exclusively(spark, folder)
        rows = _read_materialized(step(rows), f"{folder}/rows")
        if remove_previous:
            remove_previous()
        if is_done(rows):
            return rows
        remove_previous = remove_current


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage like :func:`materialize`, but preserve partitioning and row order."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
