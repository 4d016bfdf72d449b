"""Helpers for creating and cloning Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results. Set master, memory and shuffle partitions via spark-submit.
SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Allow AQE to also resize the partitions of the change set cached during an upsert.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # History rows are narrow when shuffled and hashed afterwards, so small partitions are CPU-heavy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single run or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session configured with ``SPARK_CONF`` and any ``overrides``."""
    conf = {**SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("roomtally").config(map=conf).getOrCreate()


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Clone the session with ``num_partitions`` shuffle partitions, leaving the original unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    # Otherwise Spark would refuse to copy settings such as spark.checkpoint.dir.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


@contextmanager
def in_background(
    spark: SparkSession, job: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run ``job`` in a background thread and wait for it to finish when the context exits."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(job))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on all ``items`` concurrently, so straggler tasks do not leave cores idle.

    Results are returned in input order. Exceptions are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
