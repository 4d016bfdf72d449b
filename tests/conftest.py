"""Shared fixtures for the Spark session and the input datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from roomtally.session import start_session
from tests import odd_market
from tests.support import write_tables

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_temp_uri = tmp_path_factory.getbasetemp().as_uri()
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Jobs this short gain nothing from the optimising JIT, which competes with them for CPU.
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.hadoop.fs.viewfs.mounttable.store.link./mnt": base_temp_uri,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def mounted(tmp_path: Path) -> str:
    """Return ``tmp_path`` as a ViewFS URI that resolves only with the session's Hadoop config."""
    return f"viewfs://store/mnt/{tmp_path.name}"


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path of the sample dataset, which has a few thousand listings."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset of mostly missing, malformed, extreme or duplicate values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_market.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def markets(sample_tables: str, odd_tables: str, empty_tables: str) -> dict[str, str]:
    """Map each dataset name to its path."""
    return {"sample": sample_tables, "odd": odd_tables, "empty": empty_tables}


@pytest.fixture(params=["sample", "odd", "empty"])
def market(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the dataset names in ``markets``."""
    return request.param


@pytest.fixture
def tables(markets: dict[str, str], market: str) -> str:
    """Parametrize a test over the dataset paths in ``markets``."""
    return markets[market]
