"""Fixtures for the corpus operator tests."""

import os
from collections.abc import Iterator

import pytest

from roomtally.llm.queries import TOKENIZER_FILE
from tests.support import settings


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(autouse=True)
def few_partitions(spark) -> Iterator[None]:
    """Use three shuffle partitions: fast on tiny inputs, but still covering partition boundaries."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
