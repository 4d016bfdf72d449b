"""Test helpers for building small tables and computing reference results in Python and DuckDB."""

import csv
import inspect
import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from roomtally.schema import INPUT_TABLES

Record = Mapping[str, Any]

csv.field_size_limit(2**31 - 1)


def create_arrow_table(table_name: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``table_name``; missing fields are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(INPUT_TABLES[table_name])
    )


def create_input_df(
    spark: SparkSession, table_name: str, records: Iterable[Record]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, records))


def write_tables(directory: Path, **records_by_table: Iterable[Record]) -> str:
    """Write all input tables to a directory as Parquet; tables given no records are empty."""
    for table_name in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table_name, records_by_table.get(table_name, [])),
            directory / f"{table_name}.parquet",
        )
    return str(directory)


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def read_table(data_dir: str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(conn.sql(query))


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float) and abs(value) > 1e13:
        # A double this large lacks two-decimal precision, so compare only its leading digits.
        return float(f"{value:.12g}")
    return value


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows in order, as plain tuples with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [_normalize_value(record) for record in table.to_pylist()]


def bag(result: DataFrame | pa.Table) -> Counter:
    """Collect the rows as a multiset for order-independent comparison."""
    return Counter(rows(result))


def parse_csv_rows(
    content: bytes, delimiter: str = ",", encoding: str = "utf-8-sig"
) -> list[list[str]]:
    """Parse a CSV file's header and data rows with the standard library, skipping blank lines."""
    buffer = io.StringIO(content.decode(encoding), newline="")
    return [cells for cells in csv.reader(buffer, delimiter=delimiter) if cells]


def parse_csv_records(content: bytes, **dialect: str) -> list[dict[str, str]]:
    """Parse a CSV file into dicts, omitting empty cells and records with no values."""
    header, *data_rows = parse_csv_rows(content, **dialect) or [[]]
    records = (
        {name: cell for name, cell in zip(header, cells) if cell} for cells in data_rows
    )
    return [record for record in records if record]


def read_csv_files(data_dir: str, subdir: str = "") -> dict[str, bytes]:
    """Read the ``*.csv`` files directly under the archived drop folder, or under its ``subdir``."""
    return {
        path.name: file["file_bytes"]
        for file in read_table(data_dir, "drop_files")
        if (path := Path(file["file_path"])).parent == Path(subdir)
        and path.name.endswith(".csv")
    }


def list_parquet_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def get_partition_sizes(result: DataFrame) -> list[int]:
    return list(Counter(rows(result.select(spark_partition_id()))).values())


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented ``df`` and a function that reports how many times it has been scanned."""
    row_count = df.count()
    rows_scanned = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_scanned.value / row_count


def run_cases_concurrently(
    request: pytest.FixtureRequest, test_func: Callable, job: Callable
) -> Callable:
    """Run ``job`` concurrently for all selected cases of ``test_func``, as small jobs leave most cores idle.

    The parameters of ``job`` are matched to the test's parameters by name. The returned function
    takes the same arguments as ``job`` and returns that case's result or re-raises its exception.
    """
    param_names = inspect.signature(job).parameters
    selected_params = [
        item.callspec.params for item in request.session.items if item.obj is test_func
    ]
    cases = [tuple(params[name] for name in param_names) for params in selected_params]
    with ThreadPoolExecutor(6) as pool:
        futures = {case: pool.submit(job, *case) for case in cases}
    return lambda *case: futures[case].result()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


# Disable auto-broadcast joins and AQE coalescing so small test data is planned and partitioned like large data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
