"""Read multiple CSV files in one scan, resolving columns from each file's own header.

Spark's CSV source is unsuitable for these files for two reasons. It maps columns by position,
which silently misaligns files with different headers. It also reads each file in a single task in
multiline mode. Instead, Spark distributes record-aligned blocks and Arrow parses them.
"""

import csv
import functools
import io
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and
from pyspark.sql.types import StringType, StructType

from roomtally.schema import fields
from roomtally.sources.blocks import (
    BLOCK_BYTES,
    split_into_byte_blocks,
    map_blocks,
    split_into_record_blocks,
)
from roomtally.sources.cells import parse_records
from roomtally.sources.dialect import BYTE_ORDER_MARK, CsvDialect
from roomtally.sources.storage import FileInfo, get_storage

SOURCE_FILE = "source_file"

_MAX_FIELD_SIZE = 2**31 - 1
# Estimated header size, used only for partitioning. Longer headers are still read in full.
_HEADER_BYTES = 64 << 10
_COUNT_COLUMNS = ("record_count", "short_records", "long_records")


class _ParsedBlock(NamedTuple):
    """A block's non-empty records, padded or truncated to match the file's header."""

    header: list[str]
    records: pa.Table
    short_records: int
    long_records: int
    is_decodable: bool


def _read_header(file: pa.NativeFile, dialect: CsvDialect) -> list[str]:
    """Return the first record of ``file`` and close the file."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    has_bom = file.read_at(len(BYTE_ORDER_MARK), 0) == BYTE_ORDER_MARK
    file.seek(len(BYTE_ORDER_MARK) if has_bom else 0)
    with io.TextIOWrapper(
        io.BufferedReader(file), dialect.encoding, "replace", newline=""
    ) as stream:
        return next(filter(None, csv.reader(stream, delimiter=dialect.delimiter)), [])


def _parse_block(
    file: pa.NativeFile, start: int, end: int, dialect: CsvDialect
) -> _ParsedBlock:
    data = file.read_at(end - start, start)
    header = _read_header(file, dialect)
    num_columns = len(header)
    if not num_columns:
        return _ParsedBlock(header, pa.table({}), 0, 0, True)
    if start == 0:
        data = data.removeprefix(BYTE_ORDER_MARK)
    try:
        text, is_decodable = data.decode(dialect.encoding), True
    except UnicodeDecodeError:
        text, is_decodable = data.decode(dialect.encoding, "replace"), False

    by_field_count = parse_records(text, num_columns, dialect.delimiter)
    if start == 0:
        by_field_count[num_columns] = by_field_count[num_columns].slice(1)
    records = pa.concat_tables(by_field_count.values())
    has_value = functools.reduce(pc.or_, map(pc.is_valid, records.columns))
    num_short = sum(
        len(table)
        for num_fields, table in by_field_count.items()
        if num_fields < num_columns
    )
    num_long = sum(
        len(table)
        for num_fields, table in by_field_count.items()
        if num_fields > num_columns
    )
    return _ParsedBlock(
        header, records.filter(has_value), num_short, num_long, is_decodable
    )


def read_headers(
    spark: SparkSession, files: Sequence[FileInfo], dialect: CsvDialect
) -> DataFrame:
    """Return the ``name`` and ``header`` of each file, reading only its first record."""

    def extract_header(
        name: str, file: pa.NativeFile, start: int, end: int
    ) -> dict[str, Any]:
        return {"header": _read_header(file, dialect)}

    header_blocks = split_into_byte_blocks(
        spark, [file._replace(size=_HEADER_BYTES) for file in files]
    )
    schema = StructType.fromDDL("name string, header array<string>")
    return map_blocks(header_blocks, get_storage(spark, files), extract_header, schema)


def read_records(
    spark: SparkSession,
    files: Sequence[FileInfo],
    column_mapping: Mapping[str, str],
    dialect: CsvDialect,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read ``files`` into string columns, with the file name in a leading ``SOURCE_FILE`` column.

    ``column_mapping`` maps the header names to read to their output column names. Empty and missing
    fields become null, extra fields are dropped, and all-null records are skipped. Whitespace is
    preserved. For duplicate header names, the last column is used. Decoding errors fail the job.
    """
    output_columns = [SOURCE_FILE, *column_mapping.values()]

    def read_block(name: str, file: pa.NativeFile, start: int, end: int) -> pa.Table:
        block = _parse_block(file, start, end, dialect)
        if not block.is_decodable:
            raise ValueError(f"{name} is not valid {dialect.encoding}")
        num_rows = block.records.num_rows
        columns_by_name = dict(zip(block.header, block.records.columns))
        arrays = [
            columns_by_name.get(column, pa.nulls(num_rows, pa.string()))
            for column in column_mapping
        ]
        return pa.table(
            [pa.repeat(name, num_rows), *arrays], output_columns
        ).combine_chunks()

    blocks = split_into_record_blocks(spark, files, dialect, block_bytes)
    schema = StructType(fields(StringType(), *output_columns))
    return map_blocks(blocks, get_storage(spark, files), read_block, schema)


def profile_files(
    spark: SparkSession,
    files: Sequence[FileInfo],
    dialect: CsvDialect,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``name``, ``location``, ``header`` and record counts of each file, even if malformed.

    ``record_count`` matches the :func:`read_records` row count when ``is_decodable`` is true.
    ``short_records`` and ``long_records`` count records with fewer or more fields than the header.
    Empty lines are not counted.
    """

    def profile_block(
        name: str, file: pa.NativeFile, start: int, end: int
    ) -> dict[str, Any]:
        block = _parse_block(file, start, end, dialect)
        return block._asdict() | {"record_count": block.records.num_rows}

    counts_ddl = ", ".join(f"{column} bigint" for column in _COUNT_COLUMNS)
    schema = f"name string, location string, header array<string>, {counts_ddl}, is_decodable boolean"
    blocks = split_into_record_blocks(spark, files, dialect, block_bytes)
    block_stats = map_blocks(
        blocks, get_storage(spark, files), profile_block, StructType.fromDDL(schema)
    )
    return block_stats.groupBy("name", "location", "header").agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS),
        bool_and("is_decodable").alias("is_decodable"),
    )
