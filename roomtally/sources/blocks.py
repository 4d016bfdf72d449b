"""Split input files into blocks so that large files are processed by multiple tasks."""

import functools
import io
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtally.sources.dialect import BYTE_ORDER_MARK, CsvDialect
from roomtally.sources.storage import FileInfo, Storage, get_storage
from roomtally.workspace import materialize

# Each task holds one block in memory at a time and processes about TASK_BYTES in total.
BLOCK_BYTES = 16 << 20
TASK_BYTES = 128 << 20
# Estimated cost of opening a remote file, as the number of bytes readable in the same time.
FILE_OPEN_COST_BYTES = 2 << 20

_FILES_SCHEMA = pa.schema(
    [("name", pa.string()), ("location", pa.string()), ("size", pa.int64())]
)
_QUOTE_SCAN_SCHEMA = (
    "name string, location string, start bigint, end bigint, line_start bigint, "
    "ends_quoted boolean, record_start_if_quoted bigint, ends_quoted_if_quoted boolean"
)


def _spread(
    blocks: DataFrame, files: Sequence[FileInfo], block_bytes: int
) -> DataFrame:
    """Repartition blocks based on total file size, since Spark only sees the small metadata rows."""
    total_bytes = sum(file.size for file in files)
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil(
        (total_bytes + len(files) * FILE_OPEN_COST_BYTES) / TASK_BYTES
    )
    return blocks.repartition(
        max(
            min(parallelism, len(files) + total_bytes // block_bytes), min_partitions, 1
        )
    )


def _byte_ranges(
    spark: SparkSession, files: Sequence[FileInfo], block_bytes: int
) -> DataFrame:
    files_df = spark.createDataFrame(
        pa.Table.from_pylist([f._asdict() for f in files], _FILES_SCHEMA)
    )
    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(block_bytes))
    end = least(col("start") + block_bytes, "size").alias("end")
    return files_df.withColumn("start", explode(starts)).select(
        "name", "location", "start", end
    )


def split_into_byte_blocks(
    spark: SparkSession, files: Sequence[FileInfo], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the ``name``, ``location``, ``start`` and ``end`` of each fixed-size block.

    An empty file produces one block.
    """
    return _spread(_byte_ranges(spark, files, block_bytes), files, block_bytes)


def map_blocks(
    blocks: DataFrame,
    storage: Storage,
    func: Callable[..., pa.Table | dict[str, Any]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func(name, file, start, end)`` to each block; it must return a table or a row dict."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                with storage.open(block["location"]) as file:
                    result = func(block["name"], file, block["start"], block["end"])
                if isinstance(result, dict):
                    result = pa.Table.from_pylist([block | result], arrow_schema)
                yield from result.to_batches()

    return blocks.mapInArrow(process_partition, schema)


def _scan_quotes(
    name: str, file: pa.NativeFile, start: int, end: int, delimiter: str
) -> dict[str, Any]:
    """Scan the lines that start in a block, for both initial quote states (unquoted and quoted)."""
    with io.BufferedReader(file) as stream:
        if start > 0:
            stream.seek(start - 1)
            stream.readline()
        line_start = stream.tell()
        lines = (
            stream.read(end - line_start - 1) + stream.readline()
            if line_start < end
            else b""
        )
    if start == 0:
        lines = lines.removeprefix(BYTE_ORDER_MARK)

    # A quote is an opening quote only at the start of a field; elsewhere it is a literal character.
    field_char = rf"[^{re.escape(delimiter)}\r\n]"
    quote_pattern = rf'(?<!{field_char})"(?:[^"]++|"")*+"|(?<={field_char})"'
    balanced_quotes = re.compile(rf'(?:[^"]++|{quote_pattern})*+'.encode())
    first_record = re.match(rf'(?:[^"\n]++|{quote_pattern})*+\n'.encode(), b'"' + lines)
    return {
        "line_start": line_start,
        "ends_quoted": not balanced_quotes.fullmatch(lines),
        "record_start_if_quoted": (
            line_start + first_record.end() - 1 if first_record else None
        ),
        "ends_quoted_if_quoted": not balanced_quotes.fullmatch(b'"' + lines),
    }


def _align_to_records(blocks: DataFrame, storage: Storage, delimiter: str) -> DataFrame:
    """Align fixed-size blocks to record boundaries.

    A newline may be inside a quoted field, which cannot be determined from one block alone. Each
    block is therefore scanned for both initial quote states, and the actual state is propagated
    from the start of the file. A block preserves, toggles or resets the incoming state.
    """
    scan_block = functools.partial(_scan_quotes, delimiter=delimiter)
    scans = map_blocks(
        blocks, storage, scan_block, StructType.fromDDL(_QUOTE_SCAN_SCHEMA)
    )
    file_window = Window.partitionBy("location").orderBy("start")
    reset_count = count_if(col("ends_quoted") == col("ends_quoted_if_quoted")).over(
        file_window
    )
    reset_window = Window.partitionBy("location", "resets").orderBy("start")
    quote_states = scans.withColumn("resets", reset_count).withColumn(
        "ends_in_cell", count_if("ends_quoted").over(reset_window) % 2 == 1
    )
    starts_quoted = lag("ends_in_cell", default=False).over(file_window)
    record_start = when(starts_quoted, col("record_start_if_quoted"))
    boundaries = quote_states.select(
        "name",
        "location",
        record_start.otherwise(col("line_start")).alias("start"),
        F.max("end").over(Window.partitionBy("location")).alias("size"),
    ).dropna(subset="start")
    end = coalesce(lead("start").over(file_window), "size").alias("end")
    return boundaries.select("name", "location", "start", end).where(
        col("start") < col("end")
    )


def split_into_record_blocks(
    spark: SparkSession,
    files: Sequence[FileInfo],
    dialect: CsvDialect,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like :func:`split_into_byte_blocks`, but every block contains only complete CSV records.

    Only files larger than one block need the extra scan for record boundaries, and it runs once.
    """
    if not dialect.is_splittable:
        block_bytes = max([block_bytes, *(file.size for file in files)])
    blocks = _byte_ranges(
        spark, [file for file in files if file.size <= block_bytes], block_bytes
    )
    if large_files := [file for file in files if file.size > block_bytes]:
        byte_blocks = split_into_byte_blocks(spark, large_files, block_bytes)
        aligned_blocks = _align_to_records(
            byte_blocks, get_storage(spark, large_files), dialect.delimiter
        )
        blocks = blocks.unionByName(materialize(aligned_blocks, "blocks"))
    return _spread(blocks, files, block_bytes)
