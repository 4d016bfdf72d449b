"""Streaming source that emits the names and sizes of new files in a folder.

Spark's file source skips names starting with ``.`` or ``_``, which the batch load includes. This
source uses the same listing as the batch load. New files are grouped into numbered batches (lots),
each written to a metadata log before its offset is reported, so an offset is just a lot count.
"""

import json
import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from roomtally.sources.files import make_folder, qualify_path
from roomtally.sources.storage import Storage

Offset = dict[str, int]


class _FolderStreamReader(DataSourceStreamReader):
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pattern: str,
        log_dir: str,
        lot_size: int,
    ):
        self._folder = qualify_path(spark, folder)
        self._log = qualify_path(spark, log_dir)
        self._storage = Storage.at(spark, self._folder)
        self._log_storage = Storage.at(spark, self._log)
        self._pattern, self._lot_size = pattern, lot_size
        self._lots = 0
        self._announced: set[str] = set()

    def _files_of(self, lot_id: int) -> list[list]:
        with self._log_storage.open(f"{self._log}/{lot_id}.json") as stream:
            return json.loads(stream.read())

    def initialOffset(self) -> Offset:
        return {"lots": 0}

    def latestOffset(self) -> Offset:
        lot_count = sum(
            entry.name.endswith(".json")
            for entry in self._log_storage.files_in(self._log)
        )
        for lot_id in range(self._lots, lot_count):
            self._announced.update(name for name, *_ in self._files_of(lot_id))
        self._lots = lot_count
        new_files = (
            file
            for file in self._storage.files_in(self._folder)
            if fnmatchcase(file.name, self._pattern)
            and file.name not in self._announced
        )
        for files in batched(new_files, self._lot_size):
            with self._log_storage.write(
                f"{self._log}/{lot_count}.json", self._log
            ) as stream:
                stream.write(json.dumps(files).encode())
            lot_count += 1
        return {"lots": lot_count}

    def partitions(self, start: Offset, end: Offset) -> list[InputPartition]:
        return [InputPartition(range(start["lots"], end["lots"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return (
            (lot_id, *file)
            for lot_id in partition.value
            for file in self._files_of(lot_id)
        )


def stream_new_files(
    spark: SparkSession, folder: str, pattern: str, log_dir: str, lot_size: int
) -> DataFrame:
    """Stream the ``lot``, ``name``, ``location`` and ``size`` of each file matching ``pattern``.

    Each lot is a batch of at most ``lot_size`` files, recorded in the metadata log at ``log_dir``.
    """
    make_folder(spark, log_dir)
    reader = _FolderStreamReader(spark, folder, pattern, log_dir, lot_size)
    source_name = f"arriving_files_{uuid.uuid4().hex}"

    class ArrivingFiles(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return "lot bigint, name string, location string, size bigint"

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return reader

    # Without this, an availableNow run recovering from a crash would stop after the replayed batch.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", True)
    spark.dataSource.register(ArrivingFiles)
    return spark.readStream.format(source_name).load()
