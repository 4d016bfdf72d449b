"""Restore a folder from an archive table with one row per file."""

from collections.abc import Iterable, Iterator
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame

from roomtally.sources.files import make_folder, qualify_path
from roomtally.sources.storage import Storage
from roomtally.workspace import new_temp_path


def unpack_files(archive: DataFrame, folder: str) -> int:
    """Write each row's ``file_bytes`` to ``file_path`` under ``folder`` and return the file count.

    Executors write to a sibling staging folder and rename each file into place, so failed or
    retried tasks never expose partial files to a load.
    """
    spark = archive.sparkSession
    folder = qualify_path(spark, folder)
    storage = Storage.at(spark, folder)
    staging_dir = f"{folder}.incoming"
    make_folder(spark, folder)
    make_folder(spark, staging_dir)

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                if path.startswith("/") or ".." in PurePosixPath(path).parts:
                    raise ValueError(f"{path!r} would lie outside the folder")
                with storage.write(f"{folder}/{path}", staging_dir) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_path"])

    return (
        archive.select("file_path", "file_bytes")
        .mapInArrow(write_files, "file_path string")
        .count()
    )


def restore_folder(archive: DataFrame, subfolder: str | None = None) -> str:
    """Unpack an archive, or one of its subfolders, to a new temporary folder and return its path."""
    root = folder = qualify_path(
        archive.sparkSession, new_temp_path(archive.sparkSession, "drop")
    )
    if subfolder:
        archive = archive.filter(archive.file_path.startswith(f"{subfolder}/"))
        folder = f"{root}/{subfolder}"
        make_folder(archive.sparkSession, folder)
    unpack_files(archive, root)
    return folder
