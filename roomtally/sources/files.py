"""File and folder operations using the Spark session's Hadoop file systems and configuration."""

import os
import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Matches Spark output: data and metadata files, their checksums, and staging and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-\d|_|spark-staging)|\w+=")


class DirectoryEntry(NamedTuple):
    """A file or subfolder in a directory listing. ``modified`` is in Unix epoch seconds."""

    name: str
    size: int
    modified: float


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration used by this session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _hadoop_class(spark: SparkSession, name: str) -> JavaObject:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _open(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = _hadoop_class(spark, "Path")(location)
    return path.getFileSystem(get_hadoop_conf(spark)), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, resolving any ``viewfs`` mount."""
    filesystem, path = _open(spark, location)
    path = filesystem.makeQualified(path)
    missing_parts = []
    if path.toString().startswith("viewfs:"):
        while not filesystem.exists(path):
            path, missing_parts = path.getParent(), [path.getName(), *missing_parts]
        path = filesystem.resolvePath(path)
    return "/".join([path.toString().rstrip("/"), *missing_parts])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = _open(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _open(spark, location)
    filesystem.mkdirs(path)


def _list_status(spark: SparkSession, folder: str) -> list[JavaObject]:
    filesystem, path = _open(spark, folder)
    if not filesystem.exists(path):
        return []
    if filesystem.getFileStatus(path).isFile():
        raise NotADirectoryError(f"Not a folder: {folder}")
    return list(filesystem.listStatus(path))


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's children, or an empty list if it does not exist."""
    return sorted(child.getPath().getName() for child in _list_status(spark, folder))


def entries(spark: SparkSession, folder: str) -> list[DirectoryEntry]:
    """List a folder like :func:`list_child_names`, including sizes and modification times."""
    return sorted(
        DirectoryEntry(
            child.getPath().getName(),
            child.getLen(),
            child.getModificationTime() / 1000,
        )
        for child in _list_status(spark, folder)
    )


def require_safe_to_overwrite(
    spark: SparkSession, location: str, *allowed_names: str
) -> None:
    """Raise ``FileExistsError`` if a folder has anything but Spark output and ``allowed_names``."""
    for name in list_child_names(spark, location):
        if not _SPARK_OUTPUT_PATTERN.match(name) and name not in allowed_names:
            raise FileExistsError(f"Not replacing {location}, which holds {name}")


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    filesystem, path = _open(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _resolve_staging_paths(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject, JavaObject]:
    """Return a location's file system, its path, and a hidden staging path in the same folder."""
    filesystem, path = _open(spark, qualify_path(spark, location))
    if path.toString().startswith("file:"):
        # Use the raw file system to avoid leaving a checksum file next to every file.
        filesystem = filesystem.getRawFileSystem()
    staging_path = _hadoop_class(spark, "Path")(
        path.getParent(), f".{uuid.uuid4().hex}.partial"
    )
    return filesystem, path, staging_path


def create_file_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    filesystem, path, staging_path = _resolve_staging_paths(spark, location)
    stream = filesystem.create(staging_path, False)
    try:
        stream.write(content)
        stream.close()
        # A local rename overwrites an existing target, so use a hard link, which fails instead.
        # On other file systems the rename itself fails.
        if path.toString().startswith("file:"):
            os.link(staging_path.toUri().getPath(), path.toUri().getPath())
        elif not filesystem.rename(staging_path, path):
            raise FileExistsError(location)
    finally:
        filesystem.delete(staging_path, False)


def copy_file(spark: SparkSession, source: str, target: str, content_type: str) -> int:
    """Copy a file between any two file systems and return its size in bytes.

    An existing target is replaced only after the copy is complete.
    """
    source_filesystem, source_path = _open(spark, source)
    if not source_filesystem.exists(source_path):
        raise FileNotFoundError(f"No such file: {source}")
    filesystem, path, staging_path = _resolve_staging_paths(spark, target)
    try:
        builder = filesystem.createFile(staging_path).recursive()
        output_stream = builder.opt(
            "fs.s3a.create.header.Content-Type", content_type
        ).build()
        io_utils = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils")
        io_utils.copyBytes(
            source_filesystem.open(source_path), output_stream, 1 << 20, True
        )
        if path.toString().startswith("file:"):
            os.replace(staging_path.toUri().getPath(), path.toUri().getPath())
        else:
            rename_enum = _hadoop_class(spark, "Options$Rename")
            rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            context = _hadoop_class(spark, "FileContext")
            context = context.getFileContext(path.toUri(), filesystem.getConf())
            context.rename(staging_path, path, rename_options)
        return filesystem.getFileStatus(path).getLen()
    except Py4JJavaError as error:
        raise OSError(f"Could not write {target}") from error


def create_folder_exclusively(
    spark: SparkSession, location: str
) -> Callable[[], object]:
    """Create a folder that must not already exist, and return a callback that deletes it."""
    filesystem, path = _open(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    filesystem.mkdirs(path)
    return lambda: filesystem.delete(path, True)
