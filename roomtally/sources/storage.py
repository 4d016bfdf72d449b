"""File access for executor tasks, using Arrow file systems configured from the Spark session.

Tasks read large files in blocks, which Spark's built-in sources cannot pass to Python. Mounts are
resolved beforehand, so every location refers to a local disk, HDFS or a bucket.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from roomtally.sources.files import get_hadoop_conf, qualify_path

_URI_PATTERN = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(.*)", re.DOTALL)
# Maps Hadoop S3A config keys to Arrow S3FileSystem options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


class FileInfo(NamedTuple):
    """A file's path relative to the listed folder, its full location and its size in bytes."""

    name: str
    location: str
    size: int


@dataclass(frozen=True)
class Storage:
    """A local disk, HDFS cluster or bucket. Methods take fully qualified locations on it."""

    scheme: str
    authority: str = ""
    options: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Storage":
        """Create the storage for a qualified location from the session's Hadoop configuration."""
        scheme, authority, _ = _URI_PATTERN.fullmatch(location).groups("")
        hadoop_conf, options = get_hadoop_conf(spark), {}
        if scheme == "hdfs":
            options = {
                f"dfs.{k}": v for k, v in hadoop_conf.getPropsWithPrefix("dfs.").items()
            }
        elif scheme.startswith("s3"):
            for prefix in ("fs.s3a", f"fs.s3a.bucket.{authority}"):
                s3_options = {
                    name: hadoop_conf.get(f"{prefix}.{key}")
                    for key, name in _S3_OPTIONS.items()
                }
                options |= {name: value for name, value in s3_options.items() if value}
        return cls(scheme, authority, options)

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        if self.scheme == "hdfs":
            host, _, port = self.authority.partition(":")
            return (
                fs.HadoopFileSystem(host, int(port or 0), extra_conf=self.options),
                "",
            )
        if self.scheme.startswith("s3"):
            return fs.S3FileSystem(**self.options), self.authority
        return fs.FileSystem.from_uri(f"{self.scheme}://{self.authority}/")

    def _resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        filesystem, root = self._connection
        return filesystem, root.rstrip("/") + _URI_PATTERN.fullmatch(location)[3]

    def open(self, location: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        filesystem, path = self._resolve(location)
        return filesystem.open_input_file(path)

    @contextmanager
    def write(self, location: str, staging_folder: str) -> Iterator[pa.NativeFile]:
        """Write a file in ``staging_folder`` and move it to ``location`` once it is complete."""
        filesystem, path = self._resolve(location)
        _, staging_path = self._resolve(f"{staging_folder}/.{uuid.uuid4().hex}.partial")
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(staging_path, compression=None) as stream:
            yield stream
        filesystem.move(staging_path, path)

    def files_in(self, folder: str, *, recursive: bool = False) -> list[FileInfo]:
        """List a folder's files sorted by name, including empty and hidden files that Spark skips.

        Raises ``FileNotFoundError`` or ``NotADirectoryError`` if there is no such folder.
        """
        filesystem, path = self._resolve(folder)
        file_type = filesystem.get_file_info(path).type
        if file_type == fs.FileType.NotFound:
            raise FileNotFoundError(f"No such folder: {folder}")
        if file_type != fs.FileType.Directory:
            raise NotADirectoryError(f"Not a folder: {folder}")
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=recursive))
        sizes = {
            file.path.removeprefix(f"{path}/"): file.size
            for file in entries
            if file.is_file
        }
        return [
            FileInfo(name, f"{folder}/{name}", size)
            for name, size in sorted(sizes.items())
        ]


def list_files(
    spark: SparkSession, folder: str, *, recursive: bool = False
) -> list[FileInfo]:
    """List the files in any folder that Spark can resolve. See :meth:`Storage.files_in`."""
    folder = qualify_path(spark, folder)
    return Storage.at(spark, folder).files_in(folder, recursive=recursive)


def get_storage(spark: SparkSession, files: Sequence[FileInfo]) -> Storage:
    """Return the storage for ``files``, which must come from the same directory listing."""
    return Storage.at(spark, files[0].location if files else "file:/")
