"""Export tables as folders of CSV files and publish small reports as single CSV objects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from roomtally.sources import files
from roomtally.workspace import new_temp_path

CSV_CONTENT_TYPE = "text/csv"

# Standard CSV. By default Spark would escape quotes with a backslash and trim every value.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class PublishedObject:
    """Location, size and content type of a published object."""

    location: str
    size_bytes: int
    content_type: str


def export_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with one UTF-8 CSV file per task, with headers and nulls as empty fields."""
    files.require_safe_to_overwrite(df.sparkSession, folder)
    df.write.options(**_CSV_WRITE_OPTIONS).csv(folder, mode="overwrite")


def upload_file(
    spark: SparkSession, source: str, target: str, content_type: str = CSV_CONTENT_TYPE
) -> PublishedObject:
    """Copy a file to any storage backend. Readers see the old object until the copy completes."""
    size_bytes = files.copy_file(spark, source, target, content_type)
    return PublishedObject(files.qualify_path(spark, target), size_bytes, content_type)


def publish_csv(
    report: DataFrame,
    order_by: Sequence[Column | str],
    destination: str,
    object_name: str,
) -> PublishedObject:
    """Publish an aggregated report as a single sorted CSV object, overwriting any existing one.

    The write runs in a single task, which suits small reports. Use :func:`export_csv` for tables.
    """
    spark = report.sparkSession
    staging_dir = new_temp_path(spark, "publication")
    export_csv(report.repartition(1).sortWithinPartitions(*order_by), staging_dir)
    (part_file,) = (
        name
        for name in files.list_child_names(spark, staging_dir)
        if name.endswith(".csv")
    )
    return upload_file(
        spark, f"{staging_dir}/{part_file}", f"{destination.rstrip('/')}/{object_name}"
    )


def read_published(
    spark: SparkSession, publication: PublishedObject, schema: StructType
) -> DataFrame:
    """Read a published report, prepending each record's 1-based position as ``record_no``."""
    # A custom nullValue lets the reader distinguish an empty field from a quoted empty string.
    reader = spark.read.options(
        **_CSV_WRITE_OPTIONS, multiLine=True, nullValue="\0", mode="FAILFAST"
    )
    records = reader.csv(publication.location, schema)
    return records.select((monotonically_increasing_id() + 1).alias("record_no"), "*")
