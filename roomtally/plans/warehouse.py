"""Storage layout for one market's tables and reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomtally.history.merge import open_history
from roomtally.history.monthly_report import open_monthly_report
from roomtally.schema import LISTINGS_SCHEMA
from roomtally.sources import files
from roomtally.sources.tables import read_stored
from roomtally.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Warehouse:
    """A warehouse under the ``root`` directory, on any storage shared by the cluster."""

    spark: SparkSession
    root: str

    def location(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return "/".join((self.root.rstrip("/"), *parts))

    def report_location(self, name: str) -> str:
        """Return the path of the report ``name``."""
        return self.location("reports", name)

    @property
    def listings_location(self) -> str:
        """The path of the loaded snapshot."""
        return self.location("listings")

    def listings(self) -> DataFrame:
        """Read the listing columns of the loaded snapshot."""
        return read_stored(self.spark, self.listings_location).select(
            LISTINGS_SCHEMA.names
        )

    def history(self) -> VersionedTable:
        """Open the availability history table."""
        return open_history(self.spark, self.location("calendars"))

    def monthly_report(self) -> VersionedTable:
        """Open the monthly room-type report, which covers the full history."""
        return open_monthly_report(
            self.spark, self.report_location("monthly_unavailability")
        )

    def versioned_tables(self) -> list[VersionedTable]:
        """Open all versioned tables and reports, for reads and statistics only."""
        return [
            VersionedTable(self.spark, f"{folder}/{name}", StructType())
            for folder in (self.location(), self.location("reports"))
            for name in files.list_child_names(self.spark, folder)
            if files.exists(self.spark, f"{folder}/{name}/versions")
        ]
