"""A date-partitioned table that stores one snapshot per date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelforge.sources import files
from reelforge.sources.saved import (
    iter_committed_versions,
    read_folders,
    write_next_version,
)

_PARTITION_COLUMN = "day"


class SnapshotTable:
    """A table partitioned by ``snapshot_date``, with one folder per date.

    Each partition is read from the latest committed version that contains it. Saving a date again
    therefore overwrites only that partition, and a failed write overwrites nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self._schema = schema

    def save_all(self, df: DataFrame, overwrite_dates: Iterable[date] = ()) -> int:
        """Write every date partition in ``df`` in a single pass and return the row count.

        Existing partitions in ``overwrite_dates`` that have no rows in ``df`` are truncated.
        """
        previous_partitions = self.folders()
        dated_df = df.withColumn(_PARTITION_COLUMN, F.col("snapshot_date"))
        n_rows = write_next_version(
            dated_df, self.path, "dates", partition_by=_PARTITION_COLUMN
        )
        unchanged_partitions = dict(
            previous_partitions.items() & self.folders().items()
        )
        for day in unchanged_partitions.keys() & overwrite_dates:
            self.save_date(df.limit(0), day)
        return n_rows

    def save_date(self, df: DataFrame, day: date) -> int:
        """Overwrite the partition for ``day`` with its rows from ``df``, even if there are none."""
        partition_df = df.filter(F.col("snapshot_date") == day.isoformat())
        return write_next_version(partition_df, self.path, f"{_PARTITION_COLUMN}={day}")

    def folders(self) -> dict[date, str]:
        """Return the current partition folder for each date."""
        folders_by_date: dict[date, str] = {}
        for version_path in iter_committed_versions(self.spark, self.path):
            for folder in self._dated_folders(version_path):
                folders_by_date.setdefault(
                    date.fromisoformat(folder.rpartition("=")[2]), folder
                )
        return folders_by_date

    def read(self, snapshot_date: date | None = None) -> DataFrame:
        """Read all snapshots, or scan only the partition for ``snapshot_date``."""
        selected_folders = [
            folder
            for day, folder in self.folders().items()
            if snapshot_date in (None, day)
        ]
        return read_folders(self.spark, selected_folders, self._schema)

    def read_latest(self) -> DataFrame:
        return self.read(max(self.folders(), default=None))

    def _dated_folders(self, version_path: str) -> list[str]:
        if not version_path.endswith(".dates"):
            return [version_path]
        names = files.list_names(self.spark, version_path)
        return [
            f"{version_path}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
