"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet folder deletes the old data before the new data is committed. Instead, each
write goes to a new version folder and becomes visible only once Spark writes its ``_SUCCESS``
marker::

    catalog/00000001.full      full table
    catalog/00000002.added     appended rows
    catalog/00000003.full      full table, superseding the two versions above

A folder named ``00000020.merged-from-00000004`` compacts and supersedes appends 4 to 19.

A table supports one writer at a time. Superseded folders are retained for active readers.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelforge.sources import files

log = logging.getLogger(__name__)

_VERSION_NAME_PATTERN = re.compile(r"[0-9]{8}\..+")
_COMPACTED_PREFIX = "merged-from-"
_MERGE_EVERY = 16


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, path)
        if _VERSION_NAME_PATTERN.fullmatch(name)
    ]


def iter_committed_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the committed version folders under ``path``, newest first."""
    for name in reversed(_list_versions(spark, path)):
        if files.exists(spark, f"{path}/{name}/_SUCCESS"):
            yield f"{path}/{name}"


def _get_next_version(spark: SparkSession, path: str) -> int:
    versions = _list_versions(spark, path)
    return int(versions[-1].split(".")[0]) + 1 if versions else 1


def write_next_version(
    rows: DataFrame,
    path: str,
    label: str,
    partition_by: str | None = None,
    version: int | None = None,
) -> int:
    """Write the next version folder under ``path`` and return its row count.

    Pass the next ``version``, if known, to avoid listing the existing folders.
    """
    version = version or _get_next_version(rows.sparkSession, path)
    observation = Observation()
    writer = rows.observe(observation, F.count("*").alias("n_rows")).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        f"{path}/{version:08d}.{label}", partitionBy=partition_by
    )
    return observation.get["n_rows"]


def read_folders(
    spark: SparkSession, folders: list[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders)


class SavedTable:
    """A versioned Parquet table with atomic overwrites and appends."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self._schema = schema

    def folders(self) -> list[str]:
        """Return the active folders: the latest full write and all subsequent appends."""
        active_folders, compacted_from = [], ""
        for name in reversed(_list_versions(self.spark, self.path)):
            is_compacted = compacted_from and name >= compacted_from
            if not is_compacted and files.exists(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            ):
                active_folders.append(f"{self.path}/{name}")
                compacted_from = name.partition(_COMPACTED_PREFIX)[2]
                if name.endswith(".full"):
                    break
        return active_folders[::-1]

    def last_folder(self) -> str | None:
        return next(iter_committed_versions(self.spark, self.path), None)

    def exists(self) -> bool:
        return self.last_folder() is not None

    def read(self, folders: list[str] | None = None) -> DataFrame:
        """Read the current table, or only the given folders.

        Return an empty DataFrame if the schema is known but nothing has been written yet.
        """
        folders = self.folders() if folders is None else folders
        if self._schema is not None:
            return read_folders(self.spark, folders, self._schema)
        if not folders:
            raise FileNotFoundError(f"No table is saved at {self.path}.")
        return self.spark.read.parquet(*folders)

    def has_mark(self, tag: str) -> bool:
        """Return whether an overwrite with this tag was ever committed."""
        tagged_versions = [
            name
            for name in _list_versions(self.spark, self.path)
            if name.endswith(f".{tag}.full")
        ]
        return any(
            files.exists(self.spark, f"{self.path}/{name}/_SUCCESS")
            for name in tagged_versions
        )

    def replace(self, rows: DataFrame, tag: str | None = None) -> int:
        """Overwrite the table with ``rows``, which may derive from it, and return the row count."""
        n_rows = write_next_version(rows, self.path, f"{tag}.full" if tag else "full")
        self._schema = rows.schema
        return n_rows

    def append(self, rows: DataFrame, once: str | None = None) -> int:
        """Append rows and return the number written.

        ``once`` is an idempotency key: the write is skipped if the latest commit used the same key.
        """
        label = "added" if once is None else f"added.{once}"
        if once is not None and (self.last_folder() or "").endswith(label):
            return 0
        return write_next_version(rows, self.path, label)

    def obsolete_folders(self) -> list[str]:
        """Return superseded and abandoned folders, which a retention policy may delete."""
        active_folders = self.folders()
        all_folders = [
            f"{self.path}/{name}" for name in _list_versions(self.spark, self.path)
        ]
        latest_folder = max(active_folders, default="")
        return [
            folder
            for folder in all_folders
            if folder < latest_folder and folder not in active_folders
        ]


class BatchAppender:
    """Appends many batches to a table, at a cost that scales with the size of each batch.

    The table's folders are listed only once. Every 16 appends in the same size tier are compacted,
    so each row is rewritten a logarithmic number of times and few folders stay active.
    """

    def __init__(self, table: SavedTable):
        self._table = table
        self._number: int | None = None
        self._tiers: dict[int, list[str]] = defaultdict(list)

    def append(self, rows: DataFrame) -> LoadResult:
        """Append rows and return them as read back from storage."""
        spark, schema = self._table.spark, rows.schema
        batch_folder, n_rows = self._write(rows, "added")
        self._tiers[0].append(batch_folder)
        tier = 0
        while len(self._tiers[tier]) == _MERGE_EVERY:
            tier_folders = self._tiers.pop(tier)
            oldest_name = tier_folders[0].rpartition("/")[2]
            label = _COMPACTED_PREFIX + (
                oldest_name.partition(_COMPACTED_PREFIX)[2]
                or oldest_name.partition(".")[0]
            )
            tier += 1
            self._tiers[tier].append(
                self._write(read_folders(spark, tier_folders, schema), label)[0]
            )
        return LoadResult(read_folders(spark, [batch_folder], schema), n_rows, "built")

    def _write(self, rows: DataFrame, label: str) -> tuple[str, int]:
        path = self._table.path
        self._number = (
            self._number + 1
            if self._number
            else _get_next_version(self._table.spark, path)
        )
        return f"{path}/{self._number:08d}.{label}", write_next_version(
            rows, path, label, None, self._number
        )


class MergedTable:
    """A merge-on-read table whose write cost scales with the size of the incoming batch.

    ``merge_fn`` reduces any mix of old and new rows to the current state, such as the latest row
    per key. It must be insensitive to row order and duplicates, which makes merges idempotent.
    Batches are appended and then merged at read time. The table is compacted into a single folder
    only once it reaches ``max_folders``.
    """

    def __init__(
        self,
        table: SavedTable,
        merge_fn: Callable[[DataFrame], DataFrame],
        max_folders: int = 16,
    ):
        self.table = table
        self._fold = merge_fn
        self._max_folders = max_folders

    def merge(self, updates_df: DataFrame) -> None:
        if len(self.table.folders()) < self._max_folders:
            self.table.append(self._fold(updates_df))
        else:
            self.table.replace(self._fold(self.table.read().unionByName(updates_df)))

    def read(self) -> DataFrame:
        folders = self.table.folders()
        rows = self.table.read(folders)
        return self._fold(rows) if len(folders) > 1 else rows


@dataclass(frozen=True)
class LoadResult:
    """A saved table's rows, its row count, and whether it was ``built`` or ``reused``."""

    rows: DataFrame
    n_rows: int
    outcome: str


class Workspace:
    """A job's output folder. Defaults to a scratch folder that is deleted on application exit."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            files.create_scratch_folder(spark)
            if folder is None
            else str(folder).rstrip("/")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: StructType | str | None = None) -> SavedTable:
        return SavedTable(self.spark, self.path(name), schema)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``rows`` and return the saved data."""
        return self.load_or_build(name, lambda: rows, force=True).rows

    def load_or_build(
        self, name: str, build_fn: Callable[[], DataFrame], force: bool = False
    ) -> LoadResult:
        """Load the table ``name``, calling ``build_fn`` only if it is missing or ``force`` is set."""
        table = self.table(name)
        if force or not table.exists():
            n_rows = table.replace(build_fn())
            result = LoadResult(table.read(), n_rows, "built")
        else:
            rows = table.read()
            result = LoadResult(rows, rows.count(), "reused")
        log.info("%s: %s, %d rows", name, result.outcome, result.n_rows)
        return result
