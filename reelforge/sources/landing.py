"""Landing zones for raw input files, backed by either a table or a folder tree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelforge.operators.tasks import (
    register_module_by_value,
    ensure_parallelism,
    get_parallelism,
)
from reelforge.sources import files
from reelforge.sources.delimited import read_file_lines, explode_text_lines
from reelforge.sources.schemas import TABLE_SCHEMAS, to_ddl

register_module_by_value(__name__)

MANIFEST_FEED = "checksums"


class LandingZone(Protocol):
    """Interface for accessing landed files. ``file_path`` is always a relative path."""

    def listing(self) -> DataFrame:
        """Return ``file_path`` and ``feed`` for every file without reading its contents."""

    def lines(self, *feeds: str) -> DataFrame:
        """Return ``file_path``, ``feed`` and ``line`` for the data lines of the given feeds."""

    def with_digests(self, paths_df: DataFrame) -> DataFrame:
        """Add the ``actual_md5`` of each ``file_path``, or null if the file does not exist."""

    def manifests(self) -> DataFrame:
        """Return ``file_path`` and ``file_text`` for the checksum manifests."""


class TableLandingZone:
    """Landing zone backed by a table with one ``file_path``, ``feed``, ``file_text`` row per file."""

    def __init__(self, files_df: DataFrame):
        self._landed = files_df.select("file_path", "feed", "file_text")

    def listing(self) -> DataFrame:
        return self._landed.drop("file_text")

    def lines(self, *feeds: str) -> DataFrame:
        return explode_text_lines(self._landed.filter(F.col("feed").isin(*feeds)))

    def with_digests(self, paths_df: DataFrame) -> DataFrame:
        digests_df = self._landed.select(
            "file_path", F.md5("file_text").alias("actual_md5")
        )
        return paths_df.join(digests_df, "file_path", "left")

    def manifests(self) -> DataFrame:
        return self._landed.filter(F.col("feed") == MANIFEST_FEED).drop("feed")


class FolderLandingZone:
    """Landing zone backed by a folder of plain or gzip files.

    A file's feed is its name up to the first ``_`` or ``.``. Executors list and hash the files
    with PyArrow, which needs access to the folder's file system.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._root = files.absolute_path(spark, folder).rstrip("/") + "/"
        self._uri = files.full_uri(spark, folder)

    def listing(self) -> DataFrame:
        # List with PyArrow because Spark's file scans skip zero-byte files.
        root_df = self._spark.range(0, 1, 1, 1).selectExpr(
            "'' AS file_path", "false AS is_file"
        )
        top_level_df = self._opened(root_df, recursive=False).repartition(
            get_parallelism(self._spark), "file_path"
        )
        files_df = self._opened(top_level_df, recursive=True).filter("is_file")
        return files_df.select(
            "file_path", _extract_feed_name("file_path").alias("feed")
        )

    def lines(self, *feeds: str, reader: DataStreamReader | None = None) -> DataFrame:
        feed_glob = "{" + ",".join(feeds) + "}[_.]*"
        lines_df = read_file_lines(reader or self._spark.read, self._folder, feed_glob)
        return lines_df.select(
            self._relative("file_path"),
            _extract_feed_name("file_path").alias("feed"),
            "line",
        )

    def with_digests(self, paths_df: DataFrame) -> DataFrame:
        uri = self._uri

        @F.arrow_udf("string")
        def md5_udf(paths: pa.Array) -> pa.Array:
            file_system, root = resolve_arrow_location(uri)
            return pa.array(
                [_compute_md5(file_system, root, path) for path in paths.to_pylist()],
                pa.string(),
            )

        repartitioned_df = paths_df.repartition(
            get_parallelism(self._spark), "file_path"
        )
        return repartitioned_df.withColumn(
            "actual_md5", md5_udf.asNondeterministic()("file_path")
        )

    def manifests(self) -> DataFrame:
        binary_df = self._spark.read.format("binaryFile").load(
            self._folder,
            recursiveFileLookup=True,
            pathGlobFilter=f"{MANIFEST_FEED}[_.]*",
        )
        file_text = F.col("content").cast("string").alias("file_text")
        return binary_df.select(self._relative("_metadata.file_path"), file_text)

    def _opened(self, entries_df: DataFrame, recursive: bool) -> DataFrame:
        """Append the contents of each folder in ``entries_df``, skipping paths that Spark hides."""
        uri = self._uri

        def expand_folders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = resolve_arrow_location(uri)
            for batch in batches:
                yield batch
                for folder in (
                    row["file_path"] for row in batch.to_pylist() if not row["is_file"]
                ):
                    selector = FileSelector(
                        f"{root}/{folder}".rstrip("/"), recursive=recursive
                    )
                    children = [
                        (info.path[len(root) :], info)
                        for info in file_system.get_file_info(selector)
                    ]
                    rows = [
                        {"file_path": path[1:], "is_file": info.is_file}
                        for path, info in children
                        if "/." not in path and "/_" not in path
                    ]
                    yield pa.RecordBatch.from_pylist(rows, batch.schema)

        return entries_df.mapInArrow(expand_folders, entries_df.schema)

    def _relative(self, uri_col: str) -> Column:
        encoded_path = F.regexp_replace(uri_col, r"^[^/]*:(//[^/]*)?", "")
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        return F.substr(path, F.lit(len(self._root) + 1)).alias("file_path")


def resolve_arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path for use on executors."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _compute_md5(file_system: FileSystem, root: str, path: str) -> str | None:
    """Compute a file's MD5 by streaming it, so files of any size are supported.

    Return ``None`` for missing files and for manifest paths that could escape their folder.
    """
    is_unsafe_path = {"", ".", ".."} & set(path.split("/"))
    if is_unsafe_path or not file_system.get_file_info(f"{root}/{path}").is_file:
        return None
    with file_system.open_input_stream(f"{root}/{path}", compression=None) as stream:
        return hashlib.file_digest(stream, "md5").hexdigest()


def _extract_feed_name(path_col: str) -> Column:
    return F.regexp_extract(F.substring_index(path_col, "/", -1), r"^[^_.]*", 0)


def open_landing(spark: SparkSession, data_dir: str) -> LandingZone:
    """Open the ``landed_files`` table in ``data_dir``, falling back to the folder's files."""
    files_df = _read_files_table(spark, data_dir, "landed_files")
    return (
        FolderLandingZone(spark, str(data_dir))
        if files_df is None
        else TableLandingZone(files_df)
    )


def open_releases(spark: SparkSession, data_dir: str) -> LandingZone:
    """Open the ``release_files`` table in ``data_dir``, falling back to the folder's files.

    The table is spread across partitions because a few rows can hold millions of lines.
    """
    files_df = _read_files_table(spark, data_dir, "release_files")
    if files_df is None:
        return FolderLandingZone(spark, str(data_dir))
    return TableLandingZone(ensure_parallelism(files_df, "file_path"))


def _read_files_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    path = f"{data_dir}/{name}.parquet"
    return (
        spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path)
        if files.exists(spark, path)
        else None
    )
