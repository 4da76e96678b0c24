"""Streaming file sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reelforge.sources import files
from reelforge.sources.landing import FolderLandingZone, TableLandingZone
from reelforge.sources.schemas import get_column_types, to_ddl


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from files as they arrive in ``NAME.parquet``."""
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no {name}.parquet to watch in {data_dir}.")
    if files.is_file(spark, path):
        # The streaming file source accepts a directory or a glob, but not a single file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        _make_stream_reader(spark, files_per_batch)
        .schema(to_ddl(get_column_types(name)))
        .parquet(path)
    )


def stream_lines(
    spark: SparkSession, data_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's data lines from ``landed_files``, falling back to files in ``data_dir``."""
    if files.exists(spark, f"{data_dir}/landed_files.parquet"):
        landed_files = stream_table(spark, data_dir, "landed_files", files_per_batch)
        return TableLandingZone(landed_files).lines(feed)
    return FolderLandingZone(spark, str(data_dir)).lines(
        feed, reader=_make_stream_reader(spark, files_per_batch)
    )


def _make_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch is None:
        return spark.readStream
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
