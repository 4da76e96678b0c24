"""Read input tables by name from upstream job output, Parquet files or text dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.tasks import ensure_parallelism
from reelforge.sources import files
from reelforge.sources.checksums import require_valid_checksums
from reelforge.sources.delimited import (
    read_file_lines,
    parse_lines,
    get_rejected_lines_table,
)
from reelforge.sources.landing import FolderLandingZone
from reelforge.sources.saved import SavedTable, Workspace
from reelforge.sources.schemas import COMMA, TAB, Layout, get_column_types, to_ddl

# Field separator for each dump file or folder extension, in order of preference.
_SEPARATOR_BY_EXTENSION = {".tsv.gz": TAB, ".tsv": TAB, ".csv.gz": COMMA, ".csv": COMMA}


def _find_dump(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str] | None:
    """Return the file name and separator of a table's dump, or ``None`` if there is none.

    Published dump names use dots instead of underscores, so both forms are tried.
    """
    for stem in (name, name.replace("_", ".")):
        for extension, separator in _SEPARATOR_BY_EXTENSION.items():
            if files.exists(spark, f"{data_dir}/{stem}{extension}"):
                return stem + extension, separator
    return None


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    path = f"{data_dir}/{name}"
    has_parquet = (
        files.exists(spark, f"{path}.parquet") or SavedTable(spark, path).exists()
    )
    return has_parquet or _find_dump(spark, data_dir, name) is not None


def get_stored_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a table's physical columns, without the missing ones :func:`read_table` fills in."""
    path = f"{data_dir}/{name}"
    saved_table = SavedTable(spark, path)
    if saved_table.exists():
        return saved_table.read().columns
    if files.exists(spark, f"{path}.parquet"):
        return spark.read.parquet(f"{path}.parquet", mergeSchema=True).columns
    return list(get_column_types(name))


def read_table(
    spark: SparkSession, data_dir: str, name: str, workspace: Workspace | None = None
) -> DataFrame:
    """Read a table with its declared schema from the first available source in ``data_dir``.

    A table saved by a job takes precedence, so jobs that share a folder can be chained. Next is
    ``NAME.parquet``, and finally a text dump, which is converted in ``workspace``.
    """
    path = f"{data_dir}/{name}"
    schema = to_ddl(get_column_types(name))
    saved_table = SavedTable(spark, path, schema)
    if saved_table.exists():
        return saved_table.read()
    if files.exists(spark, f"{path}.parquet"):
        return spark.read.schema(schema).parquet(f"{path}.parquet")
    return convert_dump(
        workspace or Workspace(spark), data_dir, name, f"converted/{name}"
    )


def convert_dump(
    workspace: Workspace, data_dir: str, name: str, target_table: str
) -> DataFrame:
    """Convert a ``NAME.tsv[.gz]`` or ``NAME.csv[.gz]`` file or folder to a typed Parquet table.

    CSV files must match the checksums in the data folder's ``checksums.txt``. The text is parsed
    once, with a second pass only if there are malformed lines to quarantine or an existing
    quarantine table to refresh.
    """
    spark = workspace.spark
    columns = get_column_types(name)
    dump = _find_dump(spark, data_dir, name)
    if dump is None:
        raise FileNotFoundError(f"There is no table {name} in {data_dir}.")
    file_name, separator = dump
    layout = Layout(separator, columns)
    if separator == COMMA:
        path_filter = F.substring_index("file_path", "/", 1) == file_name
        require_valid_checksums(FolderLandingZone(spark, str(data_dir)), path_filter)

    lines_df = read_file_lines(spark.read, f"{data_dir}/{file_name}")
    observation = Observation()
    observed_df = ensure_parallelism(lines_df.select("line"), "line").observe(
        observation, F.count("*").alias("n_lines")
    )
    result = workspace.load_or_build(
        target_table, lambda: parse_lines(observed_df, layout).accepted, force=True
    )
    if (
        result.n_rows < observation.get["n_lines"]
        or get_rejected_lines_table(workspace, name).exists()
    ):
        parse_lines(lines_df, layout).set_rejected_aside(workspace, name)
    return result.rows
