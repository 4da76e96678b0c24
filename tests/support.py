"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
}


def make_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an input table from dicts or from tuples in column order. Missing fields are null."""
    columns = TABLE_SCHEMAS[name]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(base_dir: Path, files: dict[str, str | bytes | None]) -> str:
    """Write files to their relative paths under `base_dir`, skipping any whose content is None."""
    for name, content in files.items():
        if content is not None:
            (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (base_dir / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
    return str(base_dir)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL over the Parquet tables in a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.sql(sql)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return False, float(f"{value:.6f}")
    return value is None, repr(value) if isinstance(value, list) else value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates and ignoring order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    for actual_row, expected_row in zip_longest(
        collect_sorted_rows(df), _sort_rows(expected)
    ):
        assert actual_row == expected_row or _values_match(actual_row, expected_row), (
            actual_row,
            expected_row,
        )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    expected = run_sql(sql, data_dir)
    types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert df.dtypes == list(zip(expected.columns, types)), (
        df.dtypes,
        expected.description,
    )
    rows = expected.fetchall()
    assert_rows_equal(df, rows)
    return len(rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def without_broadcasts(spark: SparkSession):
    """Temporarily disable automatic broadcast joins, so joins are planned as for large tables."""
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises when its rows are evaluated."""
    return df.filter(F.assert_true(F.spark_partition_id() < 0, "made to fail").isNull())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
