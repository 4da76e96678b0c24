"""Materialize intermediate results in the shared folder so that they survive executor loss."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelforge.sources.files import ScratchFolder, get_shared_folder


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame, with its size and other metrics observed in the same pass."""

    rows: DataFrame
    figures: dict[str, Any]
    scratch: ScratchFolder | None = None

    @property
    def count(self) -> int:
        return self.figures["count"]

    @property
    def n_bytes(self) -> float:
        return self.figures["n_bytes"]

    def release(self) -> None:
        """Delete any staged files. Call only after all downstream results have been written."""
        if self.scratch is not None:
            self.scratch.remove()


def row_size_sql(rows: DataFrame) -> str:
    """Return SQL for a row's in-memory size. Nested types are not measured and count as infinite."""
    size_exprs = [str(8 * (len(rows.columns) + 1))]
    for name, data_type in rows.dtypes:
        if data_type in ("string", "binary"):
            size_exprs.append(f"zeroifnull(octet_length(`{name}`))")
        elif "<" in data_type:
            size_exprs.append("double('inf')")
    return " + ".join(size_exprs)


def _observe_metrics(
    rows: DataFrame, figures: dict[str, str]
) -> tuple[DataFrame, Observation]:
    size_metrics = {
        "count": "count(*)",
        "n_bytes": f"zeroifnull(sum({row_size_sql(rows)}))",
    }
    metric_exprs = [
        F.expr(f"{sql} AS {name}") for name, sql in (size_metrics | figures).items()
    ]
    observation = Observation()
    return rows.observe(observation, *metric_exprs), observation


def checkpoint(rows: DataFrame, **figures: str) -> Materialized:
    """Truncate lineage with a reliable checkpoint. Faster for data that is read once or twice.

    ``figures`` maps metric names to SQL aggregates that are evaluated during the write.
    """
    get_shared_folder(rows.sparkSession)
    observed_df, observation = _observe_metrics(rows, figures)
    return Materialized(observed_df.checkpoint(), observation.get)


def stage(rows: DataFrame, **figures: str) -> Materialized:
    """Like :func:`checkpoint`, but write Parquet. Faster for large data that is scanned often."""
    spark = rows.sparkSession
    scratch = ScratchFolder(spark)
    path = f"{scratch.path}/rows"
    observed_df, observation = _observe_metrics(rows, figures)
    observed_df.write.parquet(path)
    return Materialized(
        spark.read.schema(rows.schema).parquet(path), observation.get, scratch
    )
