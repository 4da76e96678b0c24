"""Helpers for shipping code to executors, sizing partitions and running jobs concurrently."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Input = TypeVar("Input")
Output = TypeVar("Output")

# Below this many narrow rows, task startup and file creation cost more than the work itself.
_MIN_ROWS_PER_TASK = 25_000

# A task can group or sort this many narrow rows in a few hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for large jobs. The core count alone is too low during startup."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partitions needed for ``n_rows`` narrow rows: 1, or at least the parallelism."""
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    return max(n_partitions, get_parallelism(spark)) if n_partitions > 1 else 1


def coalesce_for_row_count(rows: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce to suit about ``n_rows`` narrow rows. Large inputs keep their partitioning."""
    return rows.coalesce(min(n_rows // _MIN_ROWS_PER_TASK + 1, 2**31 - 1))


def ensure_parallelism(scan: DataFrame, *columns: str) -> DataFrame:
    """Repartition a scan by ``columns`` if its files yield too few splits to use all cores."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    if 2 * scan.rdd.getNumPartitions() >= n_cores:
        return scan
    # Include the source partition ID in the hash so hot keys do not become more skewed.
    return scan.repartition(n_cores, F.spark_partition_id(), *columns)


def run_concurrently(
    spark: SparkSession, action: Callable[[Input], Output], inputs: Sequence[Input]
) -> list[Output]:
    """Run a Spark action on a few inputs concurrently, when one job would leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), arg) for arg in inputs
        ]
        return [future.result() for future in futures]
