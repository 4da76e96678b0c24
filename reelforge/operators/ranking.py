"""Ranking, batching and top-N operators. For determinism, every ``order`` must be a total order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelforge.operators.lineage import Materialized, checkpoint
from reelforge.operators.tasks import get_parallelism

SortOrder = Sequence[Column | str]

# Above this limit, top-N uses a distributed sort instead of merging in a single task.
_MERGEABLE_LIMIT = 10_000

# ``monotonically_increasing_id`` puts the row offset in these low bits and the partition ID above.
_ROW_OFFSET_BITS = 33


def with_rank(
    rows: DataFrame, order: SortOrder, rank_col: str = "rank_no"
) -> Materialized:
    """Add a global 1-based row number without moving all rows to a single partition.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
    sizes are collected to the driver, to compute each partition's starting rank.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    checkpointed = checkpoint(
        sorted_rows.withColumn(rank_col, F.monotonically_increasing_id()),
        last_range=f"shiftright(max({rank_col}), {_ROW_OFFSET_BITS})",
    )
    partition_id = F.shiftright(rank_col, _ROW_OFFSET_BITS).cast("int")
    max_partition_id = checkpointed.figures["last_range"]
    sizes = (
        dict(checkpointed.rows.groupBy(partition_id).count().collect())
        if max_partition_id
        else {}
    )
    starts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    first_ranks = F.expr(f"array({', '.join(f'{start}L' for start in starts)})")
    rank = F.get(first_ranks, partition_id) + F.col(rank_col) % 2**_ROW_OFFSET_BITS
    return replace(checkpointed, rows=checkpointed.rows.withColumn(rank_col, rank))


def top_n(rows: DataFrame, order: SortOrder, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows (all rows if ``None``) with a 1-based ``rank_no``."""
    if limit is None:
        return with_rank(rows, order).rows
    if limit < 0:
        raise ValueError(f"The limit must not be negative, got {limit}.")
    if limit > _MERGEABLE_LIMIT:
        return filter_rank_range(with_rank(rows, order).rows, 1, limit)
    # One task merges every partition's top rows, so cap the partition count as the data grows.
    top_rows = (
        rows.coalesce(get_parallelism(rows.sparkSession)).orderBy(*order).limit(limit)
    )
    sorted_rows = top_rows.coalesce(1).sortWithinPartitions(*order)
    return sorted_rows.withColumn("rank_no", F.monotonically_increasing_id() + 1)


def filter_rank_range(
    ranked: DataFrame, min_rank: int, max_rank: int | None = None
) -> DataFrame:
    """Return rows ranked from ``min_rank`` to ``max_rank`` inclusive (unbounded if ``None``)."""
    rank = F.col("rank_no")
    return ranked.filter(
        rank >= min_rank if max_rank is None else rank.between(min_rank, max_rank)
    )


def with_batch_no(ranked: DataFrame, batch_size: int) -> DataFrame:
    """Assign a 1-based ``batch_no`` to ranked rows. Only the last batch may be partial."""
    if batch_size < 1:
        raise ValueError(f"The batch size must be at least 1, got {batch_size}.")
    return ranked.withColumn(
        "batch_no", F.expr(f"(rank_no - 1) div {batch_size:d} + 1")
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank_no``.

    Spark pushes the rank filter into each map task before the shuffle, so even a skewed group
    shuffles at most ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def build_code_table(rows: DataFrame, value_col: str, code_col: str) -> Materialized:
    """Map a column's distinct non-null values to 1-based integer codes in sorted order."""
    codes = with_rank(rows.select(value_col).dropna().distinct(), [value_col], code_col)
    return replace(
        codes, rows=codes.rows.withColumn(code_col, F.col(code_col).cast("int"))
    )
