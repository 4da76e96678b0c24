"""Count-based operators: frequency tables, group-size filters, row repetition, column profiles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.operators.joins import HotKeys, lookup_join
from reelforge.operators.ranking import with_rank
from reelforge.operators.tasks import get_parallelism, estimate_partition_count

# Maximum number of rows that a task generates from one input row.
_ROWS_PER_CHUNK = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_grouping(
    df: DataFrame, keys: Sequence[str], n_rows: int, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Split about ``n_rows`` rows into bounded partitions for grouping by ``keys`` or a superset.

    When most groups are tiny, partial aggregation over a scan holds a whole input split in memory
    and barely reduces it. This shuffle replaces the aggregation's own. A second shuffle follows
    only if there are hot keys, whose rows are salted by source partition ID.
    """
    n_tasks = estimate_partition_count(df.sparkSession, n_rows)
    if n_tasks == 1:
        return df
    hot_hashes = (hot_keys or HotKeys(df, *keys, n_rows=n_rows)).hashes
    if not hot_hashes:
        return df.repartition(n_tasks, *keys)
    salt = F.when(F.xxhash64(*keys).isin(hot_hashes), F.spark_partition_id())
    return df.repartition(n_tasks, *keys, salt)


def value_counts(df: DataFrame, column: str, *aggregates: Column) -> DataFrame:
    """Return ``n_rows`` and ``aggregates`` per value, including null, ranked by count descending."""
    counts_df = df.groupBy(column).agg(F.count("*").alias("n_rows"), *aggregates)
    return with_rank(counts_df, [F.desc("n_rows"), F.asc_nulls_last(column)]).rows


def filter_by_group_size(
    df: DataFrame, key: str, min_size: int, weight_col: str | None = None
) -> DataFrame:
    """Keep the rows of groups with at least ``min_size`` rows. Null keys form their own group.

    If ``weight_col`` is given, group size is the sum of that column instead of the row count.
    """
    group_size = F.count("*") if weight_col is None else F.sum(weight_col)
    large_groups_df = (
        df.groupBy(key).agg(group_size.alias("size")).filter(F.col("size") >= min_size)
    )
    return lookup_join(df, large_groups_df.select(key), key, "semi", null_safe=True)


def repeat_rows(df: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Repeat each row, numbering copies from 1 in ``index_col``. Large counts span many tasks."""
    chunk_starts = F.sequence(F.lit(1), times, F.lit(_ROWS_PER_CHUNK))
    chunks_df = df.filter(times > 0).withColumn(index_col, F.explode(chunk_starts))
    copy_indices = F.sequence(
        index_col, F.least(F.col(index_col) + (_ROWS_PER_CHUNK - 1), times)
    )
    repartitioned_df = chunks_df.repartition(
        get_parallelism(df.sparkSession), *chunks_df.columns
    )
    return repartitioned_df.withColumn(index_col, F.explode(copy_indices))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_null`` and ``n_chars`` (as text) per ``column_name`` in one scan."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(name).isNull()).alias("n_null"),
            F.coalesce(F.sum(F.length(F.col(name).cast("string"))), F.lit(0)).alias(
                "n_chars"
            ),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
