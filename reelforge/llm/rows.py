"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelforge.operators.joins import HotKeys, lookup_join
from reelforge.operators.lineage import Materialized
from reelforge.operators.tasks import get_parallelism

KEY_TYPE = "struct<doc_id: bigint, variant: bigint>"


def document_key() -> Column:
    """Return a composite key of the document id and text hash. Unlike the id, it is never null."""
    # Match the key's type after a Parquet round trip, so joins need no cast and no extra shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE).alias("key")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit("")).alias(column)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if an array function reuses it."""
    return F.get(F.transform(F.array(value), func), 0)


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the full ``docs`` row for each selected ``key``, keeping any one of its duplicates."""
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return keyed_docs.join(selected_keys.select("key"), "key").select("row.*")


def with_group_aggregates(
    staged: Materialized, key: str, *aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, without sending a hot key's rows to a single task."""
    per_group = staged.rows.groupBy(key).agg(*aggregates)
    hot_keys = HotKeys(staged.rows, key, n_rows=staged.count)
    return lookup_join(staged.rows, per_group, key, "inner", hot_keys=hot_keys)


def uniform_hash(*cols: Column | str) -> Column:
    """Return a deterministic hash, uniformly distributed between 0 and the maximum long."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 1)


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each group, for groups of any size.

    ``keys`` must not be null, and the first ``order_by`` column must be a :func:`uniform_hash`.
    The hash range is split into one slice per task, so each window partition holds either a single
    slice or the per-slice totals.
    """
    slice_width = (2**63 - 1) // get_parallelism(df.sparkSession)
    sliced = df.withColumns(
        {"_slice": F.expr(f"{order_by[0]} div {slice_width}"), "_amount": amount}
    )
    slice_keys = [*keys, "_slice"]

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_amount").over(window) - F.col("_amount")

    totals = sliced.groupBy(*slice_keys).agg(F.sum("_amount").alias("_amount"))
    offsets = totals.select(
        *slice_keys, sum_preceding(keys, ["_slice"]).alias("_start")
    )
    joined = sliced.join(offsets, slice_keys)
    return joined.select(
        *df.columns,
        (F.col("_start") + sum_preceding(slice_keys, order_by)).alias(output_col),
    )
