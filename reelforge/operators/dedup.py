"""Deduplicate by key using aggregation, so that hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deduplicate_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    # Aggregate each column separately, not as one struct, so that Spark can prune unused columns.
    aggregates = [
        agg_func(name, F.struct(*order_by)).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates).select(*df.columns)


def keep_lowest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key. Nulls sort lowest."""
    return _deduplicate_by(df, keys, order_by, F.min_by)


def keep_highest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest."""
    return _deduplicate_by(df, keys, order_by, F.max_by)
