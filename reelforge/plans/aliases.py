"""Summaries of the alias table, which holds each title's alternative and regional names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import concat_distinct
from reelforge.operators.counting import union_all, value_counts
from reelforge.operators.lineage import checkpoint
from reelforge.operators.ranking import top_n
from reelforge.sources.tables import read_table


def aliases_of_title(spark: SparkSession, data_dir: str, tconst: str) -> DataFrame:
    """Return all aliases of a title, sorted by ``ordering``."""
    aliases = read_table(spark, data_dir, "title_akas")
    return aliases.filter(F.col("title_id") == tconst).orderBy("ordering")


def alias_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's alias count, alias regions, and whether it has an alias for India.

    This shows how widely a title was released. ``regions`` is deduplicated, while ``n_regions``
    counts every alias with a non-null region.
    """
    return (
        read_table(spark, data_dir, "title_akas")
        .groupBy(F.col("title_id").alias("tconst"))
        .agg(
            F.count("*").alias("n_aliases"),
            concat_distinct("region_code").alias("regions"),
            F.count("region_code").alias("n_regions"),
            F.bool_or(F.col("region_code").eqNullSafe("IN")).alias("india"),
        )
    )


def alias_language_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize languages per title, using only aliases with a region and no attributes.

    ``languages`` is deduplicated, while ``n_languages`` counts every non-null language value.
    """
    return (
        read_table(spark, data_dir, "title_akas")
        .filter(F.col("alias_attributes").isNull() & F.col("region_code").isNotNull())
        .groupBy(F.col("title_id").alias("tconst"))
        .agg(
            F.count("*").alias("n_aliases"),
            concat_distinct("language_code").alias("languages"),
            F.count("language_code").alias("n_languages"),
        )
    )


def alias_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked frequency tables for alias regions and attributes.

    Raw values are counted, including nulls, so that inconsistent spellings remain visible.
    """
    aliases = read_table(spark, data_dir, "title_akas")
    return union_all(
        value_counts(aliases, name).select(
            F.lit(name).alias("column_name"),
            F.col(name).alias("column_value"),
            "n_rows",
            "rank_no",
        )
        for name in ("region_code", "alias_attributes")
    )


def alias_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of titles for each alias count, ranked by descending frequency."""
    aliases = read_table(spark, data_dir, "title_akas")
    alias_counts = aliases.groupBy("title_id").agg(F.count("*").alias("n_aliases"))
    return value_counts(alias_counts, "n_aliases").withColumnRenamed(
        "n_rows", "n_titles"
    )


def alias_head_tail(
    spark: SparkSession, data_dir: str, size: int = 10_000
) -> DataFrame:
    """Return the first and last ``size`` rows of the alias table in key order, for inspection."""
    aliases = read_table(spark, data_dir, "title_akas")
    key_columns = ["title_id", "ordering"]
    head, tail = _find_head_tail_candidates(aliases, F.struct(*key_columns), size)
    last_rows = top_n(tail, [F.desc(name) for name in key_columns], size).drop(
        "rank_no"
    )
    return union_all(
        top_n(rows, key_columns, size).select(
            F.lit(side).alias("side"), F.col("rank_no").cast("int"), *aliases.columns
        )
        for side, rows in (("head", head), ("tail", last_rows))
    )


def _find_head_tail_candidates(
    rows: DataFrame, key: Column, size: int
) -> tuple[DataFrame, DataFrame]:
    """Return small supersets of the first and last ``size`` rows, regardless of partition count.

    Keys are hashed into buckets. The ``size`` lowest bucket minima are distinct keys, so the largest
    of them is an upper bound for the head, and few other keys fall below it. The tail is bounded
    the same way using the bucket maxima.
    """
    buckets = rows.groupBy(
        F.pmod(F.xxhash64(key), F.lit(2 * abs(size) + 1)).alias("bucket")
    )
    bucket_bounds = checkpoint(
        buckets.agg(F.min(key).alias("lowest"), F.max(key).alias("highest"))
    )
    if not 0 <= size < bucket_bounds.count:
        return rows, rows
    head_end = (
        bucket_bounds.rows.orderBy("lowest").limit(size).agg(F.max("lowest")).scalar()
    )
    tail_start = (
        bucket_bounds.rows.orderBy(F.desc("highest"))
        .limit(size)
        .agg(F.min("highest"))
        .scalar()
    )
    return rows.filter(key <= head_end), rows.filter(key >= tail_start)
