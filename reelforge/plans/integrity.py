"""Referential integrity audit: find orphaned foreign keys that joins would silently drop."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import split_list, title_key
from reelforge.operators.counting import union_all
from reelforge.sources.tables import read_table
from reelforge.sources.values import create_small_df


def _explode_list_items(column: str) -> Column:
    return F.explode(split_list(column))


class ForeignKey(NamedTuple):
    """A foreign key column and the function that extracts the referenced keys from it."""

    table: str
    column: str
    targets: Callable[[str], Column] = F.col

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


# Maps each (parent table, unique key) to the foreign keys that reference it.
FOREIGN_KEYS = {
    ("title_basics", "tconst"): [
        ForeignKey("title_ratings", "tconst"),
        ForeignKey("title_akas", "title_id"),
        ForeignKey("title_crew", "tconst"),
        ForeignKey("title_principals", "tconst"),
        ForeignKey("recs", "tconst"),
        ForeignKey("enrich_store", "tconst"),
        ForeignKey("name_basics", "known_for_titles", _explode_list_items),
        ForeignKey("movie_links", "catalog_id", title_key),
    ],
    ("name_basics", "nconst"): [
        ForeignKey("title_crew", "directors", _explode_list_items),
        ForeignKey("title_crew", "writers", _explode_list_items),
        ForeignKey("title_principals", "nconst"),
    ],
    ("movie_links", "movie_id"): [ForeignKey("user_ratings", "movie_id")],
}


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total references, orphaned references and distinct missing keys per foreign key."""

    def read_references(foreign_key: ForeignKey) -> DataFrame:
        return read_table(spark, data_dir, foreign_key.table).select(
            F.lit(foreign_key.name).alias("source_column"),
            foreign_key.targets(foreign_key.column).alias("key"),
        )

    check_results = []
    for (parent_table, parent_key), foreign_keys in FOREIGN_KEYS.items():
        # Pre-aggregate to one row per source column and key so that hot keys do not skew the join.
        counts = (
            union_all(map(read_references, foreign_keys))
            .dropna()
            .groupBy("source_column", "key")
            .count()
        )
        parent_df = read_table(spark, data_dir, parent_table).select(
            F.col(parent_key).alias("target")
        )
        check_results.append(
            counts.join(parent_df, F.col("key") == F.col("target"), "left").select(
                "source_column", "count", F.col("target").isNull().alias("is_broken")
            )
        )

    source_columns = [
        (foreign_key.name,) for group in FOREIGN_KEYS.values() for foreign_key in group
    ]
    return (
        union_all(
            [
                *check_results,
                create_small_df(spark, source_columns, "source_column string"),
            ]
        )
        .groupBy("source_column")
        .agg(
            F.zeroifnull(F.sum("count")).alias("n_refs"),
            F.zeroifnull(F.sum(F.when(F.col("is_broken"), F.col("count")))).alias(
                "n_broken"
            ),
            F.count_if("is_broken").alias("n_broken_keys"),
        )
    )
