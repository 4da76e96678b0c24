"""Degree statistics, matrix encoding and upserts for user ratings joined to catalog IDs.

An *item* is a catalog ID. Movies that share a catalog ID count as one item, and all movies without
one are grouped into the null item.
"""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.counting import (
    repartition_for_grouping,
    filter_by_group_size,
    union_all,
)
from reelforge.operators.joins import HotKeys, lookup_join
from reelforge.operators.lineage import checkpoint
from reelforge.operators.ranking import build_code_table
from reelforge.operators.tasks import ensure_parallelism
from reelforge.plans.defaults import NEW_RATINGS_SINCE
from reelforge.sources.saved import MergedTable, Workspace
from reelforge.sources.tables import read_table

# Users and items with fewer ratings than this are too sparse to be useful to a recommender.
MIN_RATINGS = 150

# Sentinel item_no for the null item; assumed never to occur as a movie ID.
_NULL_ITEM_NO = -(2**63)


def add_item_keys(ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``catalog_id`` (null for unlinked movies) and the surrogate key ``item_no`` to ratings.

    ``item_no`` is the item's lowest movie ID. It joins several times faster than the string key.
    """
    valid_links = links.select("movie_id", "catalog_id").dropna()
    item_keys = valid_links.groupBy("catalog_id").agg(
        F.min("movie_id").alias("item_no")
    )
    joined = lookup_join(
        ratings, lookup_join(valid_links, item_keys, "catalog_id"), "movie_id"
    )
    return joined.withColumn("item_no", F.coalesce("item_no", F.lit(_NULL_ITEM_NO)))


def restore_catalog_ids(df: DataFrame, links: DataFrame) -> DataFrame:
    """Join ``catalog_id`` back onto rows keyed by ``item_no``."""
    return lookup_join(
        df, links.selectExpr("movie_id AS item_no", "catalog_id"), "item_no"
    )


def read_ratings_and_links(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "user_ratings", workspace),
        read_table(spark, data_dir, "movie_links", workspace),
    )


def truncate_rating() -> Column:
    """Truncate the rating toward zero to an integer, e.g. 4.5 becomes 4."""
    return F.col("rating").cast("int").alias("rating")


def is_rated_since(start_date: date) -> Column:
    """Return whether ``rated_at`` is on or after ``start_date`` (UTC); false if it is null."""
    rated_at = F.col("rated_at")
    return rated_at.isNotNull() & (rated_at >= calendar.timegm(start_date.timetuple()))


def union_user_item_stats(
    users: DataFrame, items: DataFrame, *metrics: Column | str
) -> DataFrame:
    """Union user and item metrics, labeling each row with its ``side``."""
    sides = [
        users.withColumn("side", F.lit("user")),
        items.withColumn("side", F.lit("item")),
    ]
    return union_all(sides).select("side", "user_id", "catalog_id", *metrics)


def _count_ratings_per_movie(ratings: DataFrame, links: DataFrame) -> DataFrame:
    # Pre-aggregate to one row per movie so that popular movies do not skew the join.
    counts = ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings"))
    return counts.join(links.select("movie_id", "catalog_id"), "movie_id", "left")


def rating_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user and per item."""
    ratings, links = read_ratings_and_links(spark, data_dir)
    user_counts = ratings.groupBy("user_id").agg(F.count("*").alias("n_ratings"))
    movie_counts = _count_ratings_per_movie(ratings, links)
    item_counts = movie_counts.groupBy("catalog_id").agg(
        F.sum("n_ratings").alias("n_ratings")
    )
    return union_user_item_stats(user_counts, item_counts, "n_ratings")


def rating_degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating sparsity before pruning, for users, items and both combined."""
    summaries = []
    for side, included_sides in {
        "user": ["user"],
        "item": ["item"],
        "both": ["user", "item"],
    }.items():
        degree = F.when(F.col("side").isin(included_sides), F.col("n_ratings"))
        summaries.append(
            F.struct(
                F.lit(side).alias("side"),
                F.count(degree).alias("n_keys"),
                F.count_if(degree < MIN_RATINGS).alias(f"n_below_{MIN_RATINGS}"),
                F.min(degree).alias("min_degree"),
                F.max(degree).alias("max_degree"),
            )
        )
    degrees = rating_degrees(spark, data_dir)
    return degrees.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def filter_group_size(
    spark: SparkSession, data_dir: str, min_n: int = MIN_RATINGS
) -> DataFrame:
    """Filter to items with at least ``min_n`` ratings, in one pass and with no user threshold."""
    ratings, links = read_ratings_and_links(spark, data_dir)
    movie_counts = filter_by_group_size(
        _count_ratings_per_movie(ratings, links), "catalog_id", min_n, "n_ratings"
    )
    eligible_movies = checkpoint(movie_counts.drop("n_ratings"))
    filtered = lookup_join(
        ratings,
        eligible_movies.rows,
        "movie_id",
        "inner",
        lookup_bytes=eligible_movies.n_bytes,
    )
    return filtered.select("user_id", "catalog_id", "rating")


def rating_matrix_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the integer rating matrix with contiguous user and item codes, plus both code tables."""
    ratings, links = read_ratings_and_links(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    movies = checkpoint(_count_ratings_per_movie(ratings, links))
    users = build_code_table(ratings, "user_id", "user_code")
    items = build_code_table(movies.rows, "catalog_id", "item_code")
    user_codes = workspace.save("user_codes", users.rows)
    item_codes = workspace.save("item_codes", items.rows)

    # Encode the movies first to avoid a third join on the ratings table.
    encoded_movies = lookup_join(
        movies.rows, item_codes, "catalog_id", lookup_bytes=items.n_bytes
    )
    encoded_ratings = lookup_join(
        lookup_join(
            ensure_parallelism(ratings, "user_id"),
            user_codes,
            "user_id",
            lookup_bytes=users.n_bytes,
        ),
        encoded_movies.drop("n_ratings"),
        "movie_id",
        lookup_bytes=movies.n_bytes,
        hot_keys=HotKeys(ratings, "movie_id"),
    )
    matrix = encoded_ratings.select(
        "user_code", "item_code", "catalog_id", truncate_rating()
    )
    return workspace.save("rating_matrix", matrix)


class CurrentRatingsTable:
    """A persisted table with the latest rating for each (user, movie) pair.

    ``change_kind`` is relative to the table's initial load: a pair is either ``unchanged``, or was
    ``inserted`` or ``updated`` by a later merge.
    """

    _SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint, change_kind string"

    def __init__(self, workspace: Workspace):
        self._merged = MergedTable(
            workspace.table("current_ratings", self._SCHEMA), self._latest
        )

    def start_from(self, base_ratings: DataFrame) -> None:
        """Initialize the table from ``base_ratings`` unless it already exists."""
        if not self._merged.table.exists():
            self._merge(base_ratings, "unchanged")

    def merge(self, updates: DataFrame) -> None:
        """Upsert ``updates`` without rewriting existing rows. This operation is idempotent."""
        self._merge(updates, "inserted")

    def read(self) -> DataFrame:
        return self._merged.read()

    def _merge(self, ratings: DataFrame, change_kind: str) -> None:
        valid_ratings = ratings.filter(F.col("rating").isNotNull())
        self._merged.merge(valid_ratings.withColumn("change_kind", F.lit(change_kind)))

    @staticmethod
    def _latest(ratings: DataFrame) -> DataFrame:
        keys = ("user_id", "movie_id")
        repartitioned = repartition_for_grouping(ratings, keys, ratings.count())
        aggregated = repartitioned.groupBy(*keys).agg(
            F.max(F.struct("rated_at", "rating")).alias("latest"),
            F.bool_or(F.col("change_kind") != "inserted").alias("in_base"),
            F.bool_or(F.col("change_kind") != "unchanged").alias("delivered"),
        )
        change_kind = (
            F.when(~F.col("delivered"), "unchanged")
            .when(F.col("in_base"), "updated")
            .otherwise("inserted")
            .alias("change_kind")
        )
        return aggregated.select(
            "user_id", "movie_id", "latest.rating", "latest.rated_at", change_kind
        )


def ratings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = NEW_RATINGS_SINCE,
) -> DataFrame:
    """Upsert recent ratings into the current ratings table, keyed by user and movie.

    Ratings from ``since`` onward are merged; the first run saves the rest as the initial load.
    The merge is idempotent, so set ``since`` far enough back to cover late-arriving ratings.
    """
    ratings = read_table(spark, data_dir, "user_ratings")
    current_ratings = CurrentRatingsTable(Workspace(spark, output_dir))
    current_ratings.start_from(
        ensure_parallelism(
            ratings.filter(~is_rated_since(since)), "user_id", "movie_id"
        )
    )
    current_ratings.merge(ratings.filter(is_rated_since(since)))
    return current_ratings.read()
