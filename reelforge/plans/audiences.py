"""Movie audience analysis: audience size, audience similarity and connected components."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.components import find_bipartite_components
from reelforge.operators.joins import lookup_join
from reelforge.operators.lineage import checkpoint
from reelforge.operators.minhash import likely_similar_pairs
from reelforge.operators.overlap import find_nearest_items, similar_pairs
from reelforge.plans.ratings import MIN_RATINGS
from reelforge.sources.saved import Workspace
from reelforge.sources.tables import read_table

# 2^12 registers give a standard error of 1.6%; low cardinalities are counted almost exactly.
_HLL_BITS = 12

# Frequency sketches are merged in groups of this size, so that no single task receives them all.
_SKETCHES_PER_MERGE = 1024


def _read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_ratings").select("user_id", "movie_id")


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct user count and exact rating count for each movie.

    A large gap between the two means that repeat ratings inflate the movie's popularity.
    """
    n_ratings = F.count("*")
    approx_users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _HLL_BITS))
    return (
        _read_views(spark, data_dir)
        .groupBy("movie_id")
        .agg(
            n_ratings.alias("n_ratings"),
            F.least(approx_users, n_ratings).alias("approx_users"),
        )
    )


def approx_heavy_movies(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: movies with a large share of all ratings, e.g. from vote campaigns.

    A single scan builds a frequent-items sketch per task, and only the sketches are shuffled. Every
    movie with at least ``min_share`` of the rows is returned, and none with less than half of that.
    """
    # The sketch's count error is below 3 / capacity of all rows, i.e. under a fifth of min_share.
    capacity = math.ceil(16 / min_share)
    accumulate, combine = (
        F.expr(f"approx_top_k_{step}({column}, {capacity}) AS sketch")
        for step, column in (("accumulate", "movie_id"), ("combine", "sketch"))
    )
    merged_sketch = (
        _read_views(spark, data_dir)
        .select(
            "movie_id",
            F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("group"),
        )
        .groupBy("group")
        .agg(accumulate, F.count("*").alias("n_rows"))
        # Group by a constant: a global aggregate also runs the combine on empty partitions,
        # where it fails because there is no sketch.
        .groupBy(F.lit("all"))
        .agg(combine, F.sum("n_rows").alias("total_rows"))
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    estimates = merged_sketch.select(
        F.inline(top_k).alias("movie_id", "approx_rows"), "total_rows"
    )
    return estimates.filter(
        F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows")
    )


def movie_neighbours(
    spark: SparkSession, data_dir: str, top: int = 10, min_n: int = MIN_RATINGS
) -> DataFrame:
    """Return the nearest neighbours of each frequently rated movie by audience overlap.

    ``similarity`` is the Jaccard index: users who rated both divided by users who rated either.
    """
    interactions = _read_views(spark, data_dir).toDF("user", "item")
    return find_nearest_items(interactions, top, min_n).selectExpr(
        "item AS movie_id", "rank_no", "other AS neighbour_id", "n_common", "similarity"
    )


def approx_similar_movies(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.5,
    min_n: int = MIN_RATINGS,
    exact: bool = False,
) -> DataFrame:
    """Find pairs of frequently rated movies with a Jaccard index of at least ``min_similarity``.

    Such pairs may be duplicate entries or parts of the same series. The similarities are exact, but
    MinHash misses about 2% of the pairs right at the threshold. Set ``exact`` to avoid false
    negatives by counting every co-rated pair.
    """
    interactions = _read_views(spark, data_dir).toDF("user", "item")
    pairs = (similar_pairs if exact else likely_similar_pairs)(
        interactions, min_similarity, min_n
    )
    return pairs.selectExpr("item AS movie_a", "other AS movie_b", "similarity")


def rating_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the connected components of the user-movie rating graph.

    A recommender cannot learn across components. Each component is identified by its smallest user
    id, and the membership is saved to ``component_members``.
    """
    users, movies = find_bipartite_components(
        _read_views(spark, data_dir), "user_id", "movie_id"
    )
    labels = checkpoint(
        users.groupBy("component").agg(F.min("user_id").alias("component_id"))
    )
    members = users.selectExpr(
        "'user' AS side", "user_id AS entity_id", "degree", "component"
    )
    members = members.unionByName(
        movies.selectExpr(
            "'movie' AS side", "movie_id AS entity_id", "degree", "component"
        )
    )
    labeled = lookup_join(
        members, labels.rows, "component", "inner", lookup_bytes=labels.n_bytes
    )
    saved = Workspace(spark, output_dir).save(
        "component_members", labeled.drop("component")
    )
    is_user = F.col("side") == "user"
    return saved.groupBy("component_id").agg(
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_movies"),
        F.sum(F.when(is_user, F.col("degree"))).alias("n_ratings"),
    )
