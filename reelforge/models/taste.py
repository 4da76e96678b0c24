"""User genre preference profiles, and segmentation of users by those profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import split_list_distinct, title_key
from reelforge.functions.vectors import sparse_vector
from reelforge.models.biases import read_rated
from reelforge.models.clustering import fit_clusters
from reelforge.operators.joins import lookup_join
from reelforge.operators.lineage import Materialized, checkpoint
from reelforge.operators.ranking import build_code_table
from reelforge.sources.saved import Workspace
from reelforge.sources.tables import read_table

# Sentinel genre covering all of a user's ratings. Real genres are never the empty string.
_OVERALL_GENRE = ""


def _load_movie_genres(
    spark: SparkSession, data_dir: str, genres: Column
) -> Materialized:
    """Return one ``(movie_id, genre)`` row for each element of a movie's ``genres`` array."""
    titles_df = (
        read_table(spark, data_dir, "title_basics").select("tconst", "genres").dropna()
    )
    links_df = read_table(spark, data_dir, "movie_links").withColumn(
        "tconst", title_key("catalog_id")
    )
    movies_df = lookup_join(links_df, titles_df, "tconst", "inner")
    return checkpoint(movies_df.select("movie_id", F.explode(genres).alias("genre")))


def _compute_genre_means(
    ratings_df: DataFrame, movie_genres: Materialized
) -> DataFrame:
    genre_ratings_df = lookup_join(
        ratings_df,
        movie_genres.rows,
        "movie_id",
        "inner",
        lookup_bytes=movie_genres.n_bytes,
    )
    return genre_ratings_df.groupBy(
        "user_id", *movie_genres.rows.drop("movie_id").columns
    ).agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per user and genre."""
    movie_genres = _load_movie_genres(spark, data_dir, split_list_distinct("genres"))
    return _compute_genre_means(read_rated(spark, data_dir), movie_genres)


def _build_user_profiles(genre_means_df: DataFrame) -> DataFrame:
    """Return each user's ``n_ratings`` and ``profile``, a map from genre to mean-centred rating.

    Ratings are centred on the user's overall mean. ``axes`` and ``stars`` hold the same profile as
    sparse vector indices and values.
    """
    users_df = genre_means_df.groupBy("user_id").agg(
        F.max("n_ratings").alias("n_ratings"),
        F.max(F.when(F.col("genre") == _OVERALL_GENRE, F.col("mean_rating"))).alias(
            "overall"
        ),
        F.sort_array(F.collect_list(F.struct("axis", "genre", "mean_rating"))).alias(
            "means"
        ),
    )
    deviations = F.transform("means.mean_rating", lambda mean: mean - F.col("overall"))
    profile = F.map_from_arrays("means.genre", deviations).alias("profile")
    return users_df.select(
        "user_id",
        "n_ratings",
        profile,
        F.col("means.axis").alias("axes"),
        deviations.alias("stars"),
    )


def _summarise_segments(users_df: DataFrame) -> DataFrame:
    """Return ``n_users`` and ``mean_profile`` per cluster, counting unrated genres as 0."""
    genre_entry = F.when(F.col("genre") != _OVERALL_GENRE, F.struct("genre", "stars"))
    sums_df = (
        users_df.select("cluster_no", F.explode("profile").alias("genre", "stars"))
        .groupBy("cluster_no", "genre")
        .agg(F.count("*").alias("n_users"), F.sum("stars").alias("stars"))
        .groupBy("cluster_no")
        .agg(
            F.max("n_users").alias("n_users"), F.collect_list(genre_entry).alias("sums")
        )
    )
    means = F.transform_values(
        F.map_from_entries("sums"), lambda _, total: total / F.col("n_users")
    )
    return sums_df.select("cluster_no", "n_users", means.alias("mean_profile"))


def user_taste_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_segments: int = 8,
    min_ratings: int = 20,
) -> DataFrame:
    """Cluster active users by how their mean rating per genre deviates from their overall mean.

    Each segment's size and mean profile (a map from genre to deviation in stars) are saved as
    ``taste_segments``.
    """
    genres_with_overall = F.array_append(split_list_distinct("genres"), _OVERALL_GENRE)
    movie_genres_df = _load_movie_genres(spark, data_dir, genres_with_overall).rows
    genre_codes = build_code_table(movie_genres_df, "genre", "axis")
    encoded_genres = checkpoint(
        lookup_join(
            movie_genres_df, genre_codes.rows, "genre", lookup_bytes=genre_codes.n_bytes
        )
    )

    profiles_df = _build_user_profiles(
        _compute_genre_means(read_rated(spark, data_dir), encoded_genres)
    )
    active_df = profiles_df.filter(F.col("n_ratings") >= min_ratings)
    features = sparse_vector(genre_codes.count + 1, "axes", "stars")
    clustered_df, _ = fit_clusters(
        active_df, "user_id", features, n_segments, iterations=20
    )
    Workspace(spark, output_dir).save(
        "taste_segments", _summarise_segments(clustered_df)
    )
    return clustered_df.select("user_id", "n_ratings", "cluster_no")
