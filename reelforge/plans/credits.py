"""Reports that join titles to their cast and crew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import split_list_distinct, list_length
from reelforge.operators.counting import union_all
from reelforge.operators.joins import lookup_join
from reelforge.operators.lineage import checkpoint
from reelforge.operators.ranking import top_n
from reelforge.plans.catalog import MOVIE_TYPE, read_catalog, read_titles_and_votes
from reelforge.sources.tables import read_table

CAST_CATEGORIES = ("actor", "actress")
_ROLES = ("director", "writer", "cast")


def top_movies_directors(
    spark: SparkSession,
    data_dir: str,
    top: int = 10,
    longer_than: int = 50,
    later_than: int = 1990,
) -> DataFrame:
    """List the most-voted recent feature films with their crew.

    ``director_name`` is only set for films with exactly one director; use :func:`catalog_credits`
    to get the names of all directors.
    """
    titles, votes = read_titles_and_votes(spark, data_dir)
    feature_films = titles.filter(
        (F.col("title_type") == MOVIE_TYPE)
        & (F.col("runtime_minutes") > longer_than)
        & (F.col("start_year") > later_than)
    ).select("tconst", "primary_title", "start_year", "runtime_minutes", "genres")
    top_movies = top_n(
        feature_films.join(votes, "tconst", "left"),
        [F.desc_nulls_last("num_votes"), "tconst"],
        top,
    )
    people = read_table(spark, data_dir, "name_basics").selectExpr(
        "nconst AS directors",
        "primary_name AS director_name",
        "birth_year AS director_birth_year",
    )
    with_crew = _left_join_small_to_large(
        top_movies, read_table(spark, data_dir, "title_crew"), "tconst"
    )
    return _left_join_small_to_large(with_crew, people, "directors").select(
        F.col("rank_no").cast("int"),
        *feature_films.columns,
        "average_rating",
        "num_votes",
        "directors",
        "writers",
        "director_name",
        "director_birth_year",
        list_length("directors").alias("n_directors"),
    )


def _left_join_small_to_large(
    small_df: DataFrame, large_df: DataFrame, key: str
) -> DataFrame:
    # Spark cannot broadcast the left side of a left join and would shuffle all of ``large_df``,
    # so prefilter it with a semi join.
    checkpointed = checkpoint(small_df)
    matches = lookup_join(
        large_df,
        checkpointed.rows.select(key),
        key,
        "semi",
        lookup_bytes=checkpointed.n_bytes,
    )
    return checkpointed.rows.join(matches, key, "left")


def catalog_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the director, writer and cast names for each catalog title, in credit order.

    People are deduplicated within each list, and those without a known name are dropped.
    """
    catalog = checkpoint(
        read_catalog(spark, data_dir).select("tconst", "primary_title")
    )
    crew, principals = (
        lookup_join(
            read_table(spark, data_dir, table_name),
            catalog.rows.select("tconst"),
            "tconst",
            "semi",
            lookup_bytes=catalog.n_bytes,
        )
        for table_name in ("title_crew", "title_principals")
    )
    names = (
        read_table(spark, data_dir, "name_basics")
        .select("nconst", "primary_name")
        .dropna()
    )
    names_by_title = (
        lookup_join(_explode_credits(crew, principals), names, "nconst", "inner")
        .groupBy("tconst", "role", "nconst", "primary_name")
        .agg(F.min("place").alias("place"))
        .groupBy("tconst")
        .agg(*(_collect_ordered_names(role).alias(role) for role in _ROLES))
    )
    return catalog.rows.join(names_by_title, "tconst", "left").select(
        "tconst",
        "primary_title",
        *(F.coalesce(role, F.array()).alias(f"{role}_names") for role in _ROLES),
    )


def _explode_credits(crew: DataFrame, principals: DataFrame) -> DataFrame:
    """Return one row per credit, with columns ``tconst``, ``role``, ``place`` and ``nconst``."""
    crew_credits = [
        crew.select(
            "tconst",
            F.lit(role).alias("role"),
            F.posexplode(F.split(f"{role}s", ",")).alias("place", "nconst"),
        )
        for role in ("director", "writer")
    ]
    cast_credits = principals.filter(F.col("category").isin(*CAST_CATEGORIES)).select(
        "tconst",
        F.lit("cast").alias("role"),
        F.col("ordering").alias("place"),
        "nconst",
    )
    return union_all([*crew_credits, cast_credits])


def _collect_ordered_names(role: str) -> Column:
    credit = F.when(F.col("role") == role, F.struct("place", "primary_name"))
    return F.sort_array(F.collect_list(credit))["primary_name"]


def director_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the catalog by director: title count, votes, vote-weighted rating and top title.

    The top title is the one with the most votes. A title with several directors counts in full for
    each of them.
    """
    director_titles = (
        read_catalog(spark, data_dir)
        .join(read_table(spark, data_dir, "title_crew"), "tconst")
        .withColumn("nconst", F.explode(split_list_distinct("directors")))
    )
    votes = F.col("num_votes")
    rating = F.col("average_rating")
    stats = director_titles.groupBy("nconst").agg(
        F.count("*").alias("n_titles"),
        F.sum(votes).alias("total_votes"),
        (F.sum(rating * votes) / F.sum(F.when(rating.isNotNull(), votes))).alias(
            "weighted_rating"
        ),
        F.min_by("tconst", F.struct(-votes, "tconst")).alias("top_tconst"),
    )
    return stats.join(
        read_table(spark, data_dir, "name_basics"), "nconst", "left"
    ).select(
        "nconst",
        "primary_name",
        "n_titles",
        "total_votes",
        "weighted_rating",
        "top_tconst",
    )
