"""Reports on titles and their votes, mainly used to choose the catalog's inclusion criteria."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import split_list_distinct, order_of_magnitude
from reelforge.operators.ranking import top_per_group
from reelforge.plans.catalog import MIN_VOTES, read_catalog, read_titles_and_votes

VOTE_PERCENTILES = (25, 50, 75, 90, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def title_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per type: total, rated, with at least 5 votes, and with at least 50 votes."""
    titles, votes = read_titles_and_votes(spark, data_dir)
    return (
        titles.join(votes.withColumn("is_rated", F.lit(True)), "tconst", "left")
        .groupBy("title_type")
        .agg(
            F.count("*").alias("n_titles"),
            F.count("is_rated").alias("n_rated"),
            F.count_if(F.col("num_votes") >= 5).alias("n_votes_5"),
            F.count_if(F.col("num_votes") >= MIN_VOTES).alias("n_votes_50"),
        )
    )


def votes_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rated titles per log10 vote count bin, and how many have at most 50 votes."""
    titles, votes = read_titles_and_votes(spark, data_dir)
    bins = (
        titles.join(votes.filter(F.col("num_votes") > 0), "tconst")
        .groupBy(order_of_magnitude(F.col("num_votes")).alias("bin_no"))
        .agg(
            F.count("*").alias("n_titles"),
            F.count_if(F.col("num_votes") <= MIN_VOTES).alias("n_up_to_50"),
        )
    )
    lower_bound = F.pow(10, "bin_no").cast("bigint").alias("lower_bound")
    return bins.select("bin_no", lower_bound, "n_titles", "n_up_to_50")


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vote count quantiles using one mergeable sketch per title type."""
    titles, votes = read_titles_and_votes(spark, data_dir)
    probabilities = [pct / 100 for pct in VOTE_PERCENTILES]
    quantiles_by_type = (
        titles.join(votes.filter(F.col("num_votes").isNotNull()), "tconst")
        .groupBy("title_type")
        .agg(
            F.count("*").alias("n_titles"),
            F.percentile_approx("num_votes", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    percentile_map = F.map_from_arrays(F.lit(list(VOTE_PERCENTILES)), "quantiles")
    exploded = quantiles_by_type.select(
        "*", F.explode(percentile_map).alias("pct", "approx_votes")
    )
    return exploded.select("title_type", "pct", "n_titles", "approx_votes")


def genre_top_titles(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the most-voted catalog titles of each genre and year."""
    title_genres = (
        read_catalog(spark, data_dir)
        .filter(F.col("start_year").isNotNull())
        .withColumn("genre", F.explode(split_list_distinct("genres")))
    )
    ranked = top_per_group(
        title_genres, ["genre", "start_year"], [F.desc("num_votes"), "tconst"], top
    )
    return ranked.select(
        "genre",
        "start_year",
        "rank_no",
        "tconst",
        "primary_title",
        "average_rating",
        "num_votes",
    )
