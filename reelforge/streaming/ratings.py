"""Streaming aggregations over incoming ratings.

Spark keeps the running aggregates in streaming state and emits the keys updated by each
micro-batch. Late ratings are always counted, so there is no watermark. A key's count only
increases, so its row with the highest count is the latest, even if a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.dates import week_start
from reelforge.operators.dedup import keep_highest
from reelforge.operators.ranking import top_per_group
from reelforge.plans.ratings import MIN_RATINGS
from reelforge.sources.arrivals import stream_table
from reelforge.sources.saved import MergedTable, Workspace
from reelforge.sources.tables import read_table
from reelforge.streaming.runner import run_available_batches

TRENDING_TOP_N = 10

_TOTALS_SCHEMA = """movie_id bigint, n_ratings bigint, n_values bigint, rating_sum double,
    last_rated_at bigint, catalog_id string"""
_WEEKLY_SCHEMA = (
    "week_start date, movie_id bigint, n_ratings bigint, mean_rating double"
)


def item_totals_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain rating totals per item and flag items that meet the dense ratings threshold.

    Ratings are aggregated per movie before joining the links, so a hot key reaches the join as
    one row. Movies that map to the same item are summed when the table is read.
    """
    workspace = Workspace(spark, output_dir)
    links = read_table(spark, data_dir, "movie_links").select("movie_id", "catalog_id")
    totals_table = MergedTable(
        workspace.table("item_totals", _TOTALS_SCHEMA),
        lambda df: keep_highest(df, ["movie_id"], ["n_ratings"]),
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        totals_table.merge(batch_df.join(links, "movie_id", "left"))

    ratings = stream_table(spark, data_dir, "user_ratings", files_per_batch)
    movie_totals = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.count("rating").alias("n_values"),
        F.sum("rating").alias("rating_sum"),
        F.max("rated_at").alias("last_rated_at"),
    )
    run_available_batches(movie_totals, workspace, "item_totals_stream", merge_batch)
    return (
        totals_table.read()
        .groupBy("catalog_id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.try_divide(F.sum("rating_sum"), F.sum("n_values")).alias("mean_rating"),
            F.max("last_rated_at").alias("last_rated_at"),
        )
        .withColumn(f"has_{MIN_RATINGS}", F.col("n_ratings") >= MIN_RATINGS)
    )


def _rank_weekly_movies(weekly: DataFrame) -> DataFrame:
    return top_per_group(
        weekly, ["week_start"], [F.desc("n_ratings"), "movie_id"], TRENDING_TOP_N
    )


def _get_current_top_movies(weekly: DataFrame) -> DataFrame:
    latest_df = keep_highest(weekly, ["week_start", "movie_id"], ["n_ratings"])
    return _rank_weekly_movies(latest_df).drop("rank_no")


def trending_movies_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the ten most-rated movies per week, updating past weeks for late ratings.

    A movie can only enter a week's top ten by receiving ratings, so the new top ten always comes
    from the previous top ten and the top ten of the batch's updated rows. Only those are saved.
    """
    workspace = Workspace(spark, output_dir)
    trending_table = MergedTable(
        workspace.table("trending_movies", _WEEKLY_SCHEMA), _get_current_top_movies
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        trending_table.merge(_rank_weekly_movies(batch_df).drop("rank_no"))

    weekly = (
        stream_table(spark, data_dir, "user_ratings", files_per_batch)
        .filter(F.col("rated_at").isNotNull())
        .groupBy(week_start(F.col("rated_at")).alias("week_start"), "movie_id")
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )
    run_available_batches(weekly, workspace, "trending_movies_stream", merge_batch)
    return _rank_weekly_movies(trending_table.read()).select(
        "week_start", "rank_no", "movie_id", "n_ratings", "mean_rating"
    )
