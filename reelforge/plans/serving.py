"""Serving tables that join the catalog, the dense ratings and the metadata store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import order_of_magnitude, title_key
from reelforge.plans.catalog import read_catalog, read_titles_and_votes
from reelforge.plans.dense import load_dense_ratings
from reelforge.plans.ratings import MIN_RATINGS
from reelforge.plans.store import (
    METADATA_COLUMNS,
    has_metadata,
    read_deduplicated_store,
    read_valid_store_rows,
)
from reelforge.sources.saved import Workspace

ENRICH_STATES = ("hit", "miss", "pending")


def with_metadata(catalog: DataFrame, store_rows: DataFrame) -> DataFrame:
    """Left join store rows to the catalog and add ``enrich_state``: hit, miss or pending."""
    state = (
        F.when(F.col("date_fetched").isNull(), "pending")
        .when(has_metadata(), "hit")
        .otherwise("miss")
    )
    return catalog.join(store_rows, "tconst", "left").withColumn("enrich_state", state)


def catalog_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a serving table of all catalog titles with their metadata and enrichment state."""
    enriched = with_metadata(
        read_catalog(spark, data_dir), read_valid_store_rows(spark, data_dir)
    ).select(
        "tconst",
        "title_type",
        "primary_title",
        "start_year",
        "genres",
        "average_rating",
        "num_votes",
        "enrich_state",
        *METADATA_COLUMNS,
        "date_fetched",
    )
    return Workspace(spark, output_dir).save("catalog_enriched", enriched)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog enrichment coverage by title type and log10 vote count bin."""
    state_counts = [
        F.count_if(F.col("enrich_state") == state).alias(f"n_{state}")
        for state in ENRICH_STATES
    ]
    return (
        with_metadata(
            read_catalog(spark, data_dir), read_valid_store_rows(spark, data_dir)
        )
        .groupBy("title_type", order_of_magnitude(F.col("num_votes")).alias("bin_no"))
        .agg(F.count("*").alias("n_titles"), *state_counts)
        .withColumn("hit_share", F.col("n_hit") / F.col("n_titles"))
    )


def dense_item_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_n: int = MIN_RATINGS,
) -> DataFrame:
    """Build item features from dense rating aggregates, title attributes and stored metadata.

    The dense ratings are read from the output directory, or built and saved there if missing.
    """
    dense_ratings = load_dense_ratings(Workspace(spark, output_dir), data_dir, min_n)
    item_stats = (
        dense_ratings.rows.filter(F.col("catalog_id").isNotNull())
        .groupBy(title_key("catalog_id").alias("tconst"))
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    titles, votes = read_titles_and_votes(spark, data_dir)
    metadata = read_deduplicated_store(spark, data_dir)
    return (
        item_stats.join(
            titles.select("tconst", "primary_title", "genres"), "tconst", "left"
        )
        .join(votes.select("tconst", "num_votes"), "tconst", "left")
        .join(
            metadata.select("tconst", "original_language", "popularity"),
            "tconst",
            "left",
        )
    )
