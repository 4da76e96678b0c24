"""Validate delivered files and load them into typed tables.

``data_dir`` contains either the ``landed_files`` table or the delivered files themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import parent_dir
from reelforge.operators.counting import profile_columns, union_all
from reelforge.operators.joins import lookup_join
from reelforge.operators.tasks import run_concurrently
from reelforge.plans.catalog import read_titles_and_votes
from reelforge.sources.checksums import audit_checksums
from reelforge.sources.delimited import fits, parse_lines, get_rejected_lines_table
from reelforge.sources.landing import LandingZone, open_landing
from reelforge.sources.saved import Workspace
from reelforge.sources.schemas import FEED_LAYOUTS, get_column_types
from reelforge.sources.tables import convert_dump

AUXILIARY_TABLES = ("title_akas", "title_crew", "title_principals", "name_basics")

# A rating bundle is a folder of these feeds; it is valid if both BUNDLE_FILES pass their checksums.
BUNDLE_FEEDS = ("links", "movies", "ratings", "tags")
BUNDLE_FILES = {"links": "links.csv", "ratings": "ratings.csv"}
BUNDLE_MANIFEST = "checksums.txt"


def read_feed(landing: LandingZone, feed: str, workspace: Workspace) -> DataFrame:
    """Parse all files of a feed into typed rows, quarantining malformed lines."""
    return parse_lines(landing.lines(feed), FEED_LAYOUTS[feed]).set_rejected_aside(
        workspace, feed
    )


def checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file listed in a manifest as ok, changed or missing.

    A truncated file still parses, so it can only be detected by its MD5 checksum.
    """
    return audit_checksums(open_landing(spark, data_dir))


def landed_line_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the accepted and rejected lines in each data file, and save the rejected ones.

    A line is accepted if its field count matches the feed's layout; values are not validated.
    """
    landing = open_landing(spark, data_dir)
    matches_layout = F.coalesce(
        *(
            F.when(F.col("feed") == feed, fits(layout))
            for feed, layout in FEED_LAYOUTS.items()
        )
    )
    lines = landing.lines(*FEED_LAYOUTS).withColumn("fits", matches_layout)
    rejected = lines.filter(~F.col("fits")).select("file_path", "line")
    get_rejected_lines_table(Workspace(spark, output_dir), "all_feeds").replace(
        rejected
    )

    # The listing adds one row per file with a null ``fits``, so empty files are reported too.
    data_files = landing.listing().filter(F.col("feed").isin(*FEED_LAYOUTS))
    return (
        union_all([lines.drop("line"), data_files])
        .groupBy("file_path", "feed")
        .agg(F.count("fits").alias("n_lines"), F.count_if("fits").alias("n_accepted"))
        .withColumn("n_rejected", F.col("n_lines") - F.col("n_accepted"))
    )


def load_title_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all delivered title dumps as one typed table, including each row's source file path."""
    workspace = Workspace(spark, output_dir)
    return workspace.save(
        "titles", read_feed(open_landing(spark, data_dir), "basics", workspace)
    )


def load_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] = AUXILIARY_TABLES,
) -> DataFrame:
    """Convert the text dumps for ``names`` to saved typed tables and profile their columns.

    Gzip files are not splittable, so converting them once avoids a slow read in downstream jobs.
    """
    for name in names:
        get_column_types(name)
    workspace = Workspace(spark, output_dir)
    tables = run_concurrently(
        spark, lambda name: convert_dump(workspace, data_dir, name, name), names
    )
    return union_all(
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in zip(names, tables, strict=True)
    )


def series_episode_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute episode count, season count and mean rating per series from the delivered files.

    Episodes listed more than once are deduplicated.
    """
    titles, votes = read_titles_and_votes(spark, data_dir)
    episodes = read_feed(
        open_landing(spark, data_dir), "episodes", Workspace(spark, output_dir)
    )
    # Unpivot to one row per distinct episode and one per distinct season of each series.
    episodes_and_seasons = (
        episodes.dropna(subset=["tconst", "parent_tconst"])
        .selectExpr(
            "parent_tconst",
            "stack(2, tconst, NULL, NULL, season_number) AS (tconst, season)",
        )
        .distinct()
    )
    stats = (
        lookup_join(
            episodes_and_seasons, votes.select("tconst", "average_rating"), "tconst"
        )
        .groupBy("parent_tconst")
        .agg(
            F.count("tconst").alias("n_episodes"),
            F.count("season").alias("n_seasons"),
            F.count("average_rating").alias("n_rated"),
            F.avg("average_rating").alias("mean_rating"),
        )
    )
    series = titles.selectExpr(
        "tconst AS parent_tconst", "primary_title AS series_title"
    )
    return stats.join(series, "parent_tconst", "left").select(
        "parent_tconst",
        "series_title",
        "n_episodes",
        "n_seasons",
        "n_rated",
        "mean_rating",
    )


def replace_path_with_folder(df: DataFrame) -> DataFrame:
    """Replace ``file_path`` with its parent ``folder``, since ids are scoped to their bundle."""
    return df.select(parent_dir("file_path").alias("folder"), "*").drop("file_path")


def load_movie_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all delivered tags, enriched with the movie title and genres from the same bundle."""
    landing = open_landing(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    tags, movies = (
        replace_path_with_folder(read_feed(landing, feed, workspace))
        for feed in ("tags", "movies")
    )
    enriched_tags = lookup_join(tags, movies, ["folder", "movie_id"]).select(
        *tags.columns, "title", F.split("genres", r"\|").alias("genres")
    )
    return workspace.save("movie_tags", enriched_tags)


def validate_bundles(landing: LandingZone) -> DataFrame:
    """Return each bundle's ``folder``, ``links`` and ``ratings`` checksum status and ``is_sound``."""
    file_name = F.substring_index("file_path", "/", -1)
    manifest_path = F.concat(
        F.regexp_extract("file_path", r"(?s)^.*/", 0), F.lit(BUNDLE_MANIFEST)
    )
    audit_results = audit_checksums(landing, file_name.isin(*BUNDLE_FILES.values()))
    landed_files = landing.listing().filter(F.col("feed").isin(*BUNDLE_FEEDS))
    status_cols = [
        F.coalesce(
            F.max(F.when(file_name == required_file, F.col("verdict"))),
            F.lit("unlisted"),
        ).alias(feed)
        for feed, required_file in BUNDLE_FILES.items()
    ]
    return (
        union_all(
            [
                audit_results.filter(F.col("manifest_path") == manifest_path),
                landed_files,
            ]
        )
        .groupBy(parent_dir("file_path").alias("folder"))
        .agg(*status_cols)
        .withColumn("is_sound", (F.col("links") == "ok") & (F.col("ratings") == "ok"))
    )


def bundle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rating bundle can be loaded and, if not, which file failed validation."""
    return validate_bundles(open_landing(spark, data_dir))


def ratings_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the ratings of all bundles that pass their checksums, joined to their catalog ids.

    Invalid bundles are recorded in the ``skipped_bundles`` table with their files' checksum status.
    """
    workspace = Workspace(spark, output_dir)
    return workspace.save(
        "linked_ratings", read_valid_bundles(open_landing(spark, data_dir), workspace)
    )


def read_valid_bundles(landing: LandingZone, workspace: Workspace) -> DataFrame:
    """Read ``folder``, ``user_id``, ``catalog_id`` and ``rating`` from the valid bundles."""
    skipped_bundles = workspace.save(
        "skipped_bundles", validate_bundles(landing).filter("NOT is_sound")
    )

    def read_valid_feed(feed: str) -> DataFrame:
        lines = (
            landing.lines(feed)
            .filter(F.substring_index("file_path", "/", -1) == BUNDLE_FILES[feed])
            .withColumn("folder", parent_dir("file_path"))
        )
        verified_lines = lookup_join(lines, skipped_bundles, "folder", "anti")
        return replace_path_with_folder(
            parse_lines(verified_lines, FEED_LAYOUTS[feed]).set_rejected_aside(
                workspace, feed
            )
        )

    linked_ratings = lookup_join(
        read_valid_feed("ratings"), read_valid_feed("links"), ["folder", "movie_id"]
    )
    return linked_ratings.select("folder", "user_id", "catalog_id", "rating")
