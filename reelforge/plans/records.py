"""Merge and link title records across source dumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import split_list
from reelforge.operators.counting import union_all
from reelforge.operators.joins import lookup_join
from reelforge.plans.catalog import MOVIE_TYPE
from reelforge.plans.deliveries import replace_path_with_folder, read_feed
from reelforge.sources.landing import open_landing
from reelforge.sources.saved import Workspace
from reelforge.sources.tables import read_table

# Array columns of a denormalized title record, mapped to the struct fields of their elements.
_LIST_FIELDS = {
    "directors": ("nconst", "primary_name"),
    "writers": ("nconst", "primary_name"),
    "credits": (
        "ordering",
        "nconst",
        "primary_name",
        "category",
        "job",
        "character_names",
    ),
    "aliases": ("ordering", "title", "region_code", "language_code"),
}

_TITLE_YEAR_PATTERN = r"(?s)\A(.*) \(([0-9]{4})\)\z"


def merge_title_dumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save one denormalized record per title with its basics, rating, crew, credits and aliases.

    Arrays preserve order and duplicates, and are empty rather than null. Input dumps may use their
    published file names, such as ``title.basics.tsv.gz``.
    """
    workspace = Workspace(spark, output_dir)

    def read(name: str) -> DataFrame:
        return read_table(spark, data_dir, name, workspace)

    crew = read("title_crew")
    people_dfs = [read("title_principals").withColumn("list", F.lit("credits"))]
    for role in ("directors", "writers"):
        exploded_ids = F.posexplode(split_list(role)).alias("ordering", "nconst")
        people_dfs.append(
            crew.select("tconst", F.lit(role).alias("list"), exploded_ids)
        )
    names = read("name_basics").select("nconst", "primary_name")
    aliases = read("title_akas").selectExpr(
        "title_id AS tconst", "'aliases' AS list", *_LIST_FIELDS["aliases"]
    )
    elements = union_all([lookup_join(union_all(people_dfs), names, "nconst"), aliases])

    title_arrays = elements.groupBy("tconst").agg(
        *map(_collect_ordered_list, _LIST_FIELDS)
    )
    titles_with_ratings = read("title_basics").join(
        read("title_ratings"), "tconst", "left"
    )
    records = titles_with_ratings.join(title_arrays, "tconst", "left")
    return workspace.save(
        "title_records",
        records.withColumns(
            {name: F.coalesce(name, F.array()) for name in _LIST_FIELDS}
        ),
    )


def _collect_ordered_list(name: str) -> Column:
    sortable_element = F.struct(
        "ordering", F.struct(*_LIST_FIELDS[name]).alias("element")
    )
    return F.sort_array(
        F.collect_list(F.when(F.col("list") == name, sortable_element))
    )["element"].alias(name)


def recover_movie_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose title links for the rating site's unlinked movies by matching on name and year.

    Ratings of unlinked movies are otherwise grouped into the null item. "Name (1999)" matches
    movies from that year by primary title, original title or alias, case-insensitively. Only unique
    matches are proposed. Results are saved as ``proposed_links``; the source links are unchanged.
    """
    landing = open_landing(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    movies, links = (
        replace_path_with_folder(read_feed(landing, feed, workspace))
        for feed in ("movies", "links")
    )
    join_keys = ["folder", "movie_id"]
    linked = links.filter(F.col("catalog_id").isNotNull()).select(*join_keys).distinct()
    unlinked = lookup_join(
        movies.select(*join_keys, "title").dropna().distinct(),
        linked,
        join_keys,
        "anti",
    )
    name, year = (
        F.regexp_extract("title", _TITLE_YEAR_PATTERN, group) for group in (1, 2)
    )
    parsed_unlinked = unlinked.withColumns(
        {"name": F.lower(F.trim(name)), "start_year": year.try_cast("int")}
    )

    titles = read_table(spark, data_dir, "title_basics", workspace)
    movie_titles = titles.filter(F.col("title_type") == MOVIE_TYPE)
    aliases = read_table(spark, data_dir, "title_akas", workspace).selectExpr(
        "title_id AS tconst", "title"
    )
    title_variants = union_all(
        [
            movie_titles.selectExpr(
                "tconst",
                "start_year",
                "stack(2, primary_title, original_title) AS title",
            ),
            lookup_join(
                aliases, movie_titles.select("tconst", "start_year"), "tconst", "inner"
            ),
        ]
    )
    matches = (
        title_variants.groupBy(F.lower(F.trim("title")).alias("name"), "start_year")
        .agg(
            F.count_distinct("tconst").alias("n_matches"),
            F.min("tconst").alias("tconst"),
        )
        .filter(F.col("name") != "")
    )
    proposals = lookup_join(
        parsed_unlinked, matches, ["name", "start_year"]
    ).selectExpr(
        *join_keys,
        "title",
        "zeroifnull(n_matches) AS n_matches",
        "if(n_matches = 1, tconst, NULL) AS tconst",
    )
    return workspace.save("proposed_links", proposals)
