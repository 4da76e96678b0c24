"""Parse and validate raw responses from the metadata service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.replies import (
    RESULT_KINDS,
    RESULT_TYPE,
    TITLE_KINDS,
    first_result,
    is_usable,
    media_kind,
    parse_results,
    result_count,
)
from reelforge.functions.text import title_key
from reelforge.operators.counting import union_all
from reelforge.operators.joins import lookup_join
from reelforge.operators.lineage import checkpoint
from reelforge.plans.catalog import catalog_media_kind, read_catalog
from reelforge.sources.saved import SavedTable
from reelforge.sources.schemas import TABLE_SCHEMAS, to_ddl
from reelforge.sources.tables import has_table, read_table

# Element type for counting results without parsing their fields.
EMPTY_STRUCT_TYPE = "struct<>"


def get_live_responses_table(spark: SparkSession, folder: str) -> SavedTable:
    """Return the table of responses written to ``folder`` by live lookups."""
    return SavedTable(
        spark, f"{folder}/live_replies", to_ddl(TABLE_SCHEMAS["lookup_responses"])
    )


def read_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the ``lookup_responses`` input table with the live responses in either directory."""
    folders = {str(folder).rstrip("/") for folder in (data_dir, output_dir or data_dir)}
    live_tables = [
        get_live_responses_table(spark, folder) for folder in sorted(folders)
    ]
    sources = [table.read() for table in live_tables if table.exists()]
    if not sources or has_table(spark, data_dir, "lookup_responses"):
        sources.append(read_table(spark, data_dir, "lookup_responses"))
    return union_all(sources)


def classify_responses(
    responses: DataFrame, element_type: str = RESULT_TYPE
) -> DataFrame:
    """Add the parsed ``results`` and the ``outcome``: movie, tv, miss, or error if invalid."""
    parsed = responses.withColumn(
        "results", F.when(is_usable(), parse_results("body", element_type=element_type))
    )
    results = F.col("results")
    outcome = F.coalesce(
        F.when(results.isNull(), "error"), media_kind(results), F.lit("miss")
    )
    return parsed.withColumn("outcome", outcome)


def _select_latest_usable(
    classified: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Select ``fetched_at``, ``reply_id`` and ``values`` from each key's latest valid response."""
    aliased_cols = (value.alias(name) for name, value in values.items())
    # Avoid a filter here: Spark would push the JSON check below any join that prunes responses.
    valid_response = F.when(
        F.col("results").isNotNull(), F.struct("fetched_at", "reply_id", *aliased_cols)
    )
    grouped = classified.select(*keys, valid_response.alias("reply")).groupBy(*keys)
    return (
        grouped.agg(F.max("reply").alias("reply"))
        .dropna(subset="reply")
        .select(*keys, "reply.*")
    )


def get_latest_records(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the metadata from the latest valid response for each ``tconst``.

    Misses have null metadata, and keys with only failed lookups are omitted.
    ``passthrough_cols`` are extra columns to keep; they must be constant for each key.
    """
    results = F.col("results")
    record = {"media_kind": media_kind(results), **first_result(results)}
    return _select_latest_usable(
        classify_responses(responses), ["tconst", *passthrough_cols], **record
    )


def normalize_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each response to one classified record with a common schema for movies and TV.

    ``outcome`` is error unless the call succeeded with a JSON object. The record is then the first
    movie result, else the first TV result, else a miss. Redelivered responses are deduplicated.
    """
    record = first_result(F.col("results"))
    return (
        classify_responses(read_responses(spark, data_dir))
        .withColumns(record)
        .select("reply_id", "tconst", "outcome", *record)
        .distinct()
    )


def _results(
    responses: DataFrame, kinds: Sequence[str], element_type: str
) -> DataFrame:
    """Explode valid responses to one row per ``result``, with ``result_kind`` and ``result_no``."""
    parsed = responses.withColumn(
        "results", F.when(is_usable(), parse_results("body", kinds, element_type))
    )
    unpivoted = parsed.select(
        "reply_id",
        "tconst",
        *(F.col(f"results.{kind}_results").alias(kind) for kind in kinds),
    ).unpivot(["reply_id", "tconst"], list(kinds), "result_kind", "elements")
    exploded = unpivoted.select("*", F.posexplode("elements").alias("place", "result"))
    return exploded.withColumn("result_no", F.col("place") + 1)


def lookup_results_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the results of all five kinds into one table with a common schema.

    Unlike the store, this keeps every result, including people, episodes and seasons.
    """

    def select_field_by_kind(movie_field: str, other_field: str) -> Column:
        movie_value = F.when(
            F.col("result_kind") == "movie", F.col(f"result.{movie_field}")
        )
        return movie_value.otherwise(F.col(f"result.{other_field}")).alias(movie_field)

    results = _results(read_responses(spark, data_dir), RESULT_KINDS, RESULT_TYPE)
    return results.select(
        "reply_id",
        "result_kind",
        "result_no",
        "tconst",
        F.col("result.id").alias("lookup_id"),
        select_field_by_kind("title", "name"),
        select_field_by_kind("original_title", "original_name"),
        "result.popularity",
        "result.vote_average",
        "result.vote_count",
        "result.genre_ids",
        "result.origin_country",
    ).distinct()


def lookup_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each movie and TV result field is present or null, to detect schema drift."""
    responses = read_responses(spark, data_dir)
    null_fields = F.map_filter("result", lambda _, value: value.isNull())
    # Deduplicate redeliveries only after reducing each result to its field names.
    schema_counts = checkpoint(
        _results(responses, TITLE_KINDS, "map<string, string>")
        .select(
            "reply_id",
            "result_kind",
            "result_no",
            F.array_distinct(F.map_keys("result")).alias("present"),
            F.map_keys(null_fields).alias("nulls"),
        )
        .distinct()
        .groupBy("result_kind", "present", "nulls")
        .agg(F.count("*").alias("n")),
        n_movie="zeroifnull(sum(if(result_kind = 'movie', n, 0)))",
        n_tv="zeroifnull(sum(if(result_kind = 'tv', n, 0)))",
    )
    movie_total = F.when(
        F.col("result_kind") == "movie", schema_counts.figures["n_movie"]
    )
    null_count = F.when(F.array_contains("nulls", F.col("field_name")), F.col("n"))
    return (
        schema_counts.rows.withColumn("field_name", F.explode("present"))
        .withColumn(
            "n_results",
            movie_total.otherwise(schema_counts.figures["n_tv"]).cast("bigint"),
        )
        .groupBy("result_kind", "field_name", "n_results")
        .agg(
            F.sum("n").alias("n_present"),
            F.sum(null_count.otherwise(0)).alias("n_null"),
        )
    )


def lookup_kind_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog titles that the lookup would store with the wrong media kind.

    For example, a mini-series whose response has a movie result. ``store_repair_type`` fixes these.
    """
    results = F.col("results")
    latest_responses = _select_latest_usable(
        classify_responses(read_responses(spark, data_dir), EMPTY_STRUCT_TYPE),
        ["tconst"],
        reply_kind=media_kind(results),
        n_movie_results=result_count(results, "movie"),
        n_tv_results=result_count(results, "tv"),
    ).drop("fetched_at", "reply_id")
    catalog = read_catalog(spark, data_dir).select(
        "tconst", catalog_media_kind().alias("catalog_kind")
    )
    return catalog.join(latest_responses, "tconst").filter(
        F.col("reply_kind") != F.col("catalog_kind")
    )


def link_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie links whose ``lookup_id`` matches none of the service's IDs for their title.

    One of the link's two IDs is then wrong, so its ratings may be attributed to the wrong title.
    """
    results = F.col("results")
    latest_responses = _select_latest_usable(
        classify_responses(read_responses(spark, data_dir), "struct<id: bigint>"),
        ["tconst"],
        service_ids=F.array_compact(results["movie_results"]["id"]),
    ).filter(F.size("service_ids") > 0)
    links = read_table(spark, data_dir, "movie_links").withColumn(
        "tconst", title_key("catalog_id")
    )
    return (
        lookup_join(links.dropna(), latest_responses, "tconst", "inner")
        .filter(~F.array_contains("service_ids", F.col("lookup_id")))
        .select(
            "movie_id",
            "tconst",
            "lookup_id",
            F.get("service_ids", 0).alias("service_id"),
        )
    )
