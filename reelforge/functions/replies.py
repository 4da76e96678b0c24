"""Expressions for validating and parsing JSON responses from the metadata service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelforge.functions.dates import parse_date

RESULT_KINDS = ("movie", "tv", "person", "tv_episode", "tv_season")
TITLE_KINDS = ("movie", "tv")

# Schema of the result fields that jobs read. Movie and TV results each populate only a subset.
RESULT_TYPE = """struct<
    id: bigint, title: string, original_title: string, name: string, original_name: string,
    release_date: string, first_air_date: string, popularity: double, vote_average: double,
    vote_count: bigint, original_language: string, overview: string, poster_path: string,
    genre_ids: array<int>, origin_country: array<string>>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object. Never returns null.

    Spark's parser stops after the first value. To detect trailing garbage or a second value, the
    text is wrapped in an array and followed by a sentinel derived from its hash, which the text
    cannot forge.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_end_mark":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(
        wrapped, "array<struct<_end_mark: bigint>>", _STRICT_JSON_OPTIONS
    )
    expected = (F.lit(None).cast("bigint"), sentinel)
    return parsed.eqNullSafe(
        F.array(*(F.struct(value.alias("_end_mark")) for value in expected))
    )


def is_usable() -> Column:
    """Check that ``http_status`` is 2xx and ``body`` is a JSON object. Never returns null."""
    is_success = F.col("http_status").between(200, 299)
    return F.coalesce(is_success, F.lit(False)) & is_json_object(F.col("body"))


def parse_results(
    body: Column | str,
    kinds: Sequence[str] = TITLE_KINDS,
    element_type: str = RESULT_TYPE,
) -> Column:
    """Parse a response body into a struct with one ``<kind>_results`` array per kind."""
    return F.from_json(
        body, ", ".join(f"{kind}_results array<{element_type}>" for kind in kinds)
    )


def result_count(results: Column, kind: str) -> Column:
    """Count the results of the given kind, returning 0 if the array is missing."""
    return F.coalesce(F.array_size(results[f"{kind}_results"]), F.lit(0))


def media_kind(results: Column) -> Column:
    """Return ``movie`` if there is a movie result, else ``tv`` for a TV result, else null."""
    has_movie, has_tv = (result_count(results, kind) > 0 for kind in TITLE_KINDS)
    return F.when(has_movie, "movie").when(has_tv, "tv")


def first_result(results: Column) -> dict[str, Column]:
    """Map the first movie result, or else the first TV result, to a common set of columns."""
    is_movie = result_count(results, "movie") > 0
    movie = F.get(results["movie_results"], 0)
    series = F.get(results["tv_results"], 0)

    def get_field(movie_field: str, tv_field: str | None = None) -> Column:
        return F.when(is_movie, movie[movie_field]).otherwise(
            series[tv_field or movie_field]
        )

    return {
        "lookup_id": get_field("id"),
        "original_title": get_field("original_title", "original_name"),
        "date_release": parse_date(get_field("release_date", "first_air_date")),
        "popularity": get_field("popularity"),
        "original_language": get_field("original_language"),
        "overview": get_field("overview"),
        "poster_path": get_field("poster_path"),
    }
