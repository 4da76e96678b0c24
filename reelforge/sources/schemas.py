"""Explicit schemas for all inputs. Schemas are never inferred, so IDs keep their leading zeros."""

from __future__ import annotations

from dataclasses import dataclass

ColumnTypes = dict[str, str]

TAB = "\t"
COMMA = ","

TABLE_SCHEMAS: dict[str, ColumnTypes] = {
    "title_basics": {
        "tconst": "string",
        "title_type": "string",
        "primary_title": "string",
        "original_title": "string",
        "is_adult": "int",
        "start_year": "int",
        "end_year": "int",
        "runtime_minutes": "int",
        "genres": "string",
    },
    "title_ratings": {
        "tconst": "string",
        "average_rating": "double",
        "num_votes": "bigint",
    },
    "title_akas": {
        "title_id": "string",
        "ordering": "int",
        "title": "string",
        "region_code": "string",
        "language_code": "string",
        "alias_types": "string",
        "alias_attributes": "string",
        "is_original_title": "int",
    },
    "title_crew": {"tconst": "string", "directors": "string", "writers": "string"},
    "title_episodes": {
        "tconst": "string",
        "parent_tconst": "string",
        "season_number": "int",
        "episode_number": "int",
    },
    "title_principals": {
        "tconst": "string",
        "ordering": "int",
        "nconst": "string",
        "category": "string",
        "job": "string",
        "character_names": "string",
    },
    "name_basics": {
        "nconst": "string",
        "primary_name": "string",
        "birth_year": "int",
        "death_year": "int",
        "primary_profession": "string",
        "known_for_titles": "string",
    },
    "movie_links": {
        "movie_id": "bigint",
        "catalog_id": "string",
        "lookup_id": "bigint",
    },
    "movie_titles": {"movie_id": "bigint", "title": "string", "genres": "string"},
    "movie_tags": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "tag": "string",
        "tagged_at": "bigint",
    },
    "user_ratings": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "rated_at": "bigint",
    },
    "recs": {"seq": "bigint", "tconst": "string", "rating": "double"},
    "lookup_responses": {
        "reply_id": "bigint",
        "tconst": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "enrich_store": {
        "seq": "bigint",
        "tconst": "string",
        "media_kind": "string",
        "date_release": "date",
        "popularity": "double",
        "original_language": "string",
        "overview": "string",
        "poster_path": "string",
        "date_fetched": "date",
        "release_date": "date",
    },
    "landed_files": {
        "file_path": "string",
        "feed": "string",
        "landed_at": "timestamp_ntz",
        "file_text": "string",
    },
}
TABLE_SCHEMAS["release_files"] = TABLE_SCHEMAS["landed_files"]


@dataclass(frozen=True)
class Layout:
    """The separator and columns of a delimited file. Quoting is supported only for CSV."""

    separator: str
    columns: ColumnTypes


FEED_LAYOUTS: dict[str, Layout] = {
    "basics": Layout(TAB, TABLE_SCHEMAS["title_basics"]),
    "votes": Layout(TAB, TABLE_SCHEMAS["title_ratings"]),
    "episodes": Layout(TAB, TABLE_SCHEMAS["title_episodes"]),
    "links": Layout(COMMA, TABLE_SCHEMAS["movie_links"]),
    "movies": Layout(COMMA, TABLE_SCHEMAS["movie_titles"]),
    "ratings": Layout(COMMA, TABLE_SCHEMAS["user_ratings"]),
    "tags": Layout(COMMA, TABLE_SCHEMAS["movie_tags"]),
}


def get_column_types(table_name: str) -> ColumnTypes:
    """Return the column names and types of the given table."""
    if table_name not in TABLE_SCHEMAS:
        raise ValueError(
            f"Unknown table {table_name!r}; expected one of {', '.join(TABLE_SCHEMAS)}."
        )
    return TABLE_SCHEMAS[table_name]


def to_ddl(columns: ColumnTypes) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
