"""DuckDB SQL for the referential integrity audit."""

_TITLE_KEYS_SQL = "SELECT tconst FROM title_basics"
_PERSON_KEYS_SQL = "SELECT nconst FROM name_basics"
_SCALAR_KEY_TEMPLATE = "{}"
_LIST_KEYS_TEMPLATE = "unnest(regexp_extract_all({}, '[^,]+'))"

REFERENCE_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS source_column, count(key) AS n_refs, count(broken) AS n_broken,
           count(DISTINCT broken) AS n_broken_keys
    FROM (SELECT key, CASE WHEN key NOT IN ({parent_keys_sql}) THEN key END AS broken
          FROM (SELECT {key_template.format(column)} AS key FROM {table}))
    """
    for table, column, key_template, parent_keys_sql in (
        ("title_ratings", "tconst", _SCALAR_KEY_TEMPLATE, _TITLE_KEYS_SQL),
        ("title_akas", "title_id", _SCALAR_KEY_TEMPLATE, _TITLE_KEYS_SQL),
        ("title_crew", "tconst", _SCALAR_KEY_TEMPLATE, _TITLE_KEYS_SQL),
        ("title_principals", "tconst", _SCALAR_KEY_TEMPLATE, _TITLE_KEYS_SQL),
        ("recs", "tconst", _SCALAR_KEY_TEMPLATE, _TITLE_KEYS_SQL),
        ("enrich_store", "tconst", _SCALAR_KEY_TEMPLATE, _TITLE_KEYS_SQL),
        ("name_basics", "known_for_titles", _LIST_KEYS_TEMPLATE, _TITLE_KEYS_SQL),
        ("movie_links", "catalog_id", "'tt' || {}", _TITLE_KEYS_SQL),
        ("title_crew", "directors", _LIST_KEYS_TEMPLATE, _PERSON_KEYS_SQL),
        ("title_crew", "writers", _LIST_KEYS_TEMPLATE, _PERSON_KEYS_SQL),
        ("title_principals", "nconst", _SCALAR_KEY_TEMPLATE, _PERSON_KEYS_SQL),
        (
            "user_ratings",
            "movie_id",
            _SCALAR_KEY_TEMPLATE,
            "SELECT movie_id FROM movie_links",
        ),
    )
)
