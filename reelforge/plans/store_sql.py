"""DuckDB SQL equivalents of the metadata store maintenance jobs."""

from reelforge.plans.catalog_sql import CATALOG_ALL_SQL

DEDUPLICATED_STORE_SQL = """
SELECT * EXCLUDE (seq, release_date) FROM enrich_store
QUALIFY seq = min(seq) OVER (PARTITION BY tconst)
"""

VALID_STORE_ROWS_SQL = (
    f"SELECT * FROM ({DEDUPLICATED_STORE_SQL}) WHERE date_fetched IS NOT NULL"
)

IS_MISS_SQL = """(date_release IS NULL AND popularity IS NULL AND original_language IS NULL
    AND overview IS NULL AND poster_path IS NULL)"""

STORE_EVICT_SQL = """
SELECT seq, tconst,
       CASE WHEN seq > min(seq) OVER (PARTITION BY tconst) THEN 'duplicate'
            WHEN date_release IS NULL THEN 'undated'
            WHEN date_fetched > DATE '2024-01-10' THEN 'kept' ELSE 'stale' END AS verdict
FROM enrich_store
"""

STORE_DROP_EMPTY_SQL = (
    f"SELECT * FROM ({DEDUPLICATED_STORE_SQL}) WHERE NOT {IS_MISS_SQL}"
)

STORE_POPULARITY_RANK_SQL = """
SELECT seq, row_number() OVER (ORDER BY popularity DESC NULLS LAST, seq) AS rank_no,
       tconst, media_kind, popularity
FROM enrich_store
"""

STORE_PROFILE_SQL = """
SELECT media_kind, count(*) AS n_rows,
       row_number() OVER (ORDER BY n_rows DESC, media_kind NULLS LAST)::INT AS rank_no,
       sum(count(*)) OVER ()::BIGINT AS total_rows,
       min(min(date_release)) OVER () AS earliest_release,
       max(max(date_release)) OVER () AS latest_release
FROM enrich_store GROUP BY media_kind
"""

STORE_REPAIR_TYPE_SQL = f"""
SELECT enrich_store.* REPLACE (
    CASE WHEN title_type = 'movie' THEN 'movie' WHEN title_type IS NOT NULL THEN 'tv' END
        AS media_kind)
FROM enrich_store LEFT JOIN ({CATALOG_ALL_SQL}) USING (tconst)
"""

STORE_MIGRATE_LEGACY_SQL = """
SELECT * EXCLUDE (release_date) REPLACE (
    coalesce(media_kind, 'movie') AS media_kind,
    coalesce(date_release, release_date) AS date_release)
FROM enrich_store
"""
