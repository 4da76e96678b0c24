"""DuckDB SQL for the proposed movie links."""

from reelforge.plans.deliveries_sql import feed_sql

RECOVER_MOVIE_LINKS_SQL = rf"""
WITH unlinked AS (
    SELECT DISTINCT folder, movie_id, title,
           regexp_extract(title, '(?s)^(.*) \(([0-9]{{4}})\)$', ['name', 'year']) AS parts
    FROM ({feed_sql("movies")})
    ANTI JOIN (FROM ({feed_sql("links")}) WHERE catalog_id IS NOT NULL) USING (folder, movie_id)
    WHERE movie_id IS NOT NULL AND title IS NOT NULL
), spellings AS (
    SELECT tconst AS key, start_year, unnest([primary_title, original_title, title]) AS spelling
    FROM title_basics LEFT JOIN title_akas ON tconst = title_id WHERE title_type = 'movie'
)
SELECT folder, movie_id, title, count(DISTINCT key) AS n_matches,
       if(count(DISTINCT key) = 1, min(key), NULL) AS tconst
FROM unlinked LEFT JOIN spellings
  ON nullif(lower(trim(spelling, ' ')), '') = lower(trim(parts.name, ' '))
 AND start_year = TRY_CAST(parts.year AS INTEGER)
GROUP BY folder, movie_id, title
"""
