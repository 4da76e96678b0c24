"""DuckDB SQL equivalents of the serving table jobs."""

from reelforge.plans.catalog_sql import CATALOG_ALL_SQL
from reelforge.plans.dense_sql import DENSE_RATINGS_SQL
from reelforge.plans.store_sql import (
    DEDUPLICATED_STORE_SQL,
    IS_MISS_SQL,
    VALID_STORE_ROWS_SQL,
)

CATALOG_ENRICHED_SQL = f"""
SELECT tconst, title_type, primary_title, start_year, genres, average_rating, num_votes,
       CASE WHEN date_fetched IS NULL THEN 'pending' WHEN {IS_MISS_SQL} THEN 'miss' ELSE 'hit' END
           AS enrich_state,
       date_release, popularity, original_language, overview, poster_path, date_fetched
FROM ({CATALOG_ALL_SQL}) LEFT JOIN ({VALID_STORE_ROWS_SQL}) USING (tconst)
"""

ENRICHMENT_COVERAGE_SQL = f"""
SELECT title_type, (length(num_votes::VARCHAR) - 1)::INT AS bin_no, count(*) AS n_titles,
       count(*) FILTER (enrich_state = 'hit') AS n_hit,
       count(*) FILTER (enrich_state = 'miss') AS n_miss,
       count(*) FILTER (enrich_state = 'pending') AS n_pending, n_hit / n_titles AS hit_share
FROM ({CATALOG_ENRICHED_SQL}) GROUP BY title_type, bin_no
"""

DENSE_ITEM_FEATURES_SQL = f"""
SELECT items.*, primary_title, genres, num_votes, original_language, popularity
FROM (SELECT 'tt' || catalog_id AS tconst, count(*) AS n_ratings,
             count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
      FROM ({DENSE_RATINGS_SQL}) WHERE catalog_id IS NOT NULL GROUP BY catalog_id) AS items
LEFT JOIN title_basics USING (tconst)
LEFT JOIN title_ratings USING (tconst)
LEFT JOIN ({DEDUPLICATED_STORE_SQL}) USING (tconst)
"""
