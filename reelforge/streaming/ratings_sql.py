"""DuckDB reference SQL for the streaming rating aggregates after all ratings are processed."""

from reelforge.plans.ratings_sql import LINKED_RATINGS_SQL

ITEM_TOTALS_STREAM_SQL = f"""
SELECT catalog_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       max(rated_at) AS last_rated_at, count(*) >= 150 AS has_150
FROM ({LINKED_RATINGS_SQL}) GROUP BY catalog_id
"""

TRENDING_MOVIES_STREAM_SQL = """
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, movie_id)::INT AS rank_no,
       movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT *, date_trunc('week', make_timestamp(rated_at * 1000000))::DATE AS week_start
      FROM user_ratings WHERE rated_at IS NOT NULL)
GROUP BY week_start, movie_id
QUALIFY rank_no <= 10
"""
