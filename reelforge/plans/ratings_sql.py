"""DuckDB SQL for the jobs on user ratings joined to catalog IDs."""

LINKED_RATINGS_SQL = """
SELECT user_id, catalog_id, rating, rated_at
FROM user_ratings LEFT JOIN movie_links USING (movie_id)
"""

RATING_DEGREES_SQL = f"""
SELECT if(grouping(user_id) = 0, 'user', 'item') AS side, user_id, catalog_id, count(*) AS n_ratings
FROM ({LINKED_RATINGS_SQL}) GROUP BY GROUPING SETS ((user_id), (catalog_id))
"""

RATING_DEGREE_SUMMARY_SQL = f"""
SELECT sides.side, count(n_ratings) AS n_keys, count(*) FILTER (n_ratings < 150) AS n_below_150,
       min(n_ratings) AS min_degree, max(n_ratings) AS max_degree
FROM (VALUES ('user', 'user'), ('item', 'item'), ('both', 'user'), ('both', 'item'))
    AS sides(side, covered)
LEFT JOIN ({RATING_DEGREES_SQL}) AS degrees ON degrees.side = covered
GROUP BY sides.side
"""

FILTER_GROUP_SIZE_SQL = f"""
SELECT user_id, catalog_id, rating FROM ({LINKED_RATINGS_SQL})
QUALIFY count(*) OVER (PARTITION BY catalog_id) >= 150
"""

RATING_MATRIX_ENCODE_SQL = f"""
SELECT dense_rank() OVER (ORDER BY user_id)::INT AS user_code,
       if(catalog_id IS NULL, NULL, dense_rank() OVER (ORDER BY catalog_id NULLS LAST))::INT
           AS item_code,
       catalog_id, trunc(rating)::INT AS rating
FROM ({LINKED_RATINGS_SQL})
"""

RATINGS_UPSERT_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN bool_and(is_new) OVER pair THEN 'inserted'
            WHEN bool_or(is_new) OVER pair THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM (SELECT *, coalesce(rated_at >= 1704067200, false) AS is_new FROM user_ratings)
WHERE rating IS NOT NULL
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""
