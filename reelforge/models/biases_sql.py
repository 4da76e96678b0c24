"""The bias model in DuckDB SQL."""

RATING_BIAS_BASELINE_SQL = """
WITH rated AS (
    SELECT *, avg(rating) OVER () AS mean FROM user_ratings WHERE rating IS NOT NULL
), levelled AS (
    SELECT *, mean + sum(rating - mean) OVER movie / (count(*) OVER movie + 10) AS level
    FROM rated WINDOW movie AS (PARTITION BY movie_id)
)
SELECT 'movie' AS side, movie_id AS entity_id, count(*) AS n_ratings,
       any_value(level) AS expected_rating
FROM levelled GROUP BY movie_id
UNION ALL
SELECT 'user', user_id, count(*), any_value(mean) + sum(rating - level) / (count(*) + 10)
FROM levelled GROUP BY user_id
"""
