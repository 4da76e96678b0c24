"""DuckDB SQL for user genre profiles."""

USER_GENRE_PROFILE_SQL = """
SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM user_ratings
JOIN movie_links USING (movie_id)
JOIN (SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre FROM title_basics)
    ON tconst = 'tt' || catalog_id
WHERE rating IS NOT NULL AND genre <> ''
GROUP BY user_id, genre
"""
