"""DuckDB SQL queries for movie audience similarity."""

_MOVIE_OVERLAPS_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM user_ratings
          QUALIFY count(*) OVER (PARTITION BY movie_id) >= 150)
)
SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id, a.size, b.size
"""

MOVIE_NEIGHBOURS_SQL = f"""
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbour_id)::INT
           AS rank_no,
       neighbour_id, n_common, similarity
FROM ({_MOVIE_OVERLAPS_SQL}) QUALIFY rank_no <= 10
"""

APPROX_SIMILAR_MOVIES_SQL = f"""
SELECT movie_id AS movie_a, neighbour_id AS movie_b, similarity
FROM ({_MOVIE_OVERLAPS_SQL}) WHERE movie_id < neighbour_id AND similarity >= 0.5
"""
