"""DuckDB SQL queries for the cast and crew reports."""

from reelforge.plans.catalog_sql import CATALOG_ALL_SQL

TOP_MOVIES_DIRECTORS_SQL = """
SELECT row_number() OVER (ORDER BY num_votes DESC NULLS LAST, tconst)::INT AS rank_no,
       tconst, primary_title, start_year, runtime_minutes, genres, average_rating, num_votes,
       directors, writers, primary_name AS director_name, birth_year AS director_birth_year,
       if(directors = '', 0, len(string_split(directors, ',')))::INT AS n_directors
FROM title_basics
LEFT JOIN title_ratings USING (tconst)
LEFT JOIN title_crew USING (tconst)
LEFT JOIN name_basics ON nconst = directors
WHERE title_type = 'movie' AND runtime_minutes > 50 AND start_year > 1990
QUALIFY rank_no <= 10
"""

CATALOG_CREDITS_SQL = f"""
WITH lists AS (
    SELECT tconst, 'director' AS role, string_split(directors, ',') AS people FROM title_crew
    UNION ALL
    SELECT tconst, 'writer', string_split(writers, ',') FROM title_crew
), mentions AS (
    SELECT tconst, role, unnest(people) AS nconst, generate_subscripts(people, 1) AS place
    FROM lists
    UNION ALL
    SELECT tconst, 'cast', nconst, ordering FROM title_principals
    WHERE category IN ('actor', 'actress')
), credits AS (
    SELECT tconst, role, nconst, primary_name AS name, min(place) AS place
    FROM mentions JOIN name_basics USING (nconst) WHERE primary_name IS NOT NULL GROUP BY ALL
)
SELECT tconst, primary_title,
       coalesce(list(name ORDER BY place) FILTER (role = 'director'), []) AS director_names,
       coalesce(list(name ORDER BY place) FILTER (role = 'writer'), []) AS writer_names,
       coalesce(list(name ORDER BY place) FILTER (role = 'cast'), []) AS cast_names
FROM ({CATALOG_ALL_SQL}) LEFT JOIN credits USING (tconst)
GROUP BY tconst, primary_title
"""

DIRECTOR_STATS_SQL = f"""
SELECT nconst, primary_name, count(*) AS n_titles, sum(num_votes)::BIGINT AS total_votes,
       sum(average_rating * num_votes) / sum(num_votes) FILTER (average_rating IS NOT NULL)
           AS weighted_rating,
       first(tconst ORDER BY num_votes DESC, tconst) AS top_tconst
FROM (SELECT DISTINCT tconst, average_rating, num_votes,
             unnest(string_split(directors, ',')) AS nconst
      FROM ({CATALOG_ALL_SQL}) JOIN title_crew USING (tconst))
LEFT JOIN name_basics USING (nconst)
WHERE nconst <> ''
GROUP BY nconst, primary_name
"""
