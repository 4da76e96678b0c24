"""DuckDB SQL equivalents of the title reports."""

from reelforge.plans.catalog_sql import CATALOG_ALL_SQL

TITLE_TYPE_COUNTS_SQL = """
SELECT title_type, count(*) AS n_titles, count(r.tconst) AS n_rated,
       count(*) FILTER (num_votes >= 5) AS n_votes_5,
       count(*) FILTER (num_votes >= 50) AS n_votes_50
FROM title_basics b LEFT JOIN title_ratings r ON b.tconst = r.tconst
GROUP BY title_type
"""

VOTES_LOG_HISTOGRAM_SQL = """
SELECT bin_no, ('1' || repeat('0', bin_no))::BIGINT AS lower_bound, count(*) AS n_titles,
       count(*) FILTER (num_votes <= 50) AS n_up_to_50
FROM (SELECT num_votes, (length(num_votes::VARCHAR) - 1)::INT AS bin_no
      FROM title_basics JOIN title_ratings USING (tconst) WHERE num_votes > 0)
GROUP BY bin_no
"""

GENRE_TOP_TITLES_SQL = f"""
SELECT genre, start_year,
       row_number() OVER (PARTITION BY genre, start_year ORDER BY num_votes DESC, tconst)::INT
           AS rank_no,
       tconst, primary_title, average_rating, num_votes
FROM (SELECT DISTINCT *, unnest(string_split(genres, ',')) AS genre FROM ({CATALOG_ALL_SQL}))
WHERE genre <> '' AND start_year IS NOT NULL
QUALIFY rank_no <= 10
"""
