"""DuckDB SQL queries for the title catalogs."""

CATALOG_ALL_SQL = """
SELECT * FROM title_basics JOIN title_ratings USING (tconst)
WHERE title_type IN ('movie', 'tvSeries', 'tvMiniSeries') AND num_votes >= 50
"""

CATALOG_MOVIES_SQL = """
SELECT * EXCLUDE (title_type, end_year) FROM title_basics JOIN title_ratings USING (tconst)
WHERE title_type = 'movie'
"""

CATALOG_SERIES_SQL = """
SELECT * FROM title_basics JOIN title_ratings USING (tconst)
WHERE title_type IN ('tvSeries', 'tvMiniSeries')
"""
