"""DuckDB SQL queries for the title alias summaries."""

ALIAS_SUMMARY_SQL = """
SELECT title_id AS tconst, count(*) AS n_aliases,
       coalesce(string_agg(DISTINCT region_code, ',' ORDER BY region_code), '') AS regions,
       count(region_code) AS n_regions, count(*) FILTER (region_code = 'IN') > 0 AS india
FROM title_akas GROUP BY title_id
"""

ALIAS_LANGUAGE_SUMMARY_SQL = """
SELECT title_id AS tconst, count(*) AS n_aliases,
       coalesce(string_agg(DISTINCT language_code, ',' ORDER BY language_code), '') AS languages,
       count(language_code) AS n_languages
FROM title_akas WHERE alias_attributes IS NULL AND region_code IS NOT NULL GROUP BY title_id
"""

ALIAS_VALUE_COUNTS_SQL = """
SELECT column_name, column_value, count(*) AS n_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, column_value NULLS LAST)
           AS rank_no
FROM (SELECT 'region_code' AS column_name, region_code AS column_value FROM title_akas
      UNION ALL
      SELECT 'alias_attributes', alias_attributes FROM title_akas)
GROUP BY column_name, column_value
"""

ALIAS_DEGREE_DISTRIBUTION_SQL = """
SELECT n_aliases, count(*) AS n_titles,
       row_number() OVER (ORDER BY n_titles DESC, n_aliases) AS rank_no
FROM (SELECT count(*) AS n_aliases FROM title_akas GROUP BY title_id)
GROUP BY n_aliases
"""

ALIAS_HEAD_TAIL_SQL = """
SELECT side, row_number() OVER (PARTITION BY side ORDER BY title_id, ordering)::INT AS rank_no,
       * EXCLUDE (side)
FROM ((SELECT 'head' AS side, * FROM title_akas ORDER BY title_id, ordering LIMIT 10000)
      UNION ALL
      (SELECT 'tail', * FROM title_akas ORDER BY title_id DESC, ordering DESC LIMIT 10000))
"""
