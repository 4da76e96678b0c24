"""DuckDB SQL queries for validating and loading delivered files."""

from reelforge.sources.schemas import FEED_LAYOUTS, TAB

_LINES_SQL = r"""
SELECT file_path, feed, regexp_replace(file_path, '/[^/]*$', '') AS folder,
       unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM landed_files)
"""

_FIELDS_SQL = f"""
SELECT *, if(feed IN ('basics', 'votes', 'episodes'), string_split(line, chr(9)),
             regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1)) AS fields
FROM ({_LINES_SQL}) WHERE line_no > 1 AND line <> ''
"""

_NUMBER_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
}


def feed_sql(feed: str) -> str:
    """Build a query for ``file_path``, ``folder`` and the typed fields of a feed's valid lines."""
    layout = FEED_LAYOUTS[feed]
    select_exprs = []
    for position, (name, data_type) in enumerate(layout.columns.items(), start=1):
        if layout.separator == TAB:
            expr = rf"nullif(fields[{position}], '\N')"
        else:
            unquoted = rf"""regexp_replace(fields[{position}], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g')"""
            expr = f"""nullif(replace({unquoted}, '""', '"'), '')"""
        if data_type in _NUMBER_PATTERNS:
            numeric_text = f"regexp_extract({expr}, '^{_NUMBER_PATTERNS[data_type]}$')"
            expr = f"TRY_CAST({numeric_text} AS {data_type})"
        select_exprs.append(f"{expr} AS {name}")
    return f"""
    SELECT file_path, folder, {", ".join(select_exprs)}
    FROM ({_FIELDS_SQL}) WHERE feed = '{feed}' AND len(fields) = {len(select_exprs)}
    """


CHECKSUM_AUDIT_SQL = f"""
WITH listed AS (
    SELECT file_path AS manifest_path,
           folder || '/' || substr(line, strpos(line, '  ') + 2) AS listed_path,
           arg_min(left(line, strpos(line, '  ') - 1), line_no) AS expected_md5
    FROM ({_LINES_SQL}) WHERE feed = 'checksums' AND contains(line, '  ') GROUP BY ALL
)
SELECT manifest_path, listed_path AS file_path, expected_md5, md5(file_text) AS actual_md5,
       CASE WHEN file_text IS NULL THEN 'missing'
            WHEN actual_md5 = expected_md5 THEN 'ok' ELSE 'changed' END AS verdict
FROM listed LEFT JOIN landed_files ON listed_path = landed_files.file_path
"""

LANDED_LINE_REPORT_SQL = f"""
SELECT file_path, feed, count(line) AS n_lines,
       count(*) FILTER (len(fields) = n_fields) AS n_accepted,
       count(*) FILTER (len(fields) <> n_fields) AS n_rejected
FROM landed_files
JOIN (VALUES ('basics', 9), ('votes', 3), ('episodes', 4), ('links', 3), ('movies', 3),
             ('ratings', 4), ('tags', 4)) AS expected(feed, n_fields) USING (feed)
LEFT JOIN ({_FIELDS_SQL}) USING (file_path, feed)
GROUP BY file_path, feed
"""

LOAD_TITLE_FILES_SQL = f"SELECT * EXCLUDE (folder) FROM ({feed_sql('basics')})"

SERIES_EPISODE_STATS_SQL = f"""
WITH lines AS (
    SELECT * FROM ({feed_sql("episodes")}) WHERE tconst IS NOT NULL AND parent_tconst IS NOT NULL
), seasons AS (
    SELECT parent_tconst, count(DISTINCT season_number) AS n_seasons FROM lines GROUP BY ALL
)
SELECT parent_tconst, primary_title AS series_title, count(*) AS n_episodes, n_seasons,
       count(average_rating) AS n_rated, avg(average_rating) AS mean_rating
FROM (SELECT DISTINCT parent_tconst, tconst FROM lines)
JOIN seasons USING (parent_tconst)
LEFT JOIN title_ratings USING (tconst)
LEFT JOIN title_basics ON title_basics.tconst = parent_tconst
GROUP BY ALL
"""

LOAD_MOVIE_TAGS_SQL = f"""
SELECT folder, user_id, movie_id, tag, tagged_at, title, string_split(genres, '|') AS genres
FROM ({feed_sql("tags")}) LEFT JOIN ({feed_sql("movies")}) USING (folder, movie_id)
"""

BUNDLE_AUDIT_SQL = f"""
WITH audited AS (
    SELECT regexp_replace(file_path, '/[^/]*$', '') AS folder,
           regexp_extract(file_path, '[^/]*$') AS name, verdict
    FROM ({CHECKSUM_AUDIT_SQL})
    WHERE manifest_path = folder || '/checksums.txt' AND name IN ('links.csv', 'ratings.csv')
), folders AS (
    SELECT folder FROM audited
    UNION
    SELECT regexp_replace(file_path, '/[^/]*$', '') FROM landed_files
    WHERE feed IN ('links', 'movies', 'ratings', 'tags')
)
SELECT folder,
       coalesce(any_value(verdict) FILTER (name = 'links.csv'), 'unlisted') AS links,
       coalesce(any_value(verdict) FILTER (name = 'ratings.csv'), 'unlisted') AS ratings,
       count(*) FILTER (verdict = 'ok') = 2 AS is_sound
FROM folders LEFT JOIN audited USING (folder) GROUP BY folder
"""

RATINGS_FROM_FILES_SQL = f"""
SELECT folder, user_id, catalog_id, rating
FROM (FROM ({feed_sql("ratings")}) WHERE file_path = folder || '/ratings.csv')
LEFT JOIN (FROM ({feed_sql("links")}) WHERE file_path = folder || '/links.csv')
    USING (folder, movie_id)
WHERE folder IN (SELECT folder FROM ({BUNDLE_AUDIT_SQL}) WHERE is_sound)
"""
