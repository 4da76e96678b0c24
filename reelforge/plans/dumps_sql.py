"""DuckDB SQL queries for the dated dump jobs."""

from reelforge.plans.deliveries_sql import feed_sql


def dumps_sql(feed: str) -> str:
    """Build a query for a feed's dump rows with ``snapshot_date`` and ``age`` (1 = latest date)."""
    return rf"""
    SELECT * EXCLUDE (file_path, folder)
    FROM (SELECT file_path,
                 TRY_CAST(regexp_extract(file_path, '_(\d{{4}}-\d\d-\d\d)\.tsv$', 1) AS DATE)
                     AS snapshot_date,
                 dense_rank() OVER (ORDER BY snapshot_date DESC) AS age
          FROM landed_files WHERE feed = '{feed}' AND snapshot_date IS NOT NULL)
    JOIN ({feed_sql(feed)}) USING (file_path)
    """


_CATALOG_FILTER_SQL = (
    "title_type IN ('movie', 'tvSeries', 'tvMiniSeries') AND num_votes >= 50"
)

SNAPSHOT_LATEST_SQL = (
    f"SELECT * EXCLUDE (age) FROM ({dumps_sql('votes')}) WHERE age = 1"
)

CATALOG_FROM_FILES_SQL = f"""
SELECT basics.* EXCLUDE (snapshot_date, age), average_rating, num_votes
FROM ({dumps_sql("basics")}) AS basics JOIN ({SNAPSHOT_LATEST_SQL}) USING (tconst)
WHERE age = 1 AND {_CATALOG_FILTER_SQL}
"""

SNAPSHOT_WRITE_SQL = f"""
SELECT snapshot_date, basics.* EXCLUDE (file_path, folder), average_rating, num_votes
FROM ({feed_sql("basics")}) AS basics JOIN ({dumps_sql("votes")}) USING (tconst)
WHERE {_CATALOG_FILTER_SQL}
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH best AS (
    SELECT * FROM ({dumps_sql("votes")}) WHERE tconst IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY age, tconst ORDER BY num_votes DESC NULLS LAST, average_rating DESC NULLS LAST
    ) = 1
)
SELECT tconst,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       o.average_rating AS old_rating, n.average_rating AS new_rating,
       o.num_votes AS old_votes, n.num_votes AS new_votes,
       coalesce(new_votes >= 50 AND (old_votes IS NULL OR old_votes < 50), false) AS reached_floor
FROM (FROM best WHERE age = 2) AS o FULL JOIN (FROM best WHERE age = 1) AS n USING (tconst)
WHERE change_kind <> 'changed'
   OR old_rating IS DISTINCT FROM new_rating OR old_votes IS DISTINCT FROM new_votes
"""
