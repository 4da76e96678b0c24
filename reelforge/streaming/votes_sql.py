"""DuckDB reference SQL for the latest votes after all dump files are processed."""

from reelforge.plans.dumps_sql import dumps_sql

VOTE_FILES_STREAM_SQL = f"""
SELECT tconst, snapshot_date, average_rating, num_votes
FROM ({dumps_sql("votes")}) WHERE tconst IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tconst ORDER BY age, num_votes DESC NULLS LAST, average_rating DESC NULLS LAST
) = 1
"""
