"""DuckDB SQL equivalents of the worklist jobs."""

from reelforge.plans.catalog_sql import CATALOG_ALL_SQL
from reelforge.plans.replies_sql import CLASSIFIED_RESPONSES_SQL
from reelforge.plans.store_sql import VALID_STORE_ROWS_SQL

MOST_VOTED_ORDER = "num_votes DESC, tconst"


def pending_sql(
    candidates_sql: str, order: str, stored_sql: str = VALID_STORE_ROWS_SQL
) -> str:
    """Build a query for deduplicated candidates not in the store, with rank and batch numbers."""
    return f"""
    SELECT *, row_number() OVER (ORDER BY {order}) AS rank_no, (rank_no + 99) // 100 AS batch_no
    FROM (FROM ({candidates_sql})
          QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY {order}) = 1)
    ANTI JOIN ({stored_sql}) USING (tconst)
    """


FETCH_WORKLIST_SQL = f"""
SELECT rank_no, tconst, num_votes, batch_no
FROM ({pending_sql(CATALOG_ALL_SQL, MOST_VOTED_ORDER)}) WHERE rank_no <= 200
"""

RECS_WORKLIST_SQL = (
    f"SELECT * FROM ({pending_sql('FROM recs', 'seq')}) WHERE rank_no <= 200"
)

FETCH_BACKLOG_REVERSED_SQL = f"""
SELECT rank_no, tconst, num_votes, batch_no
FROM ({pending_sql(CATALOG_ALL_SQL, "num_votes, tconst")})
"""

RECS_WORKLIST_REVERSED_SQL = f"""
SELECT rank_no, seq, tconst, rating, batch_no
FROM ({pending_sql("FROM recs", "rating NULLS LAST, seq")}) WHERE rank_no <= 200
"""

FETCH_PROGRESS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS candidate_source, n_candidates, n_stored,
           round_even(100 * n_stored / nullif(n_candidates, 0), 0)::BIGINT AS percent_stored,
           n_to_fetch, (n_to_fetch + 99) // 100 AS n_batches, max_priority
    FROM (SELECT (SELECT count(*) FROM ({candidates})) AS n_candidates,
                 (SELECT count(*) FROM ({VALID_STORE_ROWS_SQL})) AS n_stored,
                 count(*) AS n_to_fetch, max({priority_col})::DOUBLE AS max_priority
          FROM ({worklist}))
    """
    for source, candidates, worklist, priority_col in (
        ("catalog", CATALOG_ALL_SQL, FETCH_WORKLIST_SQL, "num_votes"),
        ("recs", "FROM recs", RECS_WORKLIST_SQL, "rating"),
    )
)

STUCK_LOOKUPS_SQL = f"""
SELECT tconst, num_votes, count(*) AS n_tries, max(fetched_at)::DATE AS last_tried,
       last(http_status ORDER BY fetched_at, reply_id) AS last_status
FROM ({pending_sql(CATALOG_ALL_SQL, MOST_VOTED_ORDER)}) JOIN ({CLASSIFIED_RESPONSES_SQL}) USING (tconst)
GROUP BY tconst, num_votes HAVING bool_and(outcome = 'error')
"""
