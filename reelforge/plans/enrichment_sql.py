"""DuckDB SQL for the store contents after each type of enrichment run."""

from reelforge.plans.catalog_sql import CATALOG_ALL_SQL
from reelforge.plans.replies_sql import LATEST_RECORDS_SQL
from reelforge.plans.store_sql import (
    DEDUPLICATED_STORE_SQL,
    IS_MISS_SQL,
    VALID_STORE_ROWS_SQL,
)
from reelforge.plans.worklist_sql import (
    FETCH_WORKLIST_SQL,
    MOST_VOTED_ORDER,
    RECS_WORKLIST_SQL,
    pending_sql,
)


def enriched_sql(retained_sql: str, keys_sql: str, run_date: str = "2024-02-01") -> str:
    """Build a query for the retained rows plus one row per new key with a valid response."""
    return f"""
    SELECT * FROM ({retained_sql})
    UNION ALL
    SELECT tconst, media_kind, date_release, popularity, original_language, overview, poster_path,
           DATE '{run_date}'
    FROM ({LATEST_RECORDS_SQL})
    SEMI JOIN ({keys_sql}) USING (tconst)
    ANTI JOIN ({retained_sql}) USING (tconst)
    """


ENRICH_INCREMENTAL_SQL = enriched_sql(VALID_STORE_ROWS_SQL, FETCH_WORKLIST_SQL)

ENRICH_FROM_RECS_SQL = enriched_sql(VALID_STORE_ROWS_SQL, RECS_WORKLIST_SQL)

ENRICH_FIRST_RUN_SQL = enriched_sql(f"{VALID_STORE_ROWS_SQL} LIMIT 0", CATALOG_ALL_SQL)

ENRICH_REFETCH_SQL = enriched_sql(
    f"FROM ({DEDUPLICATED_STORE_SQL}) WHERE date_release IS NOT NULL AND date_fetched > DATE '2024-01-10'",
    CATALOG_ALL_SQL,
)

_STORED_HITS_SQL = f"{VALID_STORE_ROWS_SQL} AND NOT {IS_MISS_SQL}"

ENRICH_RETRY_MISSES_SQL = enriched_sql(
    _STORED_HITS_SQL,
    f"FROM ({pending_sql(CATALOG_ALL_SQL, MOST_VOTED_ORDER, _STORED_HITS_SQL)}) WHERE rank_no <= 200",
)
