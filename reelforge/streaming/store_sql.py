"""DuckDB reference SQL for the streaming store updates after all input is processed."""

from reelforge.plans.enrichment_sql import enriched_sql
from reelforge.plans.replies_sql import LATEST_RECORDS_SQL
from reelforge.plans.store_sql import DEDUPLICATED_STORE_SQL, VALID_STORE_ROWS_SQL

ENRICH_STREAM_SQL = enriched_sql(VALID_STORE_ROWS_SQL, "FROM recs")

STORE_UPSERT_STREAM_SQL = f"""
SELECT * EXCLUDE (is_reply)
FROM (SELECT *, false AS is_reply FROM ({DEDUPLICATED_STORE_SQL})
      UNION ALL
      SELECT tconst, media_kind, date_release, popularity, original_language, overview,
             poster_path, fetched_at::DATE, true
      FROM ({LATEST_RECORDS_SQL}))
QUALIFY row_number() OVER (
    PARTITION BY tconst ORDER BY date_fetched DESC NULLS LAST, is_reply DESC
) = 1
"""
