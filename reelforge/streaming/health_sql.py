"""DuckDB SQL for the final hourly health counts, after all responses have arrived."""

from reelforge.plans.replies_sql import CLASSIFIED_RESPONSES_SQL

LOOKUP_HEALTH_STREAM_SQL = f"""
SELECT fetched_at::DATE AS fetch_date, hour(fetched_at)::INT AS fetch_hour, count(*) AS n_replies,
       count(*) FILTER (outcome = 'movie') AS n_movie, count(*) FILTER (outcome = 'tv') AS n_tv,
       count(*) FILTER (outcome = 'miss') AS n_miss, count(*) FILTER (outcome = 'error') AS n_error,
       count(*) FILTER (http_status = 429) AS n_throttled
FROM ({CLASSIFIED_RESPONSES_SQL}) GROUP BY fetch_date, fetch_hour
"""
