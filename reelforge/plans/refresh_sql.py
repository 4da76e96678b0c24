"""DuckDB SQL for the table row counts after an end-to-end refresh."""

from reelforge.plans.catalog_sql import CATALOG_ALL_SQL
from reelforge.plans.dense_sql import DENSE_RATINGS_SQL
from reelforge.plans.enrichment_sql import ENRICH_INCREMENTAL_SQL

REFRESH_ALL_SQL = f"""
SELECT 'catalog' AS table_name, count(*) AS n_rows FROM ({CATALOG_ALL_SQL})
UNION ALL
SELECT 'dense_ratings', count(*) FROM ({DENSE_RATINGS_SQL})
UNION ALL
SELECT 'store', count(*) FROM ({ENRICH_INCREMENTAL_SQL})
"""
