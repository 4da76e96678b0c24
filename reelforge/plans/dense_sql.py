"""DuckDB SQL queries for the ratings k-core, recomputing all degrees in every pruning pass."""

from reelforge.plans.deliveries_sql import RATINGS_FROM_FILES_SQL
from reelforge.plans.ratings_sql import LINKED_RATINGS_SQL


def _pruning_ctes_sql(ratings_sql: str, min_n: int) -> str:
    """Build the CTEs ``remaining`` (user-item pairs after each pass) and ``trace`` (pass stats)."""
    return f"""
    WITH RECURSIVE remaining(pass_no, user_id, catalog_id, n) AS (
        SELECT 0, user_id, catalog_id, count(*) FROM ({ratings_sql}) GROUP BY user_id, catalog_id
        UNION ALL
        SELECT pass_no + 1, user_id, catalog_id, n
        FROM (FROM (SELECT *, count(*) OVER () AS n_before FROM remaining
                    QUALIFY sum(n) OVER (PARTITION BY catalog_id) >= {min_n})
              QUALIFY sum(n) OVER (PARTITION BY user_id) >= {min_n})
        QUALIFY count(*) OVER () < n_before
    ), trace AS (
        SELECT pass_no, sum(n)::BIGINT AS n_rows, count(DISTINCT user_id) AS n_users,
               count(DISTINCT [catalog_id]) AS n_items, min(degree)::BIGINT AS min_degree
        FROM (SELECT *, least(sum(n) OVER (PARTITION BY pass_no, user_id),
                              sum(n) OVER (PARTITION BY pass_no, catalog_id)) AS degree
              FROM remaining)
        GROUP BY pass_no
    )
    """


def k_core_sql(ratings_sql: str = LINKED_RATINGS_SQL, min_n: int = 150) -> str:
    """Build a query that filters ``ratings_sql`` to its k-core, where k is ``min_n``."""
    return f"""
    {_pruning_ctes_sql(ratings_sql, min_n)}
    SELECT r.* FROM ({ratings_sql}) AS r
    JOIN remaining AS k ON r.user_id = k.user_id AND r.catalog_id IS NOT DISTINCT FROM k.catalog_id
    WHERE pass_no IN (SELECT pass_no FROM trace WHERE min_degree >= {min_n})
    """


DENSE_RATINGS_SQL = (
    f"SELECT user_id, catalog_id, trunc(rating)::INT AS rating FROM ({k_core_sql()})"
)

DENSE_CORE_ROUNDS_SQL = f"""
{_pruning_ctes_sql(LINKED_RATINGS_SQL, 150)}
SELECT pass_no AS round_no, n_rows, n_users, n_items, min_degree FROM trace
UNION ALL
SELECT count(*)::INT, 0, 0, 0, NULL FROM trace HAVING count(*) FILTER (min_degree >= 150) = 0
"""

DENSE_CORE_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {min_n} AS min_n, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(DISTINCT [catalog_id]) AS n_items,
           count(*) / (SELECT nullif(count(*), 0) FROM user_ratings) AS share_kept
    FROM ({k_core_sql(min_n=min_n)})
    """ for min_n in (5, 20, 50, 100, 150, 200))

_OLD_RATINGS_SQL = (
    f"FROM ({LINKED_RATINGS_SQL}) WHERE rated_at < 1704067200 OR rated_at IS NULL"
)

DENSE_CORE_UPDATE_SQL = f"""
SELECT user_id, catalog_id, trunc(rating)::INT AS rating,
       coalesce(rated_at >= 1704067200, false) AS is_new
FROM (({k_core_sql()}) EXCEPT ALL ({k_core_sql(_OLD_RATINGS_SQL)}))
"""

DENSE_RATINGS_FROM_FILES_SQL = f"""
WITH landed_files AS (FROM release_files),
bundled AS MATERIALIZED (
    SELECT [folder, coalesce(user_id::TEXT, '')] AS user_id, [folder, catalog_id] AS catalog_id,
           folder, user_id AS own_user, catalog_id AS own_item, rating
    FROM ({RATINGS_FROM_FILES_SQL})
)
SELECT folder, own_user AS user_id, own_item AS catalog_id, TRY_CAST(trunc(rating) AS INT) AS rating
FROM ({k_core_sql("FROM bundled")})
"""
