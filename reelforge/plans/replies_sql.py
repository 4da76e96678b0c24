"""DuckDB SQL equivalents of the lookup response jobs."""

from reelforge.plans.catalog_sql import CATALOG_ALL_SQL

CLASSIFIED_RESPONSES_SQL = """
SELECT *, coalesce(json_array_length(reply, 'movie_results'), 0)::INT AS n_movie_results,
       coalesce(json_array_length(reply, 'tv_results'), 0)::INT AS n_tv_results,
       CASE WHEN reply IS NULL THEN 'error' WHEN n_movie_results > 0 THEN 'movie'
            WHEN n_tv_results > 0 THEN 'tv' ELSE 'miss' END AS outcome
FROM (SELECT DISTINCT *,
             CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(body)
                  THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS reply
      FROM lookup_responses)
"""

_RECORDS_SQL = rf"""
SELECT *, nullif(outcome, 'miss') AS media_kind, (result ->> 'id')::BIGINT AS lookup_id,
       result ->> if(outcome = 'movie', 'original_title', 'original_name') AS original_title,
       TRY_CAST(regexp_extract(result ->> if(outcome = 'movie', 'release_date', 'first_air_date'),
                               '^\d{{4}}-\d\d?-\d\d?$') AS DATE) AS date_release,
       (result ->> 'popularity')::DOUBLE AS popularity,
       result ->> 'original_language' AS original_language,
       result ->> 'overview' AS overview, result ->> 'poster_path' AS poster_path
FROM (SELECT *, json_extract(reply, '$.' || outcome || '_results[0]') AS result
      FROM ({CLASSIFIED_RESPONSES_SQL}))
"""

LATEST_RECORDS_SQL = f"""
SELECT * FROM ({_RECORDS_SQL}) WHERE outcome <> 'error'
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY fetched_at DESC, reply_id DESC) = 1
"""

NORMALIZE_LOOKUP_SQL = f"""
SELECT reply_id, tconst, outcome, lookup_id, original_title, date_release, popularity,
       original_language, overview, poster_path
FROM ({_RECORDS_SQL})
"""

_RESULTS_SQL = " UNION ALL ".join(f"""
    SELECT reply_id, tconst, '{kind}' AS result_kind, unnest(results) AS result,
           generate_subscripts(results, 1)::INT AS result_no
    FROM (SELECT *, json_extract(reply, '$.{kind}_results[*]') AS results
          FROM ({CLASSIFIED_RESPONSES_SQL}))
    """ for kind in ("movie", "tv", "person", "tv_episode", "tv_season"))

LOOKUP_RESULTS_FLAT_SQL = f"""
SELECT reply_id, result_kind, result_no, tconst, (result ->> 'id')::BIGINT AS lookup_id,
       result ->> if(result_kind = 'movie', 'title', 'name') AS title,
       result ->> if(result_kind = 'movie', 'original_title', 'original_name') AS original_title,
       (result ->> 'popularity')::DOUBLE AS popularity,
       (result ->> 'vote_average')::DOUBLE AS vote_average,
       (result ->> 'vote_count')::BIGINT AS vote_count,
       json_extract(result, 'genre_ids')::INT[] AS genre_ids,
       json_extract(result, 'origin_country')::VARCHAR[] AS origin_country
FROM ({_RESULTS_SQL})
"""

LOOKUP_FIELD_CENSUS_SQL = f"""
SELECT result_kind, field_name, n_results, count(*) AS n_present,
       count(*) FILTER ((result ->> field_name) IS NULL) AS n_null
FROM (SELECT *, unnest(json_keys(result)) AS field_name
      FROM (SELECT *, count(*) OVER (PARTITION BY result_kind) AS n_results
            FROM ({_RESULTS_SQL}) WHERE result_kind IN ('movie', 'tv')))
GROUP BY result_kind, field_name, n_results
"""

LOOKUP_KIND_CONFLICTS_SQL = f"""
SELECT tconst, if(title_type = 'movie', 'movie', 'tv') AS catalog_kind, media_kind AS reply_kind,
       n_movie_results, n_tv_results
FROM ({CATALOG_ALL_SQL}) JOIN ({LATEST_RECORDS_SQL}) USING (tconst)
WHERE reply_kind <> catalog_kind
"""

LINK_ID_CONFLICTS_SQL = f"""
SELECT movie_id, tconst, lookup_id, service_ids[1] AS service_id
FROM movie_links
JOIN (SELECT tconst, [id FOR id IN json_extract(reply, '$.movie_results[*].id')::BIGINT[]
                      IF id IS NOT NULL] AS service_ids
      FROM ({LATEST_RECORDS_SQL}))
    ON tconst = 'tt' || catalog_id
WHERE len(service_ids) > 0 AND NOT list_contains(service_ids, lookup_id)
"""
