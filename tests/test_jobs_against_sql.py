"""Check that every job with an exact result matches its reference SQL query in DuckDB."""

import pytest

from reelforge.models import taste, taste_sql
from reelforge.plans import (
    aliases,
    aliases_sql,
    audiences,
    audiences_sql,
    catalog,
    catalog_sql,
    credits,
    credits_sql,
    deliveries,
    deliveries_sql,
    dumps,
    dumps_sql,
    enrichment,
    enrichment_sql,
    integrity,
    integrity_sql,
    ratings,
    ratings_sql,
    records,
    records_sql,
    refresh,
    refresh_sql,
    replies,
    replies_sql,
    serving,
    serving_sql,
    store,
    store_sql,
    titles,
    titles_sql,
    worklist,
    worklist_sql,
)
from reelforge.streaming import health as streamed_health
from reelforge.streaming import health_sql as streamed_health_sql
from reelforge.streaming import ratings as streamed_ratings
from reelforge.streaming import ratings_sql as streamed_ratings_sql
from reelforge.streaming import store as streamed_store
from reelforge.streaming import store_sql as streamed_store_sql
from reelforge.streaming import votes as streamed_votes
from reelforge.streaming import votes_sql as streamed_votes_sql
from tests.support import assert_matches_sql, without_broadcasts

SQL_BY_JOB = {
    aliases.alias_summary: aliases_sql.ALIAS_SUMMARY_SQL,
    aliases.alias_language_summary: aliases_sql.ALIAS_LANGUAGE_SUMMARY_SQL,
    aliases.alias_value_counts: aliases_sql.ALIAS_VALUE_COUNTS_SQL,
    aliases.alias_degree_distribution: aliases_sql.ALIAS_DEGREE_DISTRIBUTION_SQL,
    aliases.alias_head_tail: aliases_sql.ALIAS_HEAD_TAIL_SQL,
    audiences.movie_neighbours: audiences_sql.MOVIE_NEIGHBOURS_SQL,
    catalog.catalog_all: catalog_sql.CATALOG_ALL_SQL,
    catalog.catalog_movies: catalog_sql.CATALOG_MOVIES_SQL,
    catalog.catalog_series: catalog_sql.CATALOG_SERIES_SQL,
    credits.top_movies_directors: credits_sql.TOP_MOVIES_DIRECTORS_SQL,
    credits.catalog_credits: credits_sql.CATALOG_CREDITS_SQL,
    credits.director_stats: credits_sql.DIRECTOR_STATS_SQL,
    deliveries.checksum_audit: deliveries_sql.CHECKSUM_AUDIT_SQL,
    deliveries.landed_line_report: deliveries_sql.LANDED_LINE_REPORT_SQL,
    deliveries.load_title_files: deliveries_sql.LOAD_TITLE_FILES_SQL,
    deliveries.series_episode_stats: deliveries_sql.SERIES_EPISODE_STATS_SQL,
    deliveries.load_movie_tags: deliveries_sql.LOAD_MOVIE_TAGS_SQL,
    deliveries.bundle_audit: deliveries_sql.BUNDLE_AUDIT_SQL,
    deliveries.ratings_from_files: deliveries_sql.RATINGS_FROM_FILES_SQL,
    enrichment.enrich_retry_misses: enrichment_sql.ENRICH_RETRY_MISSES_SQL,
    records.recover_movie_links: records_sql.RECOVER_MOVIE_LINKS_SQL,
    dumps.snapshot_latest: dumps_sql.SNAPSHOT_LATEST_SQL,
    dumps.catalog_from_files: dumps_sql.CATALOG_FROM_FILES_SQL,
    dumps.snapshot_write: dumps_sql.SNAPSHOT_WRITE_SQL,
    dumps.snapshot_changes: dumps_sql.SNAPSHOT_CHANGES_SQL,
    enrichment.enrich_incremental: enrichment_sql.ENRICH_INCREMENTAL_SQL,
    enrichment.enrich_from_recs: enrichment_sql.ENRICH_FROM_RECS_SQL,
    enrichment.enrich_first_run: enrichment_sql.ENRICH_FIRST_RUN_SQL,
    enrichment.enrich_refetch: enrichment_sql.ENRICH_REFETCH_SQL,
    integrity.reference_audit: integrity_sql.REFERENCE_AUDIT_SQL,
    ratings.rating_degrees: ratings_sql.RATING_DEGREES_SQL,
    ratings.rating_degree_summary: ratings_sql.RATING_DEGREE_SUMMARY_SQL,
    ratings.filter_group_size: ratings_sql.FILTER_GROUP_SIZE_SQL,
    ratings.rating_matrix_encode: ratings_sql.RATING_MATRIX_ENCODE_SQL,
    ratings.ratings_upsert: ratings_sql.RATINGS_UPSERT_SQL,
    refresh.refresh_all: refresh_sql.REFRESH_ALL_SQL,
    replies.normalize_lookup: replies_sql.NORMALIZE_LOOKUP_SQL,
    replies.lookup_results_flat: replies_sql.LOOKUP_RESULTS_FLAT_SQL,
    replies.lookup_field_census: replies_sql.LOOKUP_FIELD_CENSUS_SQL,
    replies.lookup_kind_conflicts: replies_sql.LOOKUP_KIND_CONFLICTS_SQL,
    replies.link_id_conflicts: replies_sql.LINK_ID_CONFLICTS_SQL,
    serving.catalog_enriched: serving_sql.CATALOG_ENRICHED_SQL,
    serving.enrichment_coverage: serving_sql.ENRICHMENT_COVERAGE_SQL,
    serving.dense_item_features: serving_sql.DENSE_ITEM_FEATURES_SQL,
    store.store_evict: store_sql.STORE_EVICT_SQL,
    store.store_drop_empty: store_sql.STORE_DROP_EMPTY_SQL,
    store.store_popularity_rank: store_sql.STORE_POPULARITY_RANK_SQL,
    store.store_profile: store_sql.STORE_PROFILE_SQL,
    store.store_repair_type: store_sql.STORE_REPAIR_TYPE_SQL,
    store.store_migrate_legacy: store_sql.STORE_MIGRATE_LEGACY_SQL,
    titles.title_type_counts: titles_sql.TITLE_TYPE_COUNTS_SQL,
    titles.votes_log_histogram: titles_sql.VOTES_LOG_HISTOGRAM_SQL,
    titles.genre_top_titles: titles_sql.GENRE_TOP_TITLES_SQL,
    worklist.fetch_worklist: worklist_sql.FETCH_WORKLIST_SQL,
    worklist.fetch_backlog_reversed: worklist_sql.FETCH_BACKLOG_REVERSED_SQL,
    worklist.recs_worklist_reversed: worklist_sql.RECS_WORKLIST_REVERSED_SQL,
    worklist.fetch_progress: worklist_sql.FETCH_PROGRESS_SQL,
    worklist.stuck_lookups: worklist_sql.STUCK_LOOKUPS_SQL,
    taste.user_genre_profile: taste_sql.USER_GENRE_PROFILE_SQL,
    streamed_health.lookup_health_stream: streamed_health_sql.LOOKUP_HEALTH_STREAM_SQL,
    streamed_ratings.item_totals_stream: streamed_ratings_sql.ITEM_TOTALS_STREAM_SQL,
    streamed_ratings.trending_movies_stream: streamed_ratings_sql.TRENDING_MOVIES_STREAM_SQL,
    streamed_store.enrich_stream: streamed_store_sql.ENRICH_STREAM_SQL,
    streamed_store.store_upsert_stream: streamed_store_sql.STORE_UPSERT_STREAM_SQL,
    streamed_votes.vote_files_stream: streamed_votes_sql.VOTE_FILES_STREAM_SQL,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), SQL_BY_JOB[job], sample_dir)


@parametrize_jobs
def test_matches_sql_on_edge_cases_without_broadcasts(spark, awkward_dir, job):
    with without_broadcasts(spark):
        n_rows = assert_matches_sql(
            job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir
        )
    assert n_rows > 0


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), SQL_BY_JOB[job], empty_dir)
