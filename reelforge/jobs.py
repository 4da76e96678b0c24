"""Registry of the jobs that can be run by name, grouped by topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelforge.models import (
    biases,
    factors,
    genres,
    overviews,
    recommendations,
    taste,
    title_ratings,
)
from reelforge.plans import (
    aliases,
    audiences,
    catalog,
    credits,
    deliveries,
    dense,
    dumps,
    enrichment,
    fetching,
    integrity,
    ratings,
    records,
    refresh,
    replies,
    serving,
    store,
    titles,
    worklist,
)
from reelforge.streaming.health import lookup_health_stream
from reelforge.streaming.ratings import item_totals_stream, trending_movies_stream
from reelforge.streaming.store import enrich_stream, store_upsert_stream
from reelforge.streaming.votes import vote_files_stream

Job = Callable[..., DataFrame]

TOPICS: dict[str, list[Job]] = {
    "The whole refresh": [refresh.refresh_all],
    "Delivered files": [
        deliveries.checksum_audit,
        deliveries.bundle_audit,
        deliveries.landed_line_report,
        deliveries.load_tables,
        deliveries.load_title_files,
        deliveries.load_movie_tags,
        deliveries.ratings_from_files,
        deliveries.series_episode_stats,
        dumps.catalog_from_files,
        dumps.snapshot_latest,
        dumps.snapshot_write,
        dumps.snapshot_changes,
    ],
    "Titles": [
        catalog.catalog_all,
        catalog.catalog_movies,
        catalog.catalog_series,
        titles.title_type_counts,
        titles.votes_log_histogram,
        titles.approx_vote_quantiles,
        titles.genre_top_titles,
        credits.top_movies_directors,
        credits.catalog_credits,
        credits.director_stats,
        aliases.aliases_of_title,
        aliases.alias_summary,
        aliases.alias_language_summary,
        aliases.alias_value_counts,
        aliases.alias_degree_distribution,
        aliases.alias_head_tail,
        integrity.reference_audit,
        records.merge_title_dumps,
        records.recover_movie_links,
    ],
    "Ratings": [
        dense.dense_ratings,
        dense.dense_ratings_from_files,
        dense.dense_core_update,
        dense.dense_core_rounds,
        dense.dense_core_sweep,
        dense.core_numbers,
        ratings.rating_degrees,
        ratings.rating_degree_summary,
        ratings.filter_group_size,
        ratings.rating_matrix_encode,
        ratings.ratings_upsert,
        audiences.approx_distinct_raters,
        audiences.approx_heavy_movies,
        audiences.movie_neighbours,
        audiences.approx_similar_movies,
        audiences.rating_components,
    ],
    "Looking up metadata": [
        worklist.fetch_worklist,
        worklist.fetch_backlog_reversed,
        worklist.recs_worklist_reversed,
        worklist.fetch_progress,
        worklist.stuck_lookups,
        fetching.live_lookup_fetch,
        replies.normalize_lookup,
        replies.lookup_results_flat,
        replies.lookup_field_census,
        replies.lookup_kind_conflicts,
        replies.link_id_conflicts,
    ],
    "The metadata store": [
        enrichment.enrich_incremental,
        enrichment.enrich_from_recs,
        enrichment.enrich_first_run,
        enrichment.enrich_refetch,
        enrichment.enrich_retry_misses,
        enrichment.enrich_named_keys,
        store.store_profile,
        store.store_popularity_rank,
        store.store_evict,
        store.store_drop_empty,
        store.store_repair_type,
        store.store_migrate_legacy,
        serving.catalog_enriched,
        serving.enrichment_coverage,
        serving.dense_item_features,
    ],
    "Streams": [
        enrich_stream,
        store_upsert_stream,
        lookup_health_stream,
        item_totals_stream,
        trending_movies_stream,
        vote_files_stream,
    ],
    "Models": [
        biases.rating_bias_baseline,
        factors.rating_factor_model,
        recommendations.core_recommendations,
        taste.user_genre_profile,
        taste.user_taste_clusters,
        title_ratings.title_rating_model,
        genres.genre_from_overview,
        overviews.overview_similar_titles,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
