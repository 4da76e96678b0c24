"""Entry point for the end-to-end refresh: catalog, dense ratings, then enrichment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelforge.plans.catalog import load_catalog, read_titles_and_votes
from reelforge.plans.defaults import RUN_DATE
from reelforge.plans.dense import load_dense_ratings
from reelforge.plans.enrichment import RunSettings, get_response_source, run_and_report
from reelforge.plans.store import MetadataStore
from reelforge.plans.worklist import LOOKUPS_PER_RUN, Candidates
from reelforge.sources.saved import Workspace
from reelforge.sources.tables import has_table, read_table
from reelforge.sources.values import create_small_df


def refresh_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    use_recs: bool = False,
    reverse: bool = False,
    limit: int = LOOKUPS_PER_RUN,
    live: bool = False,
) -> DataFrame:
    """Rebuild the catalog, build the dense ratings if missing, enrich, and return row counts.

    Candidates come from the saved catalog or, with ``use_recs``, from ``recs`` if that table
    exists. ``reverse`` processes the lowest-priority candidates first. ``live`` calls the metadata
    service instead of reading landed responses. Each step persists its output before the next
    starts, so a rerun loses no progress.
    """
    workspace = Workspace(spark, output_dir)
    response_source = get_response_source(workspace, data_dir, live)
    catalog = load_catalog(
        workspace, lambda: read_titles_and_votes(spark, data_dir, workspace), force=True
    )
    dense_ratings = load_dense_ratings(workspace, data_dir)

    if use_recs and has_table(spark, data_dir, "recs"):
        candidates = Candidates.from_recs(read_table(spark, data_dir, "recs"), reverse)
    else:
        candidates = Candidates.from_catalog(catalog.rows, reverse)
    store = MetadataStore(workspace, data_dir)
    report = run_and_report(
        workspace, store, candidates, response_source, RunSettings(run_date, limit)
    )

    row_counts = {
        "catalog": catalog.n_rows,
        "dense_ratings": dense_ratings.n_rows,
        "store": report.n_kept + report.n_added,
    }
    return create_small_df(
        spark, row_counts.items(), "table_name string, n_rows bigint"
    )
