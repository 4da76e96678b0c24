"""Incremental, resumable batch enrichment of the metadata store."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.counting import union_all
from reelforge.operators.joins import lookup_join
from reelforge.operators.lineage import stage
from reelforge.plans.catalog import read_catalog
from reelforge.plans.defaults import RUN_DATE
from reelforge.plans.fetching import LiveResponseFetcher
from reelforge.plans.replies import get_latest_records, read_responses
from reelforge.plans.store import (
    REFETCH_AFTER_DAYS,
    STORE_COLUMNS,
    EvictionPolicy,
    MetadataStore,
)
from reelforge.plans.worklist import (
    BATCH_SIZE,
    LOOKUPS_PER_RUN,
    BatchedWorklist,
    Candidates,
)
from reelforge.sources.saved import BatchAppender, Workspace
from reelforge.sources.service import CREDENTIAL_ENV_VAR, URL_ENV_VAR, HttpLookup
from reelforge.sources.tables import read_table
from reelforge.sources.values import create_small_df

log = logging.getLogger(__name__)

# Reprocessing landed responses makes no service calls, so these batches can be large.
BULK_BATCH_SIZE = 10_000_000

# A DataFrame of landed responses, or a callable that fetches responses for a batch of keys.
ResponseSource = DataFrame | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunSettings:
    """Run configuration: fetch date for new rows, lookup limit, batch size and eviction policy."""

    run_date: date = RUN_DATE
    limit: int | None = LOOKUPS_PER_RUN
    batch_size: int = BATCH_SIZE
    eviction: EvictionPolicy = EvictionPolicy()


@dataclass(frozen=True)
class RunReport:
    """The store's valid ``rows`` after a run, along with the failed keys and run metrics."""

    rows: DataFrame
    failed_keys: DataFrame
    n_kept: int
    n_to_fetch: int
    n_batches: int
    n_added: int


def enrich(
    store: MetadataStore,
    candidates: Candidates,
    response_source: ResponseSource,
    settings: RunSettings,
) -> RunReport:
    """Look up the highest-priority candidates missing from the store, committing each batch.

    Misses are stored so they are not requested again. Keys without a valid response are not stored
    and stay pending. Evictions are committed with the first batch; if no keys are pending, the
    store is unchanged. The store is the only state, so an interrupted run can simply be rerun.
    """
    if not isinstance(candidates, Candidates):
        raise TypeError("An enrichment run needs candidates.")
    # Commit a redo with a marker so that a rerun does not evict the rows that were just fetched.
    eviction = settings.eviction
    redo_marker = (
        None
        if eviction.redo == "nothing"
        else f"redo-{eviction.redo}-{settings.run_date}"
    )
    if redo_marker and store.table.has_mark(redo_marker):
        eviction = replace(eviction, redo="nothing")
        redo_marker = None
    snapshot = store.take_stock(eviction)
    pending = candidates.worklist(snapshot.keys, settings.limit, settings.batch_size)
    worklist = BatchedWorklist(
        pending.select(
            "tconst", "batch_no", (snapshot.last_seq + F.col("rank_no")).alias("seq")
        )
    )
    n_batches = worklist.n_batches
    log.info(
        "%d keys stored, %d to fetch in %d batches",
        snapshot.n_kept,
        worklist.count,
        n_batches,
    )

    read_batch = _make_batch_reader(worklist, response_source)
    appender = BatchAppender(store.table)
    n_added = 0
    for batch_no in worklist.numbers:
        records = read_batch(batch_no).withColumn(
            "date_fetched", F.lit(settings.run_date)
        )
        batch = records.select("seq", *STORE_COLUMNS)
        if batch_no == 1 and (snapshot.needs_rewrite or redo_marker):
            n_added += (
                store.table.replace(union_all([snapshot.rows, batch]), redo_marker)
                - snapshot.n_kept
            )
        else:
            n_added += appender.append(batch).n_rows
        log.info(
            "saved batch %d of %d; %d keys added so far", batch_no, n_batches, n_added
        )

    store_df = store.read() if n_batches else snapshot.rows
    failed_keys = worklist.rows.join(
        store_df.filter(F.col("seq") > snapshot.last_seq), "seq", "anti"
    )
    return RunReport(
        rows=store_df.select(*STORE_COLUMNS),
        failed_keys=failed_keys.drop("seq"),
        n_kept=snapshot.n_kept,
        n_to_fetch=worklist.count,
        n_batches=n_batches,
        n_added=n_added,
    )


def _make_batch_reader(
    worklist: BatchedWorklist, response_source: ResponseSource
) -> Callable[[int], DataFrame]:
    """Return a function that maps a batch number to the records for that batch's keys."""

    def get_records_for_keys(responses: DataFrame, keys: DataFrame) -> DataFrame:
        matched = lookup_join(
            responses, keys, "tconst", "inner", lookup_bytes=worklist.n_bytes
        )
        return get_latest_records(matched, "batch_no", "seq")

    def fetch_batch(batch_no: int) -> DataFrame:
        keys = worklist.batch(batch_no)
        return get_records_for_keys(response_source(keys.select("tconst")), keys)

    if not isinstance(response_source, DataFrame):
        return fetch_batch
    all_records = get_records_for_keys(response_source, worklist.rows)
    if worklist.n_batches > 1:
        # Materialize the records so that all batches share one scan of the landed responses.
        all_records = stage(all_records.sortWithinPartitions("batch_no")).rows
    return lambda batch_no: all_records.filter(F.col("batch_no") == batch_no)


def get_response_source(
    workspace: Workspace, data_dir: str, live: bool
) -> ResponseSource:
    """Return the landed responses or, if ``live``, a fetcher configured from the environment."""
    if not live:
        return read_responses(workspace.spark, data_dir, workspace.folder)
    lookup = HttpLookup.from_environment()
    if lookup is None:
        raise ValueError(f"A live run needs {URL_ENV_VAR} and {CREDENTIAL_ENV_VAR}.")
    return LiveResponseFetcher(workspace, lookup)


def run_and_report(
    workspace: Workspace,
    store: MetadataStore,
    candidates: Candidates,
    response_source: ResponseSource,
    settings: RunSettings,
) -> RunReport:
    """Run :func:`enrich` and save the keys whose lookup failed as ``reports/failed_keys``."""
    report = enrich(store, candidates, response_source, settings)
    workspace.save("reports/failed_keys", report.failed_keys)
    return report


def _run_enrichment(
    workspace: Workspace,
    data_dir: str,
    candidates: Candidates,
    settings: RunSettings,
    live: bool,
) -> DataFrame:
    store = MetadataStore(workspace, data_dir)
    response_source = get_response_source(workspace, data_dir, live)
    return run_and_report(workspace, store, candidates, response_source, settings).rows


def _make_unlimited_settings(
    run_date: date, batch_size: int | None, live: bool
) -> RunSettings:
    if batch_size is None:
        batch_size = BATCH_SIZE if live else BULK_BATCH_SIZE
    return RunSettings(run_date, None, batch_size)


def enrich_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    limit: int = LOOKUPS_PER_RUN,
    batch_size: int = BATCH_SIZE,
    live: bool = False,
) -> DataFrame:
    """Add the most-voted catalog titles missing from the store, and return the store.

    Uses the latest valid landed response for each title, or calls the service if ``live`` is set.
    """
    candidates = Candidates.from_catalog(read_catalog(spark, data_dir))
    settings = RunSettings(run_date, limit, batch_size)
    return _run_enrichment(
        Workspace(spark, output_dir), data_dir, candidates, settings, live
    )


def enrich_from_recs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    limit: int = LOOKUPS_PER_RUN,
    batch_size: int = BATCH_SIZE,
    live: bool = False,
) -> DataFrame:
    """Add the top recommended titles missing from the store, and return the store.

    Uses the latest valid landed response for each title, or calls the service if ``live`` is set.
    """
    candidates = Candidates.from_recs(read_table(spark, data_dir, "recs"))
    settings = RunSettings(run_date, limit, batch_size)
    return _run_enrichment(
        Workspace(spark, output_dir), data_dir, candidates, settings, live
    )


def enrich_first_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    batch_size: int | None = None,
    live: bool = False,
) -> DataFrame:
    """Backfill a new store for the whole catalog, ignoring any store in the input data.

    The batch size defaults to 100 keys if ``live`` is set, and ten million otherwise.
    """
    workspace = Workspace(spark, output_dir)
    candidates = Candidates.from_catalog(read_catalog(spark, data_dir))
    response_source = get_response_source(workspace, data_dir, live)
    settings = _make_unlimited_settings(run_date, batch_size, live)
    return run_and_report(
        workspace, MetadataStore(workspace), candidates, response_source, settings
    ).rows


def enrich_refetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    cutoff: date | None = None,
    redo_undated: bool = True,
    batch_size: int | None = None,
    live: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Evict stale and undated rows, then look up every catalog title missing from the store.

    Rows fetched on or before ``cutoff`` are stale; by default, those at least 22 days old. An
    evicted row is deleted even if its lookup fails or falls outside ``limit``. Undated rows are
    refetched once per run date. Batch size defaults match :func:`enrich_first_run`.
    """
    eviction = EvictionPolicy(
        cutoff or run_date - timedelta(days=REFETCH_AFTER_DAYS),
        "undated" if redo_undated else "nothing",
    )
    candidates = Candidates.from_catalog(read_catalog(spark, data_dir))
    settings = replace(
        _make_unlimited_settings(run_date, batch_size, live),
        eviction=eviction,
        limit=limit,
    )
    return _run_enrichment(
        Workspace(spark, output_dir), data_dir, candidates, settings, live
    )


def enrich_retry_misses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    redo: str = "misses",
    cutoff: date | None = None,
    limit: int = LOOKUPS_PER_RUN,
    batch_size: int = BATCH_SIZE,
    live: bool = False,
) -> DataFrame:
    """Evict stored misses, then look up the most-voted missing titles, up to ``limit``.

    The service may have added a title since it was last requested. ``redo`` is ``nothing``,
    ``misses`` or ``undated``, and applies once per run date. Rows fetched on or before ``cutoff``
    are evicted as well.
    """
    settings = RunSettings(run_date, limit, batch_size, EvictionPolicy(cutoff, redo))
    candidates = Candidates.from_catalog(read_catalog(spark, data_dir))
    return _run_enrichment(
        Workspace(spark, output_dir), data_dir, candidates, settings, live
    )


def enrich_named_keys(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    use_store: bool = True,
    live: bool = False,
) -> DataFrame:
    """Enrich the given title keys, whether or not they are in the catalog, and return the results.

    Each key's ``outcome`` is stored, hit, miss or failed. If ``use_store`` is false, every key is
    looked up and returned, and the store is neither read nor modified.
    """
    workspace = Workspace(spark, output_dir)
    keys = tuple(sorted(set(keys)))
    keys_df = create_small_df(spark, zip(keys), "tconst string")
    store = (
        MetadataStore(workspace, data_dir)
        if use_store
        else MetadataStore(Workspace(spark))
    )
    is_requested = F.col("tconst").isin(*keys)
    existing_keys = (
        store.kept(EvictionPolicy())
        .filter(is_requested)
        .select("tconst", F.lit(True).alias("was_stored"))
    )

    settings = RunSettings(run_date, len(keys), eviction=EvictionPolicy(only_keys=keys))
    response_source = get_response_source(workspace, data_dir, live)
    report = enrich(store, Candidates(keys_df, unique=True), response_source, settings)
    outcome = (
        F.when(F.col("was_stored"), "stored")
        .when(F.col("date_fetched").isNull(), "failed")
        .when(F.col("media_kind").isNull(), "miss")
        .otherwise("hit")
    )
    records = report.rows.filter(is_requested)
    joined = keys_df.join(records, "tconst", "left").join(
        existing_keys, "tconst", "left"
    )
    return joined.select("tconst", outcome.alias("outcome"), *STORE_COLUMNS[1:])
