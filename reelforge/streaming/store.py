"""Streaming updates to the metadata store from incoming candidates or lookup responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.joins import lookup_join
from reelforge.operators.lineage import checkpoint
from reelforge.operators.ranking import with_rank
from reelforge.plans.defaults import RUN_DATE
from reelforge.plans.replies import get_latest_records, read_responses
from reelforge.plans.store import (
    STORE_COLUMNS,
    EvictionPolicy,
    MetadataStore,
    deduplicate_store,
)
from reelforge.sources.arrivals import stream_table
from reelforge.sources.saved import BatchAppender, Workspace
from reelforge.sources.schemas import TABLE_SCHEMAS
from reelforge.streaming.runner import run_available_batches

# Columns that identify the response a stored row came from.
_LINEAGE_COLUMNS = {
    name: TABLE_SCHEMAS["lookup_responses"][name] for name in ("fetched_at", "reply_id")
}


def enrich_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich recommended titles as their files arrive, and return the store.

    Eviction runs once, at startup; after that each batch only looks up its own keys in the store.
    A replayed batch finds its keys already stored and appends nothing.
    Titles without a valid response are written to ``reports/failed_stream_keys`` and stay pending
    for ``enrich_from_recs``.
    """
    workspace = Workspace(spark, output_dir)
    store = MetadataStore(workspace, data_dir)
    store_state = store.take_stock(EvictionPolicy())
    if store_state.needs_rewrite:
        store.table.replace(store_state.rows)
    responses = read_responses(spark, data_dir, output_dir)
    failed_keys_table = workspace.table("reports/failed_stream_keys")
    appender, last_seq = BatchAppender(store.table), store_state.last_seq

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_seq
        keys = checkpoint(batch_df.select("tconst").dropna().distinct())
        store_keys = store.read().select("tconst")
        existing_keys = lookup_join(
            store_keys, keys.rows, "tconst", "semi", lookup_bytes=keys.n_bytes
        )
        pending = with_rank(keys.rows.join(existing_keys, "tconst", "anti"), ["tconst"])
        matched_df = lookup_join(
            responses, pending.rows, "tconst", "inner", lookup_bytes=pending.n_bytes
        )
        records = get_latest_records(matched_df, "rank_no").withColumns(
            {"seq": F.col("rank_no") + last_seq, "date_fetched": F.lit(run_date)}
        )
        appended_df = appender.append(records.select("seq", *STORE_COLUMNS)).rows
        last_seq += pending.count
        failed_keys = pending.rows.join(appended_df, "tconst", "anti").select("tconst")
        failed_keys_table.append(failed_keys, once=f"batch-{batch_id}")

    recs = stream_table(spark, data_dir, "recs", files_per_batch)
    run_available_batches(recs, workspace, "enrich_stream", enrich_batch)
    return store.read().select(*STORE_COLUMNS)


def store_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming responses, keeping the latest record per key, and return the store.

    Records are compared by fetch date, then by response order within a day, so a stale or
    replayed response overwrites nothing. Each batch is appended; superseded rows are removed by
    compaction only after many batches have accumulated.
    """
    workspace = Workspace(spark, output_dir)
    store = MetadataStore(workspace, data_dir)
    responses = stream_table(spark, data_dir, "lookup_responses", files_per_batch)
    run_available_batches(
        responses,
        workspace,
        "store_upsert_stream",
        lambda batch_df, _: _upsert(store, batch_df),
    )
    if not store.table.exists():
        store.table.replace(deduplicate_store(store.read()))
    return deduplicate_store(store.read()).select(*STORE_COLUMNS)


def _upsert(store: MetadataStore, responses: DataFrame) -> None:
    """Write new and updated records with a lower ``seq`` than all stored rows.

    Deduplication keeps the first row per key, so this supersedes rows without rewriting the store.
    """
    latest_df = get_latest_records(responses).withColumn(
        "date_fetched", F.to_date("fetched_at")
    )
    records, stored_df = (
        checkpoint(latest_df.select(*STORE_COLUMNS, *_LINEAGE_COLUMNS)),
        store.read(),
    )
    missing_columns = [
        name for name in _LINEAGE_COLUMNS if name not in stored_df.columns
    ]
    stored_df = stored_df.withColumns(
        {name: F.lit(None).cast(_LINEAGE_COLUMNS[name]) for name in missing_columns}
    )

    # A row with null lineage columns is treated as older than any response from the same day.
    recency = F.struct("date_fetched", *_LINEAGE_COLUMNS)
    matched_df = lookup_join(
        stored_df, records.rows, "tconst", "semi", lookup_bytes=records.n_bytes
    )
    current_df = deduplicate_store(matched_df).select(
        "tconst", recency.alias("stored_recency")
    )
    newer_df = records.rows.join(current_df, "tconst", "left").filter(
        F.col("stored_recency").isNull() | (recency > F.col("stored_recency"))
    )
    ranked = with_rank(newer_df.drop("stored_recency"), ["tconst"], "seq")
    if not ranked.count:
        return
    min_seq = stored_df.agg(F.zeroifnull(F.min("seq"))).scalar()
    upserts_df = ranked.rows.withColumn("seq", min_seq - F.col("seq"))
    if store.can_append() and not missing_columns:
        store.table.append(upserts_df)
    else:
        store.table.replace(
            deduplicate_store(
                stored_df.unionByName(upserts_df, allowMissingColumns=True)
            )
        )
