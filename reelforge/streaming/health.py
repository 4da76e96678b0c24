"""Monitor the health of the metadata service from its responses.

A response can be redelivered at any time, so no watermark could safely expire its ID. IDs are
therefore tracked as bitmaps in a Parquet table instead of in the streaming state store: each row
covers 64 consecutive IDs within one hour, using one bit per ID. Setting a bit is idempotent, which
deduplicates both redelivered responses and replayed micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.dedup import keep_highest
from reelforge.operators.lineage import checkpoint
from reelforge.plans.replies import EMPTY_STRUCT_TYPE, classify_responses
from reelforge.sources.arrivals import stream_table
from reelforge.sources.saved import MergedTable, Workspace
from reelforge.streaming.runner import run_available_batches

# Maps each hourly metric to the SQL predicate for the responses it counts.
COUNT_CONDITIONS = {
    "n_replies": "true",
    "n_movie": "outcome = 'movie'",
    "n_tv": "outcome = 'tv'",
    "n_miss": "outcome = 'miss'",
    "n_error": "outcome = 'error'",
    "n_throttled": "http_status = 429",
}

_HOUR_KEYS = ["fetch_date", "fetch_hour"]
_HOURLY_SCHEMA = "fetch_date date, fetch_hour int, " + ", ".join(
    f"{n} bigint" for n in COUNT_CONDITIONS
)
_BITMAP_SCHEMA = f"id_range bigint, {_HOURLY_SCHEMA}"


def _build_bitmap_entries(responses_df: DataFrame) -> DataFrame:
    bitmask = "shiftleft(1L, int(reply_id & 63))"
    return classify_responses(responses_df, EMPTY_STRUCT_TYPE).selectExpr(
        "shiftright(reply_id, 6) AS id_range",
        "to_date(fetched_at) AS fetch_date",
        "hour(fetched_at) AS fetch_hour",
        *(
            f"if({condition}, {bitmask}, 0) AS {name}"
            for name, condition in COUNT_CONDITIONS.items()
        ),
    )


def _merge_bitmaps(entries: DataFrame) -> DataFrame:
    return entries.groupBy("id_range", *_HOUR_KEYS).agg(
        *(F.bit_or(name).alias(name) for name in COUNT_CONDITIONS)
    )


def _count_bitmaps_by_hour(bitmaps_df: DataFrame) -> DataFrame:
    return bitmaps_df.groupBy(*_HOUR_KEYS).agg(
        *(F.sum(F.bit_count(name)).alias(name) for name in COUNT_CONDITIONS)
    )


def _get_latest_hourly_counts(hours: DataFrame) -> DataFrame:
    return keep_highest(hours, _HOUR_KEYS, ["n_replies"])


def lookup_health_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly counts of hits, misses, errors and throttled requests as responses arrive.

    Redelivered responses are counted only once. Each micro-batch recomputes only the date range
    it covers.
    """
    workspace = Workspace(spark, output_dir)
    bitmap_table = MergedTable(
        workspace.table("reply_ledger", _BITMAP_SCHEMA), _merge_bitmaps
    )
    hourly_table = MergedTable(
        workspace.table("lookup_health", _HOURLY_SCHEMA), _get_latest_hourly_counts
    )

    def process_batch(entries: DataFrame, _: int) -> None:
        batch = checkpoint(
            _merge_bitmaps(entries), first="min(fetch_date)", last="max(fetch_date)"
        )
        if batch.count:
            bitmap_table.merge(batch.rows)
            in_date_range = F.col("fetch_date").between(
                batch.figures["first"], batch.figures["last"]
            )
            hourly_table.merge(
                _count_bitmaps_by_hour(bitmap_table.read().filter(in_date_range))
            )

    responses_df = stream_table(spark, data_dir, "lookup_responses", files_per_batch)
    run_available_batches(
        _build_bitmap_entries(responses_df),
        workspace,
        "lookup_health_stream",
        process_batch,
    )
    return hourly_table.read()
