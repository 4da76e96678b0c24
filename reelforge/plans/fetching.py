"""Fetch pending titles from the metadata service and persist the raw responses."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.replies import is_usable
from reelforge.plans.catalog import read_catalog
from reelforge.plans.replies import (
    EMPTY_STRUCT_TYPE,
    classify_responses,
    get_live_responses_table,
)
from reelforge.plans.store import EvictionPolicy, MetadataStore
from reelforge.plans.worklist import BATCH_SIZE, BatchedWorklist, Candidates
from reelforge.sources.saved import BatchAppender, Workspace
from reelforge.sources.schemas import TABLE_SCHEMAS
from reelforge.sources.service import (
    CALL_SCHEMA,
    URL_ENV_VAR,
    HttpLookup,
    Lookup,
    call_service,
    build_request_paths,
)

log = logging.getLogger(__name__)

# Maximum concurrent requests; the service rate-limits clients that send many more.
LIVE_CONCURRENCY = 4

# Offset live response IDs to avoid collisions with the IDs in delivered response data.
_LIVE_ID_OFFSET = 2**62


def resolve_pending(
    spark: SparkSession,
    data_dir: str,
    lookup: Lookup,
    output_dir: str | None = None,
    concurrency: int | None = None,
    force: bool = False,
    batch_size: int = 100_000,
) -> DataFrame:
    """Call ``lookup`` once for every pending catalog title and save the raw responses in batches.

    A call that raises produces a row with a null status and body. Keys that already have a saved
    row are skipped unless ``force`` is set, so a rerun only looks up new keys.
    """
    workspace = Workspace(spark, output_dir)
    resolved_table = workspace.table("resolved_keys", CALL_SCHEMA)
    stored_keys = (
        MetadataStore(workspace, data_dir).kept(EvictionPolicy()).select("tconst")
    )
    candidates = Candidates.from_catalog(read_catalog(spark, data_dir))
    excluded_keys = (
        stored_keys
        if force
        else stored_keys.union(resolved_table.read().select("tconst"))
    )
    worklist = BatchedWorklist(candidates.worklist(excluded_keys, None, batch_size))
    appender = BatchAppender(resolved_table)
    for batch_no in worklist.numbers:
        write_batch = (
            resolved_table.replace if force and batch_no == 1 else appender.append
        )
        write_batch(call_service(worklist.batch(batch_no), lookup, concurrency))
    return resolved_table.read().join(candidates.pending(stored_keys), "tconst", "semi")


class LiveResponseFetcher:
    """Fetches responses for a batch of keys from the service and persists them before use."""

    def __init__(
        self, workspace: Workspace, lookup: Lookup, concurrency: int = LIVE_CONCURRENCY
    ):
        responses_table = get_live_responses_table(workspace.spark, workspace.folder)
        self._appender = BatchAppender(responses_table)
        self._lookup = lookup
        self._concurrency = concurrency
        self._last_id = _get_max_reply_id(responses_table.read(), _LIVE_ID_OFFSET)

    def __call__(self, keys: DataFrame) -> DataFrame:
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        responses = call_service(keys, self._lookup, self._concurrency).withColumns(
            {
                "reply_id": F.monotonically_increasing_id() + self._last_id + 1,
                "fetched_at": F.lit(now).cast("timestamp_ntz"),
            }
        )
        saved_responses = self._appender.append(
            responses.select(*TABLE_SCHEMAS["lookup_responses"])
        ).rows
        self._last_id = _get_max_reply_id(saved_responses, self._last_id)
        return saved_responses


def _get_max_reply_id(responses: DataFrame, default: int) -> int:
    return responses.agg(F.max("reply_id")).first()[0] or default


def live_lookup_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
    batch_size: int = BATCH_SIZE,
    concurrency: int = LIVE_CONCURRENCY,
    lookup: Lookup | None = None,
) -> DataFrame:
    """Fetch all pending titles from the service, most-voted first, and persist the responses.

    Titles with a valid response from an earlier fetch are skipped. The service URL and credential
    come from ``REELFORGE_LOOKUP_URL`` and ``REELFORGE_LOOKUP_KEY``. Without them this is a dry run
    that persists no responses. Returns each request with its ``outcome``: movie, tv, miss, error
    or, in a dry run, not_sent.
    """
    workspace = Workspace(spark, output_dir)
    responses_table = get_live_responses_table(spark, workspace.folder)
    previous_responses = responses_table.read()
    fetched_keys = previous_responses.filter(is_usable()).select("tconst").distinct()
    stored_keys = (
        MetadataStore(workspace, data_dir).kept(EvictionPolicy()).select("tconst")
    )
    candidates = Candidates.from_catalog(read_catalog(spark, data_dir))
    worklist = BatchedWorklist(
        candidates.worklist(stored_keys.union(fetched_keys), limit, batch_size)
    )

    lookup = lookup or HttpLookup.from_environment()
    if lookup is None:
        log.warning(
            "%s is not set: %d requests are not sent", URL_ENV_VAR, worklist.count
        )
    else:
        fetcher = LiveResponseFetcher(workspace, lookup, concurrency)
        for batch_no in worklist.numbers:
            fetcher(worklist.batch(batch_no))

    new_responses = classify_responses(
        responses_table.read().join(previous_responses, "reply_id", "anti"),
        EMPTY_STRUCT_TYPE,
    )
    return (
        build_request_paths(worklist.rows)
        .join(
            new_responses.select("tconst", "http_status", "outcome"), "tconst", "left"
        )
        .fillna("not_sent", ["outcome"])
    )
