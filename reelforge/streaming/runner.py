"""Run a streaming query incrementally over the data that arrived since its last run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelforge.sources.saved import Workspace


def run_available_batches(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each available micro-batch and its ID, then stop.

    The checkpoint is stored in the workspace, so the next run resumes from it. After a crash
    Spark replays the last batch, so ``process_batch`` must be idempotent.
    """
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", workspace.path(f"progress/{name}"))
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
