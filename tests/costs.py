"""Measure the shuffle cost of Spark jobs from their task metrics."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Total shuffle rows and bytes written, and the maximum shuffle rows read by any task."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_rows_in_a_task: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics for the jobs run in the ``with`` block, populated on exit."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    jobs = map(context.statusTracker().getJobInfo, job_ids)
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = jvm_context.statusStore().taskList(stage_id, 0, 100_000).iterator()
        while tasks.hasNext():
            metrics_option = tasks.next().taskMetrics()
            if metrics_option.isDefined():
                task_metrics = metrics_option.get()
                shuffle_write = task_metrics.shuffleWriteMetrics()
                shuffle_read = task_metrics.shuffleReadMetrics()
                metrics.shuffled_rows += shuffle_write.recordsWritten()
                metrics.shuffled_bytes += shuffle_write.bytesWritten()
                metrics.most_rows_in_a_task = max(
                    metrics.most_rows_in_a_task, shuffle_read.recordsRead()
                )
    assert metrics.shuffled_rows, "No shuffle was seen, so any bound would hold."
