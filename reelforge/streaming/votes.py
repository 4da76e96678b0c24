"""Track the latest votes per title from dated dump files that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.dates import parse_dump_date
from reelforge.operators.dedup import keep_highest
from reelforge.sources.arrivals import stream_lines
from reelforge.sources.delimited import parse_lines, get_rejected_lines_table
from reelforge.sources.saved import MergedTable, Workspace
from reelforge.sources.schemas import FEED_LAYOUTS
from reelforge.streaming.runner import run_available_batches

_VOTES_SCHEMA = (
    "tconst string, snapshot_date date, average_rating double, num_votes bigint"
)


def _get_latest_votes(votes: DataFrame) -> DataFrame:
    return keep_highest(
        votes, ["tconst"], ["snapshot_date", "num_votes", "average_rating"]
    )


def vote_files_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of each title's votes from the latest dump that contains it.

    The snapshot date comes from the file name, so a late-arriving file cannot overwrite newer data.
    """
    workspace = Workspace(spark, output_dir)
    votes_table = MergedTable(
        workspace.table("current_votes", _VOTES_SCHEMA), _get_latest_votes
    )
    rejected_table = get_rejected_lines_table(workspace, "streamed_votes")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch_df, FEED_LAYOUTS["votes"])
        rejected_table.append(parsed.rejected, once=f"batch-{batch_id}")
        votes = parsed.accepted.filter(F.col("tconst").isNotNull()).select(
            "tconst",
            parse_dump_date("file_path").alias("snapshot_date"),
            "average_rating",
            "num_votes",
        )
        votes_table.merge(votes)

    lines = stream_lines(spark, data_dir, "votes", files_per_batch)
    dated_lines = lines.filter(parse_dump_date("file_path").isNotNull())
    run_available_batches(dated_lines, workspace, "vote_files_stream", merge_batch)
    return votes_table.read()
