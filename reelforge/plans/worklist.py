"""Build prioritized worklists of titles to look up."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.replies import is_usable
from reelforge.operators.counting import union_all
from reelforge.operators.lineage import row_size_sql
from reelforge.operators.ranking import (
    SortOrder,
    top_n,
    filter_rank_range,
    top_per_group,
    with_batch_no,
)
from reelforge.plans.catalog import read_catalog
from reelforge.plans.replies import read_responses
from reelforge.plans.store import read_valid_store_rows
from reelforge.sources.files import create_scratch_folder
from reelforge.sources.tables import read_table

# Number of titles to look up per run, and per batch. Results are saved after each batch.
LOOKUPS_PER_RUN = 200
BATCH_SIZE = 100

# Number of batches per partition directory of a staged worklist.
_BATCHES_PER_FOLDER = 100


@dataclass(frozen=True)
class Candidates:
    """Candidate titles for enrichment: rows with a ``tconst`` column, and their priority order.

    Duplicate keys keep their first row. Set ``unique`` to skip deduplication if there are none.
    """

    rows: DataFrame
    order: SortOrder = ("tconst",)
    unique: bool = False

    def __post_init__(self) -> None:
        if not isinstance(self.rows, DataFrame):
            raise TypeError(
                f"Candidates must be a DataFrame, got {type(self.rows).__name__}."
            )
        if "tconst" not in self.rows.columns:
            raise ValueError("Candidates need a tconst column.")

    @classmethod
    def from_catalog(cls, catalog: DataFrame, reverse: bool = False) -> Candidates:
        """Order catalog titles by descending vote count, or ascending if ``reverse`` is set."""
        vote_order = (
            F.asc_nulls_last("num_votes") if reverse else F.desc_nulls_last("num_votes")
        )
        return cls(catalog.select("tconst", "num_votes"), (vote_order, "tconst"))

    @classmethod
    def from_recs(cls, recs: DataFrame, reverse: bool = False) -> Candidates:
        """Order recommendations by ``seq``, or by ascending rating if ``reverse`` is set."""
        return cls(recs, (F.asc_nulls_last("rating"), "seq") if reverse else ("seq",))

    def pending(self, store_rows: DataFrame) -> DataFrame:
        """Return the first row for each key not in ``store_rows``.

        Null keys are treated as a single key that is always pending.
        """
        df = self.rows
        if not self.unique:
            df = top_per_group(df, ["tconst"], self.order, 1).drop("rank_no")
        return df.join(store_rows.select("tconst"), "tconst", "anti")

    def worklist(
        self, store_rows: DataFrame, limit: int | None, batch_size: int
    ) -> DataFrame:
        """Return the first ``limit`` pending rows (all if ``None``) with rank and batch numbers."""
        return with_batch_no(
            top_n(self.pending(store_rows), self.order, limit), batch_size
        )


class BatchedWorklist:
    """A worklist staged as partitioned Parquet, so that reading one batch avoids a full scan."""

    def __init__(self, worklist: DataFrame):
        self._spark = worklist.sparkSession
        self._schema = worklist.schema
        self._path = f"{create_scratch_folder(self._spark)}/batches"
        metrics = {
            "count": "count(*)",
            "n_bytes": f"sum({row_size_sql(worklist)})",
            "last": "max(batch_no)",
        }
        observation = Observation()
        observed = worklist.observe(
            observation, *(F.expr(sql).alias(name) for name, sql in metrics.items())
        )
        with_partition_key = observed.withColumn(
            "lot", F.expr(f"batch_no div {_BATCHES_PER_FOLDER}")
        )
        with_partition_key.write.partitionBy("lot").parquet(self._path)
        self.count, self.n_bytes, self.n_batches = (
            observation.get[name] or 0 for name in metrics
        )

    @property
    def numbers(self) -> range:
        return range(1, self.n_batches + 1)

    @property
    def rows(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._path).drop("lot")

    def batch(self, batch_no: int) -> DataFrame:
        partition_path = f"{self._path}/lot={batch_no // _BATCHES_PER_FOLDER}"
        return (
            self._spark.read.schema(self._schema)
            .parquet(partition_path)
            .filter(F.col("batch_no") == batch_no)
        )


def fetch_worklist(
    spark: SparkSession,
    data_dir: str,
    limit: int = LOOKUPS_PER_RUN,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return the next catalog titles to look up, most-voted first, split into batches.

    A title is pending unless it is in the store with a fetch date. Ties go to the lowest key.
    """
    candidates = Candidates.from_catalog(read_catalog(spark, data_dir))
    worklist = candidates.worklist(
        read_valid_store_rows(spark, data_dir), limit, batch_size
    )
    return worklist.select("rank_no", "tconst", "num_votes", "batch_no")


def fetch_backlog_reversed(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    first_rank: int = 1,
    last_rank: int | None = None,
) -> DataFrame:
    """Return pending catalog titles in batches, least-voted first, optionally in a rank range."""
    candidates = Candidates.from_catalog(read_catalog(spark, data_dir), reverse=True)
    backlog = candidates.worklist(
        read_valid_store_rows(spark, data_dir), last_rank, batch_size
    )
    return filter_rank_range(backlog, first_rank).select(
        "rank_no", "tconst", "num_votes", "batch_no"
    )


def recs_worklist_reversed(
    spark: SparkSession,
    data_dir: str,
    limit: int = LOOKUPS_PER_RUN,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return the next recommended titles to look up, lowest predicted rating first."""
    candidates = Candidates.from_recs(read_table(spark, data_dir, "recs"), reverse=True)
    worklist = candidates.worklist(
        read_valid_store_rows(spark, data_dir), limit, batch_size
    )
    return worklist.select("rank_no", "seq", "tconst", "rating", "batch_no")


def fetch_progress(
    spark: SparkSession,
    data_dir: str,
    limit: int = LOOKUPS_PER_RUN,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Report enrichment progress and the next run's workload for each candidate source.

    ``percent_stored`` divides all valid store rows by one source's row count, so it can exceed 100.
    """
    store_rows = read_valid_store_rows(spark, data_dir)
    sources = [
        (
            "catalog",
            Candidates.from_catalog(read_catalog(spark, data_dir)),
            "num_votes",
        ),
        ("recs", Candidates.from_recs(read_table(spark, data_dir, "recs")), "rating"),
    ]
    progress = union_all(
        candidates.worklist(store_rows, limit, batch_size)
        .agg(
            F.count("*").alias("n_to_fetch"),
            F.zeroifnull(F.max("batch_no")).alias("n_batches"),
            F.max(priority_col).cast("double").alias("max_priority"),
        )
        .withColumn("candidate_source", F.lit(source))
        .withColumn("n_candidates", candidates.rows.agg(F.count("*")).scalar())
        for source, candidates, priority_col in sources
    ).withColumn("n_stored", store_rows.agg(F.count("*")).scalar())
    percent = F.bround(F.try_divide(100 * F.col("n_stored"), "n_candidates")).cast(
        "bigint"
    )
    return progress.select(
        "candidate_source",
        "n_candidates",
        "n_stored",
        percent.alias("percent_stored"),
        "n_to_fetch",
        "n_batches",
        "max_priority",
    )


def stuck_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending catalog titles whose lookups have all failed, with the latest failure.

    A failed title stays pending, so one with many votes occupies a slot in every run's worklist.
    """
    last_attempt = F.max(F.struct("fetched_at", "reply_id", "http_status"))
    attempt_stats = (
        read_responses(spark, data_dir)
        .select(
            "tconst",
            "fetched_at",
            "reply_id",
            "http_status",
            is_usable().alias("is_usable"),
        )
        .distinct()
        .groupBy("tconst")
        .agg(
            F.bool_or("is_usable").alias("answered"),
            F.count("*").alias("n_tries"),
            F.to_date(last_attempt["fetched_at"]).alias("last_tried"),
            last_attempt["http_status"].alias("last_status"),
        )
    )
    candidates = Candidates.from_catalog(read_catalog(spark, data_dir))
    failures = attempt_stats.filter(~F.col("answered")).drop("answered")
    return candidates.pending(read_valid_store_rows(spark, data_dir)).join(
        failures, "tconst"
    )
