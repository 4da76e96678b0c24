"""The metadata store, which caches lookup results per title, and its maintenance jobs.

Rows in the ``enrich_store`` table are ordered by ``seq``. A key may have duplicate rows;
the one with the lowest ``seq`` takes precedence.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.counting import value_counts
from reelforge.operators.dedup import keep_lowest
from reelforge.operators.joins import lookup_join
from reelforge.operators.lineage import checkpoint
from reelforge.operators.ranking import with_rank
from reelforge.plans.catalog import catalog_media_kind, read_catalog
from reelforge.plans.defaults import RUN_DATE
from reelforge.sources.saved import Workspace, read_folders
from reelforge.sources.schemas import TABLE_SCHEMAS, to_ddl
from reelforge.sources.tables import has_table, read_table, get_stored_columns

log = logging.getLogger(__name__)

METADATA_COLUMNS = (
    "date_release",
    "popularity",
    "original_language",
    "overview",
    "poster_path",
)
STORE_COLUMNS = ("tconst", "media_kind", *METADATA_COLUMNS, "date_fetched")
STORE_SCHEMA = to_ddl(
    {name: TABLE_SCHEMAS["enrich_store"][name] for name in STORE_COLUMNS}
)

# TTLs: about 1,000 years to effectively disable expiry, and the age limit for periodic refetches.
NEVER_STALE_DAYS = 365_999
REFETCH_AFTER_DAYS = 22

# Which rows a run may refetch regardless of age. "undated" includes all misses.
REDO_MODES = ("nothing", "misses", "undated")

# Once the store reaches this many appended batches, the next run compacts it.
MAX_STORE_FOLDERS = 64


@dataclass(frozen=True)
class EvictionPolicy:
    """Rules for which store rows are evicted and must be refetched.

    A row is evicted if it has no fetch date, was fetched on or before ``cutoff``, or matches
    ``redo``: ``misses`` (no metadata) or ``undated`` (no release date). If ``only_keys`` is set,
    eviction is limited to those keys.
    """

    cutoff: date | None = None
    redo: str = "nothing"
    only_keys: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.redo not in REDO_MODES:
            raise ValueError(
                f"Cannot redo {self.redo!r}; expected one of {', '.join(REDO_MODES)}."
            )

    @classmethod
    def by_age(
        cls,
        run_date: date,
        max_age_days: int = NEVER_STALE_DAYS,
        redo_undated: bool = False,
    ) -> EvictionPolicy:
        return cls(
            run_date - timedelta(days=max_age_days),
            "undated" if redo_undated else "nothing",
        )

    def is_final(self) -> Column:
        """Return a predicate for rows that the ``redo`` mode does not evict."""
        if self.redo == "undated":
            return F.col("date_release").isNotNull()
        return has_metadata() if self.redo == "misses" else F.lit(True)

    def is_fresh(self) -> Column:
        date_fetched = F.col("date_fetched")
        after_cutoff = (
            F.lit(True)
            if self.cutoff is None
            else date_fetched > self.cutoff.isoformat()
        )
        return date_fetched.isNotNull() & after_cutoff

    def keeps(self) -> Column:
        is_valid = self.is_final() & self.is_fresh()
        if self.only_keys is None:
            return is_valid
        return is_valid | ~F.col("tconst").isin(*self.only_keys)


def has_metadata() -> Column:
    """Return a predicate for store rows that are hits. In a miss, every metadata column is null."""
    return F.greatest(*(F.col(name).isNotNull() for name in METADATA_COLUMNS))


def deduplicate_store(store: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``seq`` for each key."""
    return keep_lowest(store, ["tconst"], ["seq"])


def read_deduplicated_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_store(read_table(spark, data_dir, "enrich_store")).select(
        *STORE_COLUMNS
    )


def read_valid_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated store rows that have a fetch date and therefore need no lookup."""
    return read_deduplicated_store(spark, data_dir).filter(EvictionPolicy().keeps())


@dataclass(frozen=True)
class StoreContents:
    """The contents of a store after eviction. ``keys`` is cheaper to read than ``rows``."""

    rows: DataFrame
    keys: DataFrame
    n_kept: int
    last_seq: int
    needs_rewrite: bool


class MetadataStore:
    """A workspace's metadata store. Until first saved, it reads from ``data_dir`` or is empty."""

    def __init__(self, workspace: Workspace, data_dir: str | None = None):
        self.table = workspace.table("enrich_store")
        self._data_dir = data_dir

    def read(self) -> DataFrame:
        spark = self.table.spark
        if self.table.exists():
            return self.table.read()
        if self._data_dir is not None and has_table(
            spark, self._data_dir, "enrich_store"
        ):
            df = read_table(spark, self._data_dir, "enrich_store")
            stored_columns = get_stored_columns(spark, self._data_dir, "enrich_store")
            return df if "release_date" in stored_columns else df.drop("release_date")
        return read_folders(spark, [], f"seq bigint, {STORE_SCHEMA}")

    def can_append(self) -> bool:
        """Return whether the store has been saved and is not yet due for compaction."""
        return 0 < len(self.table.folders()) < MAX_STORE_FOLDERS

    def kept(self, eviction: EvictionPolicy) -> DataFrame:
        """Return the deduplicated rows that the eviction policy retains."""
        return deduplicate_store(self.read()).filter(eviction.keeps())

    def take_stock(self, eviction: EvictionPolicy) -> StoreContents:
        """Apply an eviction policy without saving. Scans only keys and dates, not the metadata."""
        grouped = self.read().groupBy("tconst")
        key_stats = checkpoint(
            grouped.agg(
                F.min_by(eviction.keeps(), "seq").alias("is_kept"),
                F.count("*").alias("n_rows"),
                F.max("seq").alias("seq"),
            ),
            n_kept="count_if(is_kept)",
            n_rows="zeroifnull(sum(n_rows))",
            last_seq="zeroifnull(max(seq))",
        )
        n_kept, n_rows, last_seq = (
            key_stats.figures[name] for name in ("n_kept", "n_rows", "last_seq")
        )
        needs_rewrite = n_kept < n_rows or not self.can_append()
        return StoreContents(
            self.kept(eviction),
            key_stats.rows.filter("is_kept"),
            n_kept,
            last_seq,
            needs_rewrite,
        )


def classify_for_eviction(store: DataFrame, eviction: EvictionPolicy) -> DataFrame:
    """Label each row ``duplicate``, ``undated``, ``stale`` or ``kept``, whichever applies first."""
    # Join on the unique seq instead of tconst to avoid skew from heavily duplicated keys.
    first_seqs = store.groupBy("tconst").agg(
        F.min("seq").alias("seq"), F.lit(True).alias("is_first")
    )
    eviction_status = (
        F.when(F.col("is_first").isNull(), "duplicate")
        .when(~eviction.is_final(), "undated")
        .when(~eviction.is_fresh(), "stale")
        .otherwise("kept")
    )
    flagged = store.join(first_seqs.drop("tconst"), "seq", "left")
    return flagged.select("seq", "tconst", eviction_status.alias("verdict"))


def store_evict(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    max_age_days: int = REFETCH_AFTER_DAYS,
    redo_undated: bool = True,
) -> DataFrame:
    """Dry-run a refetch: report whether each store row would be evicted, and why."""
    eviction = EvictionPolicy.by_age(run_date, max_age_days, redo_undated)
    return classify_for_eviction(read_table(spark, data_dir, "enrich_store"), eviction)


def store_drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated store without misses, so they are retried. Undated hits are kept."""
    return read_deduplicated_store(spark, data_dir).filter(has_metadata())


def store_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all store rows by descending popularity."""
    columns = ("tconst", "media_kind", "popularity")
    store = read_table(spark, data_dir, "enrich_store").select("seq", *columns)
    ranked = with_rank(store, [F.desc_nulls_last("popularity"), "seq"]).rows
    return ranked.select("seq", "rank_no", *columns)


def store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count store rows per media kind, with the overall row count and release date range."""
    kind_counts = value_counts(
        read_table(spark, data_dir, "enrich_store"),
        "media_kind",
        F.min("date_release").alias("earliest"),
        F.max("date_release").alias("latest"),
    )
    overall_stats = kind_counts.agg(
        F.struct(
            F.sum("n_rows").alias("total_rows"),
            F.min("earliest").alias("earliest_release"),
            F.max("latest").alias("latest_release"),
        )
    )
    return kind_counts.withColumn("whole", overall_stats.scalar()).select(
        "media_kind", "n_rows", F.col("rank_no").cast("int"), "whole.*"
    )


def repair_media_kinds(store: DataFrame, catalog: DataFrame) -> DataFrame:
    """Overwrite ``media_kind`` with the catalog's value, or null for titles not in the catalog."""
    catalog_kinds = catalog.select("tconst", catalog_media_kind().alias("media_kind"))
    return lookup_join(store.drop("media_kind"), catalog_kinds, "tconst").select(
        *store.columns
    )


def migrate_legacy_rows(store: DataFrame) -> DataFrame:
    """Migrate rows from the legacy movie-only schema to the current schema."""
    if "release_date" not in store.columns:
        return store
    backfilled = store.withColumn(
        "date_release", F.coalesce("date_release", "release_date")
    )
    return backfilled.fillna("movie", ["media_kind"]).drop("release_date")


def _save_corrected(
    workspace: Workspace, store: MetadataStore, corrected: DataFrame, column: str
) -> DataFrame:
    """Overwrite the store and save a report of row counts per value of the corrected column."""
    store.table.replace(corrected)
    saved = store.read()
    counts = saved.groupBy(column).agg(F.count("*").alias("n_rows"))
    sorted_counts = counts.orderBy(F.desc("n_rows"), F.asc_nulls_last(column))
    workspace.save(f"reports/rows_per_{column}", sorted_counts)
    return saved


def store_repair_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the store with media kinds from the catalog, and report row counts per kind.

    The lookup prefers movie results, so it misclassifies some mini-series as movies.
    """
    workspace = Workspace(spark, output_dir)
    store = MetadataStore(workspace, data_dir)
    repaired = repair_media_kinds(store.read(), read_catalog(spark, data_dir))
    return _save_corrected(workspace, store, repaired, "media_kind")


def store_migrate_legacy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the store in the current schema, and report row counts per release date."""
    workspace = Workspace(spark, output_dir)
    store = MetadataStore(workspace, data_dir)
    return _save_corrected(
        workspace, store, migrate_legacy_rows(store.read()), "date_release"
    )
