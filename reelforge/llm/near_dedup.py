"""Near-duplicate clustering with Order MinHash and banded alignment.

Two documents share an edge if the edit similarity of their word shingle sequences (one minus the
edit distance over the longer length) meets the threshold. Clusters are the connected components.

1. Documents that share a sketch entry are candidates. They are grouped by the entry's smallest id,
   so each document is shuffled once per group and candidate pairs are never materialised as rows.
2. Groups are split into cells of bounded size, and each cell is aligned in one task. This fully
   resolves small groups and connects large sets of duplicates in linear time.
3. In a large group, candidates in different clusters may not have been compared. An exact filter
   prunes most of them because too few of their shingles occur in any other cluster: they only share
   a passage. The rest are compared in tiles. No candidate is skipped, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.alignment import TOLERANCE, find_spanning_edges
from reelforge.llm.order_minhash import OrderMinHash, hash_with_occurrence
from reelforge.llm.private_shingles import count_exclusive_shingles
from reelforge.llm.rows import (
    KEY_TYPE,
    document_key,
    select_documents,
    with_group_aggregates,
)
from reelforge.llm.tables import read_documents
from reelforge.llm.words import slice_text_batches
from reelforge.operators.components import find_connected_components
from reelforge.operators.joins import HotKeys, lookup_join
from reelforge.operators.lineage import Materialized, stage
from reelforge.operators.tasks import coalesce_for_row_count


@dataclass(frozen=True)
class NearDedupConfig:
    """Near-duplicate detection settings. The two cell limits only bound the work per task."""

    threshold: float = 0.8
    sketch: OrderMinHash = OrderMinHash()
    cell_documents: int = 256
    cell_shingles: int = 500_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, got {self.threshold}."
            )


def find_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``kept``.

    Case and whitespace are ignored. A text shorter than one shingle only matches texts with the same
    words; null and empty texts form one cluster. Long texts are aligned without truncation. Rows are
    deduplicated on id and text, and different texts with the same id share a cluster. A row with a
    null id cannot be linked, so it has no cluster and is kept. Extra columns are ignored, and empty
    input returns no rows.
    """
    return _flag_duplicates(docs, config).drop("key")


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return one full row for each document that :func:`find_near_duplicates` keeps."""
    return select_documents(docs, _flag_duplicates(docs, config).filter("kept"))


def _flag_duplicates(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    sketches = stage(_compute_sketches(docs, config))
    members = _find_candidate_groups(sketches, config)
    texts = _fetch_member_texts(
        docs.select(F.col("doc_id").cast("bigint"), "text"), members
    )

    clusters = find_connected_components(
        _find_duplicate_edges(_assign_cells(members.rows), texts.rows, config)
    )
    if n_large_group_rows := members.figures["n_crowded"]:
        large_groups_df = members.rows.filter("n_cells > 1").drop("n_cells")
        group_ops = _LargeGroupOps(
            HotKeys(large_groups_df, "group", n_rows=n_large_group_rows),
            n_large_group_rows,
        )
        unresolved = group_ops.contested(
            _with_cluster_label(large_groups_df, clusters.rows)
        )
        if unresolved.count:
            candidate_ids = _prune_candidates(unresolved, texts.rows, config)
            unresolved = group_ops.contested(
                unresolved.rows.join(candidate_ids, "doc_id", "semi")
            )
        if unresolved.count:
            extra_edges = _find_duplicate_edges(
                group_ops.in_tiles(unresolved.rows), texts.rows, config
            )
            clusters = find_connected_components(
                extra_edges.union(clusters.rows.select("node", "label"))
            )
    texts.release()
    members.release()

    min_ids_df = with_group_aggregates(
        clusters, "label", F.min("node").alias("smallest")
    )
    doc_keys_df = sketches.rows.select("key", "key.doc_id").distinct()
    labelled_df = _with_cluster_label(
        doc_keys_df, min_ids_df.selectExpr("node", "smallest AS label")
    )
    return labelled_df.selectExpr(
        "doc_id", "label AS class_id", "doc_id <=> label AS kept", "key"
    )


def _compute_sketches(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            doc_shingles = config.sketch.shingles(batch["text"])
            columns = [
                batch["key"],
                [len(shingles) for shingles in doc_shingles],
                config.sketch.sketches(doc_shingles),
            ]
            yield pa.record_batch(columns, ["key", "n_shingles", "entries"])

    schema = f"key {KEY_TYPE}, n_shingles bigint, entries array<bigint>"
    return docs.select(document_key(), "text").mapInArrow(sketch_batches, schema)


def _find_candidate_groups(
    sketches: Materialized, config: NearDedupConfig
) -> Materialized:
    """Return ``group``, ``doc_id``, ``load`` (a fraction of one cell) and the group's ``n_cells``."""
    load = F.greatest(
        F.col("n_shingles") / config.cell_shingles, F.lit(1 / config.cell_documents)
    )
    entries_df = sketches.rows.filter("key.doc_id IS NOT NULL").select(
        "key.doc_id",
        F.least(load, F.lit(0.5)).alias("load"),
        F.explode("entries").alias("entry"),
    )
    id_ranges_df = entries_df.groupBy("entry").agg(
        F.min("doc_id").alias("group"), F.max("doc_id").alias("last")
    )
    shared_entries_df = id_ranges_df.filter("group != last").drop("last")
    hot_entries = HotKeys(
        entries_df, "entry", n_rows=sketches.count * config.sketch.n_entries
    )
    joined_df = lookup_join(
        entries_df, shared_entries_df, "entry", "inner", hot_keys=hot_entries
    )
    deduplicated_df = joined_df.groupBy("group", "doc_id").agg(
        F.max("load").alias("load")
    )
    members = stage(coalesce_for_row_count(deduplicated_df, sketches.count))
    cell_counts_df = with_group_aggregates(
        members, "group", F.ceil(F.sum("load")).alias("n_cells")
    )
    return stage(
        coalesce_for_row_count(cell_counts_df, members.count),
        n_crowded="count_if(n_cells > 1)",
    )


def _fetch_member_texts(texts: DataFrame, members: Materialized) -> Materialized:
    member_ids = members.rows.select("doc_id")
    return stage(
        lookup_join(
            texts, member_ids, "doc_id", "semi", lookup_bytes=members.n_bytes
        ).distinct()
    )


def _with_cluster_label(df: DataFrame, clusters: DataFrame) -> DataFrame:
    labels = clusters.withColumnRenamed("node", "doc_id")
    return df.join(labels, "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id")
    )


def _hash_bucket(n_buckets: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "group", "doc_id"), n_buckets)


def _assign_cells(members: DataFrame) -> DataFrame:
    """Assign members to cells. Members of large groups get two, so that edges connect across cells."""
    n_cells = F.col("n_cells")
    hashed_cells = F.array_distinct(
        F.array(_hash_bucket(2 * n_cells, 0), _hash_bucket(2 * n_cells, 1))
    )
    cells = F.when(n_cells > 1, hashed_cells).otherwise(F.array(F.lit(0)))
    label = F.col("doc_id").alias("label")
    return members.select("group", F.explode(cells).alias("cell"), "doc_id", label)


def _find_duplicate_edges(
    assignments: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Align texts per ``group`` and ``cell``, and return the label pairs ``a``, ``b`` to merge."""

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        shingles = config.sketch.shingles(cell["text"].combine_chunks())
        edges = find_spanning_edges(
            shingles, cell["label"].to_numpy(), config.threshold
        )
        return pa.table(list(np.array([*edges], np.int64).reshape(-1, 2).T), ["a", "b"])

    # Build the hash table on the narrow side to avoid sorting the texts in a sort-merge join.
    cells = (
        assignments.hint("shuffle_hash").join(texts, "doc_id").groupBy("group", "cell")
    )
    return cells.applyInArrow(find_cell_edges, "a bigint, b bigint")


@dataclass(frozen=True)
class _LargeGroupOps:
    """Skew-aware operations on groups that span multiple cells, any of which may be a hot key."""

    hot_groups: HotKeys
    n_members: int

    def contested(self, members: DataFrame) -> Materialized:
        """Return the members of groups that contain more than one cluster."""
        group_flags_df = members.groupBy("group").agg(
            F.expr("min(label) != max(label) AS is_mixed")
        )
        mixed_groups_df = lookup_join(
            members,
            group_flags_df.filter("is_mixed"),
            "group",
            "semi",
            hot_keys=self.hot_groups,
        )
        return stage(coalesce_for_row_count(mixed_groups_df, self.n_members))

    def in_tiles(self, members: DataFrame) -> DataFrame:
        """Split each group into blocks and pair each with every block outside the largest cluster."""
        cluster_loads_df = members.groupBy("group", "label").agg(
            F.sum("load").alias("load")
        )
        layouts_df = cluster_loads_df.groupBy("group").agg(
            F.max_by("label", F.struct("load", "label")).alias("largest"),
            F.greatest(F.ceil(F.sum("load") - F.max("load")), F.lit(1)).alias(
                "n_outer"
            ),
            F.ceil(F.max("load")).alias("n_inner"),
        )
        layouts_df = stage(coalesce_for_row_count(layouts_df, self.n_members)).rows
        joined_df = lookup_join(members, layouts_df, "group", hot_keys=self.hot_groups)

        is_inner = F.expr("label = largest")
        n_outer = F.col("n_outer")
        n_inner = F.col("n_inner")
        block = F.when(is_inner, n_outer + _hash_bucket(n_inner)).otherwise(
            _hash_bucket(n_outer)
        )
        n_partners = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
        paired_df = joined_df.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
        )
        tile = F.greatest(block, "partner") * n_outer + F.least(block, "partner")
        return paired_df.select("group", tile.alias("cell"), "doc_id", "label")


def _prune_candidates(
    members: Materialized, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return the ids of members with few enough exclusive shingles to match another cluster.

    A shingle is counted as exclusive if it occurs in only one document, or in every document of one
    cluster and nowhere else.
    """
    labels_df = members.rows.select("doc_id", "label").distinct().hint("shuffle_hash")
    shingles = stage(
        _compute_shingles(labels_df.join(texts, "doc_id"), config),
        total="sum(size(shingles))",
    )
    n_shards = shingles.figures["total"] // config.cell_shingles + 1
    exclusive_counts = stage(
        coalesce_for_row_count(
            count_exclusive_shingles(shingles.rows, n_shards), members.count
        )
    )
    doc_counts_df = (
        exclusive_counts.rows.dropna()
        .groupBy("doc_id")
        .agg(F.sum("count").alias("n_own"))
    )
    common_counts_df = exclusive_counts.rows.filter("doc_id IS NULL").selectExpr(
        "label", "n_holders", "count AS n_common"
    )
    cluster_sizes_df = shingles.rows.groupBy("label").agg(
        F.count("*").alias("n_holders")
    )
    cluster_counts_df = cluster_sizes_df.join(common_counts_df, ["label", "n_holders"])

    lengths_df = shingles.rows.groupBy("doc_id").agg(
        F.min("label").alias("label"),
        F.sum(F.size("shingles")).alias("length"),
        F.count("*").alias("n_texts"),
    )
    hot_labels = HotKeys(shingles.rows, "label", n_rows=shingles.count)
    doc_stats_df = lookup_join(
        lengths_df.join(doc_counts_df, "doc_id", "left"),
        cluster_counts_df,
        "label",
        hot_keys=hot_labels,
    )
    max_similarity = F.expr("1 - (zeroifnull(n_own) + zeroifnull(n_common)) / length")
    # The counts cannot distinguish multiple texts with the same id, so such ids are never pruned.
    candidates_df = doc_stats_df.filter(
        (max_similarity >= config.threshold - TOLERANCE) | (F.col("n_texts") > 1)
    )
    candidate_ids = stage(
        coalesce_for_row_count(candidates_df.select("doc_id"), members.count)
    )
    shingles.release()
    return candidate_ids.rows


def _compute_shingles(labelled_df: DataFrame, config: NearDedupConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = [
                hash_with_occurrence(shingles).view(np.int64)
                for shingles in config.sketch.shingles(batch["text"])
            ]
            yield batch.select(["doc_id", "label"]).append_column(
                "shingles", pa.array(shingle_sets)
            )

    return labelled_df.mapInArrow(
        shingle_batches, "doc_id bigint, label bigint, shingles array<bigint>"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return find_near_duplicates(
        read_documents(spark, data_dir), NearDedupConfig(threshold)
    )
