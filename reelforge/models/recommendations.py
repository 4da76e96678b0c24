"""Top-k recommendation of unseen titles without scoring every user-item pair.

Items are clustered into cells, each with a centroid and a radius. The few cells with the
highest-scoring centroids are probed first, which sets a score threshold per user. An item's score
exceeds its centroid's by at most the radius times the norm of the user vector, so cells whose
upper bound is below the threshold are pruned. The results are exact for each user's vector.

Each task holds a block of users and a whole shard of cells, and probes the cells in memory. A user
is therefore shuffled once per shard, regardless of how many cells are probed.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import title_key
from reelforge.models.clustering import fit_clusters
from reelforge.models.evaluation import is_held_out_rating
from reelforge.models.factors import RANK, FactorModel
from reelforge.operators.joins import lookup_join
from reelforge.operators.lineage import Materialized, checkpoint, stage
from reelforge.operators.ranking import top_per_group, with_rank
from reelforge.operators.tasks import register_module_by_value
from reelforge.plans.dense import prune, read_linked
from reelforge.plans.ratings import MIN_RATINGS, restore_catalog_ids
from reelforge.sources.saved import Workspace
from reelforge.sources.tables import read_table

register_module_by_value(__name__)

_INITIAL_PROBE_CELLS = 3

# Approximate number of users and items per task.
_USERS_PER_BLOCK = 16_384
_ITEMS_PER_SHARD = 500_000

# Maximum number of users, and approximate number of items from one cell, scored at a time.
_USERS_PER_TILE = 4096
_ITEMS_PER_TILE = 1024


def recommend(
    model: FactorModel, train_df: DataFrame, top: int, n_cells: int | None = None
) -> DataFrame:
    """Return each user's ``top`` items not in ``train_df``, with ``predicted`` and ``rank_no``.

    ``n_cells`` defaults to the square root of the item count. It affects cost but not the result.
    """
    # Append the item bias as the last component so that scoring is a single dot product.
    users = stage(
        model.users.selectExpr("user_id", "bias", "array_append(vector, 1D) AS taste")
    )
    vectors_df = model.items.selectExpr(
        f"{model.item} AS item", "array_append(vector, bias) AS point"
    )
    items_df, n_shards = _index_items(stage(vectors_df), n_cells)
    rated_df = train_df.selectExpr("user_id", f"{model.item} AS item")
    if n_shards > 1:
        rated_df = lookup_join(
            rated_df, items_df.select("item", "shelf"), "item", "inner"
        )
    else:
        rated_df = rated_df.withColumn("shelf", F.lit(0))
    seen_df = rated_df.groupBy("user_id", "shelf").agg(
        F.collect_set("item").alias("seen")
    )

    n_cores = train_df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_cores, math.ceil(users.count / _USERS_PER_BLOCK))
    replicated_users_df = (
        users.rows.withColumn(
            "shelf", F.explode(F.expr(f"sequence(0, {n_shards - 1})"))
        )
        .join(seen_df, ["user_id", "shelf"], "left")
        .withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(n_blocks)))
    )
    replicated_items_df = items_df.withColumn(
        "block", F.explode(F.expr(f"sequence(0, {n_blocks - 1})"))
    )
    user_blocks, item_shards = (
        df.withColumn("task", F.expr(f"int(block * {n_shards} + shelf)"))
        .repartition(n_blocks * n_shards, "task")
        .groupBy("task")
        for df in (replicated_users_df, replicated_items_df)
    )

    def score_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _find_top_items_in_shard(block, shard, top)

    scored_df = user_blocks.cogroup(item_shards).applyInArrow(
        score_block, "user_id bigint, item bigint, fit double"
    )
    return top_per_group(scored_df, ["user_id"], [F.desc("fit"), "item"], top).select(
        "user_id",
        F.col("item").alias(model.item),
        (model.mean + F.col("fit")).alias("predicted"),
        "rank_no",
    )


def _index_items(
    item_vectors: Materialized, n_cells: int | None
) -> tuple[DataFrame, int]:
    """Return items with their ``cell``, ``part`` and shard (``shelf``), and the shard count."""
    n_cells = max(2, n_cells or math.isqrt(item_vectors.count))
    n_shards = math.ceil(item_vectors.count / _ITEMS_PER_SHARD) or 1
    clustered_df, _ = fit_clusters(
        item_vectors.rows,
        "item",
        array_to_vector(F.col("point")),
        n_cells,
        iterations=4,
    )
    items_df = stage(clustered_df.withColumnRenamed("cluster_no", "cell")).rows
    n_parts = F.ceil(F.count("*") / _ITEMS_PER_TILE).alias("n_parts")
    part_counts = checkpoint(items_df.groupBy("cell").agg(n_parts))
    indexed_df = lookup_join(
        items_df, part_counts.rows, "cell", lookup_bytes=part_counts.n_bytes
    ).selectExpr("item", "point", "cell", "int(pmod(xxhash64(item), n_parts)) AS part")
    return (
        indexed_df.withColumn("shelf", (F.col("cell") + F.col("part")) % n_shards),
        n_shards,
    )


class _TopKAccumulator:
    """Running top-k ``items`` and scores (``fits``) per user. The lowest item ID wins ties."""

    def __init__(self, n_users: int, top: int):
        self.fits = np.full((n_users, top), -np.inf)
        self.items = np.zeros((n_users, top), np.int64)

    @property
    def bars(self) -> np.ndarray:
        return self.fits.min(axis=1, initial=np.inf)

    def offer(
        self, user_indices: np.ndarray, item_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        meets_threshold = scores.max(axis=1) >= self.bars[user_indices]
        user_indices = user_indices[meets_threshold]
        scores = scores[meets_threshold]
        item_ids = np.hstack(
            [self.items[user_indices], np.broadcast_to(item_ids, scores.shape)]
        )
        scores = np.hstack([self.fits[user_indices], scores])
        top_indices = np.lexsort((item_ids, -scores))[:, : self.fits.shape[1]]
        self.items[user_indices] = np.take_along_axis(item_ids, top_indices, axis=1)
        self.fits[user_indices] = np.take_along_axis(scores, top_indices, axis=1)


def _find_top_items_in_shard(block: pa.Table, shard: pa.Table, top: int) -> pa.Table:
    """Return each user's top unseen items in a shard, treating each cell part as its own cell."""
    shard = shard.sort_by([(name, "ascending") for name in ("cell", "part", "item")])
    user_vectors, item_vectors = (
        pc.list_flatten(column).to_numpy().reshape(-1, RANK + 1)
        for column in (block["taste"], shard["point"])
    )
    item_ids = shard["item"].to_numpy()
    user_biases = block["bias"].to_numpy()
    diffs = [
        np.diff(shard[name].to_numpy(), prepend=-1, append=-1)
        for name in ("cell", "part")
    ]
    cells = [slice(*bounds) for bounds in pairwise(np.flatnonzero(diffs[0] | diffs[1]))]
    centroids = np.reshape(
        [item_vectors[cell].mean(axis=0) for cell in cells], (-1, RANK + 1)
    )
    seen_user_indices, seen_item_indices = _get_seen_indices(
        block["seen"].combine_chunks(), shard["item"]
    )
    top_k = _TopKAccumulator(len(block), top)

    def probe_cell(cell: slice, user_mask: np.ndarray) -> None:
        seen_slice = slice(*seen_item_indices.searchsorted([cell.start, cell.stop]))
        user_indices = np.flatnonzero(user_mask)
        for start in range(0, len(user_indices), _USERS_PER_TILE):
            tile_users = user_indices[start : start + _USERS_PER_TILE]
            scores = user_vectors[tile_users] @ item_vectors[cell].T
            scores += user_biases[tile_users, None]
            tile_rows = tile_users.searchsorted(seen_user_indices[seen_slice])
            in_tile = (
                tile_users.take(tile_rows, mode="clip") == seen_user_indices[seen_slice]
            )
            scores[
                tile_rows[in_tile], seen_item_indices[seen_slice][in_tile] - cell.start
            ] = -np.inf
            top_k.offer(tile_users, item_ids[cell], scores)

    centroid_scores = centroids @ user_vectors.T
    is_initial_probe = np.zeros(centroid_scores.shape, dtype=bool)
    np.put_along_axis(
        is_initial_probe,
        centroid_scores.argsort(axis=0)[-_INITIAL_PROBE_CELLS:],
        True,
        axis=0,
    )
    for cell, user_mask in zip(cells, is_initial_probe, strict=True):
        probe_cell(cell, user_mask)
    user_norms = np.linalg.norm(user_vectors, axis=1)
    for cell_idx, cell in enumerate(cells):
        radius = np.linalg.norm(item_vectors[cell] - centroids[cell_idx], axis=1).max()
        upper_bounds = user_biases + centroid_scores[cell_idx] + user_norms * radius
        probe_cell(
            cell, ~is_initial_probe[cell_idx] & (upper_bounds >= top_k.bars - 1e-9)
        )

    user_idx, rank_idx = np.nonzero(top_k.fits > -np.inf)
    user_ids = block["user_id"].take(user_idx).cast("int64")
    columns = [
        user_ids,
        top_k.items[user_idx, rank_idx],
        top_k.fits[user_idx, rank_idx],
    ]
    return pa.table(columns, ["user_id", "item", "fit"])


def _get_seen_indices(
    seen: pa.ListArray, items: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seen item's user row index and its index in ``items``, sorted by the latter."""
    item_indices = (
        pc.index_in(seen.flatten(), items).fill_null(-1).to_numpy().astype(np.int64)
    )
    order = item_indices.argsort()
    return seen.value_parent_indices().to_numpy()[order], item_indices[order]


def to_candidate_list(recommendations_df: DataFrame) -> DataFrame:
    """Return the recommended titles in the ``recs`` schema, ranked by highest prediction."""
    titles_df = recommendations_df.groupBy("tconst").agg(
        F.max("predicted").alias("rating")
    )
    ranked_df = with_rank(titles_df, [F.desc("rating"), "tconst"], "seq").rows
    return ranked_df.select("seq", "tconst", "rating")


def core_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = 10,
    min_n: int = MIN_RATINGS,
) -> DataFrame:
    """Recommend unseen titles to each user in the dense ratings.

    The titles are also saved as ``recs``, a list of candidates for enrichment.
    """
    is_training = F.col("catalog_id").isNotNull() & ~is_held_out_rating()
    linked_df = read_linked(spark, data_dir).select(
        "user_id", "item_no", F.when(is_training, F.col("rating")).alias("rating")
    )
    train_df = stage(prune(stage(linked_df).rows, min_n).dropna()).rows
    top_items_df = checkpoint(
        recommend(FactorModel.fit(train_df, "item_no"), train_df, top)
    ).rows
    catalog_items_df = restore_catalog_ids(
        top_items_df, read_table(spark, data_dir, "movie_links")
    )
    recommendations_df = catalog_items_df.select(
        "user_id", "rank_no", title_key("catalog_id").alias("tconst"), "predicted"
    )
    Workspace(spark, output_dir).table("recs").replace(
        to_candidate_list(recommendations_df)
    )
    return recommendations_df
