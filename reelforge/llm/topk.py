"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards. Each tile (a block-shard pair) is
scored by matrix multiplication, keeping only the top k per query. A tree aggregation merges the
partial results. Neither side is broadcast, so both can be arbitrarily large.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.tables import read_corpus
from reelforge.operators.lineage import stage

# A score's bitwise complement sorts the highest score first and, unlike negation, cannot overflow.
_TOP_K_SCHEMA = "query_id bigint, shard int, leaders array<struct<complement: bigint, vec_id: bigint>>"
_MAX_SCORES_PER_BATCH = 2**21
_INT64_INFO = np.iinfo(np.int64)


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, each ``embedding`` quantised as ``floor(scale * x)``.

    Embeddings that are null or have a null or non-finite component are dropped.
    """
    values = F.col("embedding").cast("array<double>")
    is_valid = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = F.transform(values, lambda x: F.floor(x * scale))
    return embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    side_bytes: int = 32 * 2**20,
    fan_in: int = 16,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. A tile holds about ``side_bytes`` of
    each input, and each merge step combines ``fan_in`` partial results. Ranks start at 1.

    Self-matches are excluded, and ties are broken by the smaller id. Rows with a null id or vector
    are dropped. Queries are deduplicated by id, keeping the smallest vector; candidates are not
    deduplicated. Missing components are treated as zero, and scores are clamped to the range of a
    long. If either input is empty, the result is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError(
            f"k must be at least 1 and fan_in at least 2, got {k} and {fan_in}."
        )
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    unique_queries = stage(unique_queries, width="max(size(vector))")
    valid_candidates = _filter_valid_vectors(candidates)
    n_candidates, candidate_dim = valid_candidates.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()

    dim = max(unique_queries.figures["width"] or 1, candidate_dim or 1)
    rows_per_side = max(1, side_bytes // (8 * dim))
    n_blocks = max(1, ceil(unique_queries.count / rows_per_side))
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(ceil(n_candidates / rows_per_side), ceil(n_cores / n_blocks))

    blocks = _replicate_to_tiles(
        unique_queries.rows, ("block", n_blocks), ("shard", n_shards)
    )
    shards = _replicate_to_tiles(
        valid_candidates, ("shard", n_shards), ("block", n_blocks)
    )
    tiles = blocks.cogroup(shards)
    results = tiles.applyInArrow(
        lambda block, shard: _search_tile(block, shard, k, dim), _TOP_K_SCHEMA
    )
    while n_shards > 1:
        n_shards = ceil(n_shards / fan_in)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("leaders"))), 1, k)
        parent_shard = (F.col("shard") % n_shards).alias("shard")
        results = results.groupBy("query_id", parent_shard).agg(merged.alias("leaders"))
    return results.select("query_id", F.posexplode("leaders")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        F.bitwise_not("col.complement").alias("score"),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed.dropna()


def _replicate_to_tiles(
    vectors: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> GroupedData:
    """Hash-partition rows along one axis of the tile grid and replicate them along the other."""
    (hash_col, n_partitions), (replica_col, n_replicas) = hash_axis, replica_axis
    replicated = vectors.select(
        "*",
        F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int").alias(hash_col),
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
    )
    return replicated.groupBy("block", "shard")


def _search_tile(block: pa.Table, shard: pa.Table, k: int, dim: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    block = block if len(shard) else block.slice(0, 0)
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    left = _to_matrix(block, dim)
    right = _to_matrix(shard, dim)
    exact_dtype = _select_exact_dtype(left, right)
    left = left.astype(exact_dtype)
    right = right.astype(exact_dtype)

    batch_results = [np.empty((3, 0), np.int64)]
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(len(shard), 1))
    for start in range(0, len(block), batch_size):
        products = left[start : start + batch_size] @ right.T
        scores = products.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        rows, columns = _top_k_indices(
            scores, query_ids[start : start + batch_size, None] != vec_ids, k
        )
        batch_results.append(
            np.stack([start + rows, ~scores[rows, columns], vec_ids[columns]])
        )
    rows, complements, ids = np.concatenate(batch_results, axis=1)
    top_matches = pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(block) + 1)),
        pa.StructArray.from_arrays([complements, ids], ["complement", "vec_id"]),
    )
    return pa.table(
        {"query_id": query_ids, "shard": block["shard"], "leaders": top_matches}
    )


def _to_matrix(vectors: pa.Table, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors["vector"]).to_numpy()
    components = pc.list_flatten(vectors["vector"]).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = components
    return matrix


def _select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that computes every dot product without rounding or overflow."""
    max_abs = [
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    ]
    bound = left.shape[1] * max_abs[0] * max_abs[1]
    if bound <= 2**53:
        return np.float64
    return np.int64 if bound <= _INT64_INFO.max else object


def _top_k_indices(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` eligible scores; ties go to the lowest column."""
    kth = max(scores.shape[1] - k, 0)
    cutoff = np.partition(np.where(eligible, scores, _INT64_INFO.min), kth, axis=1)[
        :, [kth]
    ]
    above = eligible & (scores > cutoff)
    tied = eligible & (scores == cutoff)
    n_remaining = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining))
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Find the exact nearest neighbours of a sample of embeddings, as ground truth for an index.

    Rows whose id is divisible by ``query_every`` are the queries, and each is scored against all
    other rows. Components are quantised to integers first, so scores are the same on every machine.
    """
    vectors = quantise_embeddings(read_corpus(spark, data_dir, "embeddings"), scale)
    return top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)
