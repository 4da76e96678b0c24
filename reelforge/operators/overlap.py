"""Exact Jaccard similarity between items' user sets, computed as a tiled sparse matrix product.

A self-join on user would emit every pair of items for each user. Instead, the item-by-item matrix
is partitioned into tiles, and each item's compressed user lists are replicated to the tiles in its
row and column. Each task counts the common users for one tile in memory and emits only the pairs
that can appear in the result.

An item with very many users is sharded by user across several tile rows, which emit partial counts
for Spark to sum; see :func:`_candidate_pair_mask`. A *heavy* user, who alone produces more item
pairs than the input has rows, is stored as one bit in a per-item bitmask instead of in the column
lists; see :func:`_compute_item_stats`. The bitmasks use as many words as the heavy users require.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelforge.operators.counting import repartition_for_grouping
from reelforge.operators.joins import HotKeys, lookup_join
from reelforge.operators.lineage import Materialized, checkpoint, stage
from reelforge.operators.ranking import top_per_group, with_rank
from reelforge.operators.tasks import (
    register_module_by_value,
    get_parallelism,
    estimate_partition_count,
)

register_module_by_value(__name__)

_PAIR_COLUMNS = ("item", "size", "other", "other_size", "n_masked", "n_listed")
_BITS_PER_WORD = 63

# Users with fewer items produce too few pairs to justify a mask bit, even on small inputs.
_MIN_HEAVY_ITEMS = 4_096

# A tile decompresses all its columns at once but its rows one at a time, so it can hold this many
# times more row entries.
_ROW_ENTRIES_PER_COLUMN_ENTRY = 4
_USERS_PER_LIST = 100_000


@dataclass(frozen=True)
class PartitionLimits:
    """Tuning parameters for partitioning the work. They do not affect the results.

    ``heavy_user_items``, the item count at which a user is considered heavy, defaults to the square
    root of the row count, with a floor of ``_MIN_HEAVY_ITEMS``.
    """

    tile_entries: int = 24_000_000
    heavy_user_items: int | None = None


@dataclass(frozen=True)
class _PairCriteria:
    """Pair selection criteria: the top ``k`` per item, or all at or above ``min_similarity``."""

    min_views: int
    k: int | None = None
    min_similarity: float = 0.0


@dataclass(frozen=True)
class _TileGrid:
    """Tile grid dimensions and the user count above which an item is sharded."""

    n_rows: int
    n_columns: int
    shard_size: int

    @classmethod
    def to_hold(cls, n_interactions: int, n_cores: int, max_entries: int) -> _TileGrid:
        """Size a grid to use all cores and keep tiles within ``max_entries`` unpacked entries."""
        min_dimension = math.sqrt(2 * n_cores)
        n_columns = math.ceil(max(min_dimension, n_interactions / max_entries))
        n_rows = math.ceil(
            max(min_dimension, n_columns / _ROW_ENTRIES_PER_COLUMN_ENTRY)
        )
        return cls(n_rows, n_columns, math.ceil(n_interactions / (2 * n_rows)) or 1)

    def n_shards(self) -> Column:
        return F.ceil(F.col("size") / self.shard_size)

    def row(self, shard: Column) -> Column:
        return F.pmod(F.xxhash64("item", shard), F.lit(self.n_rows)).cast("int")

    def column(self) -> Column:
        return F.pmod(F.xxhash64("item"), F.lit(self.n_columns)).cast("int")

    def by_tile(self, rows: DataFrame) -> GroupedData:
        """Group rows by tile (``row`` and ``column``), with one partition per tile."""
        with_tile_id = rows.withColumn(
            "tile", F.col("row") * self.n_columns + F.col("column")
        )
        repartitioned = with_tile_id.repartitionById(
            self.n_rows * self.n_columns, "tile"
        )
        return repartitioned.drop("row", "column").groupBy("tile")


def find_nearest_items(
    views: DataFrame, k: int, min_views: int = 1, limits: PartitionLimits | None = None
) -> DataFrame:
    """Return, for each ``item``, the ``k`` most similar ``other`` items that share a user with it.

    ``views`` has a ``user`` and an integer ``item`` column and may contain duplicates. Only items
    with at least ``min_views`` rows are considered. The result also includes ``n_common``,
    ``similarity`` and ``rank_no``. Ties are broken by lowest ID.
    """
    pairs = _score_pairs(
        views, _PairCriteria(min_views, k=k), limits or PartitionLimits()
    )
    return top_per_group(pairs, ["item"], [F.desc("similarity"), "other"], k)


def similar_pairs(
    views: DataFrame,
    min_similarity: float,
    min_views: int = 1,
    limits: PartitionLimits | None = None,
) -> DataFrame:
    """Return all pairs ``item`` < ``other`` that share a user and meet ``min_similarity``."""
    criteria = _PairCriteria(min_views, min_similarity=min_similarity)
    pairs = _score_pairs(views, criteria, limits or PartitionLimits())
    return pairs.filter(
        (F.col("item") < F.col("other")) & (F.col("similarity") >= min_similarity)
    )


def _score_pairs(
    views: DataFrame, criteria: _PairCriteria, limits: PartitionLimits
) -> DataFrame:
    views = _encode_user_ids(
        views.select("user", F.col("item").cast("bigint").alias("item"))
    )
    repartitioned = repartition_for_grouping(views, ["user"], views.count())
    interactions = stage(repartitioned.groupBy("user", "item").count())
    hot_keys = {key: HotKeys(interactions.rows, key) for key in ("user", "item")}

    def join_lookup(
        rows: DataFrame, lookup: Materialized, key: str, how: str
    ) -> DataFrame:
        n_bytes = lookup.n_bytes
        return lookup_join(
            rows, lookup.rows, key, how, lookup_bytes=n_bytes, hot_keys=hot_keys[key]
        )

    # Single-item users count toward the item's size but never contribute to an intersection.
    user_counts = interactions.rows.groupBy("user").agg(F.count("*").alias("n_items"))
    multi_item_users = checkpoint(
        user_counts.filter("n_items > 1 AND user IS NOT NULL")
    )
    heavy_users = _find_heavy_users(
        multi_item_users.rows, interactions.count, limits.heavy_user_items
    )
    n_words = math.ceil(heavy_users.count / _BITS_PER_WORD)
    items = checkpoint(
        _compute_item_stats(
            join_lookup(interactions.rows, heavy_users, "user", "left"),
            n_words,
            criteria,
        ),
        n_bytes=f"{8 * (9 + n_words)} * count(*)",
        n_members="zeroifnull(sum(size))",
    )
    with_heavy_no = join_lookup(
        join_lookup(interactions.rows, multi_item_users, "user", "semi"),
        heavy_users,
        "user",
        "left",
    )
    n_interactions = items.figures["n_members"]
    n_cores = views.sparkSession.sparkContext.defaultParallelism
    grid = _TileGrid.to_hold(n_interactions, n_cores, limits.tile_entries)
    sizes = checkpoint(items.rows.select("item", "size", "is_listed"))
    user_lists = _build_packed_user_lists(
        join_lookup(with_heavy_no, sizes, "item", "inner"), grid, n_interactions
    )

    def count_tile(tile: pa.Table) -> pa.Table:
        return _count_tile_overlaps(tile, criteria, grid.shard_size, n_words)

    counts = (
        grid.by_tile(
            _replicate_lists_to_tiles(user_lists.join(items.rows, "item"), grid)
        )
        .applyInArrow(count_tile, ", ".join(f"{name} bigint" for name in _PAIR_COLUMNS))
        .groupBy("item", "size", "other", "other_size", "n_masked")
        .agg(F.expr("n_masked + sum(n_listed) AS n_common"))
    )
    return counts.selectExpr(
        "item",
        "other",
        "n_common",
        "n_common / (size + other_size - n_common) AS similarity",
    )


def _encode_user_ids(views: DataFrame) -> DataFrame:
    """Encode ``user`` as a bigint, since user list compression requires integer IDs."""
    if isinstance(views.schema["user"].dataType, IntegralType):
        return views.withColumn("user", F.col("user").cast("bigint"))
    user_ids = with_rank(
        views.select("user").filter("user IS NOT NULL").distinct(), ["user"]
    )
    encoded = lookup_join(views, user_ids.rows, "user", lookup_bytes=user_ids.n_bytes)
    return stage(encoded.selectExpr("rank_no AS user", "item")).rows


def _find_heavy_users(
    users: DataFrame, n_interactions: int, min_items: int | None
) -> Materialized:
    """Return each heavy ``user`` with a 1-based index in ``heavy_no``."""
    min_items = min_items or max(_MIN_HEAVY_ITEMS, math.isqrt(n_interactions))
    heavy_users = users.filter(F.col("n_items") >= min_items).select("user")
    return with_rank(heavy_users, ["user"], "heavy_no")


def _compute_item_stats(
    interactions: DataFrame, n_words: int, criteria: _PairCriteria
) -> DataFrame:
    """Compute each item's ``size``, heavy-user bitmask (``mask``) and ``is_listed`` flag.

    For items that share only heavy users, similarity is determined by their masks and sizes. Among
    items with the same mask, only the smallest can qualify that way, so only those keep heavy users
    in their user lists (``is_listed``). This prevents users who have rated everything from
    producing a cross join of all items.
    """
    word_no = F.expr(f"zeroifnull((heavy_no - 1) div {_BITS_PER_WORD}) AS word_no")
    mask_words = interactions.groupBy("item", word_no).agg(
        F.count("*").alias("size"),
        F.count("heavy_no").alias("n_heavy"),
        F.sum("count").alias("n_views"),
        F.expr(
            f"bit_or(shiftleft(1L, int((heavy_no - 1) % {_BITS_PER_WORD}))) AS bits"
        ),
    )
    totals = mask_words.groupBy("item").agg(
        *(F.sum(name).alias(name) for name in ("size", "n_heavy", "n_views")),
        F.map_from_entries(F.collect_list(F.struct("word_no", "bits"))).alias("words"),
    )
    mask_sql = f"transform(array_repeat(0L, {n_words}), (none, n) -> coalesce(words[n], none)) AS mask"
    items = totals.filter(F.col("n_views") >= criteria.min_views)
    items = items.selectExpr("item", "size", "n_heavy", mask_sql)
    if criteria.k is None or not n_words:
        can_meet_threshold = (
            F.col("size") * criteria.min_similarity < F.col("n_heavy") + 1
        )
        return items.withColumn("is_listed", can_meet_threshold)
    smallest_per_mask = top_per_group(items, ["mask"], ["size", "item"], criteria.k + 1)
    listed_items = smallest_per_mask.select("item", F.lit(True).alias("is_listed"))
    return items.join(listed_items, "item", "left").fillna(False, ["is_listed"])


def _build_packed_user_lists(
    interactions: DataFrame, grid: _TileGrid, n_interactions: int
) -> DataFrame:
    """Collect each item's users per tile ``row`` into compressed lists of bounded length.

    Users go in ``listed``, except that heavy users go in ``masked`` when ``is_listed`` is false.
    """

    @F.arrow_udf("binary")
    def compress_lists(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_compress_ids(users.values.to_numpy()) for users in id_lists], pa.binary()
        )

    spark = interactions.sparkSession
    keys = ("item", "row", "list_no")
    sharded = interactions.select(
        "item",
        grid.row(F.pmod(F.xxhash64("user"), grid.n_shards())).alias("row"),
        F.pmod(F.hash("user"), F.ceil(F.col("size") / _USERS_PER_LIST)).alias(
            "list_no"
        ),
        F.expr("is_listed OR heavy_no IS NULL AS is_listed"),
        "user",
    )
    # Partial aggregation does not shrink lists, so it is faster to shuffle first and collect once.
    n_partitions = max(
        get_parallelism(spark), estimate_partition_count(spark, n_interactions)
    )
    user_lists = sharded.repartition(n_partitions, *keys).groupBy(*keys)
    user_lists = user_lists.agg(
        F.expr("collect_list(if(is_listed, user, NULL)) AS listed"),
        F.expr("collect_list(if(is_listed, NULL, user)) AS masked"),
    )
    return user_lists.select(
        "item",
        "row",
        *(compress_lists(name).alias(name) for name in ("listed", "masked")),
    )


def _compress_ids(ids: np.ndarray) -> bytes:
    """Sort IDs and compress them with delta encoding, byte shuffling and zlib."""
    if not len(ids):
        return b""
    deltas = np.diff(np.sort(ids), prepend=0)
    return zlib.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_ids(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        compressed and zlib.decompress(compressed), np.uint8
    ).reshape(8, -1)
    return byte_planes.T.ravel().view(np.int64).cumsum()


def _replicate_lists_to_tiles(user_lists: DataFrame, grid: _TileGrid) -> DataFrame:
    """Replicate each list to every tile in its row (flagged ``is_own``) and in its column."""
    row_tiles = F.transform(
        F.sequence(F.lit(0), F.lit(grid.n_columns - 1)),
        lambda column_no: F.struct(
            F.col("own_row").alias("row"), column_no.alias("column")
        ),
    )
    column_tiles = F.transform(
        F.sequence(F.lit(0), F.lit(grid.n_rows - 1)),
        lambda row_no: F.struct(row_no.alias("row"), grid.column().alias("column")),
    )
    item_columns = ("item", "size", "mask", "is_listed", "listed")
    replicated = user_lists.withColumnRenamed("row", "own_row").select(
        *item_columns,
        "masked",
        F.posexplode(F.concat(row_tiles, column_tiles)).alias("copy_no", "place"),
    )
    is_row_copy = F.col("copy_no") < grid.n_columns
    masked = F.when(is_row_copy, F.col("masked")).otherwise(F.lit(b""))
    return replicated.select(
        "place.*", *item_columns, masked.alias("masked"), is_row_copy.alias("is_own")
    )


def _count_tile_overlaps(
    tile: pa.Table, criteria: _PairCriteria, shard_size: int, n_words: int
) -> pa.Table:
    """Count the common users between a tile's row items and its column items."""
    row_stats, _, row_user_lists = _decode_item_lists(
        tile.filter(tile["is_own"]), n_words
    )
    column_side = tile.filter(pc.invert(tile["is_own"]))
    column_stats, is_listed, column_user_lists = _decode_item_lists(
        column_side, n_words
    )
    # Listed items have their heavy users in their lists; clear the masks to avoid double counting.
    column_stats[2:, is_listed] = 0
    indexed_users, posting_lists = _build_inverted_index(column_user_lists)

    results = [np.empty((len(_PAIR_COLUMNS), 0), dtype=np.int64)]
    for item_index, users in enumerate(row_user_lists if len(indexed_users) else ()):
        (item, size), mask = row_stats[:2, item_index], row_stats[2:, [item_index]]
        positions = indexed_users.searchsorted(users)
        positions = positions[indexed_users.take(positions, mode="clip") == users]
        postings = posting_lists.take(positions).flatten().to_numpy()
        other_indices, n_listed = _count_codes(postings, column_stats.shape[1])
        other_stats = column_stats.take(other_indices, axis=1)
        other, other_size = other_stats[:2]
        n_masked = np.bitwise_count(mask & other_stats[2:]).sum(axis=0, dtype=np.int64)
        keep = other != item
        n_common = n_listed + n_masked
        similarity = np.where(keep, n_common / (size + other_size - n_common), -1)
        if size <= shard_size:
            keep &= _top_similarity_mask(similarity, other, criteria)
        else:
            keep &= _candidate_pair_mask(similarity, size, other_size, criteria)
        pair_columns = (
            values[keep] for values in (other, other_size, n_masked, n_listed)
        )
        results.append(np.stack(np.broadcast_arrays(item, size, *pair_columns)))
    return pa.table(list(np.concatenate(results, axis=1)), names=_PAIR_COLUMNS)


def _decode_item_lists(
    packed_lists: pa.Table, n_words: int
) -> tuple[np.ndarray, np.ndarray, Iterator[np.ndarray]]:
    """Return item stats (ID, size, mask), ``is_listed`` flags and user lists, ordered by item."""
    ids = packed_lists["item"].to_numpy()
    order = ids.argsort()
    items, starts = np.unique(ids[order], return_index=True)
    first_rows = packed_lists.select(["size", "mask", "is_listed"]).take(order[starts])
    masks = pc.list_flatten(first_rows["mask"]).to_numpy().reshape(len(items), n_words)
    list_columns = packed_lists["listed"], packed_lists["masked"]
    user_lists = (
        np.concatenate(
            [
                _decompress_ids(column[index].as_py())
                for index in indices
                for column in list_columns
            ]
        )
        for indices in np.split(order, starts)[1:]
    )
    item_stats = np.vstack([items, first_rows["size"].to_numpy(), masks.T])
    return item_stats, first_rows["is_listed"].to_numpy(), user_lists


def _build_inverted_index(
    user_lists: Iterator[np.ndarray],
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the sorted distinct users and, for each, the indices of the lists that contain it."""
    users = list(user_lists)
    list_indices = np.arange(len(users), dtype=np.int32).repeat(
        [len(user_list) for user_list in users]
    )
    users = np.concatenate([np.empty(0, np.int64), *users])
    list_indices = list_indices[users.argsort()]
    users.sort()
    is_boundary = np.ones(len(users) + 1, dtype=bool)
    is_boundary[1:-1] = users[1:] != users[:-1]
    offsets = np.flatnonzero(is_boundary)
    return users[offsets[:-1]], pa.ListArray.from_arrays(offsets, list_indices)


def _count_codes(codes: np.ndarray, n_codes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct codes and their counts, using the cheaper of ``unique`` and ``bincount``."""
    if 8 * len(codes) < n_codes:
        return np.unique(codes, return_counts=True)
    counts = np.bincount(codes)
    distinct_codes = np.flatnonzero(counts)
    return distinct_codes, counts[distinct_codes]


def _candidate_pair_mask(
    lower_bound: np.ndarray, size: int, other_size: np.ndarray, criteria: _PairCriteria
) -> np.ndarray:
    """Return a mask of the pairs that may qualify, given their similarity within a single shard.

    The ratio of the two sizes is an upper bound on similarity, so every shard keeps a qualifying
    pair. Other pairs may be pruned by some shards, which only lowers their counts, so they still
    do not qualify.
    """
    upper_bound = np.minimum(size, other_size) / np.maximum(size, other_size)
    if criteria.k is None or len(lower_bound) <= criteria.k:
        return upper_bound >= criteria.min_similarity
    return upper_bound >= np.partition(lower_bound, -criteria.k)[-criteria.k]


def _top_similarity_mask(
    similarity: np.ndarray, ids: np.ndarray, criteria: _PairCriteria
) -> np.ndarray:
    """Return a mask of the similarities that meet ``criteria``, breaking ties by lowest ID."""
    if criteria.k is None or len(similarity) <= criteria.k:
        return similarity >= criteria.min_similarity
    top_indices = np.flatnonzero(
        similarity >= np.partition(similarity, -criteria.k)[-criteria.k]
    )
    mask = np.zeros(len(similarity), dtype=bool)
    mask[
        top_indices[
            np.lexsort((ids[top_indices], -similarity[top_indices]))[: criteria.k]
        ]
    ] = True
    return mask
