"""Find items with similar user sets using MinHash LSH, without counting all co-rated pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.operators.counting import repartition_for_grouping
from reelforge.operators.joins import HotKeys, lookup_join
from reelforge.operators.lineage import checkpoint, stage
from reelforge.operators.tasks import register_module_by_value, get_parallelism

register_module_by_value(__name__)

_HASHES_PER_BAND = 4
_MINHASH_COLUMNS = [f"minimum_{n}" for n in range(_HASHES_PER_BAND)]
_BIT_COLUMNS = [f"bits_{n}" for n in range(_HASHES_PER_BAND)]

# XXH64 prime constants.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5

# Target row count of each slice (hash partition of users) when verifying candidate pairs.
_ROWS_PER_SLICE = 8_000_000


def likely_similar_pairs(
    views: DataFrame,
    min_similarity: float,
    min_views: int = 1,
    miss_rate: float = 0.02,
    strip_size: int = 256,
) -> DataFrame:
    """Return pairs ``item`` < ``other`` whose exact ``similarity`` is at least ``min_similarity``.

    ``views`` has ``user`` and ``item`` columns and may contain duplicates. Only items with at least
    ``min_views`` rows are considered. The false negative rate is about ``miss_rate`` at the
    threshold and much lower for more similar pairs. A user's rows are only aggregated, never
    self-joined, regardless of how many there are.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, got {min_similarity}."
        )
    repartitioned = repartition_for_grouping(
        views.select("user", "item"), ["user", "item"], views.count()
    )
    interactions = stage(repartitioned.groupBy("user", "item").count()).rows
    hot_items = HotKeys(interactions, "item")
    sizes = interactions.groupBy("item").agg(
        F.count("*").alias("size"), F.sum("count").alias("n_views")
    )
    items = checkpoint(
        sizes.filter(F.col("n_views") >= min_views).drop("n_views"),
        n_rows="zeroifnull(sum(size))",
    )
    item_users = lookup_join(
        interactions,
        items.rows,
        "item",
        "inner",
        lookup_bytes=items.n_bytes,
        hot_keys=hot_items,
    )
    # Co-locate each item's users to avoid storing and shuffling its partial MinHashes per task.
    item_users = repartition_for_grouping(
        item_users, ["item"], items.figures["n_rows"], hot_items
    )
    n_bands = math.ceil(-math.log(miss_rate) / min_similarity**_HASHES_PER_BAND)
    pairs = checkpoint(
        _find_candidate_pairs(
            _compute_lsh_bands(item_users, n_bands), n_bands, min_similarity, strip_size
        )
    )

    counts = pairs.rows.join(
        _count_common_users(interactions, pairs.rows, hot_items), ["item", "other"]
    )
    scored = counts.selectExpr(
        "item", "other", "count / (both_sizes - count) AS similarity"
    )
    return scored.filter(F.col("similarity") >= min_similarity)


def _count_common_users(
    interactions: DataFrame, pairs: DataFrame, hot_items: HotKeys
) -> DataFrame:
    """Return the exact ``count`` of users shared by each (``item``, ``other``) pair.

    Each task holds one slice of the users for all candidate items and counts every pair locally,
    which avoids replicating an item's user list for each pair it appears in.
    """

    def count_slice(slice_table: pa.Table) -> pa.Table:
        users, others = (
            slice_table[name].combine_chunks() for name in ("users", "others")
        )
        encoded = users.values.dictionary_encode()
        encoded_user_lists = pa.LargeListArray.from_arrays(
            users.offsets.cast("int64"), encoded.indices
        )
        other_index_lists = pa.ListArray.from_arrays(
            others.offsets, pc.index_in(others.values, slice_table["item"])
        )
        is_member = np.zeros(len(encoded.dictionary), bool)
        counts = []
        for item_users, other_indices in zip(
            encoded_user_lists, other_index_lists, strict=True
        ):
            user_codes = item_users.values.to_numpy()
            is_member[user_codes] = True
            counts += [
                (
                    np.count_nonzero(is_member.take(other_users.values.to_numpy()))
                    if other_users.is_valid
                    else 0
                )
                for other_users in encoded_user_lists.take(other_indices.values)
            ]
            is_member[user_codes] = False
        pair_columns = [
            slice_table["item"].take(others.value_parent_indices()),
            others.flatten(),
        ]
        pair_counts = pa.table(
            [*pair_columns, np.array(counts, np.int64)], ["item", "other", "count"]
        )
        return pair_counts.filter(pc.greater(pair_counts["count"], 0))

    stacked_pairs = pairs.selectExpr(
        "stack(2, item, other, other, NULL) AS (item, other)"
    )
    candidate_items = stage(
        stacked_pairs.groupBy("item").agg(F.collect_list("other").alias("others"))
    )
    candidate_rows = lookup_join(
        interactions,
        candidate_items.rows.select("item"),
        "item",
        "semi",
        lookup_bytes=64 * candidate_items.count,
        hot_keys=hot_items,
    )
    n_slices = max(
        get_parallelism(interactions.sparkSession),
        math.ceil(candidate_rows.count() / _ROWS_PER_SLICE),
    )
    sliced = candidate_rows.withColumn(
        "slice", F.pmod(F.xxhash64("user"), F.lit(n_slices)).cast("int")
    )
    user_lists = sliced.repartition("item", "slice").groupBy("item", "slice")
    user_lists = user_lists.agg(F.collect_list("user").alias("users")).join(
        candidate_items.rows, "item"
    )
    return (
        user_lists.repartitionById(n_slices, "slice")
        .groupBy("slice")
        .applyInArrow(
            count_slice,
            stacked_pairs.withColumn("count", F.lit(None).cast("bigint")).schema,
        )
        .groupBy("item", "other")
        .agg(F.sum("count").alias("count"))
    )


def _compute_lsh_bands(item_users: DataFrame, n_bands: int) -> DataFrame:
    """Return each item's ``size``, LSH ``bucket`` per band, and 1-bit MinHash signature."""
    seeds = [f"xxhash64({n}, band)" for n in range(_HASHES_PER_BAND)]
    band_seeds_sql = (
        f"transform(sequence(0, {n_bands - 1}), band -> array({', '.join(seeds)}))"
    )
    seeds = np.array(
        item_users.sparkSession.sql(f"SELECT {band_seeds_sql}").first()[0], np.int64
    )
    is_bigint_user = dict(item_users.dtypes)["user"] == "bigint"
    users = item_users.select(
        "item", "size", F.col("user") if is_bigint_user else F.xxhash64("user")
    )
    minhash_fields = [f"bigint(NULL) AS {name}" for name in _MINHASH_COLUMNS]
    partial_minhashes = users.sortWithinPartitions("item").mapInArrow(
        lambda batches: _compute_minhashes(batches, seeds),
        users.selectExpr("item", "size", "int(NULL) AS band", *minhash_fields).schema,
    )
    minhash_agg = F.array(*map(F.min, _MINHASH_COLUMNS)).alias("minima")
    bands = stage(
        partial_minhashes.groupBy("item", "size", "band").agg(minhash_agg)
    ).rows
    bit_exprs = (
        f"bit_or(shiftleft(minima[{n}] & 1, band)) AS {name}"
        for n, name in enumerate(_BIT_COLUMNS)
    )
    signatures = bands.filter("band < 64").groupBy("item").agg(*map(F.expr, bit_exprs))
    return bands.select("item", "size", F.xxhash64("minima").alias("bucket")).join(
        signatures, "item"
    )


def _compute_minhashes(
    batches: Iterator[pa.RecordBatch], seeds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the MinHash values of each band for every consecutive run of an item's rows."""
    for batch in filter(len, batches):
        item_codes = batch["item"].dictionary_encode().indices.to_numpy()
        run_starts = np.flatnonzero(np.diff(item_codes, prepend=-1))
        hashes_by_seed = _xxhash64_by_seed(batch.column(2).to_numpy(), seeds.ravel())
        minhashes = np.column_stack(
            [np.minimum.reduceat(hashes, run_starts) for hashes in hashes_by_seed]
        )
        items = batch.select(["item", "size"]).take(run_starts.repeat(len(seeds)))
        bands = np.tile(np.arange(len(seeds), dtype=np.int32), len(run_starts))
        columns = [*items.columns, bands, *minhashes.reshape(-1, _HASHES_PER_BAND).T]
        yield pa.record_batch(columns, ["item", "size", "band", *_MINHASH_COLUMNS])


def _xxhash64_by_seed(values: np.ndarray, seeds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield XXH64 hashes of 64-bit integers for each seed, running seed-independent steps once."""

    def rotate_left(words: np.ndarray, n_bits: int) -> np.ndarray:
        return words << n_bits | words >> (64 - n_bits)

    lanes = rotate_left(
        rotate_left(values.view(np.uint64) * _PRIME_2, 31) * _PRIME_1, 27
    )
    for initial_state in rotate_left(seeds.view(np.uint64) + (_PRIME_5 + 8), 27):
        hashes = lanes ^ initial_state
        hashes *= _PRIME_1
        hashes += _PRIME_4
        for n_bits, prime in ((33, _PRIME_2), (29, _PRIME_3)):
            hashes ^= hashes >> n_bits
            hashes *= prime
        hashes ^= hashes >> 32
        yield hashes.view(np.int64)


def _find_candidate_pairs(
    bands: DataFrame, n_bands: int, min_similarity: float, strip_size: int
) -> DataFrame:
    """Return pairs that share an LSH bucket and pass the size-ratio and signature filters.

    Large buckets are salted to limit skew in the self-join: one side is split into strips of about
    ``strip_size`` rows, and the other side is replicated for each strip.
    """
    bucket_sizes = bands.groupBy("bucket").count().filter("count > 1")
    strip_counts = bucket_sizes.select(
        "bucket", F.ceil(F.col("count") / strip_size).alias("n_strips")
    )
    bucketed = stage(lookup_join(bands, strip_counts, "bucket", "inner")).rows
    salted = bucketed.withColumn("strip", F.pmod(F.xxhash64("item"), "n_strips")).alias(
        "a"
    )
    replicated = bucketed.withColumn(
        "strip", F.explode(F.expr("sequence(0L, n_strips - 1)"))
    ).alias("b")

    # A signature bit differs half as often as its full MinHash. Allow three standard deviations.
    expected_distance = _HASHES_PER_BAND * min(n_bands, 64) * (1 - min_similarity) / 2
    hamming_distance = F.expr(
        " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in _BIT_COLUMNS)
    )
    is_candidate = (
        F.expr("a.item < b.item")
        & (F.expr("least(a.size, b.size) / greatest(a.size, b.size)") >= min_similarity)
        & (hamming_distance <= expected_distance + 3 * math.sqrt(expected_distance))
    )
    pairs = salted.join(replicated, ["bucket", "strip"]).filter(is_candidate)
    return pairs.selectExpr(
        "a.item", "b.item AS other", "a.size + b.size AS both_sizes"
    ).distinct()
