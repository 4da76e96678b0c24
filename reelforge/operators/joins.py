"""Skew-aware joins for data in which a few keys may account for most of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.operators.tasks import estimate_partition_count

# Maximum measured in-memory size at which a lookup table is broadcast.
BROADCAST_BYTES = 64 * 2**20

# Hot key detection only controls salting; it never affects results.
_SAMPLE_FRACTION = 0.01
_SAMPLE_ROWS_PER_TASK = 200
_MIN_SAMPLE_HITS = 10


class HotKeys:
    """Keys that fill at least half an average shuffle partition, detected lazily and cached.

    There can be at most two such keys per partition. If ``n_rows`` is known, the sample is sized
    so that detection is also accurate on small tables.
    """

    def __init__(self, rows: DataFrame, *keys: str, n_rows: int | None = None):
        self._rows = rows
        self._keys = keys
        self._n_rows = n_rows

    @cached_property
    def hashes(self) -> list[int]:
        n_tasks = _get_shuffle_partitions(self._rows)
        if self._n_rows is not None:
            fraction = min(1.0, _SAMPLE_ROWS_PER_TASK * n_tasks / max(self._n_rows, 1))
        elif fits_broadcast(self._rows):
            return []
        else:
            fraction = _SAMPLE_FRACTION
        sample_df = self._rows.select(*self._keys).sample(fraction, seed=0)
        key_counts_df = sample_df.groupBy(
            F.xxhash64(*self._keys).alias("key_hash")
        ).count()
        skew_threshold = key_counts_df.agg(F.sum("count")).scalar() / (2 * n_tasks)
        hot_keys_df = key_counts_df.filter(
            F.col("count") >= F.greatest(skew_threshold, F.lit(_MIN_SAMPLE_HITS))
        )
        return [row.key_hash for row in hot_keys_df.collect()]


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame, measured_bytes: float | None = None) -> bool:
    """Return whether ``rows`` is small enough to broadcast.

    Uses ``measured_bytes`` if given, otherwise Spark's estimate from file sizes. Always false if
    broadcast joins are disabled for the session.
    """
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    if measured_bytes is not None:
        return threshold >= 0 and measured_bytes <= BROADCAST_BYTES
    return estimate_size_bytes(rows) <= threshold


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``, which for a scan is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    lookup_bytes: float | None = None,
    hot_keys: HotKeys | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that handles skewed keys in ``rows``.

    The lookup is broadcast if it is small, based on ``lookup_bytes`` or else its size on disk.
    Otherwise, hot keys are salted across all shuffle partitions and their lookup rows are
    replicated to each. With ``null_safe``, null keys match each other.

    Detecting hot keys scans ``rows``. If ``rows`` is expensive to compute or is joined repeatedly,
    pass the ``hot_keys`` of its source table. Given ``n_rows``, the row count of both sides, a
    join that is not null-safe uses more partitions than the session default when needed.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup, lookup_bytes):
        return _join(rows, F.broadcast(lookup), keys, how, null_safe)

    n_partitions = _get_shuffle_partitions(rows)
    n_tasks = max(
        n_partitions,
        1 if null_safe else estimate_partition_count(rows.sparkSession, n_rows),
    )

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if n_tasks > n_partitions:
            left, right = (
                side.repartition(n_tasks, *join_keys) for side in (left, right)
            )
        return _join(left, right, join_keys, how, null_safe)

    if lookup_bytes is not None and lookup_bytes / n_tasks <= BROADCAST_BYTES:
        # Each lookup partition fits in memory, so use a shuffle hash join to avoid sorting.
        lookup = lookup.hint("shuffle_hash")
    hot_hashes = (hot_keys or HotKeys(rows, *keys)).hashes
    if not hot_hashes:
        return shuffle_join(rows, lookup, keys)

    max_salt = F.when(F.xxhash64(*keys).isin(hot_hashes), n_tasks - 1).otherwise(0)
    # Salt by source partition ID: unlike a random number, it is stable across task retries, and
    # unlike a row hash, it also spreads duplicate rows.
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % (max_salt + 1))
    # Cast the join keys to matching types, because equal values of different types hash differently.
    cast_lookup_df = lookup.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    replicated_df = cast_lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return shuffle_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def balanced_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join two large tables, either of which may be skewed on the join key.

    A hot key is salted on the side where it is hot (the left if both), and its rows on the other
    side are replicated for each salt value. ``key`` must have the same type on both sides.
    """
    hot_left = set(HotKeys(left, key).hashes)
    hot_right = set(HotKeys(right, key).hashes) - hot_left
    if not hot_left | hot_right:
        return left.join(right, key)
    n_tasks = _get_shuffle_partitions(left)

    def add_salt(
        rows: DataFrame, salted_hashes: set[int], replicated_hashes: set[int]
    ) -> DataFrame:
        salts = (
            F.when(
                F.xxhash64(key).isin(salted_hashes),
                F.array(F.spark_partition_id() % n_tasks),
            )
            .when(
                F.xxhash64(key).isin(replicated_hashes),
                F.sequence(F.lit(0), F.lit(n_tasks - 1)),
            )
            .otherwise(F.array(F.lit(0)))
        )
        return rows.withColumn("_salt", F.explode(salts))

    left = add_salt(left, hot_left, hot_right)
    right = add_salt(right, hot_right, hot_left)
    return left.join(right, [key, "_salt"]).drop("_salt")


def _join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return rows.join(lookup, keys, how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
