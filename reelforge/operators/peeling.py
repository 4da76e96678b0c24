"""Compute the k-core of an interaction table, treated as a bipartite multigraph.

The k-core for ``min_n`` is the largest set of rows in which every user and every item has at least
``min_n`` rows. Duplicate rows are counted, and null is treated as a regular key.

The input is never rewritten; only two degree tables are updated. Keys with a degree below ``min_n``
are called *thin*, and the rest *thick*. When one side's thin keys are pruned, their rows are
subtracted from the other side's degrees. One or two bulk passes are followed by a long tail of
passes that each prune a few keys. To limit full scans, those passes read only the *fringe*: the
staged rows of keys whose degree was near the threshold.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelforge.operators.counting import repartition_for_grouping
from reelforge.operators.joins import HotKeys, fits_broadcast, lookup_join
from reelforge.operators.lineage import Materialized, checkpoint, row_size_sql, stage
from reelforge.operators.tasks import run_concurrently

log = logging.getLogger(__name__)

_IS_BELOW_MIN_DEGREE = "degree < min_n"
_IS_NEAR_MIN_DEGREE = "degree <= min_n + min_n div 8"

# Skip the fringe while thin keys exceed this fraction of the rows; it would go stale immediately.
_BULK_FRACTION = 1 / 32


class PruningStats(NamedTuple):
    """Statistics for the rows remaining at one step of pruning."""

    n_rows: int
    n_users: int
    n_items: int
    min_degree: int | None


class KeyStats(NamedTuple):
    """Statistics for a set of keys: key count, row count, size of the keys and minimum degree."""

    n_keys: int = 0
    n_rows: int = 0
    n_bytes: int = 0
    min_degree: int | None = None


@dataclass(frozen=True)
class DegreeTable:
    """A checkpointed table of ``min_n``, key and ``degree``, with metrics collected on write."""

    table: DataFrame
    thin: KeyStats
    thick: KeyStats
    near_bytes: int
    has_null: bool

    @classmethod
    def save(cls, degrees: DataFrame, key: str) -> DegreeTable:
        def sum_if_sql(value: str, condition: str) -> str:
            return f"coalesce(sum(if({condition}, {value}, 0)), 0)"

        def key_stats_sql(condition: str) -> str:
            sums = (
                sum_if_sql(value, condition)
                for value in ("1", "degree", row_size_sql(degrees))
            )
            return f"struct({', '.join(sums)}, min(if({condition}, degree, NULL)))"

        checkpointed = checkpoint(
            degrees,
            thin=key_stats_sql(_IS_BELOW_MIN_DEGREE),
            thick=key_stats_sql(f"NOT {_IS_BELOW_MIN_DEGREE}"),
            near_bytes=sum_if_sql(row_size_sql(degrees), _IS_NEAR_MIN_DEGREE),
            has_null=f"count({key}) < count(*)",
        )
        thin, thick = (
            KeyStats(*checkpointed.figures[name]) for name in ("thin", "thick")
        )
        return cls(
            checkpointed.rows,
            thin,
            thick,
            checkpointed.figures["near_bytes"],
            checkpointed.figures["has_null"],
        )

    @property
    def total(self) -> KeyStats:
        thin, thick = self.thin, self.thick
        return KeyStats(
            n_keys=thin.n_keys + thick.n_keys,
            n_rows=thin.n_rows + thick.n_rows,
            n_bytes=thin.n_bytes + thick.n_bytes,
            min_degree=thin.min_degree or thick.min_degree,
        )

    def can_broadcast(self, key_stats: KeyStats) -> bool:
        return fits_broadcast(self.table, key_stats.n_bytes)

    def without_thin(self) -> DegreeTable:
        return replace(
            self,
            table=self.table.filter(f"NOT {_IS_BELOW_MIN_DEGREE}"),
            thin=KeyStats(),
        )


class BipartiteSide:
    """The remaining keys on one side of the bipartite graph (users or items)."""

    def __init__(self, rows: DataFrame, key: str, thresholds: list[int]):
        counts = rows.groupBy(key).agg(F.count("*").alias("degree"))
        self.key = key
        self.degrees = DegreeTable.save(
            counts.withColumn("min_n", F.explode(F.lit(thresholds))), key
        )
        self._all_rows = rows
        self._n_rows = self.degrees.total.n_rows // max(len(thresholds), 1)
        self._hot_keys = HotKeys(rows, key)
        self._fringe: Materialized | None = None

    def restrict(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, self.degrees.table, "semi", self.degrees.total.n_bytes)

    def exclude(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, self.degrees.table, "anti", self.degrees.total.n_bytes)

    def drop_thin(self, rows: DataFrame, other: BipartiteSide) -> None:
        """Prune keys below the threshold and subtract their rows from the other side's degrees."""
        degrees = self.degrees
        if not degrees.thin.n_keys:
            return
        if degrees.thin.n_rows <= _BULK_FRACTION * degrees.total.n_rows:
            other.degrees = self._subtract_from_fringe(rows, other)
        elif degrees.can_broadcast(degrees.thick) and not degrees.can_broadcast(
            degrees.thin
        ):
            other.degrees = self._count_thick(other)
        else:
            other.degrees = self._subtract_thin(rows, other)
        self.degrees = degrees.without_thin()

    def _subtract_from_fringe(
        self, rows: DataFrame, other: BipartiteSide
    ) -> DegreeTable:
        degrees = self.degrees
        if self._fringe is not None:
            updated_degrees = self._subtract_thin(self._fringe.rows, other)
            # Both sides' row counts match unless a key outside the fringe fell below the threshold.
            if updated_degrees.total.n_rows == degrees.thick.n_rows:
                return updated_degrees
            self._fringe.release()
        fringe_rows = self._join(
            rows, degrees.table.filter(_IS_NEAR_MIN_DEGREE), "semi", degrees.near_bytes
        )
        self._fringe = stage(fringe_rows.select(self.key, other.key))
        return self._subtract_thin(self._fringe.rows, other)

    def _subtract_thin(self, rows: DataFrame, other: BipartiteSide) -> DegreeTable:
        pruned_keys = self.degrees.table.filter(_IS_BELOW_MIN_DEGREE)
        pruned_rows = self._join(rows, pruned_keys, "inner", self.degrees.thin.n_bytes)
        decrements = pruned_rows.selectExpr("min_n", other.key, "-1L AS degree")
        grouped = other._by_key(
            other.degrees.table.unionByName(decrements), self.degrees.thin.n_rows
        )
        degrees = grouped.agg(F.expr("sum(degree) AS degree"))
        # Previously pruned keys have only decrements, so their sums are negative.
        return DegreeTable.save(degrees.filter("degree > 0"), other.key)

    def _count_thick(self, other: BipartiteSide) -> DegreeTable:
        """Recount the other side's degrees from retained rows, for when that avoids a shuffle."""
        retained_keys = self.degrees.without_thin()
        retained_rows = self._join(
            self._all_rows, retained_keys.table, "inner", retained_keys.total.n_bytes
        )
        other_keys = other.degrees.table.selectExpr(
            "min_n", other.key, "0L AS degree", "true AS remains"
        )
        increments = retained_rows.selectExpr(
            "min_n", other.key, "1L AS degree", "false AS remains"
        )
        degrees = other._by_key(
            other_keys.union(increments), retained_keys.total.n_rows
        ).agg(F.expr("sum(degree) AS degree"), F.expr("any(remains) AS remains"))
        # Previously pruned keys also appear in these rows and must not be reintroduced.
        return DegreeTable.save(
            degrees.filter("remains AND degree > 0").drop("remains"), other.key
        )

    def _by_key(self, rows: DataFrame, n_deltas: int) -> GroupedData:
        """Group this side's degrees and their deltas, repartitioning so no task holds every key."""
        n_keys = self.degrees.total.n_keys
        repartitioned = repartition_for_grouping(
            rows, [self.key], n_keys + n_deltas, self._hot_keys
        )
        return repartitioned.groupBy("min_n", self.key)

    def _join(
        self, rows: DataFrame, keys: DataFrame, how: str, n_bytes: int
    ) -> DataFrame:
        is_fringe = self._fringe is not None and rows is self._fringe.rows
        return lookup_join(
            rows,
            keys,
            self.key,
            how,
            null_safe=self.degrees.has_null,
            lookup_bytes=n_bytes,
            hot_keys=self._hot_keys,
            n_rows=(
                self._fringe.count
                if is_fringe
                else self._n_rows + self.degrees.total.n_keys
            ),
        )


@dataclass(frozen=True)
class KCore:
    """The users and items in the k-core, with statistics from before and after each pass."""

    users: BipartiteSide
    items: BipartiteSide
    trace: list[PruningStats]

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the k-core, using the lowest threshold if there are several."""
        return self.items.restrict(self.users.restrict(rows)).select(*rows.columns)

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that :meth:`restrict` filters out."""
        pruned_item_rows = self.items.exclude(self.users.restrict(rows))
        return (
            self.users.exclude(rows).unionByName(pruned_item_rows).select(*rows.columns)
        )


def find_k_core(
    rows: DataFrame,
    user_col: str,
    item_col: str,
    min_n: int | Sequence[int],
    candidate_rows: DataFrame | None = None,
) -> KCore:
    """Alternately prune items and users with fewer than ``min_n`` rows until convergence.

    There is no iteration limit, so the result is always fully pruned. ``rows`` is scanned several
    times and should be cheap to read. Multiple thresholds share each scan, and the trace sums over
    them. If the rows outside some subset already form a k-core, pass that subset as
    ``candidate_rows`` to search only it for rows to prune.
    """
    thresholds = [min_n] if isinstance(min_n, int) else sorted(set(min_n))
    users, items = run_concurrently(
        rows.sparkSession,
        lambda key: BipartiteSide(rows, key, thresholds),
        (user_col, item_col),
    )
    prunable_rows = rows if candidate_rows is None else candidate_rows
    trace = [_build_pruning_stats(users.degrees.total, items.degrees.total)]
    while users.degrees.thin.n_keys or items.degrees.thin.n_keys:
        items.drop_thin(prunable_rows, users)
        users.drop_thin(prunable_rows, items)
        trace.append(_build_pruning_stats(users.degrees.total, items.degrees.total))
        log.info("pass %d leaves %s", len(trace) - 1, trace[-1])
    return KCore(users, items, trace)


def _build_pruning_stats(user_stats: KeyStats, item_stats: KeyStats) -> PruningStats:
    min_degree = (
        min(user_stats.min_degree, item_stats.min_degree) if item_stats.n_keys else None
    )
    return PruningStats(
        item_stats.n_rows, user_stats.n_keys, item_stats.n_keys, min_degree
    )
