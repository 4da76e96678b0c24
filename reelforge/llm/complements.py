"""Bin packing of document chunks into sequences, planned from a histogram of chunk lengths.

The plan's size and cost depend on the sequence capacity, not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

# The ordered chunk lengths in one sequence. A plan maps each pattern to its number of sequences.
Pattern = tuple[int, ...]

_MAX_COMBINATION_SIZE = 3


class ComplementIndex:
    """Subset-sum index over the singles, pairs and triples of chunks not yet packed.

    ``_ways[k, s]`` is the number of combinations of ``k`` available chunks whose lengths sum to
    ``s``. The table is indexed directly by sum, so one lookup shows whether a gap can be filled
    exactly.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMBINATION_SIZE + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` chunks of the given length, or remove them if ``count`` is negative."""
        usable_before = min(self.available[length], _MAX_COMBINATION_SIZE)
        self.available[length] += count
        usable_after = min(self.available[length], _MAX_COMBINATION_SIZE)
        if usable_before != usable_after:
            sizes = range(1, _MAX_COMBINATION_SIZE + 1)
            for size in sizes:
                self._ways[size] -= self._ways_with(length, usable_before, size)
            for size in reversed(sizes):
                self._ways[size] += self._ways_with(length, usable_after, size)

    def _ways_with(self, length: int, n_usable: int, size: int) -> np.ndarray:
        """Count combinations using ``length``. The counts for smaller sizes must exclude it."""
        ways = np.zeros_like(self.available)
        for n_used in range(1, min(n_usable, size) + 1):
            ways[n_used * length :] += self._ways[size - n_used, : -n_used * length]
        return ways

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.available[: limit + 1]).max(initial=0))

    def complement(self, gap: int) -> Pattern:
        """Return the fewest available chunks (up to three) that fill ``gap`` exactly, or ``()``."""
        for size in range(1, _MAX_COMBINATION_SIZE + 1):
            if self._ways[size, gap]:
                return next(filter(self._in_stock, self._combinations(gap, size)))
        return ()

    def _in_stock(self, lengths: Pattern) -> bool:
        return all(
            self.available[length] >= lengths.count(length) for length in lengths
        )

    def _combinations(self, total: int, size: int) -> Iterator[Pattern]:
        """Yield the most balanced combinations first, to save short chunks for small gaps."""
        if size == 1:
            yield (total,)
            return
        lengths = np.arange(-(-total // size), total)
        is_feasible = (self.available[lengths] > 0) & (
            self._ways[size - 1, total - lengths] > 0
        )
        for length in lengths[is_feasible].tolist():
            for rest in self._combinations(total - length, size - 1):
                yield (length, *rest)


def plan_sequences(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Build a plan that uses every chunk once: exact fits first, then best fit for the rest."""
    exact_plan, residual = pack_exact_fit(counts, capacity)
    return exact_plan + pack_best_fit(residual, capacity)


def pack_exact_fit(
    counts: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], Counter[int]]:
    """Return the patterns that fill a sequence exactly and the counts of the leftover chunks.

    Each sequence greedily takes the longest chunk that fits until a complement fills the remaining
    gap. The pattern is then repeated as often as the counts allow.
    """
    index = ComplementIndex(counts, capacity)
    plan = Counter()
    residual = Counter()
    while first_length := index.longest(capacity):
        pattern = ()
        gap = capacity
        selected = (first_length,)
        while any(selected):
            for length in selected:
                index.add(length, -1)
            pattern = pattern + selected
            gap = gap - sum(selected)
            selected = index.complement(gap) or (index.longest(gap),)
        pattern_counts = Counter(pattern)
        repeats = int(
            min(index.available[length] // n for length, n in pattern_counts.items())
        )
        for length, n in pattern_counts.items():
            index.add(length, -n * repeats)
        if gap:
            residual.update(
                {length: n * (1 + repeats) for length, n in pattern_counts.items()}
            )
        else:
            plan[pattern] += 1 + repeats
    return plan, residual


def pack_best_fit(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Pack chunks with best-fit decreasing, updating identical sequences as one group."""
    groups = [(capacity, (), sum(counts.values()))]
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            gap, pattern, n_sequences = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(gap // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            n_remaining -= per_sequence * n_filled
            insort(
                groups,
                (
                    gap - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(groups, (gap, pattern, n_sequences - n_filled))
    plan = Counter()
    for _, pattern, n_sequences in groups:
        if pattern:
            plan[pattern] += n_sequences
    return plan
