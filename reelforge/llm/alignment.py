"""Near-duplicate verification within small candidate groups, using banded edit distance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from reelforge.llm.order_minhash import hash_with_occurrence

# Keeps floating-point error from pushing a product such as 0.8 * 5 across an integer boundary.
TOLERANCE = 1e-9

_COLUMN_BATCH_SIZE = 4096


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_distance``."""
    shorter, longer = sorted((left, right), key=len)
    if len(longer) - len(shorter) > max_distance:
        return False
    for _ in ("front", "back"):
        mismatches = np.flatnonzero(shorter != longer[: len(shorter)])
        prefix_len = mismatches[0] if len(mismatches) else len(shorter)
        shorter = shorter[prefix_len:][::-1]
        longer = longer[prefix_len:][::-1]
    return len(longer) <= max_distance or _is_within_banded_distance(
        longer.tolist(), shorter.tolist(), max_distance
    )


def _is_within_banded_distance(
    longer: list[int], shorter: list[int], max_distance: int
) -> bool:
    """Run a bit-parallel edit distance check on the diagonals reachable within ``max_distance``.

    Bit ``t`` of each vector represents diagonal ``t - slack`` (Hyyrö, 2003). ``vp`` and ``vn``
    mark the positive and negative vertical deltas in the current column; ``hp`` and ``hn`` mark
    the horizontal ones.
    """
    distance = len(longer) - len(shorter)
    slack = (max_distance - distance) // 2
    lookahead = distance + slack
    band_mask = (1 << (lookahead + slack + 1)) - 1
    final_diagonal_bit = 1 << lookahead
    vp, vn = band_mask >> slack << slack, 0

    # Maps each symbol of the longer sequence to (base offset, bitmask of positions from there).
    symbol_masks: dict[int, tuple[int, int]] = {}
    for column in range(-lookahead, len(shorter)):
        top_row = column - slack
        bottom_row = column + lookahead
        if bottom_row < len(longer):
            base, bits = symbol_masks.get(longer[bottom_row], (bottom_row, 0))
            if base < top_row:
                bits >>= top_row - base
                base = top_row if bits else bottom_row
            symbol_masks[longer[bottom_row]] = base, bits | 1 << (bottom_row - base)
        if column < 0:
            continue
        base, bits = symbol_masks.get(shorter[column], (top_row, 0))
        match_mask = (
            bits << (base - top_row) if base >= top_row else bits >> (top_row - base)
        )
        diagonal_zero = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not diagonal_zero & final_diagonal_bit:
            distance += 1
            if distance > max_distance:
                return False
        hp = vn | (band_mask ^ (diagonal_zero | vp))
        hn = diagonal_zero & vp
        diagonal_zero >>= 1
        vp = hn | (band_mask ^ (diagonal_zero | hp))
        vn = diagonal_zero & hp
    return True


def count_shared_shingles(texts: Sequence[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each pair of different texts, with multiplicity."""
    shingles = np.concatenate([hash_with_occurrence(text) for text in texts])
    order = np.argsort(shingles)
    text_indices = np.repeat(np.arange(len(texts)), [len(text) for text in texts])[
        order
    ]
    is_repeat = np.concatenate([[False], np.diff(shingles[order]) == 0])
    is_shared = is_repeat | np.roll(is_repeat, -1)
    text_indices = text_indices[is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1

    counts = np.zeros((len(texts), len(texts)))
    for first_column in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _COLUMN_BATCH_SIZE]
        )
        incidence = np.zeros(
            (len(texts), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[text_indices[start:end], columns[start:end] - first_column] = 1
        counts += incidence @ incidence.T
    return counts


def find_spanning_edges(
    texts: Sequence[np.ndarray], labels: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield edges connecting the labels of texts whose edit similarity is at least ``threshold``.

    A pair is aligned only if it shares enough shingles and is not already in the same component,
    so a cluster of near-duplicates takes about one alignment per text.
    """
    lengths = np.array([len(text) for text in texts])
    max_lengths = np.maximum.outer(lengths, lengths)
    overlap = np.triu(count_shared_shingles(texts) / max_lengths, 1)
    rows, cols = np.nonzero(
        (overlap >= threshold - TOLERANCE) & (labels[:, None] != labels)
    )
    by_overlap_desc = np.argsort(-overlap[rows, cols])

    components = labels.copy()
    for i, j in zip(rows[by_overlap_desc].tolist(), cols[by_overlap_desc].tolist()):
        if components[i] != components[j]:
            max_distance = int((1 - threshold + TOLERANCE) * max_lengths[i, j])
            if is_within_edit_distance(texts[i], texts[j], max_distance):
                low, high = sorted((components[i], components[j]))
                components[components == high] = low
    yield from {
        (old, new)
        for old, new in zip(labels.tolist(), components.tolist())
        if old != new
    }
