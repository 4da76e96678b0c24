"""Order MinHash sketches of texts (Marçais, DeBlasio, Pandey and Kingsford, 2019).

A text is represented as a sequence of word shingles, each labelled with its occurrence index.
A sketch entry hashes the few labelled shingles that rank lowest under one random permutation,
taken in their original text order. Texts share entries when they contain the same shingles in the
same order.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reelforge.llm.words import split_words

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_with_occurrence(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles become distinct."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    positions = np.arange(len(shingles), dtype=np.uint64)
    is_first = np.concatenate([[True], sorted_shingles[1:] != sorted_shingles[:-1]])
    occurrence = np.empty_like(shingles)
    occurrence[order] = positions - np.maximum.accumulate(positions * is_first)
    return _mix64(shingles + occurrence * _GOLDEN_GAMMA)


@dataclass(frozen=True)
class OrderMinHash:
    """Build sketches of ``n_entries`` hashes, each over ``n_sampled`` shingles of ``n_words`` words.

    Words are lower-cased. If a fraction ``s`` of two texts' shingles can be aligned, each entry
    matches with a probability of about ``(s / (2 - s)) ** n_sampled`` or more. With the defaults
    and ``s = 0.8``, one pair in 5,000 has no entry in common.
    """

    n_words: int = 5
    n_sampled: int = 3
    n_entries: int = 24

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle hashes in order. Short or empty texts yield one shingle."""
        vocabulary, word_ids, offsets = split_words(pc.utf8_lower(texts))
        vocab_hashes = map(
            xxh3_64_intdigest,
            vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        word_hashes = np.fromiter(vocab_hashes, np.uint64, len(vocabulary))[word_ids]
        return [
            self._of_words(word_hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]

    def _of_words(self, word_hashes: np.ndarray) -> np.ndarray:
        width = min(self.n_words, len(word_hashes))
        shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            shingles *= _GOLDEN_GAMMA
            shingles += word_hashes[offset : offset + len(shingles)]
        return shingles

    def sketches(self, doc_shingles: list[np.ndarray]) -> pa.ListArray:
        """Return each text's sketch entries. Entries from different permutations do not collide."""
        permutations = (
            _mix64(np.arange(1, self.n_entries + 1, dtype=np.uint64) * _GOLDEN_GAMMA)
            | 1
        )
        samples = np.empty(
            (len(doc_shingles), self.n_sampled, self.n_entries), np.uint64
        )
        for row, shingles in enumerate(doc_shingles):
            samples[row] = self._sample(hash_with_occurrence(shingles), permutations)
        entries = permutations
        for sample_index in range(self.n_sampled):
            entries = _mix64(entries + samples[:, sample_index])
        offsets = np.arange(len(doc_shingles) + 1) * self.n_entries
        return pa.ListArray.from_arrays(offsets, entries.view(np.int64).ravel())

    def _sample(self, shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
        ranks = permutations[:, None] * shingles
        entry_indices = np.arange(self.n_entries)
        positions = np.empty((self.n_sampled, self.n_entries), np.int64)
        for min_positions in positions:
            min_positions[:] = ranks.argmin(axis=1)
            ranks[entry_indices, min_positions] = 2**64 - 1
        return shingles[np.sort(positions, axis=0)]
