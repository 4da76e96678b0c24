"""Cutting Arrow batches of texts into words, inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work on words takes some twenty times the memory of the text, so it is done in slices.
_SLICE_BYTES = 2 * 2**20


class TokenizedTexts(NamedTuple):
    """Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, as places in ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with a bounded amount of ``text``. No text is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_no = np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_no, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space. A null text has no words."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    parts = lists.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    encoded = parts.dictionary_encode()
    words_before = np.concatenate([[0], np.cumsum(is_word)])
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        words_before[lists.offsets.to_numpy()],
    )
