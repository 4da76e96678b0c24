"""Approximate nearest neighbour search over sparse vectors, with exact cosine similarities.

Similar vectors usually share a high-weight term. Each vector is therefore indexed under several of
its terms, sampled by weighted MinHash: any term can be sampled, with probability proportional to
its squared weight, and similar vectors tend to sample the same terms. The index is sorted by term
and weight and split into equal-sized cells. Each task compares the full vectors within a cell and
emits only each vector's top matches. A frequent term just spans more cells, so cost grows linearly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.operators.ranking import top_per_group, with_batch_no, with_rank
from reelforge.operators.tasks import register_module_by_value

register_module_by_value(__name__)

# Multiply a cell's vectors in blocks of this many terms to bound task memory.
_TERMS_PER_BLOCK = 4096


def find_nearest_vectors(
    vectors_df: DataFrame, k: int, n_hashes: int = 8, cell_size: int = 512
) -> DataFrame:
    """Return up to ``k`` neighbours (``other``) per ``key``, with ``similarity`` and ``rank_no``.

    ``vectors_df`` must have a unique string ``key`` and ``terms``, an array of ``(weight, term)``
    with positive, L2-normalised weights. Increasing ``n_hashes`` or ``cell_size`` improves recall
    at a proportional cost.
    """
    uniform_sql = (
        "(shiftrightunsigned(xxhash64(filing, entry.term), 11) + 1) / pow(2, 53)"
    )
    exponential_sql = f"-ln({uniform_sql}) / pow(entry.weight, 2)"
    hashed_terms_sql = (
        f"transform(terms, entry -> struct({exponential_sql}, entry AS entry))"
    )
    sampled_terms_sql = f"transform(sequence(1, {n_hashes:d}), filing -> array_min({hashed_terms_sql}).entry)"
    index_df = vectors_df.selectExpr(
        "key", "terms", f"inline(array_compact(array_distinct({sampled_terms_sql})))"
    )
    cells_df = with_batch_no(
        with_rank(index_df, ["term", F.desc("weight"), "key"]).rows, cell_size
    )

    def score_cell(cell: pa.Table) -> pa.Table:
        return _find_cell_neighbours(cell, k)

    pairs_df = (
        cells_df.select("batch_no", "key", "terms")
        .groupBy("batch_no")
        .applyInArrow(score_cell, "key string, other string, similarity double")
        .groupBy("key", "other")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_per_group(pairs_df, ["key"], [F.desc("similarity"), "other"], k)


def _find_cell_neighbours(cell: pa.Table, k: int) -> pa.Table:
    _, unique_indices = np.unique(cell["key"].to_numpy(), return_index=True)
    keys, vectors = (
        cell[name].take(unique_indices).combine_chunks() for name in ("key", "terms")
    )
    vector_indices = vectors.value_parent_indices().to_numpy()
    weights = vectors.flatten().field("weight").to_numpy()
    term_ids = vectors.flatten().field("term").dictionary_encode().indices.to_numpy()

    similarity = np.zeros((len(keys), len(keys)))
    block_ids, block_offsets = np.divmod(term_ids, _TERMS_PER_BLOCK)
    for block_id in range(block_ids.max() + 1):
        in_block = block_ids == block_id
        block = np.zeros((len(keys), block_offsets[in_block].max() + 1))
        block[vector_indices[in_block], block_offsets[in_block]] = weights[in_block]
        similarity += block @ block.T
    np.fill_diagonal(similarity, 0)

    top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    scores = np.take_along_axis(similarity, top_indices, axis=1)
    row_idx, rank_idx = np.nonzero(scores > 0)
    return pa.table(
        {
            "key": keys.take(row_idx),
            "other": keys.take(top_indices[row_idx, rank_idx]),
            "similarity": np.minimum(scores[row_idx, rank_idx], 1.0),
        }
    )
