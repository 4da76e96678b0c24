"""Corpus-wide counts of the shingles that are exclusive to one class of documents.

Each task pre-aggregates its shingles, so heavily duplicated passages shrink before the shuffle.
The partial aggregates are hash-partitioned into shards as packed blocks, then merged per shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reducers for the fields after the shingle: min/max label, min/max doc_id and document count.
_MERGE_UFUNCS = (np.minimum, np.maximum, np.minimum, np.maximum, np.add)
_DOCUMENT_BATCH_SIZE = 256


def count_exclusive_shingles(doc_shingles: DataFrame, n_shards: int) -> DataFrame:
    """Count the shingles exclusive to one ``label``, by document frequency (``n_holders``).

    The input has ``doc_id``, ``label`` and distinct ``shingles``. In the result, ``count`` is the
    number of shingles and ``doc_id`` is the only document containing them, or null if several do.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
                yield _build_shard_blocks(
                    batch.slice(start, _DOCUMENT_BATCH_SIZE), n_shards
                )

    shards = doc_shingles.mapInArrow(
        pack_batches, "shard bigint, records binary"
    ).groupBy("shard")
    counts = shards.applyInArrow(
        _count_shard_shingles, "label bigint, doc_id bigint, n_holders bigint, n bigint"
    )
    return counts.groupBy("label", "doc_id", "n_holders").agg(F.sum("n").alias("count"))


def _merged(records: np.ndarray) -> np.ndarray:
    """Aggregate the records into one per shingle, sorted by shingle."""
    shingles, *stats = records[np.argsort(records[:, 0])].T
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    merged = (
        ufunc.reduceat(values, starts) for ufunc, values in zip(_MERGE_UFUNCS, stats)
    )
    return np.column_stack([shingles[starts], *merged])


def _build_shard_blocks(documents: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
    lengths = documents["shingles"].value_lengths().to_numpy()
    labels, ids = (
        documents[name].to_numpy().repeat(lengths) for name in ("label", "doc_id")
    )
    shingles = documents["shingles"].flatten().to_numpy()
    records = _merged(
        np.column_stack([shingles, labels, labels, ids, ids, np.ones_like(ids)])
    )
    records = records[np.argsort(records[:, 0] % n_shards)]
    shards, starts = np.unique(records[:, 0] % n_shards, return_index=True)
    blocks = [block.tobytes() for block in np.split(records, starts[1:])]
    return pa.record_batch([shards, blocks], ["shard", "records"])


def _count_shard_shingles(shard: pa.Table) -> pa.Table:
    records = np.frombuffer(b"".join(shard["records"].to_pylist()), np.int64)
    _, min_label, max_label, min_id, max_id, n_docs = _merged(
        records.reshape(-1, 1 + len(_MERGE_UFUNCS))
    ).T
    sole_doc_id = pa.array(min_id.copy(), mask=min_id != max_id)
    shingles = pa.table(
        {"label": min_label, "doc_id": sole_doc_id, "n_holders": n_docs}
    )
    exclusive = shingles.filter(min_label == max_label).group_by(
        shingles.column_names, use_threads=False
    )
    return exclusive.aggregate([([], "count_all")]).rename_columns({"count_all": "n"})
