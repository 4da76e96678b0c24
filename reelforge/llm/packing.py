"""Pack tokenised documents into as few training sequences as possible.

Chunks of equal length are interchangeable, so the packing plan for the whole corpus is computed
from its length histogram, which has one row per length up to the capacity. Each chunk is then
assigned a slot based on its rank among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.complements import Pattern, plan_sequences
from reelforge.llm.rows import uniform_hash, with_prefix_sum
from reelforge.llm.tables import read_documents
from reelforge.llm.tokens import tokenize_into_chunks
from reelforge.operators.lineage import stage
from reelforge.sources.values import create_small_df

SEQUENCE_LENGTH = 2048

_SLOT_SCHEMA = """length bigint, first_rank bigint, end_rank bigint, per_sequence bigint,
    first_sequence bigint, first_offset bigint"""


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Chunks need ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; a null or out-of-range
    length raises ``ValueError``. Extra columns pass through, but existing ``sequence_id`` and
    ``offset`` columns are overwritten. Duplicate rows and null ids get their own slots. Chunks of
    equal length are placed by a hash of their ids, not by row order. Empty input returns no rows.
    """
    staged = stage(
        chunks.drop("sequence_id", "offset"),
        n_fitting=f"count_if(length BETWEEN 1 AND {capacity:d})",
    )
    if staged.figures["n_fitting"] < staged.count:
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    histogram = dict(staged.rows.groupBy("length").count().collect())
    slots_df = create_small_df(
        chunks.sparkSession,
        _generate_slots(plan_sequences(histogram, capacity)),
        _SLOT_SCHEMA,
    )

    sort_key = uniform_hash("doc_id", "piece").alias("draw")
    keyed_df = staged.rows.select(
        "length", sort_key, "doc_id", "piece", F.struct("*").alias("row")
    )
    ranked_df = with_prefix_sum(
        keyed_df, ["length"], ["draw", "doc_id", "piece"], F.lit(1), "rank"
    )
    # Safe to broadcast: each pattern (nearly) exhausts a length, so capacity bounds the slot count.
    joined_df = ranked_df.join(F.broadcast(slots_df), "length")
    return joined_df.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def _generate_slots(plan: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and target position for each distinct length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_sequences in plan.items():
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * n_sequences
            yield length, first_rank, next_rank[
                length
            ], per_sequence, first_sequence, offset
            offset += length * per_sequence
        first_sequence += n_sequences


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, with its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def build_packing_layout(
    docs: DataFrame, capacity: int = SEQUENCE_LENGTH, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenise and pack documents, replacing each chunk's token ids with their CRC32 checksum."""
    chunks = tokenize_into_chunks(docs, capacity, tokenizer_file)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Assign documents to training sequences, splitting only those that exceed the capacity."""
    return build_packing_layout(
        read_documents(spark, data_dir), capacity, tokenizer_file
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Build the packed training sequences, including their token ids."""
    chunks = tokenize_into_chunks(
        read_documents(spark, data_dir), capacity, tokenizer_file
    )
    return assemble_sequences(pack_pieces(chunks, capacity))
