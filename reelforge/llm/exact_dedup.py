"""Exact deduplication by deterministic block encoding, using only DataFrame functions.

Texts are split into fixed-size blocks, and each distinct block gets an integer id by sorting.
Adjacent ids are paired and the pairs encoded in the same way, level by level, until each document
has a single id (Karp, Miller and Rosenberg, 1972). Hashes only select the bucket in which a block
is sorted. Equality is always decided on the bytes, so different texts never share an id.

The text is shuffled only once. All later levels shuffle integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.llm.rows import (
    document_key,
    let,
    select_documents,
    text_or_empty,
    with_group_aggregates,
)
from reelforge.llm.tables import read_documents
from reelforge.operators.counting import union_all
from reelforge.operators.joins import BROADCAST_BYTES
from reelforge.operators.lineage import Materialized, stage
from reelforge.operators.tasks import get_parallelism

BLOCK_BYTES = 4096

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"[\t-\r ](?:[\t-\r ]+|(?<! ))"

# The sample only selects the hot symbols to encode before the shuffle; it never affects grouping.
_SAMPLE_FRACTION = 0.02
_PAIR_BYTES = 32


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are compared after collapsing each run of ASCII whitespace to one space, and null is
    treated as empty. Each duplicate group keeps its smallest id, with nulls last. Rows with the
    same id and text are reported once, but all count towards ``group_size``. Different texts with
    the same id are separate documents. Extra columns are ignored, texts may be of any length, and
    empty input produces no rows.
    """
    return _flag_duplicates(docs, block_bytes).drop("key")


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one full input row for each document that :func:`find_exact_duplicates` keeps."""
    return select_documents(docs, _flag_duplicates(docs, block_bytes).filter("kept"))


def _flag_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"].alias(
        "keeper"
    )
    group_size = F.sum("n_rows").alias("group_size")
    return with_group_aggregates(
        assign_text_ids(docs, block_bytes), "identity", min_key, group_size
    ).select(
        "key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("keeper")).alias("kept"),
        "text_sha256",
        "key",
    )


def assign_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Materialized:
    """Assign each document ``key`` an integer ``identity``, shared exactly when texts are equal.

    Ids are not stable across calls. The result also includes ``n_rows`` and ``text_sha256``.
    """
    if block_bytes < 1:
        raise ValueError(f"A block must have at least one byte, got {block_bytes}.")
    sample_df = _split_into_blocks(docs.sample(_SAMPLE_FRACTION, seed=0), block_bytes)
    levels = [
        _pair_adjacent_ids(
            _encode_symbols(
                _split_into_blocks(docs, block_bytes), sample_df, block_bytes
            ),
            level=0,
        )
    ]
    while levels[-1].figures["unfinished"]:
        pending_df = levels[-1].rows.filter("width > 1")
        levels.append(_pair_adjacent_ids(_encode_pairs(pending_df), level=len(levels)))

    roots_df = _encode_pairs(
        union_all(level.rows.filter("width = 1") for level in levels)
    )
    text_ids = stage(
        roots_df.select("key", F.col("name").alias("identity"), "n_rows", "text_sha256")
    )
    for level in levels:
        level.release()
    return text_ids


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into blocks, with ``symbol`` (bytes), ``place`` (index), ``width`` (count).

    Only the first block carries the document's ``text_sha256`` and contributes to ``n_rows``.
    """
    content = F.regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, " ").cast("binary")
    n_blocks = F.greatest(F.ceil(F.length("content") / block_bytes), F.lit(1)).cast(
        "int"
    )
    normalized_df = docs.select(document_key(), content.alias("content")).withColumns(
        {"width": n_blocks, "text_sha256": F.sha2("content", 256)}
    )

    def slice_blocks(text_bytes: Column) -> Column:
        indices = F.sequence(F.lit(0), F.col("width") - 1)
        return F.transform(
            indices, lambda i: F.substring(text_bytes, i * block_bytes + 1, block_bytes)
        )

    blocks = F.posexplode(let(F.col("content"), slice_blocks)).alias("place", "symbol")
    is_first = F.col("place") == 0
    return normalized_df.select("key", "width", "text_sha256", blocks).withColumns(
        {
            "text_sha256": F.when(is_first, F.col("text_sha256")),
            "n_rows": is_first.cast("bigint"),
        }
    )


def _pair_adjacent_ids(encoded_df: DataFrame, level: int) -> Materialized:
    """Pair adjacent ids into the next level's symbols. An odd trailing id is paired with null."""
    left, right = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    symbol = F.struct(
        F.lit(level).alias("level"), left.alias("left"), right.alias("right")
    )
    next_level_cols = F.expr("place div 2 AS place"), F.expr(
        "(width + 1) div 2 AS width"
    )
    pairs_df = encoded_df.groupBy("key", *next_level_cols).agg(
        symbol.alias("symbol"),
        F.sum("n_rows").alias("n_rows"),
        F.max("text_sha256").alias("text_sha256"),
    )
    return stage(pairs_df, unfinished="count_if(width > 1)")


def _encode_pairs(pairs_df: DataFrame) -> DataFrame:
    return _encode_symbols(
        pairs_df, pairs_df.sample(_SAMPLE_FRACTION, seed=0), _PAIR_BYTES
    )


def _encode_symbols(
    df: DataFrame, sample_df: DataFrame, symbol_bytes: int
) -> DataFrame:
    """Dictionary-encode ``symbol`` into ``name``, an integer id unique to each distinct symbol.

    An id combines a hash bucket with the symbol's dense rank in that bucket. Symbols that are
    frequent in ``sample_df`` would skew their bucket, so they get negative ids from a broadcast
    lookup table instead, and their rows are salted across all buckets with ``symbol`` set to null.
    """
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("symbol"))
    symbol_id = F.shiftleft("bucket", 32) + rank
    hot_symbols_df = _find_hot_symbols(sample_df, symbol_bytes).withColumn(
        "bucket", _hash_bucket("symbol")
    )
    hot_ids_df = F.broadcast(
        hot_symbols_df.select("symbol", (-symbol_id).alias("given_name"))
    )

    is_cold = F.col("given_name").isNull()
    bucket = F.when(is_cold, _hash_bucket("symbol")).otherwise(
        _hash_bucket("key", "place")
    )
    bucketed_df = df.join(hot_ids_df, "symbol", "left").withColumns(
        {"bucket": bucket, "symbol": F.when(is_cold, F.col("symbol"))}
    )
    encoded_df = bucketed_df.withColumn("name", F.coalesce("given_name", symbol_id))
    return encoded_df.drop("symbol", "bucket", "given_name")


def _hash_bucket(*columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 33)


def _find_hot_symbols(sample_df: DataFrame, symbol_bytes: int) -> DataFrame:
    """Return repeated symbols with a share of ``1 / max_symbols`` or more, a broadcastable set."""
    max_symbols = min(
        4 * get_parallelism(sample_df.sparkSession),
        max(1, BROADCAST_BYTES // symbol_bytes),
    )
    counts_df = sample_df.groupBy("symbol").count()
    min_count = F.greatest(
        counts_df.agg(F.sum("count")).scalar() / max_symbols, F.lit(2)
    )
    return counts_df.filter(F.col("count") >= min_count).select("symbol")


def exact_duplicates(
    spark: SparkSession, data_dir: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates."""
    return find_exact_duplicates(read_documents(spark, data_dir), block_bytes)
