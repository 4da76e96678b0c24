"""Content-based title similarity from overview text. No user ratings are required."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import tokenize_words
from reelforge.operators.cosine import find_nearest_vectors
from reelforge.operators.joins import lookup_join
from reelforge.operators.lineage import checkpoint
from reelforge.plans.store import read_deduplicated_store


def compute_tf_idf_vectors(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return ``key`` and ``terms``, each text's L2-normalised vector of ``(weight, term)`` pairs.

    A term's weight is its count times its log inverse document frequency. Terms that occur in only
    one text or in all of them cannot add to any similarity, so they are dropped from the vector
    but still included in the norm.
    """
    tokenized = df.select(
        F.col(key_col).alias("key"), tokenize_words(text_col).alias("words")
    )
    documents = checkpoint(tokenized, n_worded="count_if(array_size(words) > 0)")
    doc_frequencies = checkpoint(
        documents.rows.select(F.explode(F.array_distinct("words")).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_texts"))
    )
    tokens = documents.rows.repartition("key").select(
        "key", F.explode("words").alias("term")
    )
    term_counts = tokens.groupBy("key", "term").count()
    weighted = lookup_join(
        term_counts,
        doc_frequencies.rows,
        "term",
        "inner",
        lookup_bytes=doc_frequencies.n_bytes,
    ).withColumn(
        "weight",
        F.col("count") * F.log(documents.figures["n_worded"] / F.col("n_texts")),
    )

    is_shared = (F.col("n_texts") > 1) & (F.col("weight") > 0)
    vectors = weighted.groupBy("key").agg(
        F.sqrt(F.sum(F.pow("weight", 2))).alias("length"),
        F.collect_list(F.when(is_shared, F.struct("weight", "term"))).alias("terms"),
    )
    normalized = F.transform(
        "terms",
        lambda entry: entry.withField("weight", entry["weight"] / F.col("length")),
    )
    return vectors.select("key", normalized.alias("terms"))


def overview_similar_titles(
    spark: SparkSession,
    data_dir: str,
    top: int = 5,
    filings: int = 8,
    cell_size: int = 512,
) -> DataFrame:
    """Find the titles with the most similar overviews for each stored title.

    The nearest-neighbour search is approximate and may miss a closer title, but the reported cosine
    similarities are exact. Raising ``filings`` or ``cell_size`` improves recall at proportional cost.
    """
    vectors = compute_tf_idf_vectors(
        read_deduplicated_store(spark, data_dir), "tconst", "overview"
    )
    return find_nearest_vectors(vectors, top, filings, cell_size).selectExpr(
        "key AS tconst", "other AS neighbour_tconst", "rank_no", "similarity"
    )
