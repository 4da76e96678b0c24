"""Schemas and readers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelforge.operators.joins import estimate_size_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``. Missing columns are null and extra columns are ignored."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs so text processing uses all cores."""
    docs = read_corpus(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if estimate_size_bytes(docs) < n_cores * _MIN_SPLIT_BYTES:
        return docs.repartition(n_cores, "doc_id")
    return docs
