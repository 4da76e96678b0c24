"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage and the data directory. All but the
last return a subset of their input rows with the schema unchanged. See each stage's operator for
how it handles nulls, empty and long texts, duplicate rows and extra columns. Empty input produces
empty output at every stage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelforge.llm.exact_dedup import drop_exact_duplicates
from reelforge.llm.mixing import DEFAULT_MIXTURE_CONFIG, mix_documents
from reelforge.llm.near_dedup import drop_near_duplicates
from reelforge.llm.packing import build_packing_layout
from reelforge.llm.tables import read_documents
from reelforge.llm.toxicity import drop_toxic, fit_on_training_labels
from reelforge.operators.lineage import stage

# A second epoch would reintroduce duplicates right after deduplication. With a single epoch, the
# target weights are approximated by dropping 20% of the tokens.
MIXTURE_CONFIG = replace(DEFAULT_MIXTURE_CONFIG, max_epochs=1, corpus_share=0.8)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        docs, fit_on_training_labels(spark, read_documents(spark, sf_dir), sf_dir)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the smallest id in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents up to the token budgets of their domain, language and source."""
    return mix_documents(docs, MIXTURE_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a sequence and an offset within it."""
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_documents(spark, sf_dir)
    previous = None
    for _, stage_fn in STAGES:
        materialized = stage(stage_fn(spark, docs, sf_dir))
        if previous is not None:
            previous.release()
        docs, previous = materialized.rows, materialized
    return docs
