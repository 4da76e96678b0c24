"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.tables import SCHEMAS
from reelforge.sources.values import create_small_df

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "key",
    "row",
    "label",
    "score",
    "kept",
    "group",
    "epoch",
    "domain",
    "budget",
    "n_tokens",
    "length",
    "piece",
    "offset",
    "start",
    "name",
    "value",
    "count",
    "host",
    "path",
    "digest",
)

# Null and empty texts, a duplicate row, an ID with two different texts, and null IDs.
EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, "a row that comes twice"),
    (903, "a row that comes twice"),
    (904, "one text under this id"),
    (904, "and quite another one"),
    (None, "a text without an id"),
    (None, None),
]


def generate_words(n_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdfgkmnprstv" for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame, padding short rows with nulls and adding clashing columns."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return with_clashing_columns(
        create_small_df(spark, padded_rows, SCHEMAS["documents"]).repartition(3)
    )
