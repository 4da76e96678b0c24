import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelforge.llm.alignment import is_within_edit_distance
from reelforge.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from reelforge.llm.order_minhash import OrderMinHash
from reelforge.llm.private_shingles import count_exclusive_shingles
from reelforge.sources.values import create_small_df
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, generate_words
from tests.support import assert_rows_equal


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_near_dedup(texts):
    shingles = [
        [tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))]
        for words in texts
    ]
    shingle_counts, labels = list(map(Counter, shingles)), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        max_length = max(len(shingles[a]), len(shingles[b]))
        if (
            labels[a] != labels[b]
            and 2 * (shingle_counts[a] & shingle_counts[b]).total() >= max_length
        ):
            if 5 * edit_distance(shingles[a], shingles[b]) <= max_length:
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return [(doc_id, label, doc_id == label) for doc_id, label in enumerate(labels)]


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng.randint(0, 1), rng.random()
        )
    return words


SEQUENCES = st.lists(st.integers(0, 3), max_size=24)


@settings(max_examples=400, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_banded_edit_distance_matches_full_matrix(first, second):
    distance = edit_distance(first, second)
    for limit in range(max(0, distance - 2), distance + 3):
        assert is_within_edit_distance(np.array(first), np.array(second), limit) == (
            distance <= limit
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    words = [f"w{n}" for n in range(300)]
    minhash = OrderMinHash(n_words=1)
    texts = [words, [word.upper() for word in words], words[::-1], words * 20]
    shingles = minhash.shingles(pa.array(map(" ".join, texts)))
    original, *variants = map(set, minhash.sketches(shingles).to_pylist())
    assert [len(original & variant) for variant in variants] == [
        minhash.n_entries,
        0,
        0,
    ]


def test_counts_only_shingles_exclusive_to_one_cluster(spark):
    rows = [(1, 1, [-9, 10, 11, 12]), (2, 1, [-9, 10, 13]), (3, 3, [-9, 14, 15, 16])]
    shingles_df = create_small_df(
        spark, rows, "doc_id bigint, label bigint, shingles array<bigint>"
    )
    expected = [(1, None, 2, 1), (1, 1, 1, 2), (1, 2, 1, 1), (3, 3, 1, 3)]
    assert_rows_equal(
        count_exclusive_shingles(shingles_df.repartition(2), n_shards=3), expected
    )


@pytest.mark.parametrize("cell_documents", [256, 2])
def test_clusters_match_brute_force_regardless_of_cell_size(spark, cell_documents):
    rng = random.Random(2)
    passage = generate_words(70, "passage")
    texts = [
        apply_random_edits(generate_words(80, n % 6), rng.randint(0, 5), rng)
        for n in range(48)
    ]
    texts += [
        passage + generate_words(rng.randint(2, 40), f"tail {n}") for n in range(25)
    ]
    texts += [passage[35:] + passage[:35], ["la"] * 60, ["la"] * 66, ["la"] * 120]
    texts += [generate_words(50, f"alone {n}") for n in range(10)]
    expected = brute_force_near_dedup(texts)
    assert 20 < sum(is_kept for *_, is_kept in expected) < len(texts) - 20
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    assert_rows_equal(
        find_near_duplicates(docs, NearDedupConfig(cell_documents=cell_documents)),
        expected,
    )


def test_handles_edge_cases_and_long_texts(spark):
    long_doc = generate_words(60_000, "long")
    texts = [
        long_doc,
        apply_random_edits(long_doc, 300, random.Random(3)),
        long_doc[:40_000] + generate_words(20_000, "other end"),
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (5, "Two words"),
        (6, "two\nWORDS "),
        (7, "two birds"),
    ]
    docs = make_documents_df(spark, [*rows, *EDGE_CASE_DOCUMENTS])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        zip([0, 2, 5, 7, 901, 903, 904, 904, None, None]),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
