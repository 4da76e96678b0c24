import itertools
import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelforge.llm.complements import ComplementIndex, pack_best_fit, plan_sequences
from reelforge.llm.packing import (
    assemble_sequences,
    pack_pieces,
    packed_pieces,
    build_packing_layout,
)
from reelforge.llm.tokens import (
    ID_TYPE,
    Encoder,
    tokenize_into_chunks,
    resolve_tokenizer_path,
)
from reelforge.sources.values import create_small_df
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, generate_words
from tests.support import assert_rows_equal

COUNTS = st.dictionaries(st.integers(1, 24), st.integers(1, 6), max_size=8)
FRAGMENTS = [
    *"aZéÉßİΣς字😀 \n\t\u00a0\u0301\x1c.,'-1",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "Word",
]


def encode_to_id_bytes(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


def assert_valid_layout(layout_df, rows, capacity):
    """Assert that all chunks are present and contiguous, and return each sequence's length."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        chunks = itertools.batched(
            encode_to_id_bytes(tokenizer, text) + bytes(4), 4 * capacity
        )
        for n, id_bytes in enumerate(chunks):
            expected[
                doc_id, n, n * capacity, len(id_bytes) // 4, zlib.crc32(bytes(id_bytes))
            ] += 1
    actual = layout_df.collect()
    sequence_lengths = Counter()
    assert Counter(tuple(row[:5]) for row in actual) == expected
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    return sequence_lengths


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = (
        Path(resolve_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.goes_by_word == name.startswith("word")

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
        )
    )
    def assert_encodings_match(texts):
        actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
        assert actual == [encode_to_id_bytes(tokenizer, text) for text in texts]

    assert_encodings_match()


@settings(deadline=None, database=None)
@given(COUNTS, COUNTS)
def test_index_finds_complement_when_available(counts, removed_counts):
    index = ComplementIndex(Counter(counts) + Counter(removed_counts), 24)
    for length, count in removed_counts.items():
        index.add(length, -count)
    available_lengths = list(Counter(counts).elements())
    min_chunks_by_sum = {
        sum(subset): n
        for n in (3, 2, 1)
        for subset in itertools.combinations(available_lengths, n)
    }
    for gap in range(25):
        complement = index.complement(gap)
        assert len(complement) == min_chunks_by_sum.get(gap, 0) and sum(complement) in (
            0,
            gap,
        )
        assert Counter(complement) <= Counter(counts)


@settings(deadline=None, database=None)
@given(COUNTS, st.sampled_from([1, 10**12]))
def test_plan_uses_each_chunk_exactly_once(counts, multiplier):
    counts, used_counts = {
        length: n * multiplier for length, n in counts.items()
    }, Counter()
    for pattern, n_sequences in plan_sequences(counts, 24).items():
        assert sum(pattern) <= 24
        used_counts.update(
            {length: n * n_sequences for length, n in Counter(pattern).items()}
        )
    assert used_counts == counts


def test_complement_packing_uses_fewer_sequences_than_best_fit():
    counts = {4: 2, 3: 4}
    assert (plan_sequences(counts, 10).total(), pack_best_fit(counts, 10).total()) == (
        2,
        3,
    )


def test_sample_packing_is_near_optimal(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    sequence_lengths = assert_valid_layout(
        packed_pieces(spark, sample_dir), zip(table["doc_id"], table["text"]), 2048
    )
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 2048) + 1


def test_handles_edge_cases_and_long_texts(spark):
    rows = [
        (1, " ".join(generate_words(50_000, "long"))),
        (2, "a " * 15),
        (3, "a " * 16),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert_valid_layout(
        build_packing_layout(make_documents_df(spark, rows), 16), rows, 16
    )


def test_sequences_contain_chunk_token_ids(spark):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    chunks = tokenize_into_chunks(
        make_documents_df(spark, [(1, "the cat"), (2, "a dog in fog")]), 8
    )
    expected_ids = bytes(4).join(
        encode_to_id_bytes(tokenizer, text) for text in ("a dog in fog", "the cat", "")
    )
    assert_rows_equal(
        assemble_sequences(pack_pieces(chunks, 8)), [(0, expected_ids, [2, 1], [5, 3])]
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(
            create_small_df(
                spark, [(1, 0, 9)], "doc_id bigint, piece int, length bigint"
            ),
            8,
        )


def test_empty_input_returns_no_rows(spark):
    assert build_packing_layout(make_documents_df(spark, [])).count() == 0
