"""Tokenize documents into little-endian 32-bit token ids, using a ``tokenizers`` file."""

from __future__ import annotations

import codecs
import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from reelforge.llm.words import split_words, slice_text_batches

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = (
    "It's a Trial,  of\tSPACES\nand (odd) marks... ÉTÉ àí straße 12.5% x-ray 字 a"
)

# Byte-level vocabularies map non-printable bytes to code points starting at 256.
# The space is left unmapped because it is only used here to separate stems.
_UNPRINTABLE = {
    byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])
}
_BYTE_TO_UNICODE = (
    bytes(range(256)).decode("latin-1").translate(_UNPRINTABLE | {ord(" "): " "})
)

_MAX_CACHED_PARTS = 600_000
_PARTS_PER_CALL = 512


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return ``path`` if given, otherwise the default tokenizer file in ``TOKENIZER_DIR``."""
    if path is not None:
        return path
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR.")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    A lower-casing, byte-level tokenizer with an end-of-word suffix encodes each word independently
    of its context. For such tokenizers, ids are cached and only unseen words are tokenized, which
    is several times faster. A probe text determines whether this fast path applies.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._stems = _TokenCache()
        self._endings = _TokenCache()
        self.goes_by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = 1
            self._for_stems = Tokenizer(self._tokenizer.model)
            self._for_stems.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            probe = pa.array([_PROBE_TEXT])
            self.goes_by_word = self._by_word(probe) == self._each(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as packed bytes. A null text produces no ids."""
        return (self._by_word if self.goes_by_word else self._each)(
            texts.cast(pa.string())
        )

    def _each(self, texts: pa.Array) -> pa.Array:
        text_list = texts.fill_null("").to_pylist()
        encodings = self._tokenizer.encode_batch_fast(
            text_list, add_special_tokens=False
        )
        return pa.array(
            [np.array(enc.ids, ID_TYPE).tobytes() for enc in encodings], pa.binary()
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        """Encode stems and endings separately, as ``Word``, ``word,`` and ``word.`` share a stem.

        A word that is not Latin letters followed by optional punctuation has no stem and is
        encoded entirely as an ending.
        """
        words, word_indices, offsets = split_words(texts)
        endings = pc.utf8_ltrim(words, _LATIN_LETTERS)
        has_stem = pc.equal(pc.ascii_rtrim(endings, string.punctuation), "")
        stems = pc.if_else(
            has_stem, pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation)), ""
        )
        ids = pc.binary_join_element_wise(
            self._stems.ids_of(stems, self._in_one_text),
            self._endings.ids_of(pc.if_else(has_stem, endings, words), self._each),
            b"",
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, ids.take(word_indices)), b""
        )

    def _in_one_text(self, stems: pa.Array) -> pa.Array:
        """Encode stems in one direct call to the model, as they are already normalised and split."""
        text = " ".join(stems.to_numpy(zero_copy_only=False))
        byte_level_text, _ = codecs.charmap_decode(
            text.encode(), "strict", _BYTE_TO_UNICODE
        )
        ids = np.array(
            self._for_stems.encode_batch_fast([byte_level_text])[0].ids, ID_TYPE
        )
        offsets = (
            np.flatnonzero(np.append(True, self._ends_word[ids])) * ID_TYPE.itemsize
        )
        if len(offsets) != len(stems) + 1:
            return self._each(stems)
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(stems), buffers)


class _TokenCache:
    """Bounded cache of token ids by word part. It never evicts, as frequent parts appear early."""

    def __init__(self):
        self._parts = pa.array([""])
        self._ids = pa.array([b""])

    def ids_of(
        self, parts: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        distinct = parts.dictionary_encode()
        dict_indices = pc.index_in(self._parts, distinct.dictionary)
        cache_indices = np.full(len(distinct.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        )

        misses = distinct.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._parts) + np.arange(len(misses))
        batches = (
            misses.slice(start, _PARTS_PER_CALL)
            for start in range(0, len(misses), _PARTS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(encode, batches)])
        if len(self._parts) < _MAX_CACHED_PARTS:
            self._parts, self._ids = pa.concat_arrays([self._parts, misses]), ids
        return ids.take(cache_indices[distinct.indices.to_numpy()])


def with_token_count(df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, its token count including one end-of-text token."""

    def append_token_count(batch: pa.RecordBatch, ids: pa.Array) -> pa.RecordBatch:
        n_ids = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
        return batch.append_column("n_tokens", pa.array(n_ids + 1))

    return _map_token_ids(
        df.drop("n_tokens"), tokenizer_file, append_token_count, "n_tokens bigint"
    )


def tokenize_into_chunks(
    docs: DataFrame, max_length: int, tokenizer_file: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the ids into chunks of ``max_length``.

    Each row has ``doc_id``, the zero-based chunk index ``piece``, ``start`` and ``length`` in
    tokens, and ``ids`` as packed bytes. A document's last chunk may be shorter. Null or empty text
    yields only the end-of-text token. Rows with a null or duplicate id are encoded like any other.
    Extra columns are ignored.
    """
    if max_length < 1:
        raise ValueError(f"A piece must hold at least one token, got {max_length}.")
    eos_token = np.array([eos_id], ID_TYPE).tobytes()
    chunk_bytes = max_length * ID_TYPE.itemsize

    def split_into_chunks(batch: pa.RecordBatch, ids: pa.Array) -> pa.RecordBatch:
        row_indices, chunk_indices, chunks = [], [], []
        for row_index, token_ids in enumerate(ids.to_pylist()):
            with_eos = token_ids + eos_token
            for chunk_index, start in enumerate(range(0, len(with_eos), chunk_bytes)):
                row_indices.append(row_index)
                chunk_indices.append(chunk_index)
                chunks.append(with_eos[start : start + chunk_bytes])
        exploded = batch.take(row_indices).append_column(
            "piece", pa.array(chunk_indices, pa.int32())
        )
        return exploded.append_column("ids", pa.array(chunks, pa.binary()))

    chunks = _map_token_ids(
        docs.select("doc_id", "text"),
        tokenizer_file,
        split_into_chunks,
        "piece int, ids binary",
    )
    return chunks.selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_length:d}L AS start",
        f"length(ids) div {ID_TYPE.itemsize} AS length",
        "ids",
    )


def _map_token_ids(
    df: DataFrame,
    tokenizer_file: str | None,
    build_output: Callable[[pa.RecordBatch, pa.Array], pa.RecordBatch],
    added_columns: str,
) -> DataFrame:
    """Tokenize ``text`` and call ``build_output`` on each batch's other columns and token ids."""
    definition = Path(resolve_tokenizer_path(tokenizer_file)).read_text(
        encoding="utf-8"
    )
    broadcast_state = df.sparkSession.sparkContext.broadcast({"definition": definition})

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            # A worker caches the broadcast value, so all its tasks in this job share one encoder.
            state = broadcast_state.value
            if "encoder" not in state:
                state["encoder"] = Encoder(state["definition"])
            yield build_output(
                batch.drop_columns("text"), state["encoder"].encode(batch["text"])
            )

    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(added_columns)])
    return df.mapInArrow(encode_batches, schema)
