"""WARC 1.1 records in Zstandard frames, following the IIPC specification for ``.warc.zst`` files.

A file starts with a skippable frame containing the compression dictionary. Each record is
compressed as a separate frame, which allows random access by offset.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic number of the dictionary frame, and the struct format of a skippable frame header.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"

_DICTIONARY_BYTES = 64 * 2**10
_SAMPLE_BYTES = 2 * 2**20
_END_OF_RECORD = b"\r\n\r\n"


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, adding its length and block digest. Fields set to ``None`` are omitted."""
    block_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, **block_fields}.items()
        if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + _END_OF_RECORD


def take_records_by_size(records: Iterator[bytes], n_bytes: int) -> Iterator[bytes]:
    """Yield records until their total size reaches or exceeds ``n_bytes``."""
    for record in records:
        yield record
        n_bytes -= len(record)
        if n_bytes <= 0:
            return


def write_archive(file: BinaryIO, records: Iterable[bytes], level: int) -> int:
    """Write a dictionary trained on the first records, then all records. Return the record count."""
    records = iter(records)
    sample = list(take_records_by_size(records, _SAMPLE_BYTES))
    dictionary = _train_dictionary(sample, level)
    dictionary_data = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    file.write(
        struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(dictionary_data))
        + dictionary_data
    )

    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    n_records = 0
    for part in (sample, records):
        for record in part:
            file.write(compressor.compress(record))
            n_records += 1
    return n_records


def _train_dictionary(sample: list[bytes], level: int) -> zstandard.ZstdCompressionDict:
    size = max(1024, min(_DICTIONARY_BYTES, sum(map(len, sample)) // 32))
    # Training fails with too few samples, so repeat the records of a tiny archive to get at least 8.
    training_samples = [record[:_SAMPLE_BYTES] for record in sample] * -(
        -8 // len(sample)
    )
    return zstandard.train_dictionary(
        size, training_samples, k=512, d=8, split_point=1.0, level=level
    )


def read_archive(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and block. Raise ``ValueError`` on a corrupt archive."""
    header_bytes = struct.calcsize(_FRAME_HEADER)
    magic, size = struct.unpack(
        _FRAME_HEADER, file.read(header_bytes).ljust(header_bytes)
    )
    if magic != DICTIONARY_MAGIC:
        raise ValueError("The archive does not start with a dictionary frame.")
    try:
        dictionary_data = file.read(size)
        if dictionary_data.startswith(zstandard.FRAME_HEADER):
            dictionary_data = zstandard.decompress(dictionary_data)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary_data)
        )
        stream = io.BufferedReader(
            decompressor.stream_reader(file, read_across_frames=True)
        )
        while version := stream.readline():
            yield _read_record(version, stream)
    except zstandard.ZstdError as error:
        raise ValueError(f"The archive is damaged: {error}") from error


def _read_record(version: bytes, stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    fields = {}
    while line := stream.readline().decode().strip():
        name, _, value = line.partition(":")
        fields[name] = value.strip()
    block = stream.read(int(fields.get("Content-Length", 0)))
    if (
        not version.startswith(b"WARC/")
        or stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD
    ):
        raise ValueError("The archive holds a record that is malformed or cut short.")
    return fields, block
