"""Write pages to dictionary-compressed WARC archives and read them back.

Tasks stream archives directly to shared storage, using file names unique to each task attempt. A
manifest, committed by Spark, lists the archives from successful attempts. Readers only open files
in the manifest, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelforge.llm.rows import text_or_empty
from reelforge.llm.tables import read_corpus
from reelforge.llm.warc_format import (
    format_record,
    read_archive,
    sha1_base32,
    take_records_by_size,
    write_archive,
)
from reelforge.operators.joins import HotKeys, lookup_join
from reelforge.operators.lineage import stage
from reelforge.operators.tasks import get_parallelism
from reelforge.sources import files
from reelforge.sources.landing import resolve_arrow_location

_MANIFEST_SCHEMA = pa.schema(
    {"name": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 8 * 2**20


@dataclass(frozen=True)
class ArchiveOptions:
    """Options for writing WARC archives.

    Payloads smaller than ``min_revisit_bytes`` are not deduplicated. A task rolls over to a new
    archive after ``archive_bytes`` of uncompressed records.
    """

    min_revisit_bytes: int = 0
    archive_bytes: int = 2**30
    level: int = 3


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    options: ArchiveOptions = ArchiveOptions(),
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    ``folder`` must not already contain a manifest, and must be on a file system that Arrow can
    access from every executor. Among pages with identical payloads, the one with the smallest id is
    written as a ``response`` and the others as ``revisit`` records that refer to it.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. URL
    characters that are invalid in a header are percent-encoded. A null id sorts last and reads back
    as null. Duplicate rows produce identical records. Extra columns are ignored, and an empty input
    produces an empty manifest.
    """
    spark = pages.sparkSession
    location = files.full_uri(spark, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_arrow_location(location)
        chunks = (
            batch.slice(offset, 256)
            for batch in batches
            for offset in range(0, len(batch), 256)
        )
        records = (
            _format_page_record(date, **row)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        for first_record in records:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            content = take_records_by_size(
                chain([first_record], records), options.archive_bytes
            )
            file_system.create_dir(root)
            with file_system.open_output_stream(f"{root}/{name}", None, 2**20) as file:
                n_records = write_archive(
                    file,
                    chain([_format_warcinfo_record(name, date)], content),
                    options.level,
                )
                entry = {
                    "name": name,
                    "n_records": n_records - 1,
                    "n_bytes": file.tell(),
                }
            yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)

    with_originals = _with_original_pages(pages, options.min_revisit_bytes)
    with_originals.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's ``name``, page record count (``n_records``) and size (``n_bytes``)."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )


def _with_original_pages(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page``, ``digest`` and ``payload``, plus the ``original`` page for duplicates."""
    page = F.struct(F.col("page_id").cast("bigint").alias("page_id"), "url").alias(
        "page"
    )
    payloads = pages.select(page, text_or_empty("html").cast("binary").alias("payload"))
    hashed = payloads.withColumn("digest", F.sha2("payload", 256))
    first_page = F.min(F.struct(F.col("page.page_id").isNull(), "page"))["page"].alias(
        "first"
    )
    groups = hashed.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = groups.agg(first_page, F.count("*").alias("n_pages")).where(
        "n_pages > 1"
    )
    originals = stage(
        duplicates.select("digest", "first.*", F.lit(True).alias("is_repeated"))
    )
    joined = lookup_join(
        hashed, originals.rows, "digest", lookup_bytes=originals.n_bytes
    )
    original = F.when(F.col("is_repeated"), F.struct("page_id", "url")).alias(
        "original"
    )
    return joined.select("page", "digest", "payload", original)


def _format_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields, b"software: reelforge\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _make_record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    capture_key = f"{_format_target_uri(page)} {date} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _format_page_record(
    date: str, page: dict, digest: str, payload: bytes, original: dict | None
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if original in (None, page):
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _format_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, http_header)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page records from the archives in ``folder``. Revisits have a null ``payload``.

    Reading fails if a payload does not match its digest, or if an archive's record count does not
    match the manifest.
    """
    location = files.full_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for row in _read_page_rows(location, entry["name"], entry["n_records"]):
                rows.append(row)
                n_bytes += len(row["payload"] or b"") + 1024
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    manifest = read_manifest(spark, folder)
    n_partitions = max(1, min(get_parallelism(spark), manifest.count()))
    return manifest.repartitionByRange(n_partitions, "name").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_page_rows(location: str, name: str, n_expected: int) -> Iterator[dict]:
    file_system, root = resolve_arrow_location(location)
    with file_system.open_input_stream(f"{root}/{name}", compression=None) as file:
        for fields, block in read_archive(file):
            if fields["WARC-Type"] == "warcinfo":
                continue
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            payload = (
                block.partition(b"\r\n\r\n")[2]
                if fields["WARC-Type"] == "response"
                else None
            )
            if payload is not None and sha1_base32(payload) != digest:
                raise ValueError(f"A payload in {name} does not match its digest.")
            n_expected -= 1
            yield {
                "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
                "url": fields["WARC-Target-URI"],
                "record_type": fields["WARC-Type"],
                "record_id": fields["WARC-Record-ID"],
                "refers_to_record": fields.get("WARC-Refers-To"),
                "payload_digest": digest,
                "payload": payload,
            }
    if n_expected:
        raise ValueError(f"{name} does not hold as many records as the manifest says.")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's full payload size and digest, and the page a revisit ``refers_to``."""
    payload_size = F.length("payload").cast("bigint").alias("payload_bytes")
    response_key = F.coalesce("refers_to_record", "record_id").alias("holder")
    metadata = stage(
        records.select(
            "page_id", "record_type", response_key, payload_size, "payload_digest"
        )
    )
    responses = (
        metadata.rows.where("record_type = 'response'").drop("record_type").distinct()
    )
    resolved = lookup_join(
        metadata.rows.select("page_id", "record_type", "holder"),
        responses.withColumnRenamed("page_id", "response_id"),
        "holder",
        hot_keys=HotKeys(metadata.rows, "holder", n_rows=metadata.count),
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("response_id")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Archive every page as WARC with deduplicated payloads, and report the records read back."""
    folder = output_dir or files.create_scratch_folder(spark)
    pages = read_corpus(spark, data_dir, "pages")
    write_warc(pages, folder, datetime.now(UTC), ArchiveOptions(min_revisit_bytes))
    return resolve_revisits(read_warc(spark, folder))
