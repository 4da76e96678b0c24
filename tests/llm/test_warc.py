import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
import zstandard

from reelforge.llm.tables import SCHEMAS
from reelforge.llm.warc import (
    ArchiveOptions,
    read_warc,
    resolve_revisits,
    warc_round_trip,
    write_warc,
)
from reelforge.llm.warc_format import format_record, read_archive, write_archive
from reelforge.sources.values import create_small_df
from tests.llm.support import generate_words, with_clashing_columns
from tests.support import assert_rows_equal, without_broadcasts

CAPTURED_AT = datetime(2024, 2, 1, tzinfo=UTC)


def make_pages_df(spark, rows):
    return with_clashing_columns(create_small_df(spark, rows, SCHEMAS["pages"]))


def make_expected_report_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def build_archive(records):
    buffer = io.BytesIO()
    assert write_archive(buffer, records, level=3) == len(records)
    return buffer.getvalue()


def test_sample_round_trip_is_lossless(spark, sample_dir, tmp_path):
    columns = (
        pq.read_table(f"{sample_dir}/pages.parquet")
        .sort_by("page_id")
        .to_pydict()
        .values()
    )
    first_id_by_html, expected, responses = {}, [], []
    for page_id, url, html in zip(*columns):
        expected.append(
            make_expected_report_row(page_id, html, first_id_by_html.get(html))
        )
        if first_id_by_html.setdefault(html, page_id) == page_id:
            responses.append((page_id, url, html.encode()))
    output_dir = tmp_path / "with space"
    assert_rows_equal(warc_round_trip(spark, sample_dir, str(output_dir)), expected)

    # Simulate a partial file left behind by a lost executor.
    (output_dir / "pages-abandoned.warc.zst").write_bytes(b"half an archive")
    assert_rows_equal(
        read_warc(spark, str(output_dir)).select("page_id", "url", "payload").dropna(),
        responses,
    )


def test_edge_case_rows_and_revisits_across_archives(spark, tmp_path):
    # Synthetic payload and URL that mimic WARC record syntax.
    warc_like = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    large_html = "<p>x</p>" * 500_000
    rows = [
        (5, "http://a/\r\nWARC-Type: x", warc_like),
        (2, None, warc_like),
        (None, "", warc_like),
    ]
    rows += [
        (3, "u", None),
        (4, "u", ""),
        (6, "u", large_html),
        (6, "u", large_html),
        (7, "ü", large_html),
    ]
    expected = [
        make_expected_report_row(5, warc_like, 2),
        make_expected_report_row(2, warc_like),
        make_expected_report_row(None, warc_like, 2),
        make_expected_report_row(3, ""),
    ]
    expected += [
        make_expected_report_row(4, "", 3),
        make_expected_report_row(6, large_html),
        make_expected_report_row(6, large_html),
        make_expected_report_row(7, large_html, 6),
    ]
    with without_broadcasts(spark):
        options = ArchiveOptions(archive_bytes=1)
        assert (
            write_warc(
                make_pages_df(spark, rows), str(tmp_path), CAPTURED_AT, options
            ).count()
            == 8
        )
        assert_rows_equal(resolve_revisits(read_warc(spark, str(tmp_path))), expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")]
    write_warc(
        make_pages_df(spark, rows),
        str(tmp_path),
        CAPTURED_AT,
        ArchiveOptions(min_revisit_bytes=3),
    )
    revisits_df = read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert_rows_equal(revisits_df.select("page_id"), [(4,)])


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path), CAPTURED_AT).count() == 0
    assert resolve_revisits(read_warc(spark, str(tmp_path))).count() == 0


@pytest.mark.parametrize("n_records", [1, 2, 7, 300])
def test_archive_has_dictionary_frame_then_one_frame_per_record(n_records):
    blocks = [" ".join(generate_words(n % 40, n)).encode() for n in range(n_records)]
    records = [format_record({"WARC-Type": "resource"}, block) for block in blocks]
    archive = build_archive(records)
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    assert magic == 0x184D2A5D

    remaining = archive[8 + size :]
    assert len(remaining) < sum(len(zstandard.compress(record)) for record in records)
    for record in records:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        assert decompressor.decompress(remaining) == record
        remaining = decompressor.unused_data
    assert not remaining


def test_corrupt_archive_raises_value_error():
    archive = build_archive(
        [
            format_record({}, " ".join(generate_words(500, n)).encode())
            for n in range(20)
        ]
    )
    # Deliberately corrupt the archive: drop the magic number, or zero out bytes near the end.
    for corrupted in (archive[4:], archive[:-40] + bytes(20) + archive[-20:]):
        with pytest.raises(ValueError):
            list(read_archive(io.BytesIO(corrupted)))
