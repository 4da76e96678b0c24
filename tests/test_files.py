"""Tests for reading delimited text from the landed files table and from the filesystem.

All files are synthetic, and many are deliberately malformed.
"""

import gzip
import hashlib
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from reelforge.functions.dates import parse_dump_date, parse_date, week_start
from reelforge.plans import deliveries, dumps
from reelforge.plans.catalog import (
    catalog_all,
    catalog_movies,
    catalog_series,
    load_catalog,
)
from reelforge.sources.checksums import audit_checksums
from reelforge.sources.delimited import parse_lines, get_rejected_lines_table
from reelforge.sources.landing import FolderLandingZone
from reelforge.sources.schemas import COMMA, TAB, Layout
from reelforge.sources.tables import read_table
from reelforge.sources.values import create_small_df
from reelforge.streaming.votes import vote_files_stream
from tests.brute_force import csv_fields
from tests.samples import make_landing_files, make_landed_rows, make_manifest
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    settings,
    write_files,
    write_tables,
)


def gzip_with_header(*lines: str) -> bytes:
    return gzip.compress("\n".join(["header", *lines]).encode())


def parse_sample_lines(spark, separator, column_types, lines):
    layout = Layout(separator, {f"c{i}": dtype for i, dtype in enumerate(column_types)})
    return parse_lines(
        create_small_df(spark, [(line,) for line in lines], "line string"), layout
    )


def test_tsv_parsing_preserves_text_verbatim(spark):
    lines = ['"open\tNA', "\t\\N", " a\\b \t\\n", "one field", "a\tb\t"]
    parsed = parse_sample_lines(spark, TAB, ["string", "string"], lines)
    assert_rows_equal(parsed.accepted, [('"open', "NA"), ("", None), (" a\\b ", "\\n")])
    assert_rows_equal(parsed.rejected, [("one field",), ("a\tb\t",)])


def test_csv_parsing_handles_quoted_fields(spark):
    lines = [
        '"a,b","say ""hi"""',
        ',""',
        'a\\,"open, to the end',
        '"""",\\N',
        '"open,b',
        "a,b,",
    ]
    parsed = parse_sample_lines(spark, COMMA, ["string", "string"], lines)
    expected = [
        ("a,b", 'say "hi"'),
        (None, None),
        ("a\\", "open, to the end"),
        ('"', "\\N"),
    ]
    assert_rows_equal(parsed.accepted, expected)
    assert_rows_equal(parsed.rejected, [('"open,b',), ("a,b,",)])


def test_csv_parsing_matches_reference_for_all_short_quote_and_comma_sequences(spark):
    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in product('",$', repeat=length)
    ]
    parsed = parse_sample_lines(spark, COMMA, ["string", "string"], lines)
    assert_rows_equal(
        parsed.accepted, [row for row in map(csv_fields, lines) if len(row) == 2]
    )
    assert_rows_equal(
        parsed.rejected, [(line,) for line in lines if len(csv_fields(line)) != 2]
    )


def test_csv_parsing_handles_very_long_quoted_field(spark):
    parsed = parse_sample_lines(
        spark, COMMA, ["string", "int"], ['"' + 'a,""' * 200_000 + '",7']
    )
    assert_rows_equal(parsed.accepted, [('a,"' * 200_000, 7)])


@pytest.mark.parametrize(
    ("kind", "readable"),
    [
        ("int", [-7, 7]),
        ("bigint", [-7, 7, 2**31]),
        ("double", [-7.0, 7.0, 2.0**31, 1.5]),
    ],
)
def test_numeric_parsing_accepts_only_plain_decimal_notation(spark, kind, readable):
    raw_values = [
        "-7",
        "007",
        "2147483648",
        "1.5",
        "",
        " 1",
        "+1",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "9" * 400,
    ]
    expected = readable + [None] * (len(raw_values) - len(readable))
    assert_rows_equal(
        parse_sample_lines(spark, TAB, [kind], raw_values).accepted,
        [(value,) for value in expected],
    )


def test_date_parsing_and_week_start(spark):
    cases = [
        (parse_date(F.lit("1999-1-9")), date(1999, 1, 9)),
        (parse_date(F.lit("2023-02-29")), None),
        (parse_date(F.lit("2001-02-03\n")), None),
        (parse_date(F.lit("2001-02")), None),
        (
            parse_dump_date(F.lit("a_2020-01-01.tsv/votes_2024-02-29.tsv.gz")),
            date(2024, 2, 29),
        ),
        (parse_dump_date(F.lit("votes_2024-1-8.tsv")), None),
        (week_start(F.lit(1_704_067_200)), date(2024, 1, 1)),
        (week_start(F.lit(1_704_067_199)), date(2023, 12, 25)),
        (week_start(F.lit(-1)), date(1969, 12, 29)),
    ]
    columns, expected = zip(*cases, strict=True)
    assert tuple(spark.range(1).select(*columns).first()) == expected


@pytest.mark.parametrize(
    "job",
    [
        deliveries.checksum_audit,
        deliveries.landed_line_report,
        deliveries.load_title_files,
        deliveries.load_movie_tags,
        deliveries.ratings_from_files,
        dumps.catalog_from_files,
        dumps.snapshot_changes,
    ],
    ids=lambda job: job.__name__,
)
def test_files_on_disk_match_landed_files_table(spark, tmp_path, job):
    files_dir = write_files(tmp_path / "landed 100%", make_landing_files())
    tables_dir = write_tables(
        tmp_path / "tables", landed_files=make_landed_rows(make_landing_files())
    )
    assert_rows_equal(
        job(spark, files_dir), collect_sorted_rows(job(spark, tables_dir))
    )


FILES_WITH_BLANK_LINES = {
    "a/votes_2024-01-01.tsv": "\ntt1\t1\t1\n\t\t\n \n\n\t\r\n" + "tt2\t2\t2\n" * 40,
    "b/votes_2024-01-01.tsv": "header\n  \t \t\nheader\n",
}


@pytest.mark.parametrize("kind", ["plain", "gzip", "split"])
def test_file_reader_skips_only_header_and_empty_lines(spark, tmp_path, kind):
    gzipped = {
        f"{name}.gz": gzip.compress(text.encode())
        for name, text in FILES_WITH_BLANK_LINES.items()
    }
    folder = write_files(
        tmp_path, gzipped if kind == "gzip" else FILES_WITH_BLANK_LINES
    )
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "99" if kind == "split" else "1g"}
    ):
        report_df = deliveries.landed_line_report(spark, folder)
        assert_rows_equal(report_df.select("n_lines", "n_accepted"), [(44, 42), (2, 1)])


def test_streaming_reader_preserves_whitespace_only_lines(spark, tmp_path, workspace):
    votes_df = vote_files_stream(
        spark, write_files(tmp_path / "in", FILES_WITH_BLANK_LINES), workspace.folder
    )
    assert_rows_equal(votes_df.select("tconst"), zip(["tt1", "tt2", "", "  "]))
    rejected_df = get_rejected_lines_table(workspace, "streamed_votes").read()
    assert_rows_equal(rejected_df.select("line"), zip([" ", "\t", "header"]))


def test_rejected_lines_and_skipped_bundles_are_saved(spark, awkward_dir, workspace):
    deliveries.ratings_from_files(spark, awkward_dir, workspace.folder)
    assert_rows_equal(
        get_rejected_lines_table(workspace, "ratings").read(),
        [("bundles/a/ratings.csv", "5,1")],
    )
    assert_rows_equal(
        workspace.table("skipped_bundles").read().drop("is_sound"),
        [
            ("bundles/b", "changed", "ok"),
            ("bundles/c", "unlisted", "unlisted"),
            ("bundles/d", "ok", "missing"),
        ],
    )


def test_checksum_audit_streams_files_of_any_size(spark, tmp_path):
    files = {
        "büg +%20.csv.gz": gzip_with_header(*map(str, range(999))),
        "small.csv": b"x",
        "none.csv": b"",
    }
    folder = write_files(
        tmp_path / "a b", {**files, "checksums.txt": make_manifest(files)}
    )
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "500"}):
        audit_df = audit_checksums(FolderLandingZone(spark, folder))
        expected = [
            (name, hashlib.md5(data).hexdigest(), "ok") for name, data in files.items()
        ]
        assert_rows_equal(
            audit_df.select("file_path", "actual_md5", "verdict"), expected
        )


def test_uncompressed_file_split_across_partitions_skips_only_header(spark, tmp_path):
    text = "header\r\n" + "".join(f"tt{n}\t5.5\t{n}\r\n" for n in range(5000))
    folder = write_files(tmp_path, {"title_ratings.tsv": text})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9999"}):
        votes_df = read_table(spark, folder, "title_ratings")
    assert_rows_equal(votes_df, [(f"tt{n}", 5.5, n) for n in range(5000)])


@pytest.fixture
def title_dumps(tmp_path) -> str:
    title_types = {
        "a": "movie",
        "b": "movie",
        "c": "tvSeries",
        "d": "tvMiniSeries",
        "e": "tvMovie",
    }
    basics = [
        f'{key}\t{title_type}\t"T\tNA\t0\t2001\t\\N\t90\t'
        for key, title_type in title_types.items()
    ]
    votes = [
        f"{key}\t7.0\t{n}"
        for key, n in zip("abcdez", (50, 49, 50, 5, 900, 900), strict=True)
    ]
    files = {
        "title_basics.tsv.gz": gzip_with_header(
            *basics, "f\tmovie\tunrated\t\t\t\t\t\t", "cut\tshort"
        ),
        "title_ratings.tsv.gz/first.gz": gzip_with_header(*votes[:2]),
        "title_ratings.tsv.gz/second.gz": gzip_with_header(*votes[2:]),
    }
    return write_files(tmp_path / "dumps", files)


def test_builds_catalogs_from_gzip_dumps(spark, title_dumps, workspace):
    for job, keys in (
        (catalog_all, "ac"),
        (catalog_movies, "ab"),
        (catalog_series, "cd"),
    ):
        catalog_df = job(spark, title_dumps, workspace.folder)
        titles_df = catalog_df.select(
            "tconst", "primary_title", "original_title", "genres"
        )
        assert_rows_equal(titles_df, [(key, '"T', "NA", "") for key in keys])
    assert_rows_equal(
        get_rejected_lines_table(workspace, "title_basics").read().select("line"),
        [("cut\tshort",)],
    )


def test_saved_catalog_is_reused_without_reading_inputs(
    spark, title_dumps, empty_dir, workspace
):
    catalog_all(spark, title_dumps, workspace.folder)
    assert catalog_all(spark, "no such folder", workspace.folder).count() == 2
    assert catalog_all(spark, empty_dir, workspace.folder, force=True).count() == 0
    with pytest.raises(ValueError, match="Unknown catalog kind"):
        load_catalog(workspace, pytest.fail, "shorts")


def test_downstream_jobs_read_converted_dumps(spark, title_dumps, workspace):
    deliveries.load_tables(
        spark, title_dumps, workspace.folder, ["title_basics", "title_ratings"]
    )
    assert_rows_equal(
        catalog_all(spark, workspace.folder).select("tconst"), [("a",), ("c",)]
    )


def test_unknown_and_missing_tables_raise_errors(spark, title_dumps, workspace):
    with pytest.raises(ValueError, match="Unknown table"):
        deliveries.load_tables(
            spark, title_dumps, workspace.folder, ["title_basics", "trivia"]
        )
    assert not workspace.table("title_basics").exists()
    with pytest.raises(FileNotFoundError):
        read_table(spark, title_dumps, "title_crew")


BUNDLE = {
    "user_ratings.csv": "header\n1,1,4.5,0\n1,1,0.5,0\n1,2,3.0,0\n2,1,3.0,0\n",
    "movie_links.csv": "header\n1,0114709,862\n",
}
