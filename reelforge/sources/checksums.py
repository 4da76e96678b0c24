"""Validate input files against the MD5 checksums in their manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.fields import split_lines
from reelforge.operators.dedup import keep_lowest
from reelforge.sources.landing import LandingZone

# Separates the checksum from the file name on each manifest line.
_MANIFEST_SEPARATOR = "  "


class ChecksumError(ValueError):
    """Raised when an input file fails checksum validation."""


def parse_manifests(manifests_df: DataFrame) -> DataFrame:
    """Return ``manifest_path``, ``file_path`` and ``expected_md5`` for each manifest entry.

    If a manifest lists a file more than once, the first entry is kept.
    """
    lines_df = manifests_df.select(
        F.col("file_path").alias("manifest_path"),
        F.posexplode(split_lines("file_text")).alias("place", "line"),
    )
    parts = F.split("line", _MANIFEST_SEPARATOR, 2)
    manifest_dir = F.regexp_extract("manifest_path", r"(?s)^.*/", 0)
    entries_df = lines_df.filter(F.col("line").contains(_MANIFEST_SEPARATOR)).select(
        "manifest_path",
        F.concat(manifest_dir, F.get(parts, 1)).alias("file_path"),
        F.get(parts, 0).alias("expected_md5"),
        "place",
    )
    return keep_lowest(entries_df, ["manifest_path", "file_path"], ["place"]).drop(
        "place"
    )


def audit_checksums(
    landing: LandingZone, path_filter: Column | None = None
) -> DataFrame:
    """Return a ``verdict`` (ok, changed or missing) for every file listed in a manifest.

    ``path_filter`` is an optional predicate on ``file_path`` that selects the files to check.
    """
    expected_df = parse_manifests(landing.manifests())
    if path_filter is not None:
        expected_df = expected_df.filter(path_filter)
    verdict = (
        F.when(F.col("actual_md5").isNull(), "missing")
        .when(F.col("actual_md5") == F.col("expected_md5"), "ok")
        .otherwise("changed")
    )
    return landing.with_digests(expected_df).select(
        "manifest_path",
        "file_path",
        "expected_md5",
        "actual_md5",
        verdict.alias("verdict"),
    )


def require_valid_checksums(landing: LandingZone, path_filter: Column) -> None:
    """Raise :class:`ChecksumError` if any matching file is unlisted, missing or changed."""
    audit_df = audit_checksums(landing, path_filter).join(
        landing.listing().filter(path_filter), "file_path", "full"
    )
    invalid_df = audit_df.fillna("unlisted", ["verdict"]).filter(
        F.col("verdict") != "ok"
    )
    error_message = F.concat_ws(" is ", "file_path", "verdict")
    n_invalid, example = invalid_df.agg(F.count("*"), F.min(error_message)).first()
    if n_invalid:
        raise ChecksumError(
            f"{n_invalid} input file(s) fail their checksum: {example}."
        )
