"""Jobs for dated title and vote dumps. A dump consists of all of a feed's files for one date."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.dates import parse_dump_date
from reelforge.plans.catalog import MIN_VOTES, build_catalog
from reelforge.plans.deliveries import read_feed
from reelforge.sources.delimited import parse_lines
from reelforge.sources.landing import LandingZone, open_landing
from reelforge.sources.saved import Workspace
from reelforge.sources.schemas import FEED_LAYOUTS
from reelforge.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)


def list_dump_dates(landing: LandingZone, feed: str) -> list[date]:
    """Return a feed's dump dates, newest first, based on file names only."""
    feed_files = landing.listing().filter(F.col("feed") == feed)
    dates_df = (
        feed_files.select(parse_dump_date("file_path").alias("day")).dropna().distinct()
    )
    return sorted((row.day for row in dates_df.collect()), reverse=True)


def get_latest_dump_dates(
    landing: LandingZone, feed: str, count: int = 1
) -> list[date]:
    dates = list_dump_dates(landing, feed)[:count]
    log.info(
        "%s: using the dump of %s", feed, " and ".join(map(str, dates)) or "no date"
    )
    return dates


def read_dumps(
    landing: LandingZone,
    feed: str,
    workspace: Workspace,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Read a feed's dumps for ``dates`` (default: all) as typed rows with a ``snapshot_date``."""
    dump_date = parse_dump_date("file_path")
    lines = landing.lines(feed).filter(
        dump_date.isNotNull() if dates is None else dump_date.isin(*dates)
    )
    parsed = parse_lines(lines, FEED_LAYOUTS[feed]).set_rejected_aside(workspace, feed)
    return parsed.select(dump_date.alias("snapshot_date"), *FEED_LAYOUTS[feed].columns)


def _read_latest_dump(
    landing: LandingZone, feed: str, workspace: Workspace
) -> DataFrame:
    return read_dumps(landing, feed, workspace, get_latest_dump_dates(landing, feed))


def snapshot_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest dump of title votes."""
    return _read_latest_dump(
        open_landing(spark, data_dir), "votes", Workspace(spark, output_dir)
    )


def catalog_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the main catalog directly from the latest title and vote dumps."""
    landing = open_landing(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    titles, votes = (
        _read_latest_dump(landing, feed, workspace).drop("snapshot_date")
        for feed in ("basics", "votes")
    )
    return workspace.save("catalog_all", build_catalog(titles, votes, keys_repeat=True))


def snapshot_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backfill: bool = True,
) -> DataFrame:
    """Save a catalog snapshot for each vote dump date, and return all saved snapshots.

    Every run ends by rewriting the latest date, whose files may still be arriving. With
    ``backfill``, all dates are written first; otherwise earlier snapshots are left unchanged.
    """
    landing = open_landing(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    titles = read_feed(landing, "basics", workspace).drop("file_path")
    votes = read_dumps(landing, "votes", workspace)
    catalogs = build_catalog(titles, votes, keys_repeat=True).select(
        "snapshot_date", *titles.columns, "average_rating", "num_votes"
    )
    snapshots = SnapshotTable(
        spark, workspace.path("catalog_snapshots"), catalogs.schema
    )
    dates = list_dump_dates(landing, "votes")
    if backfill:
        snapshots.save_all(catalogs, dates)
    if dates:
        snapshots.save_date(catalogs, dates[0])
    return snapshots.read()


def snapshot_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the titles added, removed or changed between the two latest vote dumps.

    ``reached_floor`` flags titles that newly meet the catalog's minimum vote count.
    """
    landing = open_landing(spark, data_dir)
    dates = get_latest_dump_dates(landing, "votes", count=2)
    votes = read_dumps(landing, "votes", Workspace(spark, output_dir), dates)
    is_latest = F.col("snapshot_date").isin(*dates[:1])
    metrics = F.struct("num_votes", "average_rating")
    pivoted = (
        votes.filter(F.col("tconst").isNotNull())
        .groupBy("tconst")
        .agg(
            F.max(F.when(~is_latest, metrics)).alias("old"),
            F.max(F.when(is_latest, metrics)).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    had_min_votes, has_min_votes = (
        F.zeroifnull(version["num_votes"]) >= MIN_VOTES for version in (old, new)
    )
    return pivoted.filter(~old.eqNullSafe(new)).select(
        "tconst",
        change_kind.alias("change_kind"),
        old["average_rating"].alias("old_rating"),
        new["average_rating"].alias("new_rating"),
        old["num_votes"].alias("old_votes"),
        new["num_votes"].alias("new_votes"),
        (has_min_votes & ~had_min_votes).alias("reached_floor"),
    )
