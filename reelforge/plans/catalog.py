"""Title catalogs: titles joined to their public votes and filtered by type and vote count."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.operators.dedup import keep_highest
from reelforge.operators.joins import balanced_join
from reelforge.sources.saved import LoadResult, Workspace
from reelforge.sources.tables import read_table

MOVIE_TYPE = "movie"
SERIES_TYPES = ("tvSeries", "tvMiniSeries")
MIN_VOTES = 50


@dataclass(frozen=True)
class CatalogKind:
    """Configuration of a catalog: its title filters and the uninformative columns to drop."""

    title_types: tuple[str, ...]
    min_votes: int | None = None
    dropped_columns: tuple[str, ...] = ()


CATALOG_KINDS = {
    "all": CatalogKind((MOVIE_TYPE, *SERIES_TYPES), min_votes=MIN_VOTES),
    "movies": CatalogKind((MOVIE_TYPE,), dropped_columns=("title_type", "end_year")),
    "series": CatalogKind(SERIES_TYPES),
}


def _get_catalog_kind(name: str) -> CatalogKind:
    if name not in CATALOG_KINDS:
        raise ValueError(
            f"Unknown catalog kind {name!r}; expected one of {', '.join(CATALOG_KINDS)}."
        )
    return CATALOG_KINDS[name]


def build_catalog(
    titles: DataFrame, votes: DataFrame, kind: str = "all", *, keys_repeat: bool = False
) -> DataFrame:
    """Build the catalog of rated titles for ``kind``: ``all``, ``movies`` or ``series``.

    Set ``keys_repeat`` if join keys can be duplicated, as in raw dumps, to detect and split skewed
    keys.
    """
    config = _get_catalog_kind(kind)
    titles = titles.filter(F.col("title_type").isin(*config.title_types))
    if config.min_votes is not None:
        votes = votes.filter(F.col("num_votes") >= config.min_votes)
    join_fn = balanced_join if keys_repeat else DataFrame.join
    return join_fn(titles, votes, "tconst").drop(*config.dropped_columns)


def catalog_media_kind() -> Column:
    """Map ``title_type`` to the metadata store's media kind: ``movie`` or ``tv``."""
    return F.when(F.col("title_type").isin(*SERIES_TYPES), "tv").otherwise(
        F.col("title_type")
    )


def read_titles_and_votes(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "title_basics", workspace),
        read_table(spark, data_dir, "title_ratings", workspace),
    )


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main catalog from ``data_dir``, or build it from the inputs if it is not saved.

    The result has one row per title. A catalog saved from dumps may have null or duplicate keys, so
    null keys are dropped and the rest are deduplicated, keeping the row with the most votes.
    """
    table = Workspace(spark, data_dir).table("catalog_all")
    if table.exists():
        df = table.read().filter(F.col("tconst").isNotNull())
        tiebreak_cols = [
            name for name in df.columns if name not in ("tconst", "num_votes")
        ]
        return keep_highest(df, ["tconst"], ["num_votes", *tiebreak_cols])
    return build_catalog(*read_titles_and_votes(spark, data_dir))


def load_catalog(
    workspace: Workspace,
    read_inputs: Callable[[], tuple[DataFrame, DataFrame]],
    kind: str = "all",
    force: bool = False,
) -> LoadResult:
    """Return the saved catalog for ``kind``, building it first if missing or ``force`` is set.

    ``read_inputs`` returns the titles and votes. It is not called when the catalog is reused.
    """
    _get_catalog_kind(kind)
    return workspace.load_or_build(
        f"catalog_{kind}", lambda: build_catalog(*read_inputs(), kind), force
    )


def _load_catalog_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None, kind: str, force: bool
) -> DataFrame:
    workspace = Workspace(spark, output_dir)
    return load_catalog(
        workspace,
        lambda: read_titles_and_votes(spark, data_dir, workspace),
        kind,
        force,
    ).rows


def catalog_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Save the main catalog: movies, series and mini-series with at least 50 votes.

    Like the other catalogs, it is reused once saved, unless ``force`` is set.
    """
    return _load_catalog_rows(spark, data_dir, output_dir, "all", force)


def catalog_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Save the catalog of all rated movies, with no minimum vote count."""
    return _load_catalog_rows(spark, data_dir, output_dir, "movies", force)


def catalog_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Save the catalog of all rated series and mini-series, with no minimum vote count."""
    return _load_catalog_rows(spark, data_dir, output_dir, "series", force)
