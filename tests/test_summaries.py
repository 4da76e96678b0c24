"""Test summaries of titles, ratings and lookup responses against hand-computed rows."""

from datetime import date, datetime

import pytest
from reelforge.plans import (
    aliases,
    audiences,
    credits,
    deliveries,
    dumps,
    enrichment,
    ratings,
    replies,
    titles,
)
from tests.samples import make_landed_rows, make_response_body
from tests.support import assert_rows_equal, write_tables

DAY = date(2024, 1, 10)
GENRES_OF_ONE = "Drama,Drama,War"
GENRES_OF_TWO = "Drama,,drama"
MOVIE_AND_TV_BODY = make_response_body(
    [{"id": 1, "extra": None}, {"id": 2, "nested": {"inner": 1}}], [{"id": 3}]
)

# All movies, people and responses are synthetic test data.
INPUT_TABLES = {
    "title_basics": [
        ("tt1", "movie", "One", None, 0, 2000, None, 90, GENRES_OF_ONE),
        ("tt2", "movie", "Two", None, 0, 2000, None, 51, GENRES_OF_TWO),
        ("tt3", "tvMiniSeries", "Three", None, 0, 2000, None, 200, "War"),
        ("tt4", "movie", "Four", None, 0, 1990, None, 90),
        ("tt5", "movie", "Five", None, 0, 1991, None, 60),
        ("tt6", None, "Six"),
    ],
    "title_ratings": [
        *[("tt1", 8.0, 1000), ("tt2", None, 1000), ("tt3", 5.0, 500)],
        *[("tt4", 6.0, 50), ("tt6", 1.0, 5), ("tt9", 7.0, 70)],
    ],
    "title_crew": [
        ("tt1", "n1,n1,n2"),
        ("tt2", "n1", "n8,,n8"),
        ("tt3", "n1"),
        ("tt5", ""),
    ],
    "name_basics": [("n1", "Kim", 1960, None, None, "tt1,tt9")],
    "title_akas": [
        ("tt1", 1, "A", "US", "en"),
        ("tt1", 2, "A", "CA", "en"),
        ("tt1", 3, "A", "", "Fr"),
        ("tt1", 4, "A", "US", "de", None, "cut"),
        ("tt2", 1, "B", "US"),
        ("tt9", 1, "C", None, "en"),
    ],
    "movie_links": [(1, "1"), (2, "1"), (3, "3"), (4, None), (5, "9")],
    "user_ratings": [
        *[(1, 1, 4.5), (1, 2, 3.5), (1, 3, 1.0), (2, 1, 5.0)],
        *[(2, 1, None), (3, 4, 2.0), (3, 7, 2.0), (4, 1, 3.0)],
    ],
    "enrich_store": [
        (1, "tt1", "movie", None, 2.5, "en", None, None, DAY),
        {"seq": 2, "tconst": "tt1", "original_language": "fr"},
        {"seq": 3, "tconst": "tt2", "date_fetched": DAY},
        {"seq": 4, "tconst": "tt3", "popularity": 1.0},
    ],
    "lookup_responses": [
        (1, "tt3", datetime(2024, 1, 5), 200, make_response_body(series=[{"id": 3}])),
        (2, "tt3", datetime(2024, 1, 6), 200, MOVIE_AND_TV_BODY),
        (2, "tt3", datetime(2024, 1, 6), 200, MOVIE_AND_TV_BODY),
        (3, "tt3", datetime(2024, 1, 7), 500, make_response_body(series=[{"id": 4}])),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("summaries"), **INPUT_TABLES)


def test_director_name_is_set_only_for_single_director_movies(spark, folder):
    top_movies_df = credits.top_movies_directors(spark, folder)
    assert_rows_equal(
        top_movies_df.select(
            "rank_no", "tconst", "num_votes", "director_name", "n_directors"
        ),
        [
            (1, "tt1", 1000, None, 3),
            (2, "tt2", 1000, "Kim", 1),
            (3, "tt5", None, None, 0),
        ],
    )


def test_movie_neighbours_breaks_ties_by_lowest_id(spark, folder):
    assert_rows_equal(
        audiences.movie_neighbours(spark, folder, top=1, min_n=1).drop(
            "rank_no", "n_common"
        ),
        [(1, 2, 1 / 3), (2, 3, 1.0), (3, 2, 1.0), (4, 7, 1.0), (7, 4, 1.0)],
    )


def test_episode_stats_ignore_duplicate_and_malformed_lines(spark, tmp_path):
    lines = [
        "header",
        "e1\ts1\t1\t1",
        "e1\ts1\t1\t1",
        "e2\ts1\t2\t1",
        "e3\ts2\tx\t1",
        "e4\ts1",
    ]
    folder = write_tables(
        tmp_path,
        landed_files=make_landed_rows({"a/episodes_2024-01-02.tsv": "\n".join(lines)}),
        title_basics=[("s1", "tvSeries", "Saga")],
        title_ratings=[("e1", 6.0, 1), ("e2", 9.0, 100)],
    )
    expected = [("s1", "Saga", 2, 2, 2, 7.5), ("s2", None, 1, 0, 0, None)]
    assert_rows_equal(deliveries.series_episode_stats(spark, folder), expected)


def test_snapshot_uses_latest_valid_date(spark, tmp_path):
    suffixes = ["2024-01-09", "2024-01-10", "2024-02-30", "latest"]
    files = {
        f"a/votes_{suffix}.tsv": f"header\ntt1\t5\t{n}"
        for n, suffix in enumerate(suffixes)
    }
    folder = write_tables(tmp_path, landed_files=make_landed_rows(files))
    assert_rows_equal(dumps.snapshot_latest(spark, folder), [(DAY, "tt1", 5.0, 1)])


def test_recommended_title_is_stored_only_with_lookup_response(spark, tmp_path):
    folder = write_tables(
        tmp_path, **INPUT_TABLES, recs=[(1, "tt3"), (2, "tt9"), (3, "tt1"), (4, "tt3")]
    )
    assert_rows_equal(
        enrichment.enrich_from_recs(spark, folder).select(
            "tconst", "media_kind", "date_fetched"
        ),
        [("tt1", "movie", DAY), ("tt2", None, DAY), ("tt3", "movie", date(2024, 2, 1))],
    )
