"""Test reports against hand-computed rows."""

from datetime import date, datetime

import pytest

from reelforge.plans import aliases, credits, deliveries, replies, store, worklist
from tests.samples import make_landed_rows, make_manifest, make_response_body
from tests.support import assert_rows_equal, write_tables

EARLY, LATE = date(2024, 1, 10), date(2024, 1, 11)
BUNDLE = {"links.csv": "header", "ratings.csv": "header"}

INPUT_TABLES = {
    "title_basics": [(f"tt{n}", "movie", f"Film {n}") for n in (1, 2, 3, 4)],
    "title_ratings": [
        ("tt1", 8.0, 300),
        ("tt2", 4.0, 100),
        ("tt3", 6.0, 50),
        ("tt4", 9.0, 49),
    ],
    "title_crew": [("tt1", "n2,n1,n2", "n9"), ("tt2", "n1", None), ("tt4", "n2", None)],
    "title_principals": [("tt1", 2, "n1", "actor"), ("tt1", 1, "n2", "actress")],
    "name_basics": [("n1", "Kim"), ("n2", "Lou")],
    "title_akas": [
        ("tt1", n, "A", region) for n, region in enumerate(["US", "IN", "US", None])
    ]
    + [("tt2", 1, "B", None), ("tt3", 1, "C", "in")],
    "movie_links": [(1, "1", 11), (2, "1", 12)],
    "recs": [(1, "tt1", 5.0), (2, "tt9", 2.0), (3, "tt9", 4.0)],
    "enrich_store": [
        {"seq": 1, "tconst": "tt1", "date_release": EARLY, "date_fetched": LATE},
        {"seq": 2, "tconst": "tt1", "date_release": EARLY, "date_fetched": LATE},
        {"seq": 3, "tconst": "tt7", "date_fetched": LATE},
        {"seq": 4, "tconst": "tt8", "date_release": EARLY, "date_fetched": EARLY},
    ],
    "lookup_responses": [
        (1, "tt1", datetime(2024, 1, 5), 200, make_response_body([{"id": 11}])),
        (2, "tt2", datetime(2024, 1, 10), 429, None),
        (3, "tt2", datetime(2024, 1, 11), 200, "{"),
    ],
    "landed_files": make_landed_rows(
        {"b/links.csv": "altered", "b/checksums.txt": make_manifest(BUNDLE)}
    ),
}

EXPECTED_ROWS_BY_JOB = {
    credits.catalog_credits: [
        ("tt1", "Film 1", ["Lou", "Kim"], [], ["Lou", "Kim"]),
        ("tt2", "Film 2", ["Kim"], [], []),
        ("tt3", "Film 3", [], [], []),
    ],
    aliases.alias_summary: [
        ("tt1", 4, "IN,US", 3, True),
        ("tt2", 1, "", 0, False),
        ("tt3", 1, "in", 1, False),
    ],
    aliases.alias_degree_distribution: [(1, 2, 1), (4, 1, 2)],
    store.store_evict: [
        (1, "tt1", "kept"),
        (2, "tt1", "duplicate"),
        (3, "tt7", "undated"),
        (4, "tt8", "stale"),
    ],
    worklist.fetch_progress: [
        ("catalog", 3, 3, 100, 2, 1, 100.0),
        ("recs", 3, 3, 100, 1, 1, 2.0),
    ],
    worklist.fetch_backlog_reversed: [(1, "tt3", 50, 1), (2, "tt2", 100, 1)],
    worklist.recs_worklist_reversed: [(1, 2, "tt9", 2.0, 1)],
    worklist.stuck_lookups: [("tt2", 100, 2, LATE, 200)],
    deliveries.bundle_audit: [("b", "changed", "missing", False)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), **INPUT_TABLES)


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB, ids=lambda job: job.__name__)
def test_report(spark, folder, job):
    assert_rows_equal(job(spark, folder), EXPECTED_ROWS_BY_JOB[job])


def test_link_id_conflicts_reports_only_mismatched_ids(spark, folder):
    assert_rows_equal(
        replies.link_id_conflicts(spark, folder).select("movie_id"), [(2,)]
    )


def test_alias_head_tail_returns_first_and_last_rows(spark, folder):
    head_tail_df = aliases.alias_head_tail(spark, folder, size=1).select(
        "side", "title_id", "ordering"
    )
    assert_rows_equal(head_tail_df, [("head", "tt1", 0), ("tail", "tt3", 1)])
