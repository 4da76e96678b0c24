"""Test rerunning jobs against the tables saved by earlier runs."""

from datetime import datetime

import pytest
from reelforge.plans.dumps import snapshot_write
from reelforge.plans.ratings import (
    CurrentRatingsTable,
    rating_matrix_encode,
    ratings_upsert,
)
from reelforge.plans.ratings_sql import LINKED_RATINGS_SQL
from reelforge.plans.refresh import refresh_all
from reelforge.plans.store import MetadataStore
from reelforge.sources.tables import read_table
from tests.samples import movie
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_failing_df,
    collect_sorted_rows,
    write_files,
    write_tables,
)


def test_backfill_clears_partition_with_no_remaining_titles(spark, tmp_path, workspace):
    for n_votes in (100, 10):
        files = {
            "basics_2024-01-02.tsv": "header\ntt1\tmovie" + "\t" * 7,
            "votes_2024-01-01.tsv": f"header\ntt1\t5\t{n_votes}",
            "votes_2024-01-02.tsv": "header\ntt1\t5\t200",
        }
        snapshots_df = snapshot_write(
            spark, write_files(tmp_path / "in", files), workspace.folder
        )
    assert_rows_equal(snapshots_df.select("num_votes"), [(200,)])


def test_upsert_is_idempotent_and_atomic(spark, awkward_dir, workspace):
    merged_rows = collect_sorted_rows(
        ratings_upsert(spark, awkward_dir, workspace.folder)
    )
    assert_rows_equal(ratings_upsert(spark, awkward_dir, workspace.folder), merged_rows)
    with pytest.raises(Exception, match="made to fail"):
        CurrentRatingsTable(workspace).merge(
            make_failing_df(read_table(spark, awkward_dir, "user_ratings"))
        )
    assert_rows_equal(CurrentRatingsTable(workspace).read(), merged_rows)


def test_saved_codes_decode_to_original_ids(spark, awkward_dir, workspace):
    rating_matrix_encode(spark, awkward_dir, workspace.folder)
    decoded_df = (
        workspace.table("rating_matrix")
        .read()
        .drop("catalog_id")
        .join(workspace.table("user_codes").read(), "user_code")
        .join(workspace.table("item_codes").read(), "item_code", "left")
    )
    sql = f"SELECT user_id, catalog_id, trunc(rating)::INT AS rating FROM ({LINKED_RATINGS_SQL})"
    assert_matches_sql(
        decoded_df.select("user_id", "catalog_id", "rating"), sql, awkward_dir
    )


def write_refresh_inputs(folder, keys: str, n_ratings: int) -> str:
    return write_tables(
        folder,
        title_basics=map(movie, keys),
        title_ratings=[(key, 7.0, 100 - index) for index, key in enumerate(keys)],
        user_ratings=[(1, 1, 3.0, 0)] * n_ratings,
        recs=[(1, "b", 5.0), (2, "z", 1.0)],
        lookup_responses=[
            (ord(key), key, datetime(2024, 1, 5), 200, "{}") for key in "abcdz"
        ],
    )


@pytest.mark.parametrize(
    ("use_recs", "reverse", "has_recs", "stored"),
    [
        (False, True, True, "c"),
        (True, False, True, "b"),
        (True, True, True, "z"),
        (True, False, False, "a"),
    ],
)
def test_refresh_candidate_selection(
    spark, tmp_path, workspace, use_recs, reverse, has_recs, stored
):
    folder = write_refresh_inputs(tmp_path, "abc", 0)
    if not has_recs:
        (tmp_path / "recs.parquet").unlink()
    refresh_all(
        spark, folder, workspace.folder, use_recs=use_recs, reverse=reverse, limit=1
    )
    assert_rows_equal(MetadataStore(workspace).read().select("tconst"), [(stored,)])
