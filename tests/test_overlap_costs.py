"""Test that audiences are shuffled to their tiles compactly and that any user ID is supported."""

import pytest

from reelforge.operators.overlap import PartitionLimits, find_nearest_items
from reelforge.sources.values import create_small_df
from tests import brute_force
from tests.costs import measured
from tests.support import assert_rows_equal


def test_shuffle_size_stays_bounded_with_many_tiles(spark):
    n_views = 120_000
    views_df = spark.range(n_views).selectExpr(
        "id div 40 AS user", "pmod(xxhash64(id), 200) AS item"
    )
    with measured(spark) as costs:
        assert (
            len(
                find_nearest_items(
                    views_df, 1, limits=PartitionLimits(tile_entries=20_000)
                ).collect()
            )
            == 200
        )
    assert costs.shuffled_rows < 3 * n_views and costs.shuffled_bytes < 50 * n_views


@pytest.mark.parametrize(
    ("kind", "name"),
    [("string", str), ("bigint", lambda user: (-1) ** user * (2**63 - 1 - user))],
)
def test_supports_string_and_full_range_bigint_user_ids(spark, kind, name):
    edges = brute_force.random_edges(seed=9, n_rows=200, n_users=40, n_items=30)
    views = [(name(user), item) for user, item in edges]
    neighbours_df = find_nearest_items(
        create_small_df(spark, views, f"user {kind}, item bigint"), 2
    )
    assert_rows_equal(neighbours_df, brute_force.nearest_neighbours(views, 2))
