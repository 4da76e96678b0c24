"""Check k-cores, core numbers, connected components and audience overlap against brute force."""

import re
from collections import Counter

import pytest

from reelforge.operators import joins
from reelforge.operators.components import find_bipartite_components
from reelforge.operators.lineage import checkpoint, stage
from reelforge.operators.minhash import likely_similar_pairs
from reelforge.operators.overlap import (
    PartitionLimits,
    find_nearest_items,
    similar_pairs,
)
from reelforge.operators.peeling import find_k_core
from reelforge.plans.audiences import approx_similar_movies, rating_components
from reelforge.plans.audiences_sql import APPROX_SIMILAR_MOVIES_SQL
from reelforge.sources.values import create_small_df
from tests import brute_force
from tests.brute_force import random_edges
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
    without_broadcasts,
)


def make_edges_df(spark, edges):
    return stage(create_small_df(spark, edges, "user bigint, item bigint")).rows


def replace_zeros_with_nulls(edges):
    return [(user or None, item or None) for user, item in edges]


def make_cycle_with_tail(length: int):
    """Return the edges of a cycle with an attached path, which 2-core pruning peels from its leaf."""
    path = [(i + offset, i) for i in range(length) for offset in (0, 1)]
    return path + [(0, -1), (0, -2), (-1, -1), (-1, -2)]


def assert_k_core(spark, edges, min_degree):
    edges_df = make_edges_df(spark, edges)
    core = find_k_core(edges_df, "user", "item", min_degree)
    passes = brute_force.pruning_passes(edges, min_degree)
    assert_rows_equal(core.restrict(edges_df), passes[-1])
    for pass_stats, remaining in zip(core.trace, passes, strict=True):
        user_degrees = Counter(user for user, _ in remaining)
        item_degrees = Counter(item for _, item in remaining)
        lowest_degree = min(
            [*user_degrees.values(), *item_degrees.values()], default=None
        )
        assert pass_stats == (
            len(remaining),
            len(user_degrees),
            len(item_degrees),
            lowest_degree,
        )


@pytest.mark.parametrize("min_n", [1, 8, 11, 500])
def test_k_core_with_duplicate_edges_and_null_keys(spark, min_n):
    assert_k_core(spark, replace_zeros_with_nulls(random_edges(seed=min_n)), min_n)


def test_k_core_iterates_to_convergence_on_long_chain(spark):
    assert_k_core(spark, make_cycle_with_tail(25), 2)


def test_k_core_when_high_degree_key_drops_below_threshold(spark):
    core_edges = [(0, 0)] * 2000
    # Pruning item 1 cascades to user 1, item 2 and user 2, which drops the high-degree item 3 below k.
    cascade_edges = [
        (1, 1),
        (1, 2),
        (1, 2),
        (1, 2),
        (2, 2),
        (2, 3),
        (2, 3),
        (2, 3),
        (0, 3),
        (0, 3),
    ]
    assert_k_core(spark, core_edges + cascade_edges, 4)


def test_k_core_when_only_high_degree_keys_fit_in_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2000)
    leaf_user_edges = [(user, user % 7) for user in range(100, 400)]
    assert_k_core(
        spark, replace_zeros_with_nulls(random_edges(seed=5) + leaf_user_edges), 8
    )


def test_k_core_with_multiple_thresholds_in_one_run(spark):
    edges = replace_zeros_with_nulls(random_edges(seed=1))
    thresholds = (3, 9, 11, 500)
    with without_broadcasts(spark):
        core = find_k_core(make_edges_df(spark, edges), "user", "item", thresholds)
    degrees = Counter(
        (min_degree, user)
        for min_degree in thresholds
        for user, _ in brute_force.pruning_passes(edges, min_degree)[-1]
    )
    expected = [(*key, degree) for key, degree in degrees.items()]
    assert_rows_equal(
        core.users.degrees.table.select("min_n", "user", "degree"), expected
    )


@pytest.mark.parametrize(
    "edges",
    [
        random_edges(seed=3, n_rows=300, n_users=900, n_items=900),
        make_cycle_with_tail(700) + [(999, 999)],
    ],
    ids=["random", "chain"],
)
def test_connected_components_match_brute_force(spark, edges):
    users_df, items_df = find_bipartite_components(
        make_edges_df(spark, edges), "user", "item"
    )
    components = {}
    for side, nodes_df in (("user", users_df), ("item", items_df)):
        for key, _, component_id in collect_sorted_rows(nodes_df):
            components.setdefault(component_id, set()).add((side, key))
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, brute_force.connected_components(edges))
    )


def test_components_job_saves_every_member(spark, data_dir, workspace):
    edges = run_sql("SELECT user_id, movie_id FROM user_ratings", data_dir).fetchall()
    user_degrees = Counter(user for user, _ in edges)
    expected = []
    for nodes in brute_force.connected_components(edges):
        users = [key for side, key in nodes if side == "user"]
        n_ratings = sum(user_degrees[user] for user in users)
        expected.append((min(users), len(users), len(nodes) - len(users), n_ratings))
    assert_rows_equal(rating_components(spark, data_dir, workspace.folder), expected)
    sizes_df = (
        workspace.table("component_members").read().groupBy("component_id").count()
    )
    assert_rows_equal(
        sizes_df,
        [
            (component_id, n_users + n_movies)
            for component_id, n_users, n_movies, _ in expected
        ],
    )


@pytest.fixture(scope="module")
def views():
    """Return sparse ratings, skewed by a movie all users rated and users who rated most movies."""
    edges = random_edges(seed=4, n_rows=400, n_users=200, n_items=120)
    edges += [(user, -1) for user in range(200)]
    return edges + [(-step, item) for step in (1, 2, 3) for item in range(0, 150, step)]


parametrize_limits = pytest.mark.parametrize(
    "limits",
    [
        PartitionLimits(),
        PartitionLimits(heavy_user_items=40),
        PartitionLimits(tile_entries=100, heavy_user_items=2),
    ],
    ids=["plain", "heavy users", "many tiles and masks of several words"],
)


@parametrize_limits
def test_nearest_items_match_brute_force(spark, views, limits):
    neighbours_df = find_nearest_items(make_edges_df(spark, views), 3, limits=limits)
    assert_rows_equal(neighbours_df, brute_force.nearest_neighbours(views, 3))


@parametrize_limits
def test_similar_pairs_match_brute_force(spark, views, limits):
    expected = [
        pair
        for pair in brute_force.item_overlaps(views)
        if pair[0] < pair[1] and pair[3] >= 0.5
    ]
    assert expected
    assert_rows_equal(
        similar_pairs(make_edges_df(spark, views), 0.5, limits=limits), expected
    )


def test_user_who_rated_all_items_does_not_cause_pair_explosion(spark):
    n_items = 150_000
    neighbours_df = find_nearest_items(
        spark.range(n_items).selectExpr("0 AS user", "id AS item"), 1
    )
    assert_rows_equal(
        neighbours_df.groupBy("other", "similarity").count(),
        [(0, 1.0, n_items - 1), (1, 1.0, 1)],
    )


def test_many_heavy_users_do_not_cause_pair_explosion(spark):
    n_items = 12_000
    # Even-numbered users rate every item; odd-numbered users rate only even-numbered items.
    all_edges_df = spark.range(200 * n_items).selectExpr(
        "id % 200 AS user", "id div 200 AS item"
    )
    neighbours_df = find_nearest_items(
        all_edges_df.filter("user % 2 = 0 OR item % 2 = 0"), 1
    )
    n_peers = n_items // 2 - 1
    expected = [
        (0, 200, 1.0, n_peers),
        (2, 200, 1.0, 1),
        (1, 100, 1.0, n_peers),
        (3, 100, 1.0, 1),
    ]
    assert_rows_equal(
        neighbours_df.groupBy("other", "n_common", "similarity").count(), expected
    )


def test_multiword_bitmasks_count_overlap_for_items_not_listed_by_heavy_users(spark):
    views = random_edges(seed=7, n_rows=300, n_users=150, n_items=90)
    views += [
        (-user, item) for user in range(1, 151) for item in range(0, 90, 1 + user % 3)
    ]
    neighbours_df = find_nearest_items(
        make_edges_df(spark, views), 2, limits=PartitionLimits(heavy_user_items=30)
    )
    assert_rows_equal(neighbours_df, brute_force.nearest_neighbours(views, 2))


def test_nearest_items_are_exact_when_hot_item_is_split(spark):
    views = [(user, 0) for user in range(900)]
    views += [(user, item) for item in (1, 2, 3) for user in range(item, 900, 4 * item)]
    views += [(user, 10 + user) for user in range(200)]
    neighbours_df = find_nearest_items(make_edges_df(spark, views), 1)
    assert_rows_equal(neighbours_df, brute_force.nearest_neighbours(views, 1))


def test_approx_similar_movies_has_no_false_positives_and_high_recall(spark, data_dir):
    true_pairs = run_sql(APPROX_SIMILAR_MOVIES_SQL, data_dir).fetchall()
    approx_pairs = collect_sorted_rows(approx_similar_movies(spark, data_dir))
    assert (
        set(approx_pairs) <= set(true_pairs)
        and len(set(approx_pairs)) == len(approx_pairs) >= 9 * len(true_pairs) // 10
    )
    assert_rows_equal(approx_similar_movies(spark, data_dir, exact=True), true_pairs)


def test_minhash_with_split_buckets(spark, views):
    overlaps = brute_force.item_overlaps(views)
    true_pairs = {
        (a, b, similarity)
        for a, b, _, similarity in overlaps
        if a < b and similarity >= 0.5
    }
    approx_pairs = set(
        collect_sorted_rows(
            likely_similar_pairs(make_edges_df(spark, views), 0.5, strip_size=3)
        )
    )
    assert (
        approx_pairs <= true_pairs and len(approx_pairs) >= 0.9 * len(true_pairs) > 50
    )
