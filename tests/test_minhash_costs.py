"""Check that MinHash similarity search does not replicate an item's users per candidate pair."""

import numpy as np

from reelforge.operators import counting, minhash, tasks
from tests.costs import measured
from tests.support import assert_rows_equal, without_broadcasts


def test_pair_verification_shuffle_volume_is_linear_in_input_rows(spark):
    n_items, n_users = 40, 3000
    views_df = spark.range(n_items * n_users).selectExpr(
        f"id div {n_items} AS user", f"id % {n_items} AS item"
    )
    with without_broadcasts(spark), measured(spark) as costs:
        pairs_df = minhash.likely_similar_pairs(views_df, 0.5)
        assert_rows_equal(
            pairs_df, [(a, b, 1.0) for b in range(n_items) for a in range(b)]
        )
    assert costs.shuffled_rows < 8 * n_items * n_users


def test_vectorized_xxhash64_matches_spark(spark):
    users_df = spark.sql(
        f"SELECT explode(array(0L, -1L, 5000079984L, {2**63 - 1}L)) AS user"
    )
    rows = np.array(
        users_df.selectExpr("user", "xxhash64(3, 7)", "xxhash64(3, 7, user)").collect()
    )
    (hashes,) = minhash._xxhash64_by_seed(rows[:, 0].copy(), rows[:1, 1].copy())
    assert hashes.tolist() == rows[:, 2].tolist()


def test_repartition_for_grouping_spreads_hot_key_and_preserves_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 500)
    skewed_df = spark.range(0, 8000, 1, 8).selectExpr("if(id % 2 = 0, NULL, id) AS key")
    with measured(spark) as costs:
        counts_df = (
            counting.repartition_for_grouping(skewed_df, ["key"], 8000)
            .groupBy("key")
            .count()
        )
        assert_rows_equal(counts_df.filter("count > 1"), [(None, 4000)])
    partition_ids_df = counting.repartition_for_grouping(
        skewed_df, ["key"], 8000
    ).selectExpr("spark_partition_id() AS task")
    partition_sizes = [
        size for _, size in partition_ids_df.groupBy("task").count().collect()
    ]
    assert (
        sum(partition_sizes) == 8000 <= costs.shuffled_rows
        and max(partition_sizes) < 2000
    )
