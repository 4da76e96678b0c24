"""Test that k-core degree update tasks are sized by the total row count across all thresholds."""

from reelforge.operators import tasks
from reelforge.operators.joins import HotKeys, lookup_join
from reelforge.operators.lineage import stage
from reelforge.operators.peeling import find_k_core
from tests.costs import measured
from tests.support import assert_rows_equal, without_broadcasts


def test_multi_threshold_degree_aggregation_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 1000, raising=False)
    # Each user has seven rows for a shared item and one row for an item unique to that user.
    edges_df = spark.range(8000).selectExpr(
        "id div 8 AS user", "if(id % 8 = 0, id, -1) AS item"
    )
    staged_df = stage(edges_df).rows
    thresholds = range(2, 8)
    with measured(spark) as costs:
        core = find_k_core(staged_df, "user", "item", thresholds)
    degree_counts_df = core.users.degrees.table.groupBy("min_n", "degree").count()
    assert_rows_equal(degree_counts_df, [(min_n, 7, 1000) for min_n in thresholds])
    assert costs.most_rows_in_a_task < 2000


def test_large_lookup_join_scales_task_count_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 1000)
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr("if(id % 6 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 30_000, 3).selectExpr("id AS key")
    hot_keys = HotKeys(skewed_df, "key", n_rows=30_000)
    with without_broadcasts(spark), measured(spark) as costs:
        joined_df = lookup_join(
            skewed_df, lookup_df, "key", "inner", hot_keys=hot_keys, n_rows=40_000
        )
        assert_rows_equal(
            joined_df, [(0,)] * 5000 + [(key,) for key in range(3, 30_000, 6)]
        )
    assert hot_keys.hashes and costs.most_rows_in_a_task < 3000
