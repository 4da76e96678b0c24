"""Test the join, ranking and counting operators, with a focus on data skew."""

import pytest
from pyspark.sql import functions as F

from reelforge.operators.counting import (
    filter_by_group_size,
    profile_columns,
    repeat_rows,
    union_all,
)
from reelforge.operators.dedup import keep_highest, keep_lowest
from reelforge.operators.joins import BROADCAST_BYTES, balanced_join, lookup_join
from reelforge.operators.lineage import checkpoint, stage
from reelforge.operators.ranking import (
    build_code_table,
    top_n,
    filter_rank_range,
    top_per_group,
    with_batch_no,
    with_rank,
)
from reelforge.operators.tasks import run_concurrently
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    without_broadcasts,
)

N_ROWS = 30_000
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    return spark.range(N_ROWS, numPartitions=16).selectExpr(key_expr, "id")


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [(key, f"v{key}") for key in (None, 7, *range(0, 600, 2))] + [(7, "again")]
    return spark.createDataFrame(rows, "key int, value string")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed, lookup, how, null_safe):
    join_condition = (
        skewed.key.eqNullSafe(lookup.key) if null_safe else skewed.key == lookup.key
    )
    expected = collect_sorted_rows(
        skewed.join(lookup, join_condition, how).drop(lookup.key)
    )
    with without_broadcasts(spark):
        joined_df = lookup_join(skewed, lookup, "key", how, null_safe=null_safe)
        assert "_salt" in get_executed_plan(joined_df)
        assert_rows_equal(joined_df, expected)


def test_salted_join_distributes_hot_keys_and_duplicate_rows(spark, skewed, lookup):
    with without_broadcasts(spark), settings(spark, AQE_DISABLED_CONF):
        joined_df = lookup_join(
            skewed.drop("id"), lookup.filter("value != 'again'"), "key"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < N_ROWS / 4


def test_balanced_join_distributes_hot_keys_from_both_sides(spark):
    def make_skewed_df(hot_key: int, id_col: str):
        key_expr = f"CASE id % 3 WHEN 0 THEN {hot_key} WHEN 1 THEN id END AS key"
        return spark.range(N_ROWS, numPartitions=16).selectExpr(
            key_expr, f"id AS {id_col}"
        )

    left_df = make_skewed_df(7, "left_id")
    right_df = make_skewed_df(10, "right_id")
    with without_broadcasts(spark), settings(spark, AQE_DISABLED_CONF):
        joined_df = balanced_join(left_df, right_df, "key")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert_rows_equal(joined_df, collect_sorted_rows(left_df.join(right_df, "key")))
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_balanced_join_returns_all_pairs_for_shared_hot_key(spark):
    df = spark.range(3000, numPartitions=5).selectExpr("1 AS key")
    with without_broadcasts(spark):
        joined_df = balanced_join(df, df, "key")
        assert "_salt" in get_executed_plan(joined_df) and joined_df.count() == 3000**2


def test_lookup_is_broadcast_only_within_size_limit(skewed, lookup):
    def is_broadcast(n_bytes: int) -> bool:
        return "Broadcast" in get_executed_plan(
            lookup_join(skewed, lookup, "key", lookup_bytes=n_bytes)
        )

    assert is_broadcast(BROADCAST_BYTES)
    assert not is_broadcast(BROADCAST_BYTES + 1)


@pytest.mark.parametrize("save", [checkpoint, stage])
def test_materialized_size_includes_string_bytes(spark, save):
    df = spark.range(3).selectExpr("id", "if(id = 0, NULL, repeat('é', 1000)) AS text")
    materialized = save(df, total="sum(id)")
    assert (
        materialized.count,
        materialized.n_bytes,
        materialized.figures["total"],
    ) == (3, 3 * 24 + 4000, 3)
    assert_rows_equal(materialized.rows, collect_sorted_rows(df))
    assert save(df.selectExpr("array(id) AS ids")).n_bytes == float("inf")
    assert save(df.limit(0)).n_bytes == 0


def test_ranks_are_consecutive_across_partitions(spark, skewed):
    with settings(spark, AQE_DISABLED_CONF):
        ranked_df = with_rank(skewed, [F.desc_nulls_last("key"), "id"]).rows
        assert ranked_df.select(F.spark_partition_id()).distinct().count() == 8
    sorted_rows = sorted(
        collect_sorted_rows(skewed),
        key=lambda row: (row[0] is None, -(row[0] or 0), row[1]),
    )
    assert_rows_equal(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    )


@pytest.mark.parametrize("limit", [0, 3, 10_001, None])
def test_top_n(spark, limit):
    top_df = top_n(spark.range(12_000), [F.desc("id")], limit)
    assert_rows_equal(
        top_df, [(12_000 - rank, rank) for rank in range(1, 12_001)][:limit]
    )


def test_rank_range_is_inclusive_and_only_last_batch_is_partial(spark):
    ranked_df = with_batch_no(spark.range(1, 8).toDF("rank_no"), 3)
    assert_rows_equal(filter_rank_range(ranked_df, 3, 4), [(3, 1), (4, 2)])
    assert_rows_equal(filter_rank_range(ranked_df, 6), [(6, 2), (7, 3)])


def test_rejects_invalid_limit_and_batch_size(spark):
    with pytest.raises(ValueError, match="limit"):
        top_n(spark.range(1), ["id"], -1)
    with pytest.raises(ValueError, match="batch size"):
        with_batch_no(spark.range(1), 0)


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["key"], ["id"], 2)
    assert "Partial" in get_executed_plan(top_df).partition("Exchange")[2]
    assert_rows_equal(top_df.filter("key IS NULL"), [(None, 2, 1), (None, 5, 2)])


def test_code_table_orders_by_code_point_and_skips_nulls(spark):
    df = spark.createDataFrame(
        [("b",), ("🎬",), (None,), ("￮",), ("b",)], "text string"
    )
    assert_rows_equal(
        build_code_table(df, "text", "code").rows, [("b", 1), ("￮", 2), ("🎬", 3)]
    )


def test_deduplication_keeps_one_intact_row_per_key(spark):
    df = spark.createDataFrame(
        [
            ("a", 2, None, "x"),
            ("a", 1, "y", None),
            (None, None, "p", "q"),
            (None, 0, None, None),
        ],
        "key string, seq int, left string, right string",
    )
    assert_rows_equal(
        keep_lowest(df, ["key"], ["seq"]), [("a", 1, "y", None), (None, None, "p", "q")]
    )
    assert_rows_equal(
        keep_highest(df, ["key"], ["seq"]), [("a", 2, None, "x"), (None, 0, None, None)]
    )


def test_group_size_filter_is_inclusive_and_keeps_null_keys(skewed):
    assert_rows_equal(
        filter_by_group_size(skewed, "key", 10_000).select("key").distinct(),
        [(7,), (None,)],
    )
    assert_rows_equal(
        filter_by_group_size(skewed, "key", 10_001).select("key").distinct(), [(7,)]
    )


def test_repeat_rows_splits_large_counts_across_tasks(spark):
    counts_df = spark.createDataFrame([(-1,), (0,), (2,), (N_ROWS * 10,)], "n int")
    repeated_df = repeat_rows(counts_df, F.col("n"), "copy_no")
    assert_rows_equal(
        repeated_df,
        [(n, copy_no + 1) for n in (2, N_ROWS * 10) for copy_no in range(n)],
    )
    assert (
        repeated_df.groupBy(F.spark_partition_id())
        .count()
        .filter(f"count > {N_ROWS * 3}")
        .isEmpty()
    )


def test_union_matches_columns_by_name_and_profile_counts_code_points(spark):
    df = union_all(
        [spark.sql("SELECT -10 AS n, '🎬é' AS text"), spark.sql("SELECT '' AS text")]
    )
    assert_rows_equal(profile_columns(df), [("n", 2, 1, 3), ("text", 2, 0, 2)])


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
