import random

from reelforge.llm.topk import nearest_embeddings, quantise_embeddings, top_k
from reelforge.llm.topk_sql import NEAREST_EMBEDDINGS_SQL
from reelforge.sources.values import create_small_df
from tests.llm.support import with_clashing_columns
from tests.support import assert_matches_sql, assert_rows_equal


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        neg_scores = [
            (-sum(map(int.__mul__, query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def test_sample_matches_sql(spark, sample_dir):
    assert assert_matches_sql(
        nearest_embeddings(spark, sample_dir), NEAREST_EMBEDDINGS_SQL, sample_dir
    )


def test_multiple_tiles_with_ties_duplicates_and_mixed_dimensions(spark):
    rng = random.Random(1)
    rows = [(n, rng.choices([-1, 0, 1], k=rng.randint(0, 3))) for n in range(90)]
    rows += rows[:5]
    vectors_df = make_vectors_df(spark, [*rows, (None, [9, 9]), (200, None)])
    result_df = top_k(
        vectors_df.filter("vec_id < 30 OR vec_id = 200"),
        vectors_df,
        4,
        side_bytes=240,
        fan_in=2,
    )
    assert_rows_equal(result_df, brute_force_top_k(rows[:30], rows, 4))


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [2**30 + 1, 3]),
        (4, [0, -(2**40)]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    assert_rows_equal(
        top_k(vectors_df, vectors_df, 10), brute_force_top_k(rows, rows, 10)
    )


def test_drops_null_and_non_finite_embeddings(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [float("nan")],
        [float("inf")],
        [float("-inf"), 1.0],
    ]
    rows = [(0, [0.5, -0.0001]), *enumerate(invalid_embeddings, 1)]
    embeddings_df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    )
    assert_rows_equal(quantise_embeddings(embeddings_df, 1024), [(0, [512, -1])])


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k(vectors_df, empty_df, 3).count()
        == top_k(empty_df, vectors_df, 3).count()
        == 0
    )
