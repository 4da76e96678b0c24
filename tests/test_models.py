"""Test that models beat their baselines on held-out data and handle edge cases and empty tables."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelforge.models.genres import (
    fit_word_weights,
    genre_from_overview,
    predict_genres,
)
from reelforge.models.overviews import overview_similar_titles, compute_tf_idf_vectors
from reelforge.models.recommendations import core_recommendations
from reelforge.models.taste import user_taste_clusters
from reelforge.models.taste_sql import USER_GENRE_PROFILE_SQL
from reelforge.models.title_ratings import title_rating_model
from reelforge.operators.cosine import find_nearest_vectors
from reelforge.plans.dense_sql import k_core_sql
from reelforge.plans.store import read_deduplicated_store
from reelforge.plans.store_sql import DEDUPLICATED_STORE_SQL
from reelforge.sources.values import create_small_df
from tests import brute_force
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql, write_tables

HELD_OUT_RATINGS_SQL = """
WITH rated AS (FROM user_ratings WHERE rating IS NOT NULL),
     training AS (FROM rated WHERE rated_at % 10 IS DISTINCT FROM 0)
SELECT user_id, movie_id, rating, rated_at,
       coalesce(n_of_user >= 20 AND n_of_movie >= 20, false) AS is_warm, movie_mean
FROM rated
LEFT JOIN (SELECT user_id, count(*) AS n_of_user FROM training GROUP BY ALL) USING (user_id)
LEFT JOIN (SELECT movie_id, count(*) AS n_of_movie, avg(rating) AS movie_mean
           FROM training GROUP BY ALL) USING (movie_id)
WHERE rated_at % 10 = 0
"""


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def movie_mean_baseline_rmse(data_dir: str) -> float:
    warm_ratings = run_sql(HELD_OUT_RATINGS_SQL, data_dir).df().query("is_warm")
    return rmse(warm_ratings.rating - warm_ratings.movie_mean)


def is_sample_data(data_dir: str) -> bool:
    """Return whether this is the sample dataset, which must be large enough for all quality checks."""
    return data_dir.endswith("sf0.01")


def is_held_out(tconst: str) -> bool:
    return tconst.endswith(("0", "5"))


def test_recommendations(spark, data_dir, workspace):
    core = run_sql(
        f"""SELECT user_id, 'tt' || catalog_id AS tconst, rating,
                   rated_at % 10 IS NOT DISTINCT FROM 0 AS is_held_out
            FROM ({k_core_sql()}) WHERE catalog_id IS NOT NULL AND rating IS NOT NULL""",
        data_dir,
    ).df()
    training = core[~core.is_held_out]
    held_out = core[core.is_held_out]
    recs = core_recommendations(spark, data_dir, workspace.folder).toPandas()
    assert set(recs.user_id) <= set(training.user_id)
    titles = set(training.tconst)
    for user_id, seen in training.groupby("user_id").tconst:
        unseen = titles - set(seen)
        user_recs = recs[recs.user_id == user_id].sort_values("rank_no")
        assert list(user_recs.rank_no) == list(range(1, min(10, len(unseen)) + 1))
        assert user_recs.tconst.is_unique and set(user_recs.tconst) <= unseen
        assert (
            user_recs.predicted.is_monotonic_decreasing
            and np.isfinite(user_recs.predicted).all()
        )
    candidates_df = workspace.table("recs").read().select("tconst", "rating")
    assert_rows_equal(candidates_df, recs.groupby("tconst").predicted.max().items())

    matched = held_out.merge(recs, on=["user_id", "tconst"])
    assert len(matched) >= 100 or not is_sample_data(data_dir)
    if len(matched) >= 100:
        assert matched.rating.mean() >= held_out.rating.mean() + 0.5


def test_taste_clusters(spark, data_dir, workspace):
    active_users = run_sql(
        """SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean
           FROM user_ratings JOIN movie_links USING (movie_id)
           JOIN title_basics ON tconst = 'tt' || catalog_id
           WHERE rating IS NOT NULL AND genres IS NOT NULL GROUP BY ALL HAVING count(*) >= 20""",
        data_dir,
    ).df()
    clustered_df = user_taste_clusters(spark, data_dir, workspace.folder)
    assert_rows_equal(
        clustered_df.drop("cluster_no"),
        active_users[["user_id", "n_ratings"]].to_numpy().tolist(),
    )
    clusters = clustered_df.toPandas().set_index("user_id").cluster_no
    assert clusters.between(0, 7).all()

    genre_stats = run_sql(USER_GENRE_PROFILE_SQL, data_dir).df()
    genre_means = genre_stats.pivot(
        index="user_id", columns="genre", values="mean_rating"
    )
    user_means = active_users.set_index("user_id")["mean"]
    profiles = genre_means.reindex(user_means.index).sub(user_means, axis=0).fillna(0)
    segments = workspace.table("taste_segments").read().collect()
    assert {row.cluster_no: row.n_users for row in segments} == Counter(clusters)
    for segment in segments:
        expected = profiles.loc[clusters[clusters == segment.cluster_no].index].mean()
        actual = [segment.mean_profile.get(genre, 0) for genre in expected.index]
        assert actual == pytest.approx(list(expected))
    assert len(profiles) >= 50 or not is_sample_data(data_dir)
    if len(profiles) >= 50:
        residuals = profiles - profiles.groupby(clusters).transform("mean")
        assert (residuals**2).sum().sum() <= 0.7 * (
            (profiles - profiles.mean()) ** 2
        ).sum().sum()


def assert_title_rating_predictions(spark, data_dir, workspace):
    sql = "SELECT tconst, average_rating FROM title_basics LEFT JOIN title_ratings USING (tconst)"
    titles = dict(run_sql(sql, data_dir).fetchall())
    expected = {
        key: label for key, label in titles.items() if label is None or is_held_out(key)
    }
    scored_df = title_rating_model(spark, data_dir, workspace.folder)
    assert_rows_equal(scored_df.drop("predicted"), expected.items())
    rescored_df = title_rating_model(spark, data_dir, workspace.folder, retrain=False)
    assert_rows_equal(rescored_df, collect_sorted_rows(scored_df))
    predictions = scored_df.toPandas()
    assert predictions.predicted.between(1, 10).all()

    held_out = predictions.dropna()
    if len(held_out) >= 300:
        training_mean = np.mean(
            [titles[key] for key in titles.keys() - expected.keys()]
        )
        errors = [
            rmse(held_out.average_rating - predicted)
            for predicted in (held_out.predicted, training_mean)
        ]
        assert errors[0] <= 0.88 * errors[1]
        report_df = workspace.table("reports/title_rating_effects").read()
        assert_rows_equal(report_df, [(len(held_out), *errors)])
    return len(held_out)


def test_title_rating_model(spark, data_dir, workspace):
    assert_title_rating_predictions(spark, data_dir, workspace)


def test_title_rating_model_on_large_dataset(spark, data_root, workspace):
    assert (
        assert_title_rating_predictions(spark, str(data_root / "sf0.1"), workspace)
        >= 300
    )


def assert_genre_predictions(spark, data_dir, workspace):
    sql = f"""SELECT tconst, genres FROM title_basics JOIN ({DEDUPLICATED_STORE_SQL}) USING (tconst)
              WHERE overview <> ''"""
    titles = dict(run_sql(sql, data_dir).fetchall())
    expected = {
        key: genres
        for key, genres in titles.items()
        if genres is None or is_held_out(key)
    }
    training_keys = titles.keys() - expected.keys()
    label_counts = Counter(
        label for key in training_keys for label in set(titles[key].split(","))
    )
    scored_df = genre_from_overview(spark, data_dir, workspace.folder)
    assert_rows_equal(scored_df.drop("predicted_genre"), expected.items())
    rows = collect_sorted_rows(scored_df)
    assert all(predicted in label_counts for _, _, predicted in rows)
    assert_rows_equal(
        genre_from_overview(spark, data_dir, workspace.folder, retrain=False), rows
    )

    held_out = [
        (genres.split(","), predicted)
        for _, genres, predicted in rows
        if genres is not None
    ]
    if len(held_out) >= 40:
        accuracy = np.mean([predicted in genres for genres, predicted in held_out])
        baseline = np.mean(
            [label_counts.most_common(1)[0][0] in genres for genres, _ in held_out]
        )
        assert accuracy >= baseline + (0.25 if len(held_out) >= 400 else 0)
        report_df = workspace.table("reports/genre_words").read()
        assert_rows_equal(report_df, [(len(held_out), accuracy, baseline)])
    return len(held_out)


def test_genre_model(spark, data_dir, workspace):
    assert_genre_predictions(spark, data_dir, workspace)


def test_genre_model_on_large_dataset(spark, data_root, workspace):
    assert assert_genre_predictions(spark, str(data_root / "sf0.1"), workspace) >= 400


def test_genre_model_predicts_null_without_training_data(spark, tmp_path):
    store = [{"seq": 1, "tconst": "tt5", "overview": "A spy"}]
    folder = write_tables(tmp_path, title_basics=[("tt5",)], enrich_store=store)
    assert_rows_equal(genre_from_overview(spark, folder), [("tt5", None, None)])


def test_genre_model_stores_only_observed_word_genre_pairs(spark):
    training_rows = [(f"genre{n}", "ab" * (n + 2)) for n in range(300)]
    training_df = create_small_df(
        spark, [*training_rows, training_rows[7]], "genres string, overview string"
    )
    weights_df = fit_word_weights(training_df)
    assert weights_df.count() == len(training_rows) + 1
    test_rows = [("known", training_rows[200][1]), ("unknown", "unheard words")]
    scored_df = predict_genres(
        create_small_df(spark, test_rows, "tconst string, overview string"), weights_df
    )
    assert_rows_equal(
        scored_df.drop("overview"), [("known", "genre200"), ("unknown", "genre7")]
    )


def check_neighbours_and_get_similarity_ratio(neighbours_df, data_dir) -> float:
    """Validate the neighbours and return the ratio of their total similarity to the exact top 5's."""
    texts = run_sql(
        f"SELECT tconst, overview FROM ({DEDUPLICATED_STORE_SQL})", data_dir
    ).fetchall()
    exact_similarities = brute_force.tfidf_cosine_similarities(dict(texts))
    rows = collect_sorted_rows(neighbours_df)
    assert len({row[:2] for row in rows}) == len(rows)
    actual_by_key = defaultdict(dict)
    exact_by_key = defaultdict(list)
    for key, other, rank_no, similarity in rows:
        assert similarity > 0 and similarity == pytest.approx(
            exact_similarities[key, other]
        )
        actual_by_key[key][rank_no] = similarity
    for similarity_by_rank in actual_by_key.values():
        ranked = [
            similarity_by_rank[rank_no + 1]
            for rank_no in range(len(similarity_by_rank))
        ]
        assert len(ranked) <= 5 and ranked == sorted(ranked, reverse=True)
    for (key, _), similarity in exact_similarities.items():
        exact_by_key[key].append(similarity)
    optimal_total = sum(
        sum(sorted(similarities)[-5:]) for similarities in exact_by_key.values()
    )
    return sum(row[3] for row in rows) / optimal_total if optimal_total else 1


def test_similar_overviews(spark, data_dir):
    assert (
        check_neighbours_and_get_similarity_ratio(
            overview_similar_titles(spark, data_dir), data_dir
        )
        >= 0.7
    )


def test_similar_overviews_with_small_cell_size(spark, sample_dir):
    vectors_df = compute_tf_idf_vectors(
        read_deduplicated_store(spark, sample_dir), "tconst", "overview"
    )
    nearest_df = find_nearest_vectors(vectors_df, 5, cell_size=16)
    neighbours_df = nearest_df.select("key", "other", "rank_no", "similarity")
    assert check_neighbours_and_get_similarity_ratio(neighbours_df, sample_dir) >= 0.7


def test_long_overview_is_not_truncated(spark):
    filler = " ".join(f"w{number}" for number in range(20_000))
    rows = [("a", f"{filler} spy"), ("b", "spy"), ("c", filler), ("d", "sea")]
    vectors_df = compute_tf_idf_vectors(
        spark.createDataFrame(rows, "key string, text string"), "key", "text"
    )
    neighbours_df = (
        find_nearest_vectors(vectors_df, 5)
        .where(F.col("key") == "a")
        .select("other", "similarity")
    )
    assert_rows_equal(
        neighbours_df, [("b", math.sqrt(1 / 20_001)), ("c", math.sqrt(20_000 / 20_001))]
    )


def test_taste_clusters_separate_users_differing_only_in_rare_genres(spark, tmp_path):
    genres = [f"common{n // 2}" for n in range(600)] + [f"rare{n}" for n in range(4)]
    ratings = [
        (user, 600 + n, 5.0 if n == user % 4 else 1.0)
        for user in range(80)
        for n in range(4)
    ]
    folder = write_tables(
        tmp_path,
        title_basics=[
            {"tconst": f"tt{n}", "genres": genre} for n, genre in enumerate(genres)
        ],
        movie_links=[(n, str(n)) for n in range(len(genres))],
        user_ratings=ratings * 5,
    )
    assignments = {
        (user % 4, cluster)
        for user, _, cluster in collect_sorted_rows(user_taste_clusters(spark, folder))
    }
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 4
