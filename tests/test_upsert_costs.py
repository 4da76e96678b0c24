"""Test that ratings upsert tasks are sized by row count rather than by session configuration."""

from reelforge.operators import tasks
from reelforge.plans.ratings import ratings_upsert
from reelforge.plans.ratings_sql import RATINGS_UPSERT_SQL
from tests.costs import measured
from tests.samples import NEW_YEAR_TIMESTAMP
from tests.support import assert_matches_sql, write_tables


def test_upsert_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 3000, raising=False)
    ratings = [
        (i % 220, i % 101, i % 7 / 2, NEW_YEAR_TIMESTAMP - 21_000 + i)
        for i in range(24_000)
    ]
    folder = write_tables(tmp_path, user_ratings=ratings)
    with measured(spark) as costs:
        assert_matches_sql(ratings_upsert(spark, folder), RATINGS_UPSERT_SQL, folder)
    rows_per_core = len(ratings) / spark.sparkContext.defaultParallelism
    assert costs.most_rows_in_a_task < 1.5 * max(3000, rows_per_core)
