from dataclasses import replace

import pytest

from reelforge.llm.mixing import (
    MixtureConfig,
    allocate_budgets,
    sample_mixture,
    mix_documents,
)
from reelforge.sources.values import create_small_df
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support import assert_rows_equal, settings

RECIPE = MixtureConfig(
    weights={"domain": {"books": 1, "web": 1}, "source": {"banned": 0, "poems": 3}},
    domains={"books": ["novels", "poems"]},
    max_epochs=1,
)


@pytest.mark.parametrize(
    ("supplies", "budgets"),
    [
        pytest.param([900, 900, 900, 900], [50, 150, 200, 400], id="by weight"),
        pytest.param(
            [900, 20, 900, 900], [180, 20, 200, 400], id="the sibling source helps"
        ),
        pytest.param(
            [30, 20, 900, 900], [30, 20, 350, 400], id="then the sibling language"
        ),
        pytest.param([30, 20, 50, 900], [30, 20, 50, 700], id="then the other domain"),
        pytest.param([30, 20, 50, 60], [30, 20, 50, 60], id="until all is used"),
    ],
)
def test_reallocates_unmet_budget_to_nearest_leaves(spark, supplies, budgets):
    leaves = [
        ("en", "novels"),
        ("en", "poems"),
        ("de", "novels"),
        ("en", "blogs"),
        ("fr", "banned"),
    ]
    rows = [(*leaf, n) for leaf, n in zip(leaves, [*supplies, 900])]
    leaves_df = create_small_df(
        spark, rows, "lang string, source string, leaf_tokens bigint"
    )
    actual = allocate_budgets(leaves_df, RECIPE, 800).select("lang", "source", "budget")
    assert_rows_equal(actual, [(*leaf, n) for leaf, n in zip(leaves, [*budgets, 0])])


def test_samples_each_leaf_in_seeded_epoch_order_until_budget_is_met(spark):
    rows = [
        (n, "a " * (n % 9), "en", "novels" if n < 20 else "blogs") for n in range(300)
    ]
    docs = make_documents_df(spark, rows)
    config = replace(RECIPE, max_epochs=3, total_tokens=500)
    all_epochs = sample_mixture(docs, replace(config, total_tokens=10**9)).collect()
    assert len(all_epochs) == len({row.draw for row in all_epochs}) == 900
    assert all(row.n_tokens == row.doc_id % 9 + 1 for row in all_epochs)

    expected = []
    remaining_budget = {"novels": 250, "blogs": 250}
    for row in sorted(all_epochs, key=lambda row: (row.epoch, row.draw)):
        if remaining_budget[row.source] > 0:
            remaining_budget[row.source] -= row.n_tokens
            expected.append((row.doc_id, row.epoch))
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert_rows_equal(
            sample_mixture(docs.coalesce(1), config).select("doc_id", "epoch"), expected
        )


def test_preserves_schema_with_edge_cases_and_long_texts(spark):
    docs = make_documents_df(
        spark, [(1, "word " * 200_000, "en", "novels"), *EDGE_CASE_DOCUMENTS]
    )
    mixed_df = mix_documents(docs, replace(RECIPE, max_epochs=2, corpus_share=2))
    assert mixed_df.dtypes == docs.dtypes
    assert_rows_equal(
        mixed_df.select("doc_id"), zip([1, 901, 902, 903, 904, 904, None, None] * 2)
    )


def test_empty_input_returns_no_rows(spark):
    assert sample_mixture(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("weights", [{"lang": {"en": -1}}, {"language": {"en": 1}}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(weights)
