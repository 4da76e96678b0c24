import hashlib
import itertools
import re

from reelforge.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    exact_duplicates,
)
from reelforge.llm.exact_dedup_sql import EXACT_DUPLICATES_SQL
from reelforge.llm.rows import document_key, select_documents
from reelforge.operators.lineage import stage
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    without_broadcasts,
)


def brute_force_exact_dedup(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (member_id, keep_id, len(ids), member_id == keep_id, digest)
            for member_id in set(ids)
        )


def test_sample_matches_sql(spark, sample_dir):
    assert assert_matches_sql(
        exact_duplicates(spark, sample_dir), EXACT_DUPLICATES_SQL, sample_dir
    )


def test_matches_brute_force_with_deep_trees_and_hot_key(spark):
    texts = [
        "".join(letters)
        for n in range(7)
        for letters in itertools.product("ab", repeat=n)
    ]
    texts += [
        "a b",
        "a\tb",
        "a \r\n\x0b\x0c b",
        " a b",
        "a\u00a0b",
        "A b",
        "aé€😀",
        "aé€😁",
        "aé€😀",
    ]
    texts += ["ab" * 8, "ab" * 8 + "a", "ab" * 7 + "ba", *["a hot text"] * 600]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    with without_broadcasts(spark):
        assert_rows_equal(
            find_exact_duplicates(make_documents_df(spark, rows), block_bytes=2),
            brute_force_exact_dedup(rows),
        )


def test_drop_duplicates_preserves_schema_and_compares_full_text(spark):
    long_text = "word " * 400_000
    docs = make_documents_df(
        spark,
        [
            (3, long_text + "a"),
            (1, long_text + "b"),
            (2, long_text + "\nb"),
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs, block_bytes=2**19)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"), zip([1, 3, 901, 903, 904, 904, None])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_select_documents_shuffles_rows_once_without_python_udfs(spark):
    docs = stage(make_documents_df(spark, EDGE_CASE_DOCUMENTS)).rows
    with without_broadcasts(spark):
        plan = get_executed_plan(
            select_documents(docs, stage(docs.select(document_key())).rows)
        )
    assert plan.count("Exchange") == 2 and "Python" not in plan
