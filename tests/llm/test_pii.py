"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter
from contextlib import nullcontext
from itertools import product

import pytest

from reelforge.llm.identifiers import PII_IDENTIFIERS, find_spans, build_name_identifier
from reelforge.llm.pii import (
    RedactionPolicy,
    personal_data,
    find_revealing_terms,
    sanitise,
)
from reelforge.llm.rows import document_key, text_or_empty
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support import assert_rows_equal, without_broadcasts


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(n * (1 + i % 2), 10))
        for i, n in enumerate(extract_digits(match)[::-1])
    )
    return 14 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force_pii_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{pii_type}:{match.start()}:{match.end()}")
        for rule_index, (pii_type, (pattern, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    counts = [
        sum(rule_index == i for _, rule_index, _ in spans)
        for i in range(len(PII_RULES))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def test_direct_identifiers_match_brute_force(spark, tmp_path):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "10.0.0.255",
        "1.2.3.256",
        "0001",
        "4111 1111 1111 1111",
        "\n",
    ]
    fragments += [
        "4111-1111-1111-1112",
        "+1 (555) 010-0199",
        "+00000000000000",
        "😀é",
        *"@.+- 7x,",
    ]
    rng = random.Random(4)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 14)))) for n in range(600)
    ]
    rows += EDGE_CASE_DOCUMENTS
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = personal_data(spark, str(tmp_path)).drop("spans", "sanitised_text")
    assert_rows_equal(result_df, [brute_force_pii_scan(*row) for row in rows])


def test_revealing_terms_are_generalised_or_redacted_in_all_documents(spark):
    expected_by_text = {
        "The Lighthouse of Quixley: kim@mail.example": "The lig* of [REMOVED]: [EMAIL]",
        "😀 KIM@mail.example of the lighthouse, quixley": "😀 [EMAIL] of the lig*, [REMOVED]",
        "\ufeffquixley lighthouse kim@mail.example once": "\ufeff[REMOVED] lig* [EMAIL] once",
        "the lighthouse alone": "the lig* alone",
        "of Jo Roe and jo roebuck": "of [NAME] and jo roebuck",
        "+00000000000000 overlaps": "[PHONE] overlaps",
    }
    expected_by_text |= dict.fromkeys(f"the light of day {n}" for n in range(200))
    policy = RedactionPolicy(
        (*PII_IDENTIFIERS, build_name_identifier("name", ["jo roe"])),
        max_disclosure=0.9,
    )
    with without_broadcasts(spark):
        actual = sorted(
            sanitise(
                make_documents_df(spark, enumerate(expected_by_text)), policy
            ).collect()
        )
    assert [row.text for row in actual] == [
        redacted or original for original, redacted in expected_by_text.items()
    ]
    assert list(map(tuple, actual[0].spans)) == [
        ("term", 4, 14),
        ("term", 18, 25),
        ("email", 27, 43),
    ]
    assert list(map(tuple, actual[5].spans)) == [("phone", 0, 15), ("card", 1, 15)]
    assert not any(row.spans for row in actual[6:])


def test_redacts_revealing_terms_regardless_of_distance_or_intervening_numbers(spark):
    filler = "so it goes on " * 50
    expected_by_text = {
        f"kim@mail.example {filler}Quixley": f"[EMAIL] {filler}[REMOVED]"
    }
    expected_by_text |= {"4111 1111 1111 1111 on 12 Zorvath": "[CARD] on 12 [REMOVED]"}
    rows = list(enumerate([*expected_by_text] * 3 + [f"{filler}12"] * 50))
    result_df = sanitise(make_documents_df(spark, rows)).drop("spans")
    assert_rows_equal(
        result_df, [(n, expected_by_text.get(text, text)) for n, text in rows]
    )


def test_generalised_terms_do_not_leak_identifier_characters(spark):
    expected_by_text = {
        "at10.0.0.1": "[REMOVED][IP]",
        "4111111111111111x": "[CARD][REMOVED]",
    }
    rows = list(enumerate([*expected_by_text] * 3 + ["at1a 411a"] * 50))
    result_df = sanitise(make_documents_df(spark, rows)).drop("spans")
    assert_rows_equal(
        result_df, [(n, expected_by_text.get(text, text)) for n, text in rows]
    )


@pytest.mark.parametrize("threshold, broadcasts", [(0.6, False), (1, True)])
def test_disclosure_scores_match_brute_force(spark, threshold, broadcasts):
    rng, rows = random.Random(7), []
    for n in range(300):
        user_ids = rng.sample(range(60), rng.randint(0, 2))
        words = [f"w{int(rng.paretovariate(0.5))}" for _ in range(60)]
        words += [f"u{user_id}@mail.example" for user_id in user_ids]
        words += [f"v{user_id}@mail.example" for user_id in user_ids if user_id % 2]
        words += [f"{user_id}name" for user_id in user_ids if rng.random() < 0.8]
        rows.append((n if n % 7 else None, " ".join(rng.sample(words, len(words)))))
    rows += rows[:20] + EDGE_CASE_DOCUMENTS

    entity_counts = Counter()
    term_counts = Counter()
    pair_counts = Counter()
    expected = {}
    for _, text in rows:
        entities = {
            match[0] for match in re.finditer(PII_RULES["email"][0], text or "")
        }
        terms = set(re.findall(r"\w+", text or ""))
        terms |= {f"{term[:3]}*" for term in terms if len(term) > 3}
        entity_counts.update(entities)
        term_counts.update(terms)
        pair_counts.update(product(entities, terms))
    for (entity, term), n in pair_counts.items():
        disclosure = 1 + math.log(n / term_counts[term]) / math.log(
            len(rows) / entity_counts[entity]
        )
        if n >= 3 and disclosure >= threshold:
            expected[term] = max(disclosure, expected.get(term, 0))

    texts_df = make_documents_df(spark, rows).select(document_key(), text_or_empty())
    with nullcontext() if broadcasts else without_broadcasts(spark):
        mentions = find_spans(texts_df, PII_IDENTIFIERS)
        result = find_revealing_terms(
            texts_df, mentions, RedactionPolicy(max_disclosure=threshold)
        )
    assert len(expected) > 50
    assert dict(result.rows.select("term", "disclosure").collect()) == pytest.approx(
        expected
    )


def test_redacts_duplicated_long_address_list(spark):
    address_list = "".join(f"{n}name u{n}@mail.example " for n in range(5_000))
    result_df = sanitise(
        make_documents_df(spark, enumerate([address_list] * 3 + ["other"]))
    ).drop("spans")
    assert_rows_equal(
        result_df, list(enumerate(["[REMOVED] [EMAIL] " * 5_000] * 3 + ["other"]))
    )


def test_handles_long_character_runs_many_matches_and_duplicate_rows(spark):
    long_runs = "a" * 300_000 + " " + "1 " * 100_000 + "9" * 100_000
    many_emails = "".join(f"to u{n}@mail.example " for n in range(5_000))
    rows = [
        (1, long_runs + " x@y.z"),
        (2, many_emails),
        (None, "at 1.2.3.4"),
        (None, "at 1.2.3.4"),
        (3, None),
    ]
    expected = [
        (1, long_runs + " [EMAIL]"),
        (2, "to [EMAIL] " * 5_000),
        *[(None, "at [IP]")] * 2,
        (3, ""),
    ]
    assert_rows_equal(sanitise(make_documents_df(spark, rows)).drop("spans"), expected)


def test_job_sanitises_revealing_terms_with_default_policy(spark, tmp_path):
    expected_by_text = {
        "The Lighthouse of Quixley: kim@mail.example": "The lig* of [REMOVED]: [EMAIL]",
        "kim@mail.example of the lighthouse, quixley": "[EMAIL] of the lig*, [REMOVED]",
        "quixley lighthouse kim@mail.example once": "[REMOVED] lig* [EMAIL] once",
        "the lighthouse alone": "the lig* alone",
    }
    rows = list(
        enumerate([*expected_by_text, *(f"the light of day {n}" for n in range(200))])
    )
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = personal_data(spark, str(tmp_path)).select("doc_id", "sanitised_text")
    assert_rows_equal(
        result_df, [(n, expected_by_text.get(text, text)) for n, text in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents_df(spark, [])).count() == 0
