"""Tests for license detection. All copyright holders in this module are fictional."""

from reelforge.llm.license_rules import SENTENCE_PATTERNS
from reelforge.llm.licenses import license_scan, scan_licenses
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support import assert_rows_equal, run_sql

BSD_GRANT = """ * Copyright (c) 2020 Example Ltd.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = " * 2. Redistributions in binary form must reproduce the above\n * copyright notice.\n"
BSD_NAME = " * 3. No name may be used to endorse or promote products derived from this software.\n"

CASES = [
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NAME, ["BSD-3-Clause"], "permissive"),
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive"),
    (BSD_BINARY + BSD_SOURCE, [], "unknown"),
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of it.\n\n"
        "The above copyright notice and this permission notice shall be included in all copies.",
        ["MIT"],
        "permissive",
    ),
    (
        "# you can redistribute it under the terms of the GNU General Public License as published\n"
        "# by the Free Software Foundation; either version 2 of the License, or (at your option)\n"
        "# any later version. See the GNU General Public License for more details.",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        "Under the GNU Lesser General Public Licence v2.1.",
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    ("License: GPLv3+", ["GPL-3.0-or-later"], "copyleft"),
    ("SPDX-License-Identifier: AGPL-3.0-only", ["AGPL-3.0-only"], "copyleft"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0. Hi.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "LICENSED | UNDER!! THE APACHE LICENSE,### VERSION 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "MIT licensed. Photos: CC BY-NC-SA 3.0. MIT licensed.",
        ["MIT", "CC-BY-NC-SA-3.0"],
        "restricted",
    ),
    ("Code: MPL-2.0.", ["MPL-2.0"], "copyleft"),
    ("EPL 2.0", ["EPL-2.0"], "copyleft"),
    ("Photo: CC\nBY-NC 4.0", ["CC-BY-NC-4.0"], "restricted"),
    ("Photo: CC\N{NO-BREAK SPACE}BY-NC 4.0", ["CC-BY-NC-4.0"], "restricted"),
    ("Identifier: MIT", ["MIT"], "permissive"),
    ("© 2021 Example. All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Ask us for a licence.", [], "unknown"),
    ("Mit dem Zug under the bridge, 2 or later.", [], "none"),
    (
        "Plain words. " * 100_000 + "Released into the public domain",
        ["Public-Domain"],
        "public-domain",
    ),
]

# Minimal phrases that cover every sentence pattern.
LICENSE_PHRASES = [
    "never released under it",
    "not in the public domain",
    "permission is hereby granted free of charge to any person obtaining a copy",
    "the above copyright notice and this permission notice shall be included",
    "permission to use copy modify and distribute this software for any purpose with or without "
    "fee is hereby granted",
    "redistribution and use in source and binary forms with or without modification are permitted",
    BSD_SOURCE,
    BSD_BINARY,
    BSD_NAME,
    "all advertising materials mentioning features or use of this software",
    "unlicense",
    "apache 2",
    "you may not use this file except in compliance with the license",
    "you may obtain a copy of the license at",
    "mpl 2",
    "mpl v2",
    "epl 2",
    "epl version 2",
    "see the gnu general public license",
    "agpl 3",
    "lgpl 3",
    "lgpl 2 1",
    "gplv3",
    "gpl 2 or later",
    "under lgpl",
    "identifier gpl",
    "cc0",
    "creative commons zero",
    "creative commons attribution",
    "cc by nc nd",
    "cc by nc sa",
    "cc by nc",
    "cc by nd",
    "cc by sa 3",
    "cc by 4",
    "under mit",
    "identifier mit",
    "mit licence",
    "under isc",
    "identifier isc",
    "bsd 3 clause",
    "2 clause bsd",
    "is in the public domain",
    "without warranty",
    "in no event shall we be liable",
    "copyright 2020",
    "© 2020",
    "all rights reserved",
]


def test_classifies_license_notices_and_edge_cases(spark):
    docs = make_documents_df(
        spark, [*((n, case[0]) for n, case in enumerate(CASES)), *EDGE_CASE_DOCUMENTS]
    )
    expected = [(n, *case[1:]) for n, case in enumerate(CASES)]
    expected += [(doc_id, [], "none") for doc_id, _ in EDGE_CASE_DOCUMENTS]
    assert_rows_equal(scan_licenses(docs).drop("sentence_ids"), expected)


def test_keyword_prefilter_does_not_change_results(spark):
    separators = [" ", "-", "_", "/", "\n", "\t", "\xa0", "\u2011", "  ", "\n * "]
    texts = [
        phrase.replace(" ", separator)
        for phrase in LICENSE_PHRASES
        for separator in separators
    ]
    docs = make_documents_df(spark, enumerate(texts))
    unfiltered = scan_licenses(docs, cues=[""]).collect()
    assert {name for row in unfiltered for name in row.sentence_ids} >= set(
        SENTENCE_PATTERNS
    )
    assert sorted(scan_licenses(docs).collect()) == sorted(unfiltered)


def test_unknown_clause_prevents_rule_match(spark):
    text = BSD_GRANT + BSD_SOURCE + "Licensees owe us a cake. " + BSD_BINARY
    result = scan_licenses(make_documents_df(spark, [(1, text)])).first()
    assert result.sentence_ids[2:] == ["BsdGrant", "BsdSource", "Unknown", "BsdBinary"]
    assert result.licenses == ["All-Rights-Reserved"]


def test_detects_all_explicit_notices_in_sample(spark, sample_dir):
    licenses_by_id = dict(
        license_scan(spark, sample_dir).select("doc_id", "licenses").collect()
    )
    for phrase, license_id in [
        ("MIT License", "MIT"),
        ("CC BY-NC 4.0", "CC-BY-NC-4.0"),
    ]:
        ids = run_sql(
            f"SELECT doc_id FROM documents WHERE contains(text, '{phrase}')", sample_dir
        )
        assert {
            license_id in licenses_by_id[doc_id].split(",")
            for (doc_id,) in ids.fetchall()
        } == {True}


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
