"""Rule-based licence detection by sentence matching (based on German, Manabe and Inoue, 2010).

Each text is split into sentences. Sentences with legal keywords are normalised and tagged with the
ids of known licence sentences, and the tag sequence is then matched against ordered rules. The
whole scan is a single projection, with no shuffle and no Python UDFs.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.license_rules import (
    CATEGORIES,
    PREFILTER_KEYWORDS,
    LEGAL_TERMS_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
)
from reelforge.llm.rows import let, text_or_empty
from reelforge.llm.tables import read_documents

Rule = tuple[str, str, str]

UNKNOWN = "Unknown"

# A full stop (except after an abbreviation) or a line with no words. Single newlines are line wraps.
_SENTENCE_END = (
    r"\.(?<!\b(?:v|ver|inc|ltd)\.)[^\s\p{L}\p{N}]{0,4}\s|\n[^\n\p{L}\p{N}]{0,80}\n"
)

_SEPARATOR = r"[^\p{L}\p{N}]+"

_NORMALISATION = (
    ("©", " copyright "),
    (r"(?<=[0-9])\+", " or later"),
    (r"(?<=[0-9])\.0\b", ""),
    (_SEPARATOR, " "),
    ("licenc", "licens"),
    (r"gplv?(?=[0-9])", "gpl "),
    (r"\b(?:version|ver|v) ?(?=[0-9])", ""),
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    cues: Sequence[str] = PREFILTER_KEYWORDS,
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``category`` and ``sentence_ids`` for each input row.

    Licences are deduplicated and listed in order of appearance; ``category`` is that of the most
    restrictive one. Unrecognised legal sentences are tagged ``Unknown`` and break a rule match.
    The category is ``unknown`` if there are legal sentences but no licence, and ``none`` if there
    are no legal sentences. "All rights reserved" directly before a grant is part of that notice.

    Texts are not truncated, and null text is treated as empty. Rows with null or duplicate ids are
    scanned normally. Extra columns are ignored, and empty input returns no rows.
    """

    def has_keyword(text: Column) -> Column:
        return reduce(or_, (_contains_keyword(text, keyword) for keyword in cues))

    def tag_text(text: Column) -> Column:
        legal_sentences = F.filter(F.split(text, _SENTENCE_END), has_keyword)
        tags = F.transform(
            legal_sentences, lambda sentence: _tag_sentence(sentence, sentence_patterns)
        )
        return F.when(has_keyword(text), F.array_join(tags, "")).otherwise("")

    tagged_df = docs.select(
        "doc_id", let(F.lower(text_or_empty()), tag_text).alias("marks")
    )
    replacements = [
        (_build_rule_pattern(rule), f"[{index}]") for index, rule in enumerate(rules)
    ]
    rule_matches = F.when(
        F.col("marks") != "", _apply_replacements(F.col("marks"), replacements)
    ).otherwise("")
    matched_df = tagged_df.select(
        "doc_id",
        F.regexp_extract_all("marks", F.lit(r"<(\w+)>")).alias("sentence_ids"),
        F.regexp_extract_all(rule_matches, F.lit(r"\[(\d+)]"))
        .cast("array<int>")
        .alias("rule_nos"),
    )

    def lookup_by_rule(values: list) -> Column:
        return F.transform("rule_nos", lambda index: F.get(F.lit(values), index))

    strictest_index = F.array_max(
        lookup_by_rule([CATEGORIES.index(category) for _, category, _ in rules])
    )
    fallback_category = F.when(F.size("sentence_ids") > 0, "unknown").otherwise("none")
    return matched_df.select(
        "doc_id",
        F.array_distinct(lookup_by_rule([name for name, _, _ in rules])).alias(
            "licenses"
        ),
        F.coalesce(
            F.get(F.lit(list(CATEGORIES)), strictest_index), fallback_category
        ).alias("category"),
        "sentence_ids",
    )


def _contains_keyword(text: Column, keyword: str) -> Column:
    """Check whether the text contains the keyword, letting its spaces match any separator."""
    words = keyword.split(" ")
    has_first_word = text.contains(words[0])
    return (
        has_first_word & text.rlike(_SEPARATOR.join(map(re.escape, words)))
        if words[1:]
        else has_first_word
    )


def _apply_replacements(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    return reduce(
        lambda acc, replacement: F.regexp_replace(acc, *replacement), replacements, text
    )


def _tag_sentence(sentence: Column, sentence_patterns: Mapping[str, str]) -> Column:
    """Convert a sentence to ``<Identifier>`` tags. A notice with no full stops can yield several."""
    tag_replacements = [
        (rf"\b(?:{pattern})\b", f"<{name}>")
        for name, pattern in sentence_patterns.items()
    ]

    def extract_tags(tagged: Column) -> Column:
        tags = F.array_join(F.regexp_extract_all(tagged, F.lit(r"<\w+>"), 0), "")
        is_unknown = ~tagged.contains("<") & tagged.rlike(LEGAL_TERMS_PATTERN)
        return F.when(is_unknown, f"<{UNKNOWN}>").otherwise(tags)

    return let(
        _apply_replacements(sentence, [*_NORMALISATION, *tag_replacements]),
        extract_tags,
    )


def _build_rule_pattern(rule: Rule) -> str:
    tags = ["Reserved?", *rule[2].split()]
    return "".join(
        f"(?:<{tag[:-1]}>)?" if tag.endswith("?") else f"<{tag}>" for tag in tags
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and report the most restrictive category."""
    scanned_df = scan_licenses(read_documents(spark, data_dir))
    return scanned_df.withColumns(
        {name: F.array_join(name, ",") for name in ("licenses", "sentence_ids")}
    )
