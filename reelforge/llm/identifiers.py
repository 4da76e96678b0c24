"""Detection of direct identifiers (PII) and their offsets, using only DataFrame functions."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelforge.llm.rows import let


@dataclass(frozen=True)
class Identifier:
    """Detection rule for one ``kind`` of span: valid, leftmost non-overlapping ``pattern`` matches.

    ``cue`` is a cheap prefilter regex that every match contains. ``canonical`` normalizes a match
    so that different spellings of one entity compare equal, and returns null for an invalid match.
    """

    kind: str
    pattern: str
    cue: str
    canonical: Callable[[Column], Column] = F.lower


def _extract_digits(match: Column, min_digits: int, max_digits: int) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return F.when(F.length(digits).between(min_digits, max_digits), digits)


def _validate_address(match: Column) -> Column:
    is_valid = F.forall(
        F.split(match, "[.]"), lambda octet: octet.try_cast("int") <= 255
    )
    return F.when(is_valid, match)


def _validate_card_number(match: Column) -> Column:
    def validate_luhn(digits: Column) -> Column:
        def luhn_value(digit: Column, index: Column) -> Column:
            doubled = F.translate(digit, "0123456789", "0246813579")
            return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

        values = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_value
        )
        return F.when(
            F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0, digits
        )

    return let(_extract_digits(match, 14, 19), validate_luhn)


# The possessive quantifiers and leading lookbehinds do not change what matches. They prevent
# quadratic backtracking and stack overflows on long runs of letters or digits.
PII_IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Identifier(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "[0-9]",
        _validate_address,
    ),
    Identifier("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _validate_card_number),
    Identifier(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        lambda match: _extract_digits(match, 10, 15),
    ),
)


def build_name_identifier(kind: str, names: Sequence[str]) -> Identifier:
    """Build an identifier that matches protected names as whole words, ignoring case."""
    alternation = "|".join(
        map(re.escape, sorted(filter(None, names), key=len, reverse=True))
    )
    if not alternation:
        raise ValueError("Give at least one name to protect.")
    pattern = rf"(?<![\p{{L}}\p{{N}}])(?iu:{alternation})(?![\p{{L}}\p{{N}}])"
    return Identifier(kind, pattern, pattern)


def find_spans(texts_df: DataFrame, identifiers: Sequence[Identifier]) -> DataFrame:
    """Return each valid match's ``kind``, ``value`` and offsets, given ``key`` and ``text`` rows.

    ``start`` (inclusive) and ``end`` (exclusive) are code point offsets. ``n_rows`` is the number
    of input rows with that key.
    """
    prefilter = "|".join(dict.fromkeys(identifier.cue for identifier in identifiers))
    matches = F.flatten(
        F.array(*(_extract_matches(identifier) for identifier in identifiers))
    )
    matches_df = texts_df.filter(F.col("text").rlike(prefilter)).select(
        "key", F.inline(matches)
    )
    deduped_df = matches_df.groupBy(*matches_df.columns).agg(
        F.count("*").alias("n_rows")
    )

    match_window = Window.partitionBy("key", "kind").orderBy("match_no")
    spans_df = deduped_df.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(match_window)
    )
    return spans_df.filter("value IS NOT NULL").selectExpr(
        "key", "kind", "value", "end - length AS start", "end", "n_rows"
    )


def _extract_matches(identifier: Identifier) -> Column:
    """Extract each match with the length of the gap before it, as Spark gives no match offsets."""

    def with_gaps(gaps: Column) -> Column:
        def to_match_struct(match: Column, index: Column) -> Column:
            return F.struct(
                F.lit(identifier.kind).alias("kind"),
                index.alias("match_no"),
                F.length(F.get(gaps, index)).alias("gap"),
                F.length(match).alias("length"),
                identifier.canonical(match).alias("value"),
            )

        return F.transform(
            F.regexp_extract_all("text", F.lit(identifier.pattern), 0), to_match_struct
        )

    return let(F.split("text", identifier.pattern), with_gaps)
