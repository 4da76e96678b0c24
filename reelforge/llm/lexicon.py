"""Match a weighted lexicon against text that may use obfuscated spelling."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick
import numpy as np

# Cyrillic, Greek and phonetic letters that resemble Latin letters in upper or lower case.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһη",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "ո",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}

# Digits and symbols that replace letters in leetspeak.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}

# A term ending in this wildcard is a stem and matches any word with that prefix.
STEM_WILDCARD = "*"

_LEET_RUN_PATTERN = re.compile("[0-9@$]+")
_INVISIBLE, _SPACE = 0, ord(" ")


def _decode_leetspeak(run: re.Match) -> str:
    """Decode leetspeak within a word, leaving numbers, mentions and symbol runs unchanged."""
    chars, text = run[0], run.string
    after_letter = text[run.start() - 1].isalpha()
    before_letter = text[run.end()].isalpha()
    is_ambiguous = chars == "@" or (len(chars) > 2 and not chars.strip("@$"))
    in_word = (
        (after_letter and before_letter)
        if is_ambiguous
        else (after_letter or before_letter)
    )
    if in_word and all(char in _LEET_SUBSTITUTIONS for char in chars):
        return "".join(map(_LEET_SUBSTITUTIONS.get, chars))
    return chars


def _build_folding_table() -> np.ndarray:
    """Build the code point lookup table. Higher code points clip to its last entry, a space."""
    table = np.arange(2**16, dtype="<u4")
    categories = np.array(
        [unicodedata.category(chr(code)) for code in range(len(table))]
    )
    table[~np.isin(categories.astype("U1"), ["L", "M"])] = _SPACE
    table[categories == "Cf"] = _INVISIBLE
    # Drop combining marks left over after NFKC composition, e.g. in strikethrough text.
    table[0x300:0x370] = _INVISIBLE
    for letter, homoglyphs in _HOMOGLYPHS.items():
        table[list(map(ord, homoglyphs))] = ord(letter)
    return table


class LexiconMatcher:
    """Match words, stems, phrases and exception phrases in a single Aho-Corasick pass."""

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = ()):
        self._table = _build_folding_table()
        self._automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(weights.items(), key=lambda entry: entry[1])
        for phrase, weight in [
            *terms_by_weight,
            *((phrase, None) for phrase in exceptions),
        ]:
            key = _merge_confusables(self.fold(phrase))
            if phrase.endswith(STEM_WILDCARD):
                key = key.rstrip()
            if key.strip():
                self._automaton.add_word(key, (len(key), weight))
        self._automaton.make_automaton()

    def fold(self, text: str | None) -> str:
        """Normalise text to plain lower-case words, separated and surrounded by single spaces.

        Accents are preserved because they distinguish words in many languages.
        """
        normalised = unicodedata.normalize("NFKC", f" {text or ''} ").casefold()
        decoded = _LEET_RUN_PATTERN.sub(_decode_leetspeak, normalised)
        codes = self._table.take(
            np.frombuffer(decoded.encode("utf-32-le"), "<u4"), mode="clip"
        )
        codes = codes[codes != _INVISIBLE]
        is_letter = codes != _SPACE
        return " " + codes[1:][is_letter[1:] | is_letter[:-1]].tobytes().decode(
            "utf-32-le"
        )

    def weigh(self, folded: str) -> float:
        """Sum the weights of all term matches that are not covered by an exception phrase.

        If several terms start at the same word (e.g. a word and its stem), the highest weight wins.
        """
        hits, exception_mask = self._find(folded)
        max_weights: dict[int, float] = {}
        for start, end, weight in hits:
            if not all(exception_mask[start:end]):
                max_weights[start] = max(weight, max_weights.get(start, weight))
        return sum(max_weights.values())

    def unexcused_words(self, folded: str) -> list[str]:
        """Return the words that are not part of an exception phrase."""
        _, exception_mask = self._find(folded)
        if 1 not in exception_mask:
            return folded.split()
        return [
            word[0]
            for word in re.finditer("[^ ]+", folded)
            if not exception_mask[word.start()]
        ]

    def _find(self, folded: str) -> tuple[list[tuple[int, int, float]], bytearray]:
        hits, exception_mask = [], bytearray(len(folded))
        matches = (
            self._automaton.iter(_merge_confusables(folded))
            if len(self._automaton)
            else ()
        )
        for end, (length, weight) in matches:
            start = end - length + 1
            if weight is None:
                exception_mask[start:end] = b"\1" * (end - start)
            else:
                hits.append((start, end, weight))
        return hits, exception_mask


def _merge_confusables(folded: str) -> str:
    """Map ``l`` to ``i`` for matching, since ``1`` and capital ``I`` can represent either."""
    return folded.replace("l", "i")
