"""Transducers that deobfuscate text and track character offsets back to the source."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from operator import attrgetter
from typing import NamedTuple

# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero|null|zéro|cero",
    "one|eins|uno",
    "two|zwei|deux|dos",
    "three|drei|trois|tres",
    "four|vier|quatre|cuatro",
    "five|fünf|cinq|cinco",
    "six|sechs|seis",
    "seven|sieben|sept|siete",
    "eight|acht|huit|ocho",
    "nine|neun|neuf|nueve",
)
# Maps Cyrillic and Greek letters and non-Latin full stops to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(
        zip("аеіјорсѕухԁһАВЕІЈКМНОРСЅТХ", "aeijopcsyxdhABEIJKMHOPCSTX", strict=True)
    ),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict.fromkeys("。｡", "."),
}
# A bare "at" is a common word, so it is only replaced before a domain with one of these suffixes.
COMMON_SUFFIXES = "com|org|net|edu|gov|info|io|co|uk|de|fr|es|eu|ca|ch|nl|ru"

# Anything other than ASCII, control characters and accented Latin letters may be obfuscation.
_UNUSUAL_CHARACTER = r"[^\x00-\x9f\xc0-\xff]"
_OPENING_BRACKET = r"[\[({<]"
_DOT_WORDS = "dot|punkt|punto"
_ANY_DIGIT_WORD = "|".join(DIGIT_WORDS)

# Arrow-compatible prefilter: the transducers only change texts that match this pattern.
OBFUSCATION_HINT = rf"{_UNUSUAL_CHARACTER}|{_OPENING_BRACKET}|[0-9@]|(?i:(^|[^a-z])({_ANY_DIGIT_WORD}|{_DOT_WORDS})([^a-z]|$))"


class Edit(NamedTuple):
    """The output span of a replacement and the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer:
    """Replaces each regex match with the result of a callback and records the edits."""

    def __init__(self, pattern: str, output: Callable[[re.Match], str]):
        self._pattern = re.compile(pattern)
        self._output = output

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        parts, edits, read_pos, write_pos = [], [], 0, 0
        for match in self._pattern.finditer(text):
            replacement = self._output(match)
            if replacement != match[0]:
                start = write_pos + match.start() - read_pos
                parts += [text[read_pos : match.start()], replacement]
                read_pos = match.end()
                write_pos = start + len(replacement)
                edits.append(Edit(start, write_pos, *match.span()))
        return "".join([*parts, text[read_pos:]]), edits


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.decimal(character))
    if category in ("Cf", "Pd"):
        return "" if category == "Cf" else "-"
    folded = HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return (
        folded
        if folded.isascii() and (len(folded) == 1 or folded.isalpha())
        else character
    )


def _bracketed_pattern(words: str) -> str:
    return rf" ?{_OPENING_BRACKET} ?(?:{words}) ?[\])}}>] ?"


_DOT = rf"{_bracketed_pattern(_DOT_WORDS + '|point|[.]')}| (?:{_DOT_WORDS}) "
_LABEL = "[a-z0-9-]{1,63}"
_DOMAIN = rf"(?:{_LABEL}(?:\.|{_DOT})){{1,8}}(?:{COMMON_SUFFIXES})\b"
_OBFUSCATED_DOMAIN = rf"(?=(?:{_LABEL}\.){{0,7}}{_LABEL}(?:{_DOT})){_DOMAIN}"
_AT = rf"{_bracketed_pattern('at|arroba|arobase|@')}| @ (?={_DOMAIN})| at (?={_OBFUSCATED_DOMAIN})"
_SPELLED_DIGIT = "|".join(f"({words})" for words in DIGIT_WORDS)

TRANSDUCERS = (
    Transducer(_UNUSUAL_CHARACTER, _normalize_character),
    Transducer(
        rf"(?i)\b(?:{_SPELLED_DIGIT})\b(?:(?:, |[ -])(?=(?:{_ANY_DIGIT_WORD})\b))?",
        lambda match: str(match.lastindex - 1),
    ),
    # "oh" and "un" are also common words, so they are only replaced between digits.
    Transducer(
        r"(?i)(?<=[0-9]) (?:(oh)|(un)) (?=[0-9])",
        lambda match: str(match.lastindex - 1),
    ),
    Transducer(r"(?i)\bplus (?=[0-9])", lambda _: "+"),
    Transducer(f"(?i){_AT}", lambda _: "@"),
    Transducer(f"(?i){_DOT}", lambda _: "."),
)


class NormalizedText:
    """Text with all transducers applied, whose spans can be mapped back to the source."""

    def __init__(self, source: str):
        self.text = source
        self._steps: list[list[Edit]] = []
        for transducer in TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._steps.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span to source offsets, expanding it to cover partly overlapped replacements."""
        for edits in reversed(self._steps):
            if n_preceding := bisect_right(edits, start, key=attrgetter("start")):
                edit = edits[n_preceding - 1]
                offset = start - edit.end
                start = edit.source_start if offset < 0 else edit.source_end + offset
            if n_preceding := bisect_left(edits, end, key=attrgetter("start")):
                edit = edits[n_preceding - 1]
                end = edit.source_end + max(end - edit.end, 0)
        return start, end
