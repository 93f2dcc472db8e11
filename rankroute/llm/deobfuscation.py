"""Transducers that reverse common identifier obfuscations and track the offsets of each edit."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Homoglyphs and their ASCII equivalents: Cyrillic, Greek, then punctuation.
HOMOGLYPHS = (
    ("АВЕКМНОРСТУХЅІЈаеорсухѕіј", "ABEKMHOPCTYXSIJaeopcyxsij"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορυ", "ABEZHIKMNOPTYXaivopu"),
    ("‐‑‒–−。", "-----."),
)
# Soft hyphen, zero-width characters and direction marks, word joiner, byte order mark.
INVISIBLE_CHARS = r"\u00ad\u200b-\u200f\u2060\ufeff"

_DIGIT = "|".join(DIGIT_NAMES)
_DOT = r" ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| (?<=[a-z0-9] )dot (?=[a-z0-9])"
# A bare "at" is common in prose, so match it only if the domain contains an obfuscated dot.
_AT = rf" ?[\[({{<] ?(?:at|@) ?[\])}}>] ?| @ | at (?=[a-z0-9.-]{{1,255}}+(?:{_DOT}))"


class Edit(NamedTuple):
    """Mapping from the output span ``start:end`` to the input span ``source_start:source_end``."""

    start: int
    end: int
    source_start: int
    source_end: int


Transducer = Callable[[str], tuple[str, list[Edit]]]


@dataclass(frozen=True)
class NormalizedText:
    """Deobfuscated text and the edits applied by each transducer."""

    text: str
    trail: tuple[list[Edit], ...]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]``, which must be non-empty, to its span in the source text."""
        for edits in reversed(self.trail):
            start = _get_source_span(start, edits)[0]
            end = _get_source_span(end - 1, edits)[1]
        return start, end


def normalize(text: str, transducers: Sequence[Transducer]) -> NormalizedText:
    edit_history = []
    for transducer in transducers:
        text, edits = transducer(text)
        edit_history.append(edits)
    return NormalizedText(text, tuple(edit_history))


def make_regex_transducer(
    pattern: str, replacement: str | Callable[[re.Match], str]
) -> Transducer:
    """Build a transducer that replaces every case-insensitive match of ``pattern``."""
    regex = re.compile(pattern, re.IGNORECASE | re.ASCII)

    def transduce(text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def replace(match: re.Match) -> str:
            new_text = (
                replacement if isinstance(replacement, str) else replacement(match)
            )
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(Edit(start, start + len(new_text), *match.span()))
            return new_text

        return regex.sub(replace, text), edits

    return transduce


def make_char_map_transducer(table: dict[int, str]) -> Transducer:
    """Build a transducer that maps characters one-to-one, preserving offsets."""
    candidate_regex = re.compile(r"[^\x00-\x7f\xc0-\xff]")
    return lambda text: (
        text.translate(table) if candidate_regex.search(text) else text,
        [],
    )


@cache
def standard_transducers() -> tuple[Transducer, ...]:
    """Return the default transducers.

    In order: invisible characters, homoglyphs, English digit names, then "plus", "at" and "dot".
    """
    return (
        make_regex_transducer(f"[{INVISIBLE_CHARS}]", ""),
        make_char_map_transducer(_build_homoglyph_table()),
        make_regex_transducer(
            rf"\b({_DIGIT})\b(?:[ -](?=(?:{_DIGIT})\b))?",
            lambda match: str(DIGIT_NAMES.index(match[1].lower())),
        ),
        make_regex_transducer(r"\bplus ?(?=[0-9])", "+"),
        make_regex_transducer(_AT, "@"),
        make_regex_transducer(_DOT, "."),
    )


def _build_homoglyph_table() -> dict[int, str]:
    """Map homoglyphs, decimal digits of all scripts and NFKC compatibility forms to ASCII."""
    table = {
        ord(glyph): normalized
        for pair in HOMOGLYPHS
        for glyph, normalized in zip(*pair, strict=True)
    }
    for character in map(chr, range(0x80, 0x20000)):
        normalized = str(
            unicodedata.decimal(character, unicodedata.normalize("NFKC", character))
        )
        if len(normalized) == 1 and normalized.isascii():
            table[ord(character)] = normalized
    return table


def _get_source_span(position: int, edits: list[Edit]) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    index = bisect_right(edits, position, key=lambda edit: edit.start)
    if index:
        edit = edits[index - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1
