"""Tests for PII detection, span offsets and redaction. All addresses and numbers are synthetic."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankroute.llm import queries
from rankroute.llm.deobfuscation import standard_transducers
from rankroute.llm.pii import PII_KINDS, detect_pii, redact_pii, find_pii_spans
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents
from tests.odd_tables import load

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(sum(map(int, str(digit << i % 2))) for i, digit in enumerate(digits))
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [*"a@.- +(10é", "25", "256", "1.2", "b.c", "4242 4242"]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, " dot ", "two"]), max_size=25).map("".join)
)
def test_unobfuscated_spans_match_reference_regexes(text):
    spans = find_pii_spans(text, standard_transducers())
    assert [span[:3] for span in spans if not span.disguised] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "kim [at] example [dot] org"),
        ("email", "kim DOT lee AT mail DOT example DOT org"),
        ("email", "kim(at)example.org"),
        (
            "email",
            "kim\N{FULLWIDTH COMMERCIAL AT}ex\N{CYRILLIC SMALL LETTER A}mple.org",
        ),
        ("email", "k\N{ZERO WIDTH SPACE}im\N{SOFT HYPHEN}@example.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("card", "four two four two 4242 4242 42four two".replace("42four", "42 four")),
        ("card", "４２４２-４２４２-４２４２-４２４２"),
        ("phone", "plus one two-zero-two 555 zero one four three"),
        ("phone", "+\N{ARABIC-INDIC DIGIT ONE} 202 555\N{EN DASH}0143"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    prefix = "😀 seven, [dot] , \N{ZERO WIDTH SPACE}write: "
    spans = find_pii_spans(
        f"{prefix}{disguise}\N{ZERO WIDTH SPACE}, nine", standard_transducers()
    )
    assert spans == [(kind, len(prefix), len(prefix) + len(disguise), True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at nine, on the dot. One plus two is three.",
        "Version 1.2.3 costs 4242 4242 4242 4241, says 300.1.1.1 to +1 555",
        "a" * 300_000 + "@",
        "9" * 300_000 + ".1.1.1",
        "@a" * 100_000,
    ],
    ids=["prose", "failed checks", "long word", "long number", "many signs"],
)
def test_clean_text_has_no_spans(text):
    assert find_pii_spans(text, standard_transducers()) == []


def test_edge_case_documents(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (7, f"{LONG_TEXT} 10.0.0.1@example.org!")]
    docs = documents(spark, rows)
    start = len(LONG_TEXT) + 1
    spans = [
        {"kind": kind, "start": start, "end": start + length, "disguised": False}
        for kind, length in (("email", 20), ("ip", 8))
    ]
    assert_rows(detect_pii(docs), [(n, spans if n == 7 else []) for n, _ in rows])
    redacted = f"{LONG_TEXT} [EMAIL]!"
    expected = [
        (n, redacted if n == 7 else text, *rest)
        for n, text, *rest in collect_rows(docs)
    ]
    assert_rows(redact_pii(docs), expected)


def test_empty_input(spark):
    assert_rows(detect_pii(redact_pii(documents(spark, []))), [])


def test_pii_summary_matches_reference_regexes(spark, sample_tables):
    expected = []
    for doc_id, text in load(sample_tables, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized, 0)
        )
    assert any(row[6] for row in expected)
    assert_rows(queries.pii_summary(spark, sample_tables), expected)
