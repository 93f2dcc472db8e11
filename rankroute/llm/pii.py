"""Detect and redact plain or obfuscated emails, IPv4 addresses, card numbers and phone numbers.

Each text is scanned as is, and again after deobfuscation. Spans from the second pass are mapped
back to the source characters, so all offsets are code point positions in the original text.
Each scan runs in linear time, regardless of the text's content.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rankroute.llm.deobfuscation import Transducer, normalize, standard_transducers
from rankroute.llm.documents import limit_arrow_batch_size, sanitized_text

PII_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind prevents the regex from retrying at every suffix of a long number.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "disguised": pa.bool_(),
}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def detect_pii(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row, where a span is ``(kind, start, end, disguised)``.

    Spans are sorted by start, then by kind, and ``end`` is exclusive. Plain-text spans are the
    leftmost matches of each kind that pass validation; different kinds may overlap. Obfuscated
    spans are added to these and never replace them. Null or empty texts have no spans. Duplicate
    rows and null ids are processed normally, other columns are ignored, and empty input returns
    no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    transducers = standard_transducers()

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(text.as_py(), transducers) for text in texts], _SPANS_TYPE
        )

    return docs.select("doc_id", detect(sanitized_text()).alias("spans"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace the PII spans in each row's ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts stay null, and
    all other columns are unchanged.
    """
    limit_arrow_batch_size(docs.sparkSession)
    transducers = standard_transducers()

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        raw_texts = (text.as_py() for text in texts)
        redacted = (
            text and _redact_spans(text, find_pii_spans(text, transducers))
            for text in raw_texts
        )
        return pa.array(redacted, texts.type, size=len(texts))

    return docs.withColumn("text", redact(F.make_valid_utf8("text")))


def find_pii_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    matches = dict.fromkeys(_match_identifiers(text), False)
    normalized = normalize(text, transducers)
    if normalized.text != text:
        for kind, start, end in _match_identifiers(normalized.text):
            matches.setdefault((kind, *normalized.source_span(start, end)), True)
    spans = (Span(*span, is_obfuscated) for span, is_obfuscated in matches.items())
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _match_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    # Scan the local part backwards from the "@"; a forward search would rescan every long word.
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield "email", start, domain.end()
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = candidate.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 10 <= sum(map(str.isdigit, candidate)) <= 15


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
