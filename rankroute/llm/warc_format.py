"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa

# Header fields with a dedicated column. Other fields are stored in the ``headers`` map.
FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(FIELDS, pa.string())
    | {
        "concurrent_to": pa.list_(pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload_sha1": pa.string(),
        "payload": pa.binary(),
    }
)
READ_RECORD_SCHEMA = RECORD_SCHEMA.append(pa.field("payload_bytes", pa.int64()))

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31
_CHUNK_BYTES = 8192
_MAX_HEADER_BYTES = 16 << 20
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_LINE_FOLD = re.compile(r"\r\n[ \t]+")
_FIELD_NAMES = tuple(name.lower() for name in FIELDS.values())


def serialize(record: tuple, compression_level: int) -> bytes:
    """Serialize a ``RECORD_SCHEMA`` row as one gzip member.

    Control characters in header values are percent-encoded.
    """
    *values, concurrent_to, headers, http_head, sha1, payload = record
    block = (http_head.encode("latin-1") + _BLANK_LINE if http_head else b"") + (
        payload or b""
    )
    fields = [
        *zip(FIELDS.values(), values),
        *(("WARC-Concurrent-To", record_id) for record_id in concurrent_to or ()),
        *(headers or ()),
        (
            "WARC-Payload-Digest",
            sha1 and f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        ),
        ("Content-Length", str(len(block))),
    ]
    lines = (
        f"{name}: {_escape_control_chars(value)}"
        for name, value in fields
        if value is not None
    )
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        _GZIP_WINDOW,
    )


def parse(archive: memoryview, with_payloads: bool = True) -> Iterator[tuple]:
    """Yield ``READ_RECORD_SCHEMA`` rows from a plain or gzipped archive.

    Raises ``ValueError`` if the archive is corrupt.
    """
    for fields, block in _split_records(_inflate(archive)):
        concurrent_to = [
            value for name, value in fields if name == "warc-concurrent-to"
        ]
        headers = dict(fields)
        for name in ("warc-concurrent-to", "content-length"):
            headers.pop(name, None)
        is_revisit = headers.get("warc-type") == "revisit"
        http_head = None
        if headers.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(_BLANK_LINE)
            http_head = head.decode("latin-1")
        declared_digest = headers.pop("warc-payload-digest", "")
        sha1 = (
            _parse_sha1_digest(declared_digest)
            if is_revisit
            else hashlib.sha1(block).hexdigest()
        )
        values = [headers.pop(name, None) for name in _FIELD_NAMES]
        payload = block if with_payloads else None
        yield *values, concurrent_to, list(
            headers.items()
        ), http_head, sha1, payload, len(block)


def _escape_control_chars(value: str) -> str:
    return (
        value
        if value.isprintable()
        else _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value)
    )


def _parse_sha1_digest(digest: str) -> str | None:
    algorithm, _, value = digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value


def _inflate(archive: memoryview) -> Iterator[bytes]:
    chunks = (
        archive[offset : offset + _CHUNK_BYTES]
        for offset in range(0, len(archive), _CHUNK_BYTES)
    )
    if bytes(archive[:2]) != _GZIP_MAGIC:
        yield from chunks
        return
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(_GZIP_WINDOW)
            try:
                yield decompressor.decompress(chunk)
            except zlib.error as error:
                raise ValueError(f"its compression is broken ({error})") from error
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise ValueError("it ends within a gzip member")


def _split_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Split records by ``Content-Length``, so a payload that looks like one is not misparsed."""
    buffer, fields, length = bytearray(), None, 0
    for chunk in chunks:
        buffer += chunk
        while True:
            if fields is None:
                header_end = buffer.find(_BLANK_LINE)
                if header_end < 0:
                    if len(buffer) > _MAX_HEADER_BYTES:
                        raise ValueError("a header does not end")
                    break
                fields, length = _parse_header(
                    buffer[:header_end].decode(errors="replace")
                )
                del buffer[: header_end + len(_BLANK_LINE)]
            if len(buffer) < length + len(_BLANK_LINE):
                break
            if not buffer.startswith(_BLANK_LINE, length):
                raise ValueError("a record is not as long as it says")
            yield fields, bytes(buffer[:length])
            del buffer[: length + len(_BLANK_LINE)]
            fields = None
    if fields is not None or buffer.strip():
        raise ValueError("it ends within a record")


def _parse_header(text: str) -> tuple[list[tuple[str, str]], int]:
    version, *lines = _LINE_FOLD.sub(" ", text.lstrip()).split("\r\n")
    parts = (line.partition(":") for line in lines)
    fields = [(name.lower(), value.strip(" \t")) for name, _, value in parts]
    length = dict(fields).get("content-length", "")
    if not version.startswith("WARC/") or not length.isdecimal():
        raise ValueError("a record lacks its version or its length")
    return fields, int(length)
