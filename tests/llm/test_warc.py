"""WARC archives round-trip exactly and records are grouped into captures. Pages are synthetic."""

import gzip
import zlib
from hashlib import sha1

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from rankroute.llm import warc
from rankroute.llm.warc_format import parse
from tests.compare import assert_rows
from tests.llm.corpus import LONG_TEXT

PAGE_SCHEMA = "page_id LONG, url STRING, html STRING"
DATE = "2025-03-01T00:00:00Z"


def make_warc_record(
    warc_type: str, record_id: str | None, *concurrent_to: str, block: bytes = b""
) -> bytes:
    fields = [
        f"warc-type:  {warc_type}",
        *([f"WARC-Record-ID: {record_id}"] if record_id else []),
    ]
    fields += [f"WARC-Concurrent-To:\r\n\t{related_id}" for related_id in concurrent_to]
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_captures(spark, archive_dir):
    return warc.assemble_captures(warc.read_records(spark, str(archive_dir)))


@pytest.mark.usefixtures("split_small_keys")
def test_edge_case_pages_round_trip(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    embedded_record = "\r\n\r\n" + make_warc_record("response", "<fake>").decode()
    pages = [(n, f"http://example.org/{n}", large) for n in range(10, 30)]
    pages += [
        (None, None, large),
        (1, "http://example.org/a\r\nb: c", embedded_record),
        (2, None, None),
    ]
    pages += [
        (3, "u", ""),
        (4, "u", small),
        *[(5, "u", small)] * 2,
        (6, "u", LONG_TEXT * 9),
    ]
    conflicting_columns = dict.fromkeys(
        ("payload", "sha1", "record_id", "original"), F.lit("mine")
    )
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA).withColumns(
        conflicting_columns
    )
    warc.write_archives(warc.build_page_records(pages_df, DATE), str(tmp_path / "out"))
    actual = read_captures(spark, tmp_path / "out").selectExpr(
        "bigint(response.headers['page-id'])",
        "response.target_uri",
        "response.payload_sha1",
        "response.payload",
        "bigint(original.headers['page-id']) AS original_id",
        "original.payload AS original_payload",
    )
    expected = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        is_revisit = html == large and page_id != 29
        payload_fields = (b"", 29, payload) if is_revisit else (payload, None, None)
        url = url and url.replace("\r\n", "%0D%0A")
        expected.append((page_id, url, sha1(payload).hexdigest(), *payload_fields))
    assert_rows(actual, expected)


def test_each_record_is_a_standard_gzip_member(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://example.org/", "one"), (2, None, "two")], PAGE_SCHEMA
    )
    warc.write_archives(
        warc.build_page_records(pages, DATE).coalesce(1), str(tmp_path / "out")
    )
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    first_record = zlib.decompressobj(31).decompress(archive.read_bytes())
    header, _, block = first_record.partition(b"\r\n\r\n")
    assert header.startswith(b"WARC/1.1\r\nWARC-Record-ID: <urn:uuid:")
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200 OK") and block.endswith(b"\r\n\r\n")
    assert gzip.decompress(archive.read_bytes()).count(b"WARC/1.1") == 2


def test_concurrent_to_links_records_across_files_in_either_direction(spark, tmp_path):
    first_records = [
        make_warc_record("warcinfo", "<info>"),
        make_warc_record("request", "<ask-a>", "<a>"),
        make_warc_record("response", "<b>", "<ask-b>"),
        make_warc_record("metadata", "<note-a2>", "<a>", "<b>"),
        make_warc_record("request", "<lost>", "<nowhere>"),
        make_warc_record("response", None, block=b"no id"),
    ]
    second_records = [
        make_warc_record("response", "<a>"),
        make_warc_record("request", "<ask-a>", "<a>"),
        make_warc_record("request", "<ask-b>"),
        make_warc_record("metadata", "<note-a1>", "<a>"),
        make_warc_record("metadata", "<note-b>", "<ask-b>"),
        make_warc_record("revisit", "<c>"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second_records)))
    columns = ("response", "requests", "metadata")
    actual = read_captures(spark, tmp_path).selectExpr(
        *(f"{col}.record_id {col}" for col in columns)
    )
    expected = [
        ("<a>", ["<ask-a>"], ["<note-a1>", "<note-a2>"]),
        ("<b>", ["<ask-b>"], ["<note-b>"]),
        ("<c>", [], []),
        (None, ["<lost>"], []),
        (None, [], []),
    ]
    assert_rows(actual, expected)


@pytest.mark.usefixtures("split_small_keys")
def test_skewed_capture_is_split_into_parts(spark, tmp_path):
    metadata = [make_warc_record("metadata", f"<{n}>", "<hot>") for n in range(600)]
    (tmp_path / "hot.warc").write_bytes(
        b"".join([make_warc_record("response", "<hot>"), *metadata])
    )
    parts = read_captures(spark, tmp_path).collect()
    assert {part.capture_id for part in parts} == {"<hot>"}
    assert [part.part for part in parts if part.response] == [0]
    sizes = [len(part.metadata) for part in parts]
    assert sum(sizes) == 600 and max(sizes) < 50


def test_empty_input(spark, tmp_path):
    records = warc.build_page_records(spark.createDataFrame([], PAGE_SCHEMA), DATE)
    warc.write_archives(records, str(tmp_path / "out"))
    assert_rows(read_captures(spark, tmp_path / "out"), [])


# These archives are corrupted on purpose.
VALID_RECORD = make_warc_record("response", "<a>", block=b"payload")
MALFORMED_RECORDS = [
    VALID_RECORD[:-9],
    VALID_RECORD.replace(b": 7", b": 3"),
    VALID_RECORD[4:],
    gzip.compress(VALID_RECORD)[:-3],
]


@pytest.mark.parametrize(
    "archive", MALFORMED_RECORDS, ids=["cut", "wrong length", "no version", "cut gzip"]
)
def test_parse_raises_on_malformed_archive(archive):
    with pytest.raises(ValueError):
        list(parse(memoryview(archive)))


def test_malformed_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "broken.warc").write_bytes(MALFORMED_RECORDS[0])
    with pytest.raises(PythonException, match="broken.warc is damaged"):
        warc.read_records(spark, str(tmp_path)).collect()
