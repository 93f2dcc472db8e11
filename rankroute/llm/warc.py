"""Read and write WARC web archives, and assemble their records into captures.

A crawler stores one fetch as several records, which reference each other through
``WARC-Concurrent-To`` and may be in different files. ``assemble_captures`` joins them into one
nested row.

Records follow ``warc_format.RECORD_SCHEMA``. All I/O uses Spark's built-in readers and writers,
so any file system is supported and task retries leave no partial files.
"""

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rankroute.llm.documents import (
    rows_to_batches,
    limit_arrow_batch_size,
    batches_to_rows,
)
from rankroute.llm.warc_format import (
    READ_RECORD_SCHEMA,
    RECORD_SCHEMA,
    parse,
    serialize,
)
from rankroute.plans.scratch import cleanup_scratch, materialize
from rankroute.plans.skew import HotKeys, lookup_join
from rankroute.sources.files import find, rename

PAGE_ID_FIELD = "page-id"
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAIN_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_BUNDLE_BYTES = 1 << 20


def record_id(*parts: Column) -> Column:
    """Derive a deterministic record id from ``parts``, so it is stable across task retries."""
    digest = F.md5(F.to_json(F.array(*(part.cast("string") for part in parts))))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_page_records(
    pages: DataFrame, date: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one WARC record per ``(page_id, url, html)`` row, each with the ISO 8601 ``date``.

    The payload is the UTF-8 encoded html, or empty if the html is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes the
    response, and the others become revisits of it with no payload. Null ids sort first.

    Duplicate rows produce duplicate records. The id is stored in the ``page-id`` header, and a
    null id or url is omitted. Pages are never truncated, other columns are ignored, and empty
    input produces no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    rows = rows.withColumn(
        "record_id", record_id(*map(F.col, ("page_id", "url", "sha1")))
    )
    duplicates = materialize(
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.expr("max(struct(page_id, record_id)) AS original"),
            F.expr("count(*) AS n_rows"),
        )
        .where("n_rows > 1")
    )
    hot_keys = HotKeys.from_counts(duplicates.select("sha1", "n_rows"), ["sha1"])
    rows = hot_keys.scatter(rows).join(
        hot_keys.replicate(duplicates), ["sha1", *hot_keys.slice_columns], "left"
    )
    refers_to = F.nullif(F.col("original.record_id"), F.col("record_id"))
    is_revisit = refers_to.isNotNull()
    headers = {
        PAGE_ID_FIELD: F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
    }
    return rows.select(
        "record_id",
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.lit(date).alias("date"),
        F.col("url").alias("target_uri"),
        refers_to.alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.array().cast("array<string>").alias("concurrent_to"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.lit(_HTTP_HEAD).alias("http_head"),
        F.col("sha1").alias("payload_sha1"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def write_archives(
    records: DataFrame, path: str, archive_mb: int = 32, compression_level: int = 1
) -> None:
    """Write ``.warc.gz`` files of up to roughly ``archive_mb`` each to a new directory.

    Each record is a separate gzip member, compressed at ``compression_level``.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        for record in batches_to_rows(batches):
            buffer += serialize(record, compression_level)
            if len(buffer) >= _BUNDLE_BYTES:
                yield pa.record_batch({"members": [bytes(buffer)]})
                buffer.clear()
        if buffer:
            yield pa.record_batch({"members": [bytes(buffer)]})

    spark = records.sparkSession
    limit_arrow_batch_size(spark)
    members = records.select(*RECORD_SCHEMA.names).mapInArrow(
        serialize_batches, "members BINARY"
    )
    # The text writer copies bytes unchanged but requires a line separator. Use an empty gzip
    # member, which adds nothing to the decompressed content.
    line_sep = gzip.compress(b"", mtime=0).decode("latin-1")
    writer = members.select(F.col("members").cast("string")).write
    writer.options(encoding="ISO-8859-1", maxRecordsPerFile=archive_mb).text(
        path, "none", line_sep
    )
    for part_file in find(spark, path, "part-*.txt"):
        rename(spark, part_file, f"{part_file.removesuffix('.txt')}.warc.gz")


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read records from all ``.warc`` and ``.warc.gz`` files at ``path``, adding ``payload_bytes``.

    Size and SHA-1 are computed from the payload even when it is not returned. Revisits use their
    declared digest. Keys in ``headers`` are lowercased. A corrupt archive fails the job with an
    error naming the file. Each task holds one compressed archive in memory, which must be under
    2 GB.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                try:
                    yield from parse(memoryview(content.as_buffer()), with_payloads)
                except ValueError as error:
                    raise ValueError(f"{file_path} is damaged: {error}") from error

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        lambda batches: rows_to_batches(
            parse_archives(batches), READ_RECORD_SCHEMA, "payload"
        ),
        from_arrow_schema(READ_RECORD_SCHEMA),
    )


@cleanup_scratch
def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of ``read_records`` into captures.

    Returns ``(capture_id, part, response, original, requests, metadata)``. Every response, revisit
    or resource record becomes the ``response`` of one row, even if it is a duplicate or has no id.
    For a revisit, ``original`` is the referenced record, if present.

    A request or metadata record is assigned to a capture that it references or is referenced by.
    Otherwise it inherits the capture of a concurrent record. Ties go to the smallest capture id,
    and duplicates are listed once. An unmatched record gets its own row with a null response.
    Other record types are ignored.

    ``part`` is 0 unless a capture has enough companion records to fill a whole task. Those are
    then split across additional rows with a null response.
    """
    records = materialize(records.select(*READ_RECORD_SCHEMA.names))
    record = F.struct(*READ_RECORD_SCHEMA.names)
    assignments = _map_records_to_captures(records)
    hot_keys = HotKeys.of(assignments, ["capture_id"])
    # Fall back to a content hash for records without an id.
    record_key = F.coalesce("record_id", F.sha1(F.to_json(record)))
    companions = (
        records.where(F.col("record_type").isin(*COMPANION_TYPES))
        .select(record_key.alias("record_id"), "record_type", record.alias("record"))
        .dropDuplicates(["record_id"])
        .join(assignments, "record_id", "left")
        .withColumn("capture_id", F.coalesce("capture_id", "record_id"))
    )
    grouped_companions = (
        hot_keys.scatter(companions)
        .groupBy(
            "capture_id",
            (F.col(hot_keys.column) if hot_keys else F.lit(0)).alias("part"),
        )
        .agg(
            _listed("request").alias("requests"), _listed("metadata").alias("metadata")
        )
    )
    main_records = _resolve_revisits(
        records.where(F.col("record_type").isin(*MAIN_TYPES)).select(
            record_key.alias("capture_id"),
            F.lit(0).alias("part"),
            record.alias("response"),
        )
    )
    array_columns = {
        name: F.coalesce(name, F.array()) for name in ("requests", "metadata")
    }
    return main_records.join(
        grouped_companions, ["capture_id", "part"], "full"
    ).withColumns(array_columns)


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Return ``(record_id, capture_id)`` for records within two concurrent-to hops of a capture."""
    references = records.select("record_id", F.explode("concurrent_to").alias("other"))
    edges = references.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, other)"
    )
    main_ids = records.where(F.col("record_type").isin(*MAIN_TYPES)).selectExpr(
        "record_id AS other"
    )
    hot_keys = HotKeys.of(edges, ["other"])
    edges = hot_keys.scatter(edges)
    join_keys = ["other", *hot_keys.slice_columns]
    direct = materialize(
        edges.join(hot_keys.replicate(main_ids), join_keys, "left_semi")
        .groupBy("record_id")
        .agg(F.min("other").alias("capture_id"))
    )
    indirect = edges.join(
        hot_keys.replicate(direct.withColumnRenamed("record_id", "other")), join_keys
    )
    indirect = indirect.where("record_id != capture_id").select(*direct.columns)
    return materialize(
        direct.withColumn("steps", F.lit(1))
        .union(indirect.withColumn("steps", F.lit(2)))
        .groupBy("record_id")
        .agg(F.min(F.struct("steps", "capture_id"))["capture_id"].alias("capture_id"))
    )


def _resolve_revisits(main_records: DataFrame) -> DataFrame:
    is_revisit = F.col("response.record_type") == "revisit"
    revisits = main_records.where(is_revisit).withColumn(
        "target", F.col("response.refers_to")
    )
    originals = main_records.where(~is_revisit).selectExpr(
        "capture_id AS target", "response AS original"
    )
    originals = originals.join(
        revisits.select("target").distinct(), "target", "left_semi"
    )
    resolved = lookup_join(
        revisits, originals.dropDuplicates(["target"]), ["target"], "left"
    )
    return resolved.drop("target").unionByName(
        main_records.where(~is_revisit), allowMissingColumns=True
    )


def _listed(record_type: str) -> Column:
    def compare_by_id(left: Column, right: Column) -> Column:
        left_id = left["record_id"]
        right_id = right["record_id"]
        return F.when(left_id < right_id, -1).when(left_id > right_id, 1).otherwise(0)

    matching = F.when(F.col("record_type") == record_type, F.col("record"))
    return F.array_sort(F.collect_list(matching), compare_by_id)
