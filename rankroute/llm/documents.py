"""Shared helpers for reading documents and passing their rows through operators."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate maximum size of the Arrow batches exchanged between Spark and Python.
BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_ROWS = 10_000


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    With Spark's default, a batch of documents can reach tens of megabytes, and several copies stay
    allocated off-heap. Evaluation is lazy, so the setting must remain in effect after this call.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def sanitized_text() -> Column:
    """Return text that Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text_bytes(), 256))


def quoted_col(name: str) -> Column:
    """Return a quoted column reference, safe for names containing dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def filter_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` whose ``(doc_id, digest)`` appears in ``selected``.

    Rows with the same ID and text are deduplicated. ID matching is null-safe.
    """
    keyed = docs.select(
        F.struct("doc_id", text_digest().alias("digest")).alias("key"), row_struct()
    )
    keys = selected.select(F.struct("doc_id", "digest").alias("key"))
    return keyed.dropDuplicates(["key"]).join(keys, "key", "left_semi").select("row.*")


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples, materializing only a few hundred at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches bounded by row count and by the bytes in ``payload_col``."""

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*pending))), schema=schema)

    payload_index, pending, n_bytes = schema.get_field_index(payload_col), [], 0
    for row in rows:
        pending.append(row)
        n_bytes += len(row[payload_index] or b"")
        if n_bytes >= BATCH_BYTES or len(pending) >= BATCH_ROWS:
            yield build_batch()
            pending, n_bytes = [], 0
    if pending:
        yield build_batch()
