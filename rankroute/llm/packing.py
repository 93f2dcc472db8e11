"""Pack documents into training sequences, splitting only those longer than one sequence.

Spark computes a histogram of piece lengths. It has at most ``capacity`` entries, so a single
packing plan can cover the whole corpus. Each piece is then assigned a position by its rank among
pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rankroute.llm.bin_packing import plan_bins
from rankroute.llm.documents import (
    rows_to_batches,
    limit_arrow_batch_size,
    batches_to_rows,
    row_struct,
    sanitized_text,
)
from rankroute.llm.numbering import row_hash, with_rank
from rankroute.llm.tokenizing import TextEncoder
from rankroute.plans.scratch import materialize

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "piece", "start", "length"), pa.int64())
    | {"piece": pa.int32(), "ids": pa.binary()}
)
_PLAN_SCHEMA = pa.schema(
    dict.fromkeys(
        ("length", "low", "high", "first_bin", "per_bin", "first_offset"), pa.int64()
    )
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize and split documents into ``(doc_id, piece, start, length, ids)`` rows.

    ``ids`` holds little-endian 32-bit integers. ``eos_id`` is appended to each row's tokens, so a
    null or empty text yields one piece of length 1. Documents longer than ``capacity`` are split
    into full-length pieces, except that the first may be shorter. Duplicate rows and null ids are
    processed normally, and other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encode = TextEncoder(tokenizer_file)
    eos = np.array([eos_id], "<u4")

    def generate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, text in batches_to_rows(batches):
            token_ids = np.concatenate([encode(text), eos])
            start = 0
            for piece_index, stop in enumerate(
                reversed(range(len(token_ids), 0, -capacity))
            ):
                yield doc_id, piece_index, start, stop - start, token_ids[
                    start:stop
                ].tobytes()
                start = stop

    return docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).mapInArrow(
        lambda batches: rows_to_batches(generate_pieces(batches), _PIECE_SCHEMA, "ids"),
        from_arrow_schema(_PIECE_SCHEMA),
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously. Provably optimal groups of up to three
    pieces are assigned first; the rest are packed with best-fit decreasing. Pieces of equal length
    are ordered by row hash, and duplicate rows are all packed. Other columns pass through
    regardless of name, and empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashed_pieces = materialize(
        pieces.select("length", row_hash(pieces).alias("hash"), row_struct())
    )
    histogram = dict(hashed_pieces.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    # Safe to broadcast: capacity bounds the plan to a few thousand rows, regardless of piece count.
    plan = pieces.sparkSession.createDataFrame(_build_packing_plan(histogram, capacity))
    joined = with_rank(hashed_pieces, "length", "hash").join(
        F.broadcast(plan), "length"
    )
    return joined.where("low <= rank AND rank < high").selectExpr(
        "row.*",
        "first_bin + (rank - low) DIV per_bin AS sequence_id",
        "first_offset + (rank - low) % per_bin * length AS offset",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Split documents with ``chunk_documents`` and pack the pieces with ``pack_pieces``."""
    return pack_pieces(
        chunk_documents(docs, tokenizer_file, capacity, eos_id), capacity
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build ``(sequence_id, ids, pieces)`` rows, where ``pieces`` records document positions."""
    piece_struct = F.struct("offset", "length", "doc_id", "piece", "ids")
    grouped = packed_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_struct)).alias("all")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("all", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _build_packing_plan(histogram: dict[int, int], capacity: int) -> pa.Table:
    """Build the plan table, assigning each run the pieces with ranks in ``[low, high)``."""
    n_assigned, rows = Counter(), []
    for run in plan_bins(histogram, capacity):
        low = n_assigned[run.length]
        n_assigned[run.length] += run.n_bins * run.per_bin
        rows.append(
            (
                run.length,
                low,
                n_assigned[run.length],
                run.first_bin,
                run.per_bin,
                run.offset,
            )
        )
    return pa.Table.from_pylist(
        [dict(zip(_PLAN_SCHEMA.names, row)) for row in rows], _PLAN_SCHEMA
    )
