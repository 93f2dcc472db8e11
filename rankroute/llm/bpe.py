"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary table.

Texts are split into words, and each distinct word in the corpus is encoded once. Its token IDs are
then joined back to every occurrence. The most frequent words are the hot keys of that join, so a
bounded number of them are broadcast and looked up map-side. Only occurrences of the remaining
words are shuffled.

The tokenizer must drop whitespace and split words before punctuation; others are rejected.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankroute.llm.documents import limit_arrow_batch_size, quoted_col, sanitized_text
from rankroute.llm.tokenizing import load_tokenizer
from rankroute.plans.overrides import override_conf
from rankroute.plans.scratch import materialize

# Words are split on ASCII whitespace and before this punctuation. It must follow a lowercase
# letter, since other letters can normalize to end in a mark that merges with the punctuation.
CLOSING_PUNCTUATION = r"[.,;:!?](?<=\p{Ll}.)"
BROADCAST_WORDS = 1_000_000
BROADCAST_WORD_BYTES = 32
# Rows cost Spark far more than columns, so the vocabulary join handles this many IDs per row.
IDS_PER_ROW = 8
# Batch sizes for reassembling documents: in documents when encoding, in token rows when decoding.
BATCH_DOCUMENTS = 128
REGROUP_ROWS = 50_000

_KEYS = ["key", "version"]
_WORD_INDEX_SCHEMA = (
    "doc_id LONG, key LONG, version INT, numbers BINARY, rare_words STRING"
)
_PROBE_TEXT = "Two  words, one Line.\nIt's 42: naïve?!"
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_word_table(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``(word, count, ids)`` for each distinct word in the corpus."""
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = _load_word_level_definition(tokenizer_file)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.ascii_split_whitespace(batch["text"]).flatten()
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])

    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(tokenizer_json)
        for words in batches:
            encodings = tokenizer.encode_batch_fast(
                words.tolist(), add_special_tokens=False
            )
            yield pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

    return (
        docs.select(_space_punctuation())
        .mapInArrow(_with_memory_cleanup(count_words), "word STRING, count LONG")
        .filter("word != ''")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "ids", F.arrow_udf(_with_memory_cleanup(encode_words), "array<int>")("word")
        )
    )


def encode(
    docs: DataFrame, tokenizer_file: str, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Return ``(doc_id, ids)`` per row, like ``Tokenizer.encode(text, add_special_tokens=False)``.

    No truncation or padding is applied. Null or blank text yields no token IDs. Rows with null or
    duplicate ``doc_id``s are encoded independently. Other columns are ignored, and empty input
    returns no rows. At most ``broadcast_words`` short words are broadcast.
    """
    with override_conf(docs.sparkSession, _LOW_DISK_CONF):
        word_table = materialize(build_word_table(docs, tokenizer_file))
    is_common = _frequent_word_filter(word_table, broadcast_words)
    common_words = _CommonWords.of(word_table.filter(is_common))
    texts = docs.select(F.col("doc_id").cast("long"), _space_punctuation()).withColumns(
        {"key": F.coalesce("doc_id", F.xxhash64("text")), "version": F.hash("text")}
    )
    # Both branches read every column, so they reuse one shuffle and the word lookup runs once.
    indexed = texts.mapInArrow(
        _with_memory_cleanup(common_words.number), _WORD_INDEX_SCHEMA
    ).repartition(*_KEYS)
    rare_ids = (
        indexed.mapInArrow(
            _explode_rare_words, "key LONG, version INT, position LONG, word STRING"
        )
        .join(word_table.filter(~is_common), "word")
        .repartition(*_KEYS)
        .groupBy(*_KEYS)
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"].alias(
                "rare_ids"
            )
        )
    )
    joined = indexed.join(rare_ids, _KEYS, "left")
    return joined.mapInArrow(
        _with_memory_cleanup(common_words.assemble), "doc_id LONG, ids ARRAY<INT>"
    )


def build_vocab_table(spark: SparkSession, tokenizer_file: str) -> DataFrame:
    """Return ``(id, piece)`` for the full vocabulary, including special tokens."""
    vocabulary = load_tokenizer(
        Path(tokenizer_file).read_text(encoding="utf-8")
    ).get_vocab()
    ids = pa.array(vocabulary.values(), pa.int32())
    return materialize(
        spark.createDataFrame(pa.table({"id": ids, "piece": list(vocabulary)}))
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``ids`` with ``text``, like ``Tokenizer.decode(ids, skip_special_tokens=False)``.

    Null and unknown IDs are skipped, and a null or empty list decodes to an empty string. The
    vocabulary is broadcast, so there is no shuffle and each row's IDs stay contiguous and ordered.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    json_with_decoder = (
        tokenizer_json if json.loads(tokenizer_json)["decoder"] else None
    )
    vocab = F.broadcast(build_vocab_table(encoded.sparkSession, tokenizer_file))
    passthrough = encoded.drop("ids", "text")
    offsets = F.sequence(
        F.lit(0), F.greatest(F.size("ids") - 1, F.lit(0)), F.lit(IDS_PER_ROW)
    )
    chunks = encoded.select(
        F.struct(*map(quoted_col, passthrough.columns)).alias("row"),
        "ids",
        F.explode(offsets).alias("start"),
    )
    piece_cols = [f"piece_{i}" for i in range(IDS_PER_ROW)]
    for i, name in enumerate(piece_cols):
        join_condition = F.get("ids", F.col("start") + i) == F.col("id")
        chunks = chunks.join(vocab.toDF("id", name), join_condition, "left").drop("id")
    pieces = (
        F.array(*piece_cols)
        if json_with_decoder
        else F.concat_ws(" ", F.lit(""), *piece_cols)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = json_with_decoder and load_tokenizer(json_with_decoder).decoder
        for headers, parts in _reassemble_rows(batches):
            if decoder:
                token_lists = (
                    [token for part in row for token in part if token]
                    for row in parts.tolist()
                )
                texts = pa.array(map(decoder.decode, token_lists))
            else:
                texts = pc.binary_replace_slice(pc.binary_join(parts, ""), 0, 1, "")
            yield pa.record_batch({"row": headers, "text": texts})

    schema = (
        StructType().add("row", passthrough.schema).add("text", "string").toNullable()
    )
    chunks = chunks.select(
        F.expr("if(start = 0, row, NULL) AS head"), pieces.alias("part")
    )
    return chunks.mapInArrow(decode_batches, schema).select("row.*", "text")


@dataclass(frozen=True)
class _CommonWords:
    """Broadcast subset of the word table, serialized as Parquet and indexed by descending count.

    Index 0 is reserved for words outside the subset, and 1 for the empty string produced by
    leading or trailing whitespace. Neither has token IDs.
    """

    stored: Broadcast

    @classmethod
    def of(cls, word_table: DataFrame) -> "_CommonWords":
        ordered = word_table.toArrow().sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        fields = {"word": pa.string(), "ids": pa.list_(pa.int32())}
        reserved = pa.table({"word": [None, ""], "ids": [[], []]}, pa.schema(fields))
        indexed = pa.concat_tables(
            [reserved, ordered.select(list(fields)).cast(reserved.schema)]
        )
        pq.write_table(indexed, sink := pa.BufferOutputStream(), compression="zstd")
        return cls(
            word_table.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())
        )

    def number(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map each text to its word indices (``numbers``) and its ``rare_words`` (index 0).

        Most indices are small, so split into byte planes they compress to a third of the text size.
        """
        common_words = self._column("word")
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            words = pc.ascii_split_whitespace(batch["text"])
            indices = _lookup_word_indices(common_words, words.values)
            offsets = words.offsets.to_numpy()
            bytes_by_doc = np.split(
                indices.view(np.uint8).reshape(-1, 4), offsets[1:-1]
            )
            rare_positions = np.flatnonzero(indices == 0)
            rare_words = pa.ListArray.from_arrays(
                rare_positions.searchsorted(offsets), words.values.take(rare_positions)
            )
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *_KEYS)}
                | {
                    "numbers": [
                        compress(doc_bytes.T.tobytes()) for doc_bytes in bytes_by_doc
                    ],
                    "rare_words": pc.binary_join(rare_words, " "),
                }
            )

    def assemble(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build each text's token IDs, filling index-0 placeholders from ``rare_ids`` in order."""
        common_ids = self._column("ids")
        decompress = zstandard.ZstdDecompressor().decompress
        chunks = (
            batch.slice(start, BATCH_DOCUMENTS)
            for batch in batches
            for start in range(0, batch.num_rows, BATCH_DOCUMENTS)
        )
        for chunk in chunks:
            byte_planes = (
                np.frombuffer(decompress(blob), np.uint8)
                for blob in chunk["numbers"].tolist()
            )
            indices_by_doc = [
                planes.reshape(4, -1).T.ravel().view("<u4") for planes in byte_planes
            ]
            indices = np.concatenate(indices_by_doc)
            rare_ids = chunk["rare_ids"].flatten().cast(common_ids.type)
            combined_ids = pa.concat_arrays(
                [rare_ids, common_ids.take(indices[indices > 0])]
            )
            positions = np.empty(len(indices), np.int64)
            positions[np.argsort(indices > 0, kind="stable")] = np.arange(len(indices))
            ids_by_word = combined_ids.take(positions)
            doc_offsets = ids_by_word.offsets.take(
                np.cumsum([0, *map(len, indices_by_doc)])
            )
            ids = pa.ListArray.from_arrays(doc_offsets, ids_by_word.values)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    def _column(self, name: str) -> pa.Array:
        parquet_file = pq.ParquetFile(pa.BufferReader(self.stored.value))
        return parquet_file.read([name], use_threads=False)[name].combine_chunks()


def _lookup_word_indices(known_words: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the index of each word in ``known_words``, or 0 if it is not found."""
    # A batch has far fewer distinct words than the broadcast, so build the hash table on the batch.
    dict_encoded = words.dictionary_encode()
    matches = pc.index_in(known_words, dict_encoded.dictionary)
    word_indices = np.zeros(len(dict_encoded.dictionary), "<u4")
    word_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    )
    return word_indices[dict_encoded.indices.to_numpy()]


def _explode_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each text's ``rare_words`` into one row per word, with its position in that list."""
    for batch in batches:
        batch = batch.select([*_KEYS, "rare_words"]).filter(
            pc.not_equal(batch["rare_words"], "")
        )
        words = pc.split_pattern(batch["rare_words"], " ")
        parent_indices = words.value_parent_indices().to_numpy()
        positions = (
            np.arange(len(parent_indices)) - words.offsets.to_numpy()[parent_indices]
        )
        keys = {name: batch[name].take(parent_indices) for name in _KEYS}
        yield pa.record_batch(keys | {"position": positions, "word": words.values})


def _with_memory_cleanup(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap ``func`` to release unused Arrow memory, as workers outlive tasks and share a host."""

    @wraps(func)
    def wrapper(batches: Iterator) -> Iterator:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def _space_punctuation() -> Column:
    return F.regexp_replace(sanitized_text(), CLOSING_PUNCTUATION, " $0").alias("text")


def _load_word_level_definition(tokenizer_file: str) -> str:
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(tokenizer_json)
    words = _PROBE_TEXT.replace(",", " ,").replace(".", " .").replace("?", " ?").split()
    text_encoding, *word_encodings = tokenizer.encode_batch_fast(
        [_PROBE_TEXT, *words], add_special_tokens=False
    )
    if text_encoding.ids != [
        id_ for encoding in word_encodings for id_ in encoding.ids
    ]:
        raise ValueError(
            f"{tokenizer_file} does not encode words independently of each other"
        )
    return tokenizer_json


def _frequent_word_filter(word_table: DataFrame, limit: int) -> Column:
    """Return a predicate matching at most ``limit`` short words above a frequency threshold."""
    is_short = F.octet_length("word") <= BROADCAST_WORD_BYTES
    # A corpus of N words has fewer than sqrt(2 N) distinct counts, which bounds the window size.
    histogram = (
        word_table.filter(is_short).groupBy("count").agg(F.count("*").alias("words"))
    )
    cumulative_words = F.sum("words").over(Window.orderBy(F.desc("count")))
    over_limit = histogram.withColumn("words", cumulative_words).filter(
        F.col("words") > limit
    )
    return is_short & (
        F.col("count") > (over_limit.agg(F.max("count")).first()[0] or 0)
    )


def _reassemble_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield batches of ``(headers, parts)``, starting a new group at each non-null ``head``."""

    def group_parts(table: pa.Table) -> tuple[pa.Array, pa.ListArray]:
        starts = np.flatnonzero(table["head"].is_valid().to_numpy())
        offsets = pa.array(np.append(starts, table.num_rows), pa.int32())
        headers = table["head"].drop_null().combine_chunks()
        return headers, pa.ListArray.from_arrays(
            offsets, table["part"].combine_chunks()
        )

    pending, n_rows = [], 0
    for batch in batches:
        if n_rows >= REGROUP_ROWS and batch["head"].null_count < batch.num_rows:
            boundary = pc.index(batch["head"].is_valid(), True).as_py()
            yield group_parts(
                pa.Table.from_batches([*pending, batch.slice(0, boundary)])
            )
            pending = []
            n_rows = 0
            batch = batch.slice(boundary)
        pending.append(batch)
        n_rows += batch.num_rows
    if n_rows:
        yield group_parts(pa.Table.from_batches(pending))
