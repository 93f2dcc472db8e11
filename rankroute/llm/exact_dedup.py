"""Exact deduplication using an incrementally updated index of cuckoo filters.

Texts are hash-partitioned into buckets by SHA-256 digest. Each bucket stores a filter of its live
digests, their keys, and one copy of each text. A filter miss means the text is new. A hit is
verified against the stored content, so a false positive never merges two texts.

Texts are compared byte for byte, with null treated as empty. Among duplicates, the largest
``doc_id`` is kept; null IDs sort lowest. Rows with the same ID and text each count as a copy.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rankroute.llm.cuckoo import CuckooFilter
from rankroute.llm.documents import (
    rows_to_batches,
    limit_arrow_batch_size,
    filter_documents,
    batches_to_rows,
    text_bytes,
    text_digest,
)
from rankroute.plans.scratch import cleanup_scratch, materialize, store_with_metrics
from rankroute.plans.skew import lookup_join
from rankroute.settings import SHUFFLE_PARTITIONS
from rankroute.sources.files import read_text_file, require_absent, write_text_file

# A task keeps only one bucket's keys and the text being compared in memory.
KEYS_PER_BUCKET = 200_000
# Use several buckets per partition to balance load across tasks.
BUCKETS_PER_PARTITION = 8

# Entry kinds. Within a bucket, the filter is read first, then the keys, then the rest by digest.
FILTER, KEY, CONTENT, INSERT, RECOUNT, PROBE = range(6)
_ENTRY_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "kind": pa.int32(),
        "digest": pa.binary(),
        "payload": pa.binary(),
        "copies": pa.int64(),
        "keep_id": pa.int64(),
    }
)


@dataclass(frozen=True)
class DigestIndex:
    """Index of a corpus's live documents. Updates return a new index and leave this one valid.

    ``members`` has one ``(doc_id, digest)`` row per document. The other tables hold bucket entries.
    ``content`` is append-only; ``save`` omits texts that are no longer referenced.
    """

    n_buckets: int
    members: DataFrame
    filters: DataFrame
    keys: DataFrame
    content: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, n_buckets: int | None = None) -> "DigestIndex":
        n_buckets = n_buckets or BUCKETS_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark)
        members = spark.sql("SELECT 0L AS doc_id, X'' AS digest LIMIT 0")
        empty_entries = _to_entries(members, KEY, n_buckets)
        return cls(n_buckets, members, empty_entries, empty_entries, empty_entries)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        n_buckets = int(read_text_file(spark, f"{path}/n_buckets"))
        table_names = ("members", "filters", "keys", "content")
        return cls(
            n_buckets, *(spark.read.parquet(f"{path}/{name}") for name in table_names)
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory so that a later application can ``load`` it."""
        spark = self.members.sparkSession
        require_absent(spark, path)
        live_content = self.content.dropDuplicates(["digest"]).join(
            self.keys, "digest", "left_semi"
        )
        live_content.write.parquet(f"{path}/content")
        for name in ("members", "filters", "keys"):
            getattr(self, name).write.parquet(f"{path}/{name}")
        write_text_file(spark, f"{path}/n_buckets", str(self.n_buckets))

    def insert(
        self, docs: DataFrame, keys_per_bucket: int = KEYS_PER_BUCKET
    ) -> "DigestIndex":
        """Add documents. Only stored texts with a filter hit are sent to the bucket update.

        A filter that overflows is rebuilt at twice its size from its bucket's keys. If the
        buckets exceed their capacity, the bucket count doubles and all filters are rebuilt.
        """
        limit_arrow_batch_size(docs.sparkSession)
        digest = text_digest().alias("digest")
        new_members, metrics = store_with_metrics(
            docs.select(F.col("doc_id").cast("long"), digest), n="count(*)"
        )
        n_keys = self.keys.count()
        load_factor = (n_keys + metrics["n"]) / (keys_per_bucket * self.n_buckets)
        n_buckets = self.n_buckets * 2 ** math.ceil(math.log2(max(load_factor, 1)))
        texts = docs.select(
            digest,
            text_bytes().alias("payload"),
            F.lit(1).alias("copies"),
            F.col("doc_id").alias("keep_id"),
        )
        changes = _to_entries(texts, INSERT, n_buckets)
        changes = changes.mapInArrow(
            _preaggregate_duplicates, from_arrow_schema(_ENTRY_SCHEMA)
        )
        if n_keys:
            candidates = self.content.join(
                self._hits(new_members), "digest", "left_semi"
            )
            changes = changes.union(_to_entries(candidates, CONTENT, n_buckets))
        resized = replace(
            self,
            n_buckets=n_buckets,
            members=self.members.unionByName(new_members),
            filters=(
                self.filters if n_buckets == self.n_buckets else self.filters.limit(0)
            ),
        )
        return resized._apply(changes)

    def delete(self, doc_ids: DataFrame) -> "DigestIndex":
        """Remove the documents with the given ``doc_id``s. Null and unknown IDs are ignored.

        Each text keeps its largest remaining ID, or is removed from the filter if no copies remain.
        """
        doc_ids = doc_ids.select("doc_id")
        members = materialize(self.members.join(doc_ids, "doc_id", "left_anti"))
        affected_digests = (
            self.members.join(doc_ids, "doc_id", "left_semi")
            .select("digest")
            .distinct()
        )
        remaining_stats = members.groupBy("digest").agg(
            F.count("*").alias("copies"), F.max("doc_id").alias("keep_id")
        )
        changes = _to_entries(
            affected_digests.join(remaining_stats, "digest", "left"),
            RECOUNT,
            self.n_buckets,
        )
        return replace(self, members=members)._apply(changes)

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size)`` for each document whose text is in the index."""
        texts = docs.select(
            "doc_id", text_digest().alias("digest"), text_bytes().alias("payload")
        )
        candidates = self.content.join(self._hits(texts), "digest").select(
            "digest", "payload"
        )
        live_content = candidates.distinct().join(self._groups(), "digest")
        joined = lookup_join(
            texts, live_content.withColumnRenamed("payload", "stored"), ["digest"]
        )
        return joined.where("payload = stored").select(
            "doc_id", "keep_id", "group_size"
        )

    def documents(self) -> DataFrame:
        """Return ``(doc_id, digest, keep_id, group_size, kept)`` for every live document."""
        return lookup_join(self.members, self._groups(), ["digest"]).selectExpr(
            "doc_id", "digest", "keep_id", "group_size", "doc_id <=> keep_id AS kept"
        )

    def _groups(self) -> DataFrame:
        return self.keys.selectExpr("digest", "keep_id", "copies AS group_size")

    def _hits(self, digests: DataFrame) -> DataFrame:
        probes = _to_entries(digests.select("digest").distinct(), PROBE, self.n_buckets)
        return materialize(
            _map_buckets(probes.unionByName(self.filters), _probe_bucket).select(
                "digest"
            )
        )

    def _apply(self, changes: DataFrame) -> "DigestIndex":
        state = _to_entries(self.keys, KEY, self.n_buckets).unionByName(self.filters)
        updated = materialize(_map_buckets(state.union(changes), _update_bucket))
        filters, keys, new_content = (
            updated.where(f"kind = {kind}") for kind in (FILTER, KEY, CONTENT)
        )
        return replace(
            self,
            filters=filters,
            keys=keys,
            content=self.content.unionByName(new_content),
        )


@cleanup_scratch
def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, digest, keep_id, group_size, kept)`` for every row of ``docs``.

    Texts of any length are compared in full, with null treated as empty. The largest ID is kept,
    and null IDs sort lowest. Identical rows are all counted and get the same ``kept`` value. Other
    columns are ignored, and empty input returns no rows.
    """
    return materialize(DigestIndex.empty(docs.sparkSession).insert(docs).documents())


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per distinct text, even if duplicates share an ID."""
    return filter_documents(docs, find_exact_duplicates(docs).where("kept"))


def _to_entries(df: DataFrame, kind: int, n_buckets: int) -> DataFrame:
    columns = {name: F.col(name) for name in df.columns}
    columns |= {
        "bucket": F.pmod(F.xxhash64("digest"), F.lit(n_buckets)),
        "kind": F.lit(kind),
    }
    return df.select(
        *(
            columns.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in from_arrow_schema(_ENTRY_SCHEMA)
        )
    )


def _preaggregate_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Combine identical texts map-side so heavily duplicated ones shuffle as only a few rows."""
    for batch in batches:
        groups = {}
        for *group_key, copies, keep_id in batches_to_rows([batch]):
            group_key = tuple(group_key)
            groups[group_key] = _merge_key_stats(
                groups.get(group_key, (0, None)), copies, keep_id
            )
        yield from rows_to_batches(
            ((*group_key, *stats) for group_key, stats in groups.items()),
            _ENTRY_SCHEMA,
            "payload",
        )


def _merge_key_stats(
    stats: tuple[int, int | None], copies: int, keep_id: int | None
) -> tuple:
    return stats[0] + copies, max(
        (id_ for id_ in (stats[1], keep_id) if id_ is not None), default=None
    )


def _map_buckets(entries: DataFrame, func: Callable[..., Iterator[tuple]]) -> DataFrame:
    """Stream each bucket's entries through ``func`` in sorted order."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buckets = groupby(batches_to_rows(batches), itemgetter(0))
        return rows_to_batches(
            (row for bucket in buckets for row in func(*bucket)),
            _ENTRY_SCHEMA,
            "payload",
        )

    sort_keys = ["bucket", F.least("kind", F.lit(CONTENT)), "digest", "kind"]
    sorted_entries = entries.repartition("bucket").sortWithinPartitions(*sort_keys)
    return sorted_entries.mapInArrow(
        process_partition, from_arrow_schema(_ENTRY_SCHEMA)
    )


def _probe_bucket(bucket: int, entries: Iterator[tuple]) -> Iterator[tuple]:
    cuckoo_filter = CuckooFilter()
    for _, kind, digest, payload, *_ in entries:
        if kind == FILTER:
            cuckoo_filter = CuckooFilter(payload)
        elif digest in cuckoo_filter:
            yield bucket, PROBE, digest, None, None, None


def _update_bucket(bucket: int, entries: Iterator[tuple]) -> Iterator[tuple]:
    """Apply a bucket's changes, and yield its new texts, its keys and its filter."""
    cuckoo_filter, key_stats, content = None, {}, {}
    for _, kind, digest, payload, copies, keep_id in entries:
        if kind > KEY and cuckoo_filter is None:
            cuckoo_filter = CuckooFilter.of(key_stats)
        if kind == FILTER:
            cuckoo_filter = CuckooFilter(payload)
        elif kind == CONTENT:
            content = {digest: payload}
        elif kind == KEY or (kind == RECOUNT and copies):
            key_stats[digest] = copies, keep_id
        elif kind == RECOUNT:
            del key_stats[digest]
            cuckoo_filter.remove(digest)
        elif digest in cuckoo_filter and digest in key_stats:
            if content.get(digest) != payload:
                raise ValueError(
                    f"the text stored for {digest.hex()} differs from a new one"
                )
            key_stats[digest] = _merge_key_stats(key_stats[digest], copies, keep_id)
        else:
            key_stats[digest], content = (copies, keep_id), {digest: payload}
            if not cuckoo_filter.add(digest):
                cuckoo_filter = CuckooFilter.of(key_stats, 2 * cuckoo_filter.n_rows)
            yield bucket, CONTENT, digest, payload, None, None
    yield from (
        (bucket, KEY, digest, None, *stats) for digest, stats in key_stats.items()
    )
    yield bucket, FILTER, None, bytes(
        cuckoo_filter or CuckooFilter.of(key_stats)
    ), None, None
