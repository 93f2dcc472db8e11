"""Parquet tables updated in numbered batches, such as streaming micro-batches.

Spark may replay a batch after a failure. Writes are keyed by batch id, so a retry replaces the
earlier attempt, and reads can use ``before`` to get the table as it was before a given batch.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankroute.plans.scratch import materialize
from rankroute.sources.snapshots import Snapshots

# Number of batches to accumulate before compaction.
COMPACT_EVERY = 16
N_TIERS = 4


def _sort_within_partitions(df: DataFrame, key: str | None) -> DataFrame:
    return df.sortWithinPartitions(key) if key else df


def _snapshot_paths_before(
    snapshots: Snapshots, batch_id: int | None
) -> dict[int, str]:
    return {
        n: path
        for n, path in snapshots.complete().items()
        if batch_id is None or n < batch_id
    }


class AppendTable:
    """An append-only table with tiered compaction. Batch ids must be consecutive from 0.

    Every ``compact_every`` batches are compacted into a segment, that many segments into a larger
    one, and so on. A read opens only a few segments per tier, and a row is rewritten once per tier.
    Rows are sorted by ``key``, if given, so that filters on it can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str | None = None,
        compact_every: int = COMPACT_EVERY,
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._key, self._fan_in = key, compact_every
        labels = ["batch", *(f"tier{tier}" for tier in range(1, N_TIERS))]
        self._tiers = [Snapshots(spark, folder, label) for label in labels]

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch and return a DataFrame that reads it back from storage."""
        df = df.to(self._schema)
        written_df = self._tiers[0].write(
            batch_id, _sort_within_partitions(df, self._key)
        )
        for tier in range(1, N_TIERS):
            n_segments, remainder = divmod(batch_id + 1, self._fan_in**tier)
            if remainder:
                break
            input_ids = range(
                (n_segments - 1) * self._fan_in, n_segments * self._fan_in
            )
            merged = self._scan(self._tiers[tier - 1].complete(input_ids).values())
            merged = (
                merged.repartitionByRange(self._key, *merged.columns)
                if self._key
                else merged
            )
            self._tiers[tier].write(
                n_segments - 1, _sort_within_partitions(merged, self._key)
            )
        return written_df

    def read(self, before: int | None = None) -> DataFrame:
        paths, next_batch_id = [], 0
        for tier in reversed(range(N_TIERS)):
            batches_per_segment = self._fan_in**tier
            first_id = next_batch_id // batches_per_segment
            segment_ids = (
                None
                if tier == N_TIERS - 1
                else range(first_id, first_id + self._fan_in)
            )
            for segment_id, path in sorted(
                self._tiers[tier].complete(segment_ids).items()
            ):
                if before is None or (segment_id + 1) * batches_per_segment <= before:
                    paths.append(path)
                    next_batch_id = (segment_id + 1) * batches_per_segment
        return self._scan(paths)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)


class UpsertTable:
    """A merge-on-read table with one row per key. Each batch writes only its changed rows.

    The row with the highest ``precedence`` column values is kept, with ties broken by latest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        compact_every: int = COMPACT_EVERY,
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(f"{schema}, _batch LONG")
        self._keys = keys
        self._precedence = precedence
        self._compact_every = compact_every
        self._changes = Snapshots(spark, folder, "batch")
        self._compacted = Snapshots(spark, folder, "through")

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch of changes. ``df`` must contain at most one row per key."""
        df = df.withColumn("_batch", F.lit(batch_id)).to(self._schema)
        self._changes.write(batch_id, _sort_within_partitions(df, self._keys[0]))
        paths = self._paths(before=batch_id + 1)
        if len(paths) > self._compact_every:
            self._compacted.write(
                batch_id,
                _sort_within_partitions(self._merge(self._scan(paths)), self._keys[0]),
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the scan."""
        paths = self._paths(before)
        return (
            self._merge(self._scan(paths)) if paths[1:] else self._scan(paths)
        ).drop("_batch")

    def lookup(self, condition: Column, before: int | None = None) -> DataFrame:
        """Return current rows matching ``condition`` on any columns, merging only matched keys."""
        keys = self._scan(self._paths(before)).filter(condition)
        return self.at_keys(keys, before).filter(condition)

    def at_keys(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows for ``keys``. A small key set avoids shuffling the table."""
        keys = materialize(keys.select(*self._keys))
        versions = self._scan(self._paths(before))
        return self._merge(versions.join(keys, list(self._keys), "left_semi")).drop(
            "_batch"
        )

    def n_versions(self, before: int | None = None) -> int:
        """Count the row versions a read must merge. The count comes from the Parquet footers."""
        return self._scan(self._paths(before)).count()

    def is_new(self) -> bool:
        """Return True if no batch has been written yet."""
        return not self._paths(before=None)

    def _paths(self, before: int | None) -> list[str]:
        compacted = _snapshot_paths_before(self._compacted, before)
        changes = _snapshot_paths_before(self._changes, before)
        if not compacted:
            return list(changes.values())
        base_id = max(compacted)
        return [
            compacted[base_id],
            *(path for n, path in changes.items() if n > base_id),
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _merge(self, df: DataFrame) -> DataFrame:
        values = [name for name in df.columns if name not in self._keys]
        latest = F.max_by(
            F.struct(*values), F.struct(*self._precedence, "_batch")
        ).alias("winner")
        merged = df.groupBy(*self._keys).agg(latest).select(*self._keys, "winner.*")
        return merged.select(*df.columns)
