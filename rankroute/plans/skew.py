"""Skew-aware joins that use key salting.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle,
which is not the case after an aggregate or a cached table. This module detects hot keys up front
and splits each into salt buckets (slices): rows on the skewed side are distributed across the
buckets, and matching rows on the other side are replicated to every bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rankroute.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

# Keep salt buckets much smaller than a partition, so that hash collisions add little skew.
SLICES_PER_PARTITION = 16
# Expected number of sampled rows for a key at the minimum hot key threshold.
PROBE_ROWS_PER_HOT_KEY = 500


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that have more rows than an average shuffle partition.

    ``sizes`` holds the salt bucket count per hot key, or None if there are no hot keys. It is
    safe to broadcast because there are fewer hot keys than partitions, regardless of table size.
    """

    keys: tuple[str, ...]
    sizes: DataFrame | None
    total_rows: int
    column: str = "_slice"

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], partitions: int | None = None
    ) -> HotKeys:
        """Detect hot keys from a sample of ``df``, avoiding a full shuffle to count every key.

        The estimate only affects how rows are distributed across tasks, not the join result.
        """
        fraction = min(PROBE_ROWS_PER_HOT_KEY / HOT_KEY_ROWS.of(df.sparkSession), 1.0)
        sampled_keys = df.select(*keys).sample(fraction, seed=0)
        n_rows = F.expr(f"bigint(count(*) / {fraction}D) AS n_rows")
        return cls.from_counts(
            sampled_keys.groupBy(*keys).agg(n_rows), keys, partitions
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], partitions: int | None = None
    ) -> HotKeys:
        """Detect hot keys in ``(*keys, n_rows)``. ``partitions`` defaults to the session config."""
        spark = counts.sparkSession
        partitions = partitions or SHUFFLE_PARTITIONS.of(spark)
        min_rows = HOT_KEY_ROWS.of(spark)
        observation = Observation()
        top_counts = (
            counts.observe(observation, F.expr("sum(n_rows) AS total"))
            .orderBy(F.desc("n_rows"))
            .limit(partitions)
            .toArrow()
        )
        total_rows = observation.get["total"] if top_counts.num_rows else 0
        rows_per_partition = total_rows / partitions
        hot_counts = top_counts.filter(
            pc.field("n_rows") > max(min_rows, int(rows_per_partition))
        )
        if not hot_counts.num_rows:
            return cls(tuple(keys), None, total_rows)
        sizes = spark.createDataFrame(hot_counts).selectExpr(
            *(f"{key} AS _hot_{key}" for key in keys),
            f"int(ceil(n_rows * {SLICES_PER_PARTITION} / {rows_per_partition}D)) AS _slices",
        )
        return cls(tuple(keys), sizes, total_rows)

    def __bool__(self) -> bool:
        return self.sizes is not None

    @property
    def slice_columns(self) -> list[str]:
        """The salt columns that ``scatter`` and ``replicate`` add, to include in the join keys."""
        return [self.column] if self else []

    def named(self, *keys: str) -> HotKeys:
        """Return the same hot keys with the key columns renamed to ``keys``."""
        renames = {
            f"_hot_{old}": f"_hot_{new}"
            for old, new in zip(self.keys, keys, strict=True)
        }
        return replace(
            self, keys=keys, sizes=self.sizes and self.sizes.withColumnsRenamed(renames)
        )

    def scatter(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is a hash of the row's values and its input partition ID. This also spreads exact
        duplicates, and is deterministic on task retry regardless of row order. Doubles are
        excluded because their low-order bits may change on recomputation. If ``by`` lists
        columns that uniquely identify a row, only those columns are hashed.
        """
        if not self:
            return df
        hash_cols = [
            name for name, dtype in df.dtypes if dtype in ("bigint", "int", "string")
        ]
        salt = F.pmod(
            F.xxhash64(*(by or [*hash_cols, F.spark_partition_id()])), "_slices"
        )
        salt = F.when(F.col("_slices").isNull(), 0).otherwise(salt.cast("int"))
        return self._with_sizes(df).select(*df.columns, salt.alias(self.column))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        if not self:
            return df
        all_salts = F.expr(
            f"explode(sequence(0, coalesce(_slices, 1) - 1)) AS {self.column}"
        )
        return self._with_sizes(df).select(*df.columns, all_salts)

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys, in that order."""
        with_sizes = self._with_sizes(df)
        return (
            with_sizes.filter("_slices IS NULL").select(*df.columns),
            with_sizes.filter("_slices IS NOT NULL").select(*df.columns),
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add an ``is_hot`` column that flags rows with a hot key."""
        return self._with_sizes(df).select(
            *df.columns, F.expr("_slices IS NOT NULL is_hot")
        )

    def _with_sizes(self, df: DataFrame) -> DataFrame:
        join_condition = " AND ".join(f"{key} <=> _hot_{key}" for key in self.keys)
        return df.join(F.broadcast(self.sizes), F.expr(join_condition), "left")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed ``facts`` table to a ``lookup`` table with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Hot key detection scans
    ``facts`` by default. Set ``counted`` to a cheaper table with the same hot keys to scan that
    instead, or to precomputed ``HotKeys`` to skip the scan.
    """
    counted = facts if counted is None else counted
    hot = counted if isinstance(counted, HotKeys) else HotKeys.of(counted, keys)
    joined = hot.scatter(facts).join(
        hot.replicate(lookup), [*keys, *hot.slice_columns], how
    )
    return joined.drop(*hot.slice_columns)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, salting keys that are hot on either or both sides."""
    hot_left = HotKeys.of(left, keys)
    hot_right = replace(HotKeys.of(right, keys), column="_right_slice")
    salt_cols = [*hot_left.slice_columns, *hot_right.slice_columns]
    left = hot_right.replicate(hot_left.scatter(left))
    right = hot_left.replicate(hot_right.scatter(right))
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)
