"""Balance shards by bytes, tokens and row count simultaneously, using vector bin packing.

Each group of rows is a vector of these three loads. Groups are assigned in decreasing size, each
to the shard whose residual capacity has the highest dot product with it. This heuristic is
sequential, so groups are hash-partitioned into lanes of bounded size, and each lane independently
fills its own portion of every shard. Groups too large to balance within a lane are assigned first,
using the same algorithm.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankroute.llm.documents import text_bytes, text_digest, row_struct
from rankroute.llm.numbering import row_hash, with_rank
from rankroute.plans.scratch import cleanup_scratch, materialize, store_with_metrics
from rankroute.plans.skew import lookup_join

ROW_OVERHEAD_BYTES = 16
LOAD_COLUMNS = ("size", "tokens", "rows")
# Prioritize bytes when the loads cannot all be balanced.
WEIGHTS = (16.0, 1.0, 1.0)
GROUPS_PER_LANE = 20_000
# Groups larger than a shard are split into parts of roughly this fraction of a shard.
SPLIT_SHARD_FRACTION = 1 / 8
# Maximum load of a light group, as a fraction of one lane's contribution to a shard.
LIGHT_FRACTION = 1 / 4

_LOAD_AGGREGATES = {"n": "count(*)"} | {
    load: f"coalesce(sum({load}), 0)" for load in LOAD_COLUMNS
}


def with_load_columns(docs: DataFrame, token_count: Column | None = None) -> DataFrame:
    """Add the ``group``, ``size`` and ``tokens`` columns required by ``assign_shards``.

    Identical texts form a group, with null treated as empty. ``size`` is the text's UTF-8 length
    plus 16 bytes. ``token_count`` defaults to the number of whitespace-separated words.
    """
    word_count = F.regexp_count("text", F.lit(r"\S+"))
    return docs.withColumns(
        {
            "group": text_digest(),
            "size": F.length(text_bytes()).cast("long") + ROW_OVERHEAD_BYTES,
            "tokens": F.coalesce(
                word_count if token_count is None else token_count, F.lit(0)
            ).cast("long"),
        }
    )


@cleanup_scratch
def assign_shards(
    items: DataFrame,
    n_shards: int,
    weights: Sequence[float] = WEIGHTS,
    groups_per_lane: int = GROUPS_PER_LANE,
) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with ``group``, ``size`` and ``tokens`` columns.

    A group stays in one shard unless it exceeds the per-shard target for any load. Null is a valid
    group key, null loads count as 0, and duplicate rows are all counted. Slots are consecutive
    from 0, in pseudo-random order. ``weights`` sets the relative importance of bytes, tokens and
    rows. Ties are broken by hash, so the result is independent of input order. Other columns pass
    through regardless of name, and empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    items = items.drop("shard", "slot")
    loads = [
        F.coalesce(load, F.lit(0)).cast("long").alias(load) for load in LOAD_COLUMNS[:2]
    ]
    rows, totals = store_with_metrics(
        items.select(
            "group",
            *loads,
            F.lit(1).alias("rows"),
            row_hash(items).alias("hash"),
            row_struct(),
        ),
        **_LOAD_AGGREGATES,
    )
    target_loads = np.array(
        [max(totals[load] / n_shards, 1.0) for load in LOAD_COLUMNS]
    )
    rows = _with_units(rows, target_loads)
    # The minimum lane size ensures the heavy groups shrink severalfold with each recursion.
    packer = _ShardPacker(
        n_shards, target_loads, np.array(weights), max(groups_per_lane, 50 * n_shards)
    )
    assignments = packer.place(_sum_loads(rows, "unit"))
    sharded = lookup_join(rows, assignments.select("unit", "shard"), ["unit"])
    ranked = with_rank(
        materialize(sharded.select("shard", "hash", "row")), "shard", "hash"
    )
    return ranked.selectExpr("row.*", "shard", "rank AS slot")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write the documents as Parquet, creating one ``shard=N`` partition per non-empty shard.

    All columns are preserved, except that ``shard`` and ``slot`` are overwritten.
    """
    nested_docs = docs.drop("shard", "slot").select("doc_id", "text", row_struct())
    sharded = assign_shards(with_load_columns(nested_docs).drop("text"), n_shards)
    sharded = sharded.select("row.*", "shard", "slot")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def place_vectors(
    vectors: np.ndarray, residual: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the bin (row of ``residual``) assigned to each vector. Ties go to the lowest index."""
    residual = residual.astype(float)
    assignments = np.empty(len(vectors), np.int32)
    weighted_vectors = vectors * weights
    for index in np.argsort(-(weighted_vectors * vectors).sum(axis=1), kind="stable"):
        assignments[index] = best_bin = (residual @ weighted_vectors[index]).argmax()
        residual[best_bin] -= vectors[index]
    return assignments


@dataclass(frozen=True)
class _ShardPacker:
    n_shards: int
    share: np.ndarray
    weights: np.ndarray
    groups_per_lane: int

    def place(self, units: DataFrame) -> DataFrame:
        """Add ``shard`` to ``(unit, *LOAD_COLUMNS)`` rows."""
        units, totals = store_with_metrics(units, **_LOAD_AGGREGATES)
        n_lanes = max(math.ceil(totals["n"] / self.groups_per_lane), 1)
        residual = np.ones((self.n_shards, len(LOAD_COLUMNS)))
        if n_lanes == 1:
            return self._in_lanes(units, 1, residual)
        lane_targets = [
            max(totals[load], 1) / (n_lanes * self.n_shards) for load in LOAD_COLUMNS
        ]
        is_heavy = _max_load_ratio(lane_targets) > LIGHT_FRACTION
        heavy_units = materialize(self.place(units.filter(is_heavy)))
        for shard, *loads in _sum_loads(heavy_units, "shard").collect():
            residual[shard] -= loads / self.share
        return heavy_units.unionByName(
            self._in_lanes(units.filter(~is_heavy), n_lanes, residual)
        )

    def _in_lanes(
        self, units: DataFrame, n_lanes: int, residual: np.ndarray
    ) -> DataFrame:
        n_shards = self.n_shards
        target_loads = self.share
        weights = self.weights

        def pack_lane(lane: pa.Table) -> pa.Table:
            # Rotate the starting shard per lane so that rounding errors do not accumulate.
            offset = lane["lane"][0].as_py() % n_shards
            lane = lane.drop_columns("lane").sort_by("unit")
            vectors = (
                np.column_stack([lane[load].to_numpy() for load in LOAD_COLUMNS])
                / target_loads
            )
            assignments = place_vectors(
                vectors, np.roll(residual, -offset, axis=0) / n_lanes, weights
            )
            return lane.append_column(
                "shard", pa.array((assignments + offset) % n_shards)
            )

        lanes = units.withColumn("lane", F.pmod("unit", F.lit(n_lanes))).groupBy("lane")
        return lanes.applyInArrow(
            pack_lane, "unit LONG, size LONG, tokens LONG, rows LONG, shard INT"
        )


def _with_units(rows: DataFrame, target_loads: np.ndarray) -> DataFrame:
    """Replace ``group`` with a hashed ``unit`` key, salted to split groups larger than a shard.

    Hash collisions are harmless: the colliding groups are assigned to the same shard.
    """
    rows = rows.withColumn("unit", F.xxhash64("group")).drop("group")
    # The broadcast is bounded: for each load, there are fewer oversized groups than shards.
    oversized = materialize(
        _sum_loads(rows, "unit")
        .filter(_max_load_ratio(target_loads) > 1)
        .select(
            "unit",
            F.ceil(_max_load_ratio(target_loads) / SPLIT_SHARD_FRACTION).alias("parts"),
        )
    )
    joined = rows.join(F.broadcast(oversized), "unit", "left")
    return joined.withColumn("unit", F.xxhash64("unit", F.pmod("hash", "parts"))).drop(
        "parts"
    )


def _sum_loads(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(*(F.sum(load).alias(load) for load in LOAD_COLUMNS))


def _max_load_ratio(limits: Sequence[float]) -> Column:
    return F.greatest(
        *(F.col(load) / float(limit) for load, limit in zip(LOAD_COLUMNS, limits))
    )
