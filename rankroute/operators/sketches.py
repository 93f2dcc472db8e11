"""Estimates based on Spark's mergeable sketches, for metrics too expensive to compute exactly."""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankroute.functions.clock import utc_day
from rankroute.operators.ball_blocks import estimate_ball_sizes
from rankroute.operators.graph import explode_endpoints, valid_edges, vertices
from rankroute.plans.edge_index import EdgeIndex
from rankroute.plans.scratch import (
    IterationStore,
    cleanup_scratch,
    materialize,
    store_with_metrics,
)
from rankroute.settings import LARGE_STATE_ROWS

# A HyperLogLog sketch with 2^k registers has a standard error of about 1.04 / sqrt(2^k).
DAILY_LOG_REGISTERS = 14
REACH_LOG_REGISTERS = 9


def daily_summaries(edges: DataFrame) -> DataFrame:
    """Return ``(day, n_edges, sketch)`` per UTC date of ``seen_at``, sketching the endpoint ids."""
    return (
        explode_endpoints(edges.filter("seen_at IS NOT NULL"), "seen_at")
        .groupBy(F.expr(f"{utc_day('seen_at')} AS day"))
        .agg(
            F.expr("count_if(leaves) AS n_edges"),
            F.hll_sketch_agg("id", DAILY_LOG_REGISTERS).alias("sketch"),
        )
    )


def vertex_growth(summaries: DataFrame) -> DataFrame:
    """Roll up any union of ``daily_summaries`` to ``(day, n_edges, day_vertices, total_vertices)``."""
    daily_totals = summaries.groupBy("day").agg(
        F.expr("sum(n_edges) AS n_edges"), F.expr("hll_union_agg(sketch) AS sketch")
    )
    # The unpartitioned window holds only one row per day, regardless of the edge count.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("day"))
    return daily_totals.select(
        "day",
        "n_edges",
        F.hll_sketch_estimate("sketch").alias("day_vertices"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_vertices"),
    )


def hub_vertices(edges: DataFrame, min_share: float) -> DataFrame:
    """Return ``(direction, id, degree)`` for vertices with at least ``min_share`` of the edges.

    Uses a two-pass heavy-hitters algorithm. Each batch emits counts for the vertices with at least
    ``min_share / 2`` of its edges. A hub's emitted counts therefore sum to at least that fraction
    of all edges, which at most ``2 / min_share`` vertices per direction can reach. A second scan
    counts only those candidates, so neither pass shuffles one row per vertex.
    """

    # Nested functions are pickled by value, so executors do not need to import this package.
    def find_heavy_hitters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for endpoints in (column for batch in batches for column in batch.columns):
            counts = pa.record_batch(
                endpoints.value_counts().flatten(), ["candidate", "n"]
            )
            yield counts.filter(
                pc.greater_equal(counts["n"], min_share / 2 * len(endpoints))
            )

    edges = valid_edges(edges)
    candidates = (
        edges.mapInArrow(find_heavy_hitters, f"candidate {edges.dtypes[0][1]}, n LONG")
        .groupBy("candidate")
        .agg(F.expr("sum(n) AS n"))
        .orderBy(F.desc("n"), "candidate")
        .limit(math.ceil(4 / min_share))
    )
    counts = (
        explode_endpoints(edges)
        .join(F.broadcast(candidates), F.expr("id = candidate"), "left")
        .groupBy(
            F.expr("if(leaves, 'out', 'in') AS direction"), F.expr("candidate AS id")
        )
        .agg(F.expr("count(*) AS degree"))
    )
    n_edges = F.sum("degree").over(Window.partitionBy("direction"))
    return (
        counts.withColumn("share", F.col("degree") / n_edges)
        .filter(F.col("id").isNotNull() & (F.col("share") >= min_share))
        .drop("share")
    )


def rank_percentiles(ranks: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate rank percentiles as ``(percentile, threshold)``, within 0.01% of the vertex count."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        ranks.agg(F.percentile_approx("rank", fractions, 10_000).alias("thresholds"))
        .selectExpr("posexplode(thresholds) AS (place, threshold)")
        .select(
            F.get(F.lit(list(percentiles)), "place").alias("percentile"), "threshold"
        )
    )


@cleanup_scratch
def reach_counts(edges: DataFrame, max_hops: int) -> DataFrame:
    """Return ``(id, reach)``: the estimated vertex count within ``max_hops``, including ``id``."""
    neighborhoods, _ = _estimate_reach(edges, max_hops)
    return neighborhoods.select("id", "reach")


@cleanup_scratch
def hop_plot(edges: DataFrame, max_hops: int) -> DataFrame:
    """Return ``(hops, n_pairs)``: estimated ordered pair counts within 1 to ``max_hops`` hops."""
    _, totals = _estimate_reach(edges, max_hops)
    rows = list(enumerate(accumulate(filter(None, totals), max), start=1))
    return edges.sparkSession.createDataFrame(rows, "hops INT, n_pairs DOUBLE")


def _estimate_reach(
    edges: DataFrame, max_hops: int
) -> tuple[DataFrame, Sequence[float | None]]:
    """Return each vertex's estimated ``reach`` within ``max_hops`` and the total after each hop.

    A vertex's k-hop neighborhood is the union of its own and its out-neighbors' (k - 1)-hop
    neighborhoods (HyperANF, Boldi et al.).
    """
    if max_hops < 1:
        raise ValueError(f"max_hops must be positive, but is {max_hops}")
    if valid_edges(edges).count() > LARGE_STATE_ROWS.of(edges.sparkSession):
        return estimate_ball_sizes(valid_edges(edges), max_hops, REACH_LOG_REGISTERS)
    states, totals = zip(*_iter_reach_sketches(edges, max_hops))
    return states[-1], totals


def _iter_reach_sketches(
    edges: DataFrame, max_hops: int
) -> Iterator[tuple[DataFrame, float | None]]:
    """Yield the per-vertex sketches and the sum of their estimates for each hop count."""
    store = IterationStore()
    reversed_edges = materialize(
        valid_edges(edges).selectExpr("dst AS src", "src AS dst").distinct()
    )
    one_hop_pairs = reversed_edges.selectExpr("dst AS id", "src AS member").unionByName(
        vertices(reversed_edges).withColumn("member", F.col("id"))
    )
    sketches = one_hop_pairs.groupBy("id").agg(
        F.hll_sketch_agg("member", REACH_LOG_REGISTERS).alias("sketch")
    )
    with EdgeIndex.of(reversed_edges) as index:
        for _ in range(max_hops):
            estimates = sketches.withColumn("reach", F.hll_sketch_estimate("sketch"))
            state, metrics = store_with_metrics(
                estimates, store, total="sum(double(reach))"
            )
            yield state, metrics["total"]
            current_sketches = state.select("id", "sketch")
            sketches = (
                current_sketches.unionByName(
                    index.follow(current_sketches).selectExpr("dst AS id", "sketch")
                )
                .groupBy("id")
                .agg(F.expr("hll_union_agg(sketch) AS sketch"))
            )
