"""Betweenness centrality from selected sources, using Brandes' accumulation over shortest paths."""

import math
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.operators.graph import min_weight_edges, vertices
from rankroute.operators.multi_source import distances_from, find_predecessor_edges
from rankroute.plans.edge_index import EdgeIndex
from rankroute.plans.scratch import cleanup_scratch, materialize, store_with_metrics
from rankroute.plans.skew import HotKeys
from rankroute.settings import FUSED_ITERATIONS, SHUFFLE_PARTITIONS


@cleanup_scratch
def betweenness(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Count the shortest paths from ``sources (source_id)`` that pass through each vertex.

    Returns ``(id, betweenness)``. Shortest paths minimize total weight, then hop count. Tied paths
    each contribute an equal fraction. Paths are counted but never enumerated, so ties add no cost.
    """
    edges = materialize(min_weight_edges(edges))
    distances = distances_from(edges, sources, with_hops=True)
    path_edges, metrics = store_with_metrics(
        find_predecessor_edges(edges, distances), depth="coalesce(max(hops), 0)"
    )
    depth = metrics["depth"]

    path_counts = _sum_by_level(
        path_edges.selectExpr(
            "source_id", "prev AS src", "id AS dst", "hops - 1 AS level"
        ),
        distances.selectExpr(
            "source_id", "id", "hops AS level", "if(hops = 0, 1D, 0D) AS own"
        ),
        depth,
    )
    # Each target propagates 1 / (its path count) backward along every path. The total a vertex
    # receives, times its own path count, is the sum of the fractions of paths passing through it.
    dependencies = _sum_by_level(
        path_edges.selectExpr(
            "source_id", "id AS src", "prev AS dst", f"{depth} - hops AS level"
        ),
        path_counts.selectExpr(
            "source_id",
            "id",
            f"{depth} - level AS level",
            "1 / (own + received) AS own",
        ),
        depth,
    )
    contributions = dependencies.filter("id != source_id").selectExpr(
        "id", "received / own AS passing"
    )
    return (
        contributions.unionByName(vertices(edges).withColumn("passing", F.lit(0.0)))
        .groupBy("id")
        .agg(F.expr("sum(passing) AS betweenness"))
    )


def _sum_by_level(edges: DataFrame, vertex_values: DataFrame, depth: int) -> DataFrame:
    """Add a ``received`` column by propagating ``own + received`` along all edges, level by level.

    Each edge goes from its ``level`` to the next. Both tables are partitioned into bands of a few
    levels and each query reads one band, so the number of reads per row does not grow with depth.
    """
    spark = edges.sparkSession
    band_size = FUSED_ITERATIONS.of(spark)
    n_bands = max(math.ceil(depth / band_size), 1)
    edges = materialize(
        edges.withColumn("band", F.floor(F.col("level") / band_size)), "band"
    )
    new_columns = {
        "band": F.floor((F.col("level") - 1) / band_size),
        "received": F.lit(0.0),
    }
    vertex_values = materialize(vertex_values.withColumns(new_columns), "band")
    hubs = HotKeys.of(
        edges, ["source_id", "src"], n_bands * SHUFFLE_PARTITIONS.of(spark)
    )
    hubs = replace(hubs.named("source_id", "id"), total_rows=hubs.total_rows // n_bands)
    band_results = [vertex_values.filter("band = -1").drop("band")]
    for band, start_level in enumerate(range(0, depth, band_size)):
        end_level = min(start_level + band_size, depth)
        band_values = vertex_values.filter(f"band = {band}").drop("band")
        state = (
            band_results[-1]
            .filter(f"level = {start_level}")
            .withColumn("turn", F.lit(start_level))
        )
        band_edges = edges.filter(f"band = {band}").drop("level", "band")
        with EdgeIndex.of(band_edges, ["source_id"], hubs=hubs) as index:
            for level in range(start_level, end_level):
                state = _propagate_level(
                    index, state, band_values.filter(f"level = {level + 1}")
                )
            band_results.append(
                materialize(state.drop("turn")).filter(f"level > {start_level}")
            )
    return reduce(DataFrame.unionByName, band_results)


def _propagate_level(
    index: EdgeIndex, state: DataFrame, receivers: DataFrame
) -> DataFrame:
    """Propagate values one level. ``receivers`` are added only now to avoid earlier shuffles."""
    receiver_rows = receivers.selectExpr("*", "level - 1 AS turn", "false AS moved")
    incoming_sum = "sum(if(moved, own + received, 0))"
    return (
        index.spread(state, "level = turn")
        .unionByName(receiver_rows, allowMissingColumns=True)
        .groupBy("source_id", F.expr("if(moved, dst, id) AS id"))
        .agg(
            F.expr("max(level) AS level"),
            F.expr("max(if(moved, NULL, own)) AS own"),
            F.expr(f"max(if(moved, NULL, received)) + {incoming_sum} AS received"),
            F.expr("max(turn) + 1 AS turn"),
        )
    )
