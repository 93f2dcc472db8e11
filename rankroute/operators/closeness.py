"""Closeness centrality for a table of many independent graphs, keyed by ``graph_id``."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.operators.graph import min_weight_edges, degrees, vertices
from rankroute.operators.search import ShortestPathSearch
from rankroute.plans.edge_index import EdgeIndex
from rankroute.plans.scratch import (
    IterationStore,
    cleanup_scratch,
    materialize,
    store_with_metrics,
)
from rankroute.plans.skew import lookup_join
from rankroute.settings import SHUFFLE_PARTITIONS, SMALL_GRAPH_EDGES

# A small graph's sources are split into shards ("shares") of this size, each with a graph replica.
SOURCES_PER_SHARE = 256
# A graph that needs more replicas than this is treated as large, regardless of its edge count.
MAX_SHARES = 16
# Each task batches its sources so that batch size times edge count stays within this limit.
CELLS_AT_A_TIME = 1_000_000
# Large graphs are searched in batches of sources that produce about this many rows per partition.
WAVE_ROWS_PER_PARTITION = 5_000_000

_TOTALS_COLUMNS = ["graph_id", "id", "n_reached", "distance_sum", "eccentricity"]


@cleanup_scratch
def closeness(edges: DataFrame) -> DataFrame:
    """Return ``(graph_id, id, n_reached, distance_sum, eccentricity, closeness)`` per vertex.

    Graphs that pass the size check are searched within individual tasks, which aggregate the
    distances locally. All other graphs use the distributed search, which gives the same result.
    """
    spark = edges.sparkSession
    edges = materialize(min_weight_edges(edges, "graph_id"))
    weight_ranges = edges.groupBy("graph_id").agg(
        F.expr("min(weight) AS lightest"), F.expr("max(weight) AS heaviest")
    )
    small_graph_condition = (
        f"n_edges <= {SMALL_GRAPH_EDGES.of(spark)} AND lightest >= 0"
        f" AND n_vertices <= {SOURCES_PER_SHARE * MAX_SHARES}"
        " AND heaviest * pow(n_vertices, 2) < pow(2, 62)"
    )
    sizes, metrics = store_with_metrics(
        degrees(edges, "graph_id")
        .groupBy("graph_id")
        .agg(F.expr("count(*) AS n_vertices"), F.expr("sum(out_degree) AS n_edges"))
        .join(weight_ranges, "graph_id")
        .withColumn("small", F.expr(small_graph_condition)),
        large_pairs="coalesce(sum(if(small, 0, pow(n_vertices, 2))), 0)",
    )
    shard_counts = sizes.filter("small").selectExpr(
        "graph_id", f"int(ceil(n_vertices / {SOURCES_PER_SHARE})) AS n_shares"
    )
    totals = [_search_in_tasks(lookup_join(edges, shard_counts, ["graph_id"]))]
    if metrics["large_pairs"]:
        large_graphs = lookup_join(
            edges, sizes.filter("NOT small"), ["graph_id"], "left_semi"
        )
        batch_rows = WAVE_ROWS_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark)
        totals += _search_in_batches(
            large_graphs, math.ceil(metrics["large_pairs"] / batch_rows)
        )
    return reduce(DataFrame.unionByName, totals).withColumn(
        "closeness", F.try_divide("n_reached", "distance_sum")
    )


def _search_in_batches(edges: DataFrame, n_batches: int) -> list[DataFrame]:
    sources = materialize(
        vertices(edges, "graph_id").withColumn("source_id", F.col("id"))
    )
    store, totals = IterationStore(), []
    with EdgeIndex.for_many_searches(edges, ["graph_id"]) as index:
        search = ShortestPathSearch(index, keys=("source_id",), ties=())
        for batch in range(n_batches):
            start = search.start(
                sources.filter(f"pmod(xxhash64(id), {n_batches}) = {batch}")
            )
            per_source = search.converge(start, store=store).groupBy(
                "graph_id", F.col("source_id").alias("id")
            )
            batch_totals = per_source.agg(
                F.expr("count(*) - 1 AS n_reached"),
                F.expr("sum(distance) AS distance_sum"),
                F.expr("max(distance) AS eccentricity"),
            )
            totals.append(materialize(batch_totals))
    return totals


def _search_in_tasks(edges: DataFrame) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need to import this package.
    def search_shard(graph: pa.Table) -> pa.Table:
        graph = graph.sort_by("src")
        ids, (src, dst) = np.unique(
            np.stack([graph["src"].to_numpy(), graph["dst"].to_numpy()]),
            return_inverse=True,
        )
        weight = graph["weight"].to_numpy()
        n = len(ids)
        unreached = np.iinfo(np.int64).max
        out_degree = np.bincount(src, minlength=n)
        edge_offsets = np.searchsorted(src, np.arange(n))

        def compute_totals(sources: np.ndarray) -> np.ndarray:
            # Flattened matrix: index i * n + v holds the distance from sources[i] to vertex v.
            distance = np.full(len(sources) * n, unreached)
            frontier = np.arange(len(sources)) * n + sources
            distance[frontier] = 0
            while frontier.size:
                fanout = out_degree[frontier % n]
                sender = np.repeat(frontier, fanout)
                shift = edge_offsets[frontier % n] - (np.cumsum(fanout) - fanout)
                edge = np.arange(sender.size) + np.repeat(shift, fanout)
                receiver = sender - src[edge] + dst[edge]
                candidate = distance[sender] + weight[edge]
                is_better = candidate < distance[receiver]
                np.minimum.at(distance, receiver[is_better], candidate[is_better])
                frontier = np.unique(receiver[is_better])
            reached = (distance != unreached).reshape(-1, n)
            finite = np.where(reached, distance.reshape(-1, n), 0)
            return np.stack(
                [ids[sources], reached.sum(1) - 1, finite.sum(1), finite.max(1)]
            )

        shard = np.arange(graph["share"][0].as_py(), n, graph["n_shares"][0].as_py())
        batch_size = max(CELLS_AT_A_TIME // len(src), 1)
        totals = np.hstack(
            [
                compute_totals(shard[i : i + batch_size])
                for i in range(0, len(shard), batch_size)
            ]
        )
        return pa.table(
            [pa.repeat(graph["graph_id"][0], len(shard)), *totals],
            names=_TOTALS_COLUMNS,
        )

    # Set the partition count explicitly because the input is small but compute-intensive.
    return (
        edges.withColumn("share", F.expr("explode(sequence(0, n_shares - 1))"))
        .repartition(SHUFFLE_PARTITIONS.of(edges.sparkSession), "graph_id", "share")
        .groupBy("graph_id", "share")
        .applyInArrow(
            search_shard, ", ".join(f"{name} LONG" for name in _TOTALS_COLUMNS)
        )
    )
