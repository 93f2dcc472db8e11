"""Batch execution of queued runs across many independent graphs, using shared iteration loops.

``edges`` has a ``graph_id`` column. ``runs`` has ``run_id``, ``graph_id``, ``job`` (``rank`` or
``paths``), ``iterations``, and the ``threshold`` or ``source_id`` that the job requires. Duplicate
requests are computed once, and no graph is ever collected into a single task.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.operators.graph import (
    explode_endpoints,
    valid_edges,
    vertices,
    weighted_edges,
)
from rankroute.operators.ranking import RankGraph
from rankroute.operators.search import ShortestPathSearch
from rankroute.operators.trees import find_unrooted_vertices
from rankroute.plans.edge_index import EdgeIndex
from rankroute.plans.scratch import cleanup_scratch, materialize
from rankroute.plans.skew import lookup_join, many_to_many_join

# Negative cycles are expected here, so check for them early.
CYCLE_CHECK_AFTER = 20

_HAS_THRESHOLD = "threshold IS NOT NULL AND NOT isnan(threshold)"


def audit_runs(runs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(run_id, status)``: ``ok``, or the first reason a run is invalid or has no output."""
    endpoints = materialize(
        explode_endpoints(edges, "graph_id", "weight")
        .groupBy("graph_id", F.col("id").alias("source_id"))
        .agg(
            F.expr("bool_or(weight IS NOT NULL) AS is_endpoint"),
            F.expr("bool_or(weight IS NOT NULL AND leaves) AS has_out_edge"),
        )
    )
    graphs = endpoints.groupBy("graph_id").agg(
        F.expr("bool_or(is_endpoint) AS has_weights")
    )
    runs_with_source = lookup_join(runs, endpoints, ["graph_id", "source_id"], "left")
    status_expr = f"""CASE
        WHEN job IS NULL OR job NOT IN ('rank', 'paths') THEN 'bad_job'
        WHEN iterations IS NULL OR iterations < 0 THEN 'bad_iterations'
        WHEN NOT if(job = 'rank', {_HAS_THRESHOLD}, source_id IS NOT NULL) THEN 'missing_argument'
        WHEN has_weights IS NULL OR (job = 'paths' AND NOT has_weights) THEN 'empty_graph'
        WHEN job = 'paths' AND is_endpoint IS NOT TRUE THEN 'unknown_source'
        WHEN job = 'paths' AND NOT has_out_edge THEN 'dangling_source'
        ELSE 'ok' END"""
    enriched_runs = lookup_join(
        runs_with_source, graphs, ["graph_id"], "left", counted=runs
    )
    return enriched_runs.selectExpr("run_id", f"{status_expr} AS status")


@cleanup_scratch
def execute_rank_runs(runs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``(run_id, id, rank)`` rows above each valid ``rank`` run's threshold.

    Each graph is ranked once, up to the maximum iteration count among its runs. Ranks are
    materialized at every requested iteration count.
    """
    requests = runs.filter(f"job = 'rank' AND iterations >= 0 AND {_HAS_THRESHOLD}")
    iteration_limits = materialize(
        requests.groupBy("graph_id").agg(F.expr("max(iterations) AS longest"))
    )
    # This collects at most one row per iteration, regardless of the queue size.
    iteration_counts = sorted(
        row.iterations for row in requests.select("iterations").distinct().collect()
    )
    requested_edges = materialize(
        lookup_join(valid_edges(edges, "graph_id"), iteration_limits, ["graph_id"])
    )
    with RankGraph(requested_edges, ["graph_id", "longest"]) as graph:
        ranks, completed = materialize(graph.uniform()), 0
        snapshots = [ranks.withColumn("iterations", F.lit(0))]
        for target in filter(None, iteration_counts):
            ranks, completed = (
                graph.iterate(ranks.filter(f"longest >= {target}"), target - completed),
                target,
            )
            snapshots.append(ranks.withColumn("iterations", F.lit(target)))
    results = many_to_many_join(
        reduce(DataFrame.unionByName, snapshots),
        requests.select("run_id", "graph_id", "iterations", "threshold"),
        ["graph_id", "iterations"],
    )
    return results.filter("rank > threshold").select("run_id", "id", "rank")


def execute_path_runs(runs: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Execute the valid ``paths`` runs, treating ``iterations = 0`` as unlimited.

    Returns the results ``(run_id, id, distance, prev)`` and the failed runs
    ``(run_id, graph_id, source_id, reason)``. The reason is ``negative_cycle`` if an unlimited run
    reaches one, or ``overflow`` if a shortest distance does not fit in 64 bits. Distances are
    summed as ``DECIMAL(38)``, so an overflow in one run cannot fail the others.
    """
    group_cols = ["graph_id", "source_id", "iterations"]
    requests = runs.filter("job = 'paths' AND iterations >= 0").select(
        "run_id", *group_cols
    )
    with EdgeIndex.for_many_searches(
        weighted_edges(edges, "graph_id"), ["graph_id"]
    ) as index:
        search = ShortestPathSearch(
            index,
            ("source_id", "iterations"),
            within="iterations = 0 OR hops <= iterations",
        )
        zero_distance = "CAST(0 AS DECIMAL(38)) AS distance"
        sources = requests.selectExpr(
            *group_cols, "source_id AS id", zero_distance
        ).distinct()
        state = search.converge(
            search.start(sources.join(index.senders(), ["graph_id", "id"])),
            on_suspicion=lambda state: _mark_unbounded_distances(
                state, group_cols, "iterations = 0"
            ),
            patience=CYCLE_CHECK_AFTER,
        )
    reason_expr = "min(if(distance IS NULL, 'negative_cycle', 'overflow')) AS reason"
    failures = materialize(
        state.filter("try_cast(distance AS LONG) IS NULL")
        .groupBy(*group_cols)
        .agg(F.expr(reason_expr))
    )
    outcomes = materialize(lookup_join(requests, failures, group_cols, "left"))
    paths = state.withColumn("distance", F.col("distance").try_cast("long"))
    results = many_to_many_join(paths, outcomes.filter("reason IS NULL"), group_cols)
    return (
        results.select("run_id", "id", "distance", "prev"),
        outcomes.filter("reason IS NOT NULL").select(
            "run_id", "graph_id", "source_id", "reason"
        ),
    )


@cleanup_scratch
def negative_cycle_vertices(edges: DataFrame) -> DataFrame:
    """Return ``(graph_id, id)`` for the vertices that are on a negative cycle or can reach one.

    Runs one search per graph on the reversed edges, with every vertex as a source. Distances
    converge for all other vertices.
    """
    edges = weighted_edges(edges, "graph_id")
    candidate_graphs = edges.filter("weight < 0").select("graph_id").distinct()
    reversed_edges = materialize(
        lookup_join(edges, candidate_graphs, ["graph_id"]).selectExpr(
            "graph_id", "dst AS src", "src AS dst", "weight"
        )
    )
    with EdgeIndex.of(reversed_edges, ["graph_id"]) as index:
        search = ShortestPathSearch(index)
        state = search.converge(
            search.start(vertices(reversed_edges, "graph_id")),
            on_suspicion=lambda state: _mark_unbounded_distances(state, ["graph_id"]),
            patience=CYCLE_CHECK_AFTER,
        )
    return state.filter("distance IS NULL").select("graph_id", "id")


def _mark_unbounded_distances(
    state: DataFrame, group_cols: list[str], unlimited_filter: str = "true"
) -> DataFrame:
    """Set ``distance`` to null wherever the predecessor chain leads into a negative cycle.

    Null then acts as negative infinity: it sorts before every number and stays null when a weight
    is added. It propagates once to every vertex reachable from the cycle, so the search converges.
    """
    unrooted = find_unrooted_vertices(
        state.filter(unlimited_filter), group_cols
    ).withColumn("marked", F.lit(True))
    return materialize(
        state.join(unrooted, [*group_cols, "id"], "left").selectExpr(
            *group_cols,
            "id",
            "if(marked, NULL, distance) AS distance",
            "if(marked, 0, hops) AS hops",
            "prev",
            "active OR marked IS NOT NULL AS active",
        )
    )
