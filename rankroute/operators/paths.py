"""Single-source shortest paths with integer weights of any sign.

Paths are compared by total weight, then edge count, then predecessor id, so results do not depend
on row order. The source has distance 0 and is its own predecessor. A source without out-edges
reaches no vertices, not even itself.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.errors import require_non_negative
from rankroute.functions.numeric import checked_sum
from rankroute.operators.block_search import block_search, should_use_block_search
from rankroute.operators.graph import min_weight_edges, weighted_edges
from rankroute.operators.search import ShortestPathSearch
from rankroute.operators.trees import find_unrooted_vertices
from rankroute.plans.edge_index import EdgeIndex
from rankroute.plans.scratch import IterationStore, materialize, store_with_metrics
from rankroute.plans.skew import lookup_join

STATE_COLUMNS = ("id", "distance", "hops", "prev")
STATE_SCHEMA = "id LONG, distance LONG, hops INT, prev LONG"


def with_initial_distance(vertices: DataFrame, source: int | None) -> DataFrame:
    """Add ``distance``, ``hops`` and ``prev``, which are null except at the ``source``."""
    is_source = F.col("id") == F.lit(source)
    return vertices.withColumns(
        {
            "distance": F.when(is_source, F.lit(0).cast("long")),
            "hops": F.when(is_source, 0),
            "prev": F.when(is_source, F.col("id")),
        }
    )


def init_distances(edges: DataFrame, source: int | None) -> DataFrame:
    """Return the initial state ``(id, distance, hops, prev)`` for vertices with out-edges."""
    return with_initial_distance(
        weighted_edges(edges).selectExpr("src AS id").distinct(), source
    )


def reachable(state: DataFrame) -> DataFrame:
    """Return the rows of ``state`` with a non-null distance."""
    return state.filter("distance IS NOT NULL")


def relax_edges(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Return a candidate ``(id, distance, hops, prev)`` for each out-edge of a reached vertex."""
    src_state = reachable(state).selectExpr("id AS src", "distance", "hops")
    return lookup_join(weighted_edges(edges), src_state, ["src"]).selectExpr(
        "dst AS id",
        f"{checked_sum('distance', 'weight')} AS distance",
        "hops + 1 AS hops",
        "src AS prev",
    )


def relax_with_current_distance(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Run ``relax_edges`` and add each destination's existing distance as ``current``."""
    current = reachable(state).selectExpr("id", "distance AS current")
    dst_ids = weighted_edges(edges).selectExpr("dst AS id")
    return lookup_join(
        relax_edges(edges, state), current, ["id"], "left", counted=dst_ids
    )


def shortest_path_step(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Return the state of the reached vertices after one iteration.

    To run multiple iterations, see ``ShortestPathSearch``.
    """
    return (
        reachable(state)
        .select(*STATE_COLUMNS)
        .unionByName(relax_edges(edges, state))
        .groupBy("id")
        .agg(F.expr("min(struct(distance, hops, prev)) AS best"))
        .select("id", "best.*")
    )


@contextmanager
def _search_from(
    edges: DataFrame, source: int | None
) -> Iterator[tuple[ShortestPathSearch, DataFrame]]:
    with EdgeIndex.of(weighted_edges(edges)) as index:
        search = ShortestPathSearch(index)
        yield search, search.start(index.senders().filter(F.col("id") == F.lit(source)))


def _find_shortest_walks(
    edges: DataFrame,
    source: int | None,
    known_paths: DataFrame | None = None,
    max_iterations: int | None = None,
    only_changes: bool = False,
) -> DataFrame:
    """Search from ``source`` and any ``known_paths`` until convergence.

    With ``only_changes``, known paths that are still optimal are omitted.
    """
    edges = weighted_edges(edges)
    index = EdgeIndex.of(edges)
    search = ShortestPathSearch(index)
    use_blocks = should_use_block_search(edges, index)
    src_ids = (
        edges.selectExpr("src AS id").distinct() if use_blocks else index.senders()
    )
    start = search.start(src_ids.filter(F.col("id") == F.lit(source)))
    start = start if known_paths is None else start.unionByName(known_paths)
    if use_blocks:
        with block_search(edges, index.hubs.total_rows, start, search.ties) as blocks:
            output_filter = (
                "improved OR hops = 0" if only_changes else "distance IS NOT NULL"
            )
            return blocks.run(max_iterations, output_filter)
    with index:
        paths = search.converge(start, max_iterations)
    return (
        paths.join(known_paths, paths.columns, "left_anti") if only_changes else paths
    )


def bounded_path_state(
    edges: DataFrame, source: int | None, max_hops: int
) -> DataFrame:
    """Return ``(id, distance, hops, prev)`` for shortest walks of at most ``max_hops`` edges."""
    require_non_negative("max_hops", max_hops)
    with _search_from(edges, source) as (search, start):
        return search.advance(start, max_hops).state.select(*STATE_COLUMNS)


def bounded_shortest_paths(
    edges: DataFrame, source: int | None, max_hops: int
) -> DataFrame:
    """Return ``(id, distance, prev)`` for shortest walks of at most ``max_hops`` edges.

    Negative cycles are allowed. ``prev`` may itself have improved in the last iteration, so a
    distance can exceed that of ``prev`` plus the weight of the edge between them.
    """
    return bounded_path_state(edges, source, max_hops).drop("hops")


def shortest_path_tree(
    edges: DataFrame, source: int | None, max_iterations: int | None = None
) -> DataFrame:
    """Return ``shortest_paths`` with each path's edge count: ``(id, distance, hops, prev)``."""
    require_non_negative("max_iterations", max_iterations or 0)
    return _find_shortest_walks(edges, source, max_iterations=max_iterations)


def shortest_paths(
    edges: DataFrame, source: int | None, max_iterations: int | None = None
) -> DataFrame:
    """Return ``(id, distance, prev)`` for shortest paths with no hop limit.

    Raises ``NegativeCycleError`` if the source reaches a negative cycle, and
    ``NotConvergedError`` if iteration ``max_iterations`` still improves a distance.
    """
    return shortest_path_tree(edges, source, max_iterations).drop("hops")


def update_shortest_paths(
    edges: DataFrame,
    source: int | None,
    known_paths: DataFrame,
    added_edges: DataFrame | None = None,
    only_changes: bool = False,
) -> DataFrame:
    """Compute the ``shortest_path_tree`` incrementally from ``known_paths`` that still exist.

    If ``known_paths`` was the complete tree before ``added_edges`` were inserted into ``edges``,
    only the source vertices of those edges need to be reactivated. Otherwise, all known vertices
    do. With ``only_changes``, rows already in ``known_paths`` are omitted.
    """
    root = known_paths.filter(F.col("id") == F.lit(source))
    if added_edges is None:
        known_paths = known_paths.withColumn("active", F.lit(True))
    else:
        frontier = added_edges.selectExpr("src AS id", "true AS active").distinct()
        known_paths = known_paths.join(frontier, "id", "left").fillna({"active": False})
    paths = _find_shortest_walks(
        edges, source, known_paths.filter("hops > 0"), only_changes=only_changes
    )
    return (
        paths.join(F.broadcast(root), paths.columns, "left_anti")
        if only_changes
        else paths
    )


def prune_invalidated_paths(edges: DataFrame, tree: DataFrame) -> DataFrame:
    """Return the paths in an older graph's ``tree`` that still exist in ``edges`` at no extra cost.

    If a tree edge was removed or its weight increased, the subtree below it is dropped.
    """
    parents = tree.selectExpr("id AS prev", "distance AS before")
    tree_edges = lookup_join(tree.filter("hops > 0"), parents, ["prev"])
    invalidated = tree_edges.join(
        min_weight_edges(edges),
        F.expr("prev = src AND id = dst AND weight <= distance - before"),
        "left_anti",
    )
    # Making a vertex its own predecessor disconnects its subtree from the root.
    predecessors = tree.join(
        invalidated.selectExpr("id", "id AS loop"), "id", "left"
    ).selectExpr("id", "hops", "coalesce(loop, prev) AS prev")
    return tree.join(
        find_unrooted_vertices(materialize(predecessors)), "id", "left_anti"
    )


def reach_by_round(
    edges: DataFrame, source: int | None, iterations: int | None = None
) -> DataFrame:
    """Return ``(round, reached, improved)`` up to the first iteration with no improvements.

    If ``iterations`` is set, at most that many are reported and negative cycles are allowed.
    """
    require_non_negative("iterations", iterations or 0)
    store, report = IterationStore(), []

    def record_metrics(state: DataFrame) -> DataFrame:
        stored, metrics = store_with_metrics(
            state, store, reached="count(*)", improved="count_if(active)"
        )
        if metrics["reached"]:
            report.append({"round": len(report) + 1, **metrics})
        return stored

    with _search_from(edges, source) as (search, start):
        if iterations is None:
            search.converge(start, store=record_metrics, stride=1)
        elif iterations:
            search.advance(start, iterations, store=record_metrics, stride=1)
    return edges.sparkSession.createDataFrame(
        report, "round INT, reached LONG, improved LONG"
    )


def hop_limit_gap(edges: DataFrame, source: int | None, max_hops: int) -> DataFrame:
    """Compare the distances under each hop limit from 1 to ``max_hops`` with the converged ones.

    Returns ``(max_hops, n_final, n_too_long, n_missing, total_excess)``.
    """
    if max_hops < 1:
        raise ValueError(f"max_hops must be positive, but is {max_hops}")
    with _search_from(edges, source) as (search, start):
        states = search.history(start, max_hops)[1:]
        final_state = search.converge(states[-1])
    improvements = reduce(DataFrame.unionByName, states).filter("active").drop("active")
    min_exprs = ", ".join(
        f"min(if(hops <= {k}, distance, NULL))" for k in range(1, max_hops + 1)
    )
    return (
        improvements.unionByName(final_state)
        .groupBy("id")
        .agg(
            F.expr("min(distance) AS final"), F.expr(f"array({min_exprs}) AS by_limit")
        )
        .selectExpr("final", "posexplode(by_limit) AS (place, limited)")
        .groupBy(F.expr("place + 1 AS max_hops"))
        .agg(
            F.expr("count_if(limited = final) AS n_final"),
            F.expr("count_if(limited > final) AS n_too_long"),
            F.expr("count_if(limited IS NULL) AS n_missing"),
            F.expr("sum(limited - final) AS total_excess"),
        )
    )


def equal_cost_predecessors(edges: DataFrame, tree: DataFrame) -> DataFrame:
    """Return ``(id, distance, prev)`` for every predecessor of ``id`` on a minimum-cost path.

    ``tree`` is a ``shortest_path_tree`` of ``edges``. Self-loops and rows for the tree's single
    source are excluded.
    """
    root = F.broadcast(tree.filter("hops = 0").select("id"))
    return (
        relax_with_current_distance(edges, tree)
        .filter("distance = current AND prev != id")
        .select("id", "distance", "prev")
        .distinct()
        .join(root, "id", "left_anti")
    )
