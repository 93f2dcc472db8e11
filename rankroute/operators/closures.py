"""Replacement paths: how closing a single edge affects the distances between selected places.

One forward and one backward shortest-path tree per place bound the detours around all edges of
all shortest routes at once. A path that avoids leg i must enter the subtree below that leg through
another edge, which gives a lower bound. A path that leaves the route before leg i and rejoins after
it gives an upper bound. The bounds match wherever edges are bidirectional. Only the remaining
closures need a separate search.

Vertices on the shortest routes are called stops. Every other vertex records only the nearest stop
on its path from or to a place. An edge can contribute to a bound only if that stop differs between
its endpoints. Such edges are reduced to the minimum cost per group of stops before being joined
with the pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.operators.graph import weighted_edges
from rankroute.operators.meeting import bidirectional_search
from rankroute.operators.multi_source import (
    join_walks_to_endpoints,
    distances_via_stops,
)
from rankroute.operators.pairs import ENDS
from rankroute.operators.search import ShortestPathSearch
from rankroute.operators.trees import reconstruct_routes
from rankroute.plans.edge_index import EdgeIndex
from rankroute.plans.scratch import cleanup_scratch, materialize, store_with_metrics
from rankroute.plans.skew import lookup_join, many_to_many_join

_PAIR = ["from_id", "to_id"]
_CLOSURE_COLUMNS = [*_PAIR, "closed", "best"]
_UNRESOLVED_CONDITION = "NOT low <=> high"
# A unidirectional search is pruned to the vicinity of the route only when the detour is short.
_SHORT_DETOUR_CONDITION = "((high - best <= best DIV 2) IS TRUE)"


@cleanup_scratch
def find_critical_edges(edges: DataFrame, places: DataFrame) -> DataFrame:
    """Return ``(from_id, to_id, edge_id, distance, closed_distance)`` for ``places (source_id)``.

    There is one row per pair of places and edge whose closure alone increases the distance or
    disconnects the pair, in which case ``closed_distance`` is null. Weights must be non-negative.
    The cost is quadratic in the number of places.
    """
    edges = materialize(weighted_edges(edges, "edge_id").filter("src != dst"))
    routes = _find_shortest_routes(edges, places.select("source_id"))
    stops = materialize(routes.selectExpr("explode(route) AS id").distinct())
    searches = routes.selectExpr(
        "stack(2, true, from_id, false, to_id) AS (forward, source_id)"
    )
    trees = distances_via_stops(edges, searches.distinct(), stops)
    legs = _resolve_leg_edges(edges, routes)
    detour_bounds = _compute_detour_bounds(
        _find_subtree_crossings(edges, trees, stops),
        _find_branch_points(routes, trees, stops),
        legs,
    )
    bounds, metrics = store_with_metrics(
        legs.join(detour_bounds, [*_PAIR, "leg"], "left"),
        n_near=f"count_if({_UNRESOLVED_CONDITION} AND {_SHORT_DETOUR_CONDITION})",
        n_far=f"count_if({_UNRESOLVED_CONDITION} AND NOT {_SHORT_DETOUR_CONDITION})",
    )
    closures = bounds.filter("low <=> high").selectExpr(
        *_CLOSURE_COLUMNS, "high AS distance"
    )
    if metrics["n_near"]:
        short_detours = bounds.filter(
            f"{_UNRESOLVED_CONDITION} AND {_SHORT_DETOUR_CONDITION}"
        )
        closures = closures.unionByName(
            _search_backward(edges, trees.filter("forward"), short_detours)
        )
    if metrics["n_far"]:
        long_detours = bounds.filter(
            f"{_UNRESOLVED_CONDITION} AND NOT {_SHORT_DETOUR_CONDITION}"
        )
        closures = closures.unionByName(_search_bidirectional(edges, long_detours))
    critical_edges = closures.filter("NOT distance <=> best")
    return critical_edges.toDF(*_PAIR, "edge_id", "distance", "closed_distance")


@cleanup_scratch
def _find_shortest_routes(edges: DataFrame, places: DataFrame) -> DataFrame:
    """Return ``(from_id, to_id, best, route)`` by backtracking the trees from the targets only."""
    searches = places.dropna().distinct().withColumn("forward", F.lit(True))
    trees = distances_via_stops(edges, searches).filter("id != source_id")
    targets = trees.join(places.toDF("id"), "id", "left_semi")
    starts = targets.selectExpr(
        "source_id AS from_id", "id AS to_id", "distance AS best", "id"
    )
    parent_edges = trees.selectExpr(
        "source_id AS from_id", "id AS src", "via AS dst", "1L AS weight"
    )
    with EdgeIndex.of(parent_edges, ["from_id"]) as index:
        search = ShortestPathSearch(index, ("to_id", "best"), ties=())
        visited = search.converge(search.start(starts))
    route = F.expr("sort_array(collect_list(struct(distance, id)), false).id AS route")
    return materialize(visited.groupBy(*_PAIR, "best").agg(route))


def _resolve_leg_edges(edges: DataFrame, routes: DataFrame) -> DataFrame:
    """Select the minimum-weight edge between each ``leg``'s endpoints as its ``closed`` edge."""
    closed_edge_id = F.expr("min_by(edge_id, struct(weight, edge_id)) AS closed")
    cheapest_edges = edges.groupBy("src", "dst").agg(closed_edge_id)
    legs = routes.selectExpr(
        "*", "posexplode(slice(route, 2, size(route))) AS (leg, dst)"
    )
    legs = legs.withColumn("src", F.expr("route[leg]")).join(
        cheapest_edges, ["src", "dst"]
    )
    return materialize(legs.select(*_PAIR, "best", "leg", "closed"))


def _find_branch_points(
    routes: DataFrame, trees: DataFrame, stops: DataFrame
) -> DataFrame:
    """Find, per pair, the route index (``place``) where the path to or from each stop branches."""
    stop_trees = trees.join(stops, "id").selectExpr(
        "forward",
        "source_id",
        "id",
        "distance",
        "via AS prev",
        "int(id != source_id) AS hops",
    )
    paths = reconstruct_routes(stop_trees, ["forward", "source_id"]).withColumnRenamed(
        "route", "way"
    )
    endpoints = routes.selectExpr(
        "*", "stack(2, true, from_id, false, to_id) AS (forward, source_id)"
    )
    branch_index = "int(array_position(route, element_at(array_intersect(way, route), -1))) - 1 AS place"
    joined = many_to_many_join(paths, endpoints, ["forward", "source_id"])
    return materialize(joined.selectExpr(*_PAIR, "forward", "id", branch_index))


def _find_subtree_crossings(
    edges: DataFrame, trees: DataFrame, stops: DataFrame
) -> DataFrame:
    """Find, per pair, the minimum ``cost`` of a path through an edge between two stops' subtrees.

    ``tail_stop`` and ``head_stop`` are the last stops on the paths to the edge's endpoints, and
    ``next_stop`` is the first stop on the remaining path to the target. Only edges between stops
    can be closed, so only those keep their id.
    """
    paths_expr = "collect_list(struct(source_id, struct(distance, via)))"
    labels = materialize(
        trees.groupBy("id")
        .agg(
            F.expr(f"map_from_entries({paths_expr} FILTER (WHERE forward)) AS ways"),
            F.expr(
                f"map_from_entries({paths_expr} FILTER (WHERE NOT forward)) AS ways_on"
            ),
        )
        .join(stops.selectExpr("id", "id AS stop"), "id", "left")
    )
    src_labels = labels.selectExpr("id AS src", "ways AS src_ways", "stop AS src_stop")
    labeled_edges = lookup_join(edges, src_labels, ["src"])
    return materialize(
        lookup_join(
            labeled_edges, labels.withColumnRenamed("id", "dst"), ["dst"], counted=edges
        )
        .selectExpr("*", "explode(src_ways) AS (from_id, way)")
        .selectExpr(
            "from_id",
            "if(src_stop = src AND stop = dst, edge_id, NULL) AS edge_id",
            "coalesce(src_stop, way.via) AS tail_stop",
            "coalesce(stop, ways[from_id].via) AS head_stop",
            "way.distance + weight AS before",
            "stop",
            "ways_on",
        )
        .filter("tail_stop != head_stop")
        .selectExpr("*", "explode(ways_on) AS (to_id, way_on)")
        .withColumn("next_stop", F.expr("coalesce(stop, way_on.via)"))
        .groupBy(*_PAIR, "edge_id", "tail_stop", "head_stop", "next_stop")
        .agg(F.expr("min(before + way_on.distance) AS cost"))
    )


def _compute_detour_bounds(
    crossings: DataFrame, branch_points: DataFrame, legs: DataFrame
) -> DataFrame:
    def select_branches(condition: str, stop_col: str, index_col: str) -> DataFrame:
        return branch_points.filter(condition).selectExpr(
            *_PAIR, f"id AS {stop_col}", f"place AS {index_col}"
        )

    return (
        crossings.join(
            select_branches("forward", "tail_stop", "first_leg"), [*_PAIR, "tail_stop"]
        )
        .join(select_branches("forward", "head_stop", "leaves"), [*_PAIR, "head_stop"])
        .join(
            select_branches("NOT forward", "next_stop", "rejoins"),
            [*_PAIR, "next_stop"],
        )
        .filter("first_leg < greatest(leaves, rejoins)")
        .join(
            legs.withColumnRenamed("closed", "edge_id"),
            [*_PAIR, "edge_id"],
            "left_anti",
        )
        .groupBy(*_PAIR, "first_leg", "leaves", "rejoins")
        .agg(F.expr("min(cost) AS cost"))
        .selectExpr(
            "*", "explode(sequence(first_leg, greatest(leaves, rejoins) - 1)) AS leg"
        )
        .groupBy(*_PAIR, "leg")
        .agg(
            F.expr("min(cost) FILTER (WHERE leg < leaves) AS low"),
            F.expr("min(cost) FILTER (WHERE leg < rejoins) AS high"),
        )
    )


def _search_backward(
    edges: DataFrame, forward_trees: DataFrame, closures: DataFrame
) -> DataFrame:
    """Search backward from each target, pruning detours that exceed the upper bound."""
    origins = closures.groupBy("from_id").agg(F.expr("max(high - best) AS spare"))
    distances = forward_trees.selectExpr("source_id AS from_id", "id", "distance")
    origin_distances = distances.join(F.broadcast(origins), "from_id", "left_semi")
    reduced_cost = "src_distance + weight - dst_distance"
    detour_edges = (
        join_walks_to_endpoints(edges, origin_distances, "from_id")
        .join(F.broadcast(origins), "from_id")
        .filter(f"{reduced_cost} <= spare")
        .selectExpr(
            "from_id",
            "edge_id",
            "dst AS src",
            "src AS dst",
            f"{reduced_cost} AS weight",
        )
    )
    condition = "NOT edge_id <=> closed AND distance <= spare"
    starts = closures.selectExpr(
        *_CLOSURE_COLUMNS, "high - best AS spare", "to_id AS id"
    )
    with EdgeIndex.of(materialize(detour_edges), ["from_id"]) as index:
        search = ShortestPathSearch(
            index, (*_CLOSURE_COLUMNS[1:], "spare"), ties=(), within=condition
        )
        results = search.converge(search.start(starts)).filter("id = from_id")
    return results.selectExpr(*_CLOSURE_COLUMNS, "best + distance AS distance")


def _search_bidirectional(edges: DataFrame, closures: DataFrame) -> DataFrame:
    requests = closures.select(*_CLOSURE_COLUMNS).toDF(*ENDS, "closed", "best")
    results = bidirectional_search(
        edges, requests.drop("best"), "NOT edge_id <=> closed", with_routes=False
    )
    return requests.join(results, [*ENDS, "closed"], "left").toDF(
        *_CLOSURE_COLUMNS, "distance"
    )
