"""Shortest paths from a table of ``sources (source_id)``, computed in one loop over the edges.

As in the single-source case, a source without out-edges reaches no vertices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.functions.numeric import checked_sum
from rankroute.operators.block_search import block_search, should_use_block_search
from rankroute.operators.graph import (
    with_reversed_edges,
    valid_edges,
    vertices,
    weighted_edges,
)
from rankroute.operators.search import VectorizedSearch, ShortestPathSearch
from rankroute.plans.edge_index import EdgeIndex
from rankroute.plans.lanes import Lanes
from rankroute.plans.scratch import cleanup_scratch, materialize
from rankroute.plans.skew import lookup_join, many_to_many_join


def filter_sources_with_out_edges(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the distinct rows of ``sources`` whose ``source_id`` has an out-edge."""
    src_ids = weighted_edges(edges).selectExpr("src AS source_id").distinct()
    # The semi-join lets a small sources table filter the edges before the shuffle.
    return sources.distinct().join(
        src_ids.join(sources, "source_id", "left_semi"), "source_id"
    )


@cleanup_scratch
def _search_per_source(
    edges: DataFrame,
    sources: DataFrame,
    ties: tuple[str, ...] = (),
    graph: Sequence[str] = (),
) -> DataFrame:
    """Run a vectorized search for a few sources, otherwise use one row per source and vertex."""
    edges = weighted_edges(edges, *graph, *(["from_stop"] if "via" in ties else []))
    start_vertices = sources.selectExpr("*", "source_id AS id")
    if lanes := Lanes.of(sources, "source_id"):
        with EdgeIndex.of(edges, graph) as index:
            return VectorizedSearch(index, ties=ties, lanes=lanes).run(start_vertices)
    with EdgeIndex.for_many_searches(edges, graph) as index:
        # Counting hops prevents vertices in a zero-weight cycle from using each other as ``via``.
        extra_ties = ("hops",) if ties == ("via",) else ()
        search = ShortestPathSearch(index, ("source_id",), (*extra_ties, *ties))
        return search.converge(search.start(start_vertices)).drop(*extra_ties)


def distances_from(
    edges: DataFrame, sources: DataFrame, with_hops: bool = False
) -> DataFrame:
    """Return ``(source_id, id, distance)`` for each source and every vertex it reaches.

    ``with_hops`` adds ``hops``, the minimum edge count among the shortest paths.
    """
    sources = filter_sources_with_out_edges(edges, sources.select("source_id"))
    return _search_per_source(edges, sources, ("hops",) if with_hops else ())


def join_walks_to_endpoints(
    edges: DataFrame, walks: DataFrame, key: str = "source_id"
) -> DataFrame:
    """Join ``walks (key, id, ...)`` to both endpoints of each edge.

    Returns one row per edge and ``key`` that reaches both endpoints. The other columns of ``walks``
    are added as ``src_<name>`` and ``dst_<name>``. When there are few keys, they are packed into
    vector lanes so that each edge is shuffled once rather than once per key.
    """
    value_columns = [name for name in walks.columns if name not in (key, "id")]
    lanes = Lanes.of(walks, key)
    lookup = materialize(lanes.pack(walks, value_columns)) if lanes else walks

    def rename_for(endpoint: str) -> DataFrame:
        renames = {name: f"{endpoint}_{name}" for name in lookup.columns if name != key}
        return lookup.withColumnsRenamed(renames | {"id": endpoint})

    if not lanes:
        src_joined = materialize(many_to_many_join(edges, rename_for("src"), ["src"]))
        return lookup_join(src_joined, rename_for("dst"), [key, "dst"])
    joined = lookup_join(
        lookup_join(edges, rename_for("src"), ["src"]),
        rename_for("dst"),
        ["dst"],
        counted=edges,
    )
    columns = [
        f"{endpoint}_{name}" for endpoint in ("src", "dst") for name in value_columns
    ]
    return lanes.unpack(joined, columns).filter(f"dst_{value_columns[0]} IS NOT NULL")


def find_predecessor_edges(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Return ``(source_id, id, distance, hops, prev)`` for each edge that ends a shortest path.

    ``distances`` is the result of ``distances_from`` on ``edges``, including hops.
    """
    return (
        join_walks_to_endpoints(weighted_edges(edges), distances)
        .filter("src_distance + weight = dst_distance AND src_hops + 1 = dst_hops")
        .selectExpr(
            "source_id", "dst id", "dst_distance distance", "dst_hops hops", "src prev"
        )
    )


def bidirectional_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(forward, source_id, id, distance)`` in both directions.

    The distance is measured from the source if ``forward`` is true, otherwise to the source.
    """
    edges, sources = weighted_edges(edges), filter_sources_with_out_edges(
        edges, sources.select("source_id")
    )
    index = EdgeIndex.of(edges)
    if should_use_block_search(edges, index) and (
        lanes := Lanes.of(sources, "source_id")
    ):
        start = ShortestPathSearch(index, ties=()).start(
            sources.selectExpr("*", "source_id AS id")
        )
        with block_search(edges, index.hubs.total_rows, start, lanes=lanes) as blocks:
            forward, backward = (
                search.run().select(F.lit(search.forward).alias("forward"), "*")
                for search in (blocks, blocks.backwards())
            )
        return lanes.unpack(forward.unionByName(backward), ["distance"])
    searches = sources.selectExpr("explode(array(true, false)) AS forward", "source_id")
    return _search_per_source(with_reversed_edges(edges), searches, graph=["forward"])


@cleanup_scratch
def distances_via_stops(
    edges: DataFrame, searches: DataFrame, stops: DataFrame | None = None
) -> DataFrame:
    """Return ``(forward, source_id, id, distance, via)`` for ``searches (forward, source_id)``.

    ``via`` is the last stop before ``id`` on a shortest path, or the source if there is none.
    ``stops (id)`` must be distinct. By default, every vertex is a stop.
    """
    directions = F.broadcast(searches.select("forward").distinct())
    edges = with_reversed_edges(weighted_edges(edges)).join(directions, "forward")
    if stops is None:
        flagged_edges = edges.withColumn("from_stop", F.lit(True))
    else:
        stop_flags = stops.selectExpr("id AS src", "true AS from_stop")
        flagged_edges = materialize(lookup_join(edges, stop_flags, ["src"], "left"))
    return _search_per_source(flagged_edges, searches, ("via",), ["forward"])


def round_trip_distances(edges: DataFrame, source: int | None) -> DataFrame:
    """Return ``(id, out_distance, back_distance, round_trip)`` for every vertex.

    Distances are null where no path exists.
    """
    sources = edges.sparkSession.range(1).select(
        F.lit(source).cast("long").alias("source_id")
    )
    reached = bidirectional_distances(edges, sources)
    all_vertices = vertices(weighted_edges(edges)).filter(F.lit(not reached.isEmpty()))
    return (
        reached.unionByName(all_vertices, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.expr("min(distance) FILTER (WHERE forward) AS out_distance"),
            F.expr("min(distance) FILTER (WHERE NOT forward) AS back_distance"),
        )
        .withColumn("round_trip", F.expr(checked_sum("out_distance", "back_distance")))
    )


def service_areas(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(source_id, id, distance, n_sources)`` for vertices within each source's ``budget``.

    ``n_sources`` counts the service areas containing the vertex. Each search stops at its budget,
    so the work scales with the size of the areas and weights must be non-negative.
    """
    budgets = filter_sources_with_out_edges(
        edges, sources.filter("budget >= 0").select("source_id", "budget")
    )
    with EdgeIndex.of(weighted_edges(edges)) as index:
        search = ShortestPathSearch(
            index, ("source_id", "budget"), ties=(), within="distance <= budget"
        )
        areas = search.converge(
            search.start(budgets.selectExpr("*", "source_id AS id"))
        )
    overlap = areas.groupBy("id").agg(F.expr("count(*) AS n_sources"))
    return lookup_join(areas, overlap, ["id"]).select(
        "source_id", "id", "distance", "n_sources"
    )


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each vertex's nearest source as ``(id, source_id, distance)``, null if unreachable.

    Ties are broken by lowest source id. All sources share a single search, so the state has one
    row per vertex regardless of the number of sources.
    """
    edges = weighted_edges(edges)
    index = EdgeIndex.of(edges)
    search = ShortestPathSearch(index, ties=("origin",))
    sources = sources.selectExpr("source_id AS id")
    if should_use_block_search(edges, index):
        src_ids = edges.selectExpr("src AS id").distinct()
        start = search.start(src_ids.join(sources, "id", "left_semi"))
        with block_search(edges, index.hubs.total_rows, start, search.ties) as blocks:
            distances = blocks.run()
    else:
        with index:
            start_vertices = index.senders().join(sources, "id", "left_semi")
            nearest = search.converge(search.start(start_vertices))
        distances = vertices(edges).join(nearest, "id", "left")
    return distances.selectExpr("id", "origin AS source_id", "distance")


def hop_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(id, hops, source_id)`` by running ``nearest_source`` with unit edge weights."""
    nearest = nearest_source(
        valid_edges(edges).selectExpr("*", "1L AS weight"), sources
    )
    return nearest.selectExpr("id", "int(distance) AS hops", "source_id")


def distance_changes(
    old_edges: DataFrame, new_edges: DataFrame, source: int | None
) -> DataFrame:
    """Return ``(id, old_distance, new_distance)`` where the distance from ``source`` changed."""
    versioned_edges = (
        weighted_edges(old_edges)
        .withColumn("is_new", F.lit(False))
        .unionByName(weighted_edges(new_edges).withColumn("is_new", F.lit(True)))
    )
    with EdgeIndex.of(versioned_edges, ["is_new"]) as index:
        search = ShortestPathSearch(index, ties=())
        state = search.converge(
            search.start(index.senders().filter(F.col("id") == F.lit(source)))
        )
    return (
        state.groupBy("id")
        .agg(
            F.expr("min(distance) FILTER (WHERE NOT is_new) AS old_distance"),
            F.expr("min(distance) FILTER (WHERE is_new) AS new_distance"),
        )
        .filter("old_distance IS DISTINCT FROM new_distance")
    )
