"""Recorded routes, given as ``steps (trip_id, step_no, vertex_id)``, priced against a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.operators.graph import min_weight_edges
from rankroute.operators.multi_source import distances_from
from rankroute.operators.pairs import pair_routes
from rankroute.plans.numbering import with_position
from rankroute.plans.scratch import cleanup_scratch, materialize
from rankroute.plans.skew import lookup_join


def trip_legs(steps: DataFrame) -> DataFrame:
    """``(trip_id, leg, src, dst)`` for each two successive distinct steps, whatever their gap."""
    return _legs_with_start(steps).filter("leg >= 0")


def _legs_with_start(steps: DataFrame) -> DataFrame:
    """``trip_legs``, and for each trip a leg -1 without ``src`` that leads to its first step."""
    numbered = with_position(
        steps.select("trip_id", "step_no", "vertex_id"),
        ["step_no"],
        ["trip_id"],
        distinct=True,
    )
    # A step starts one leg and ends the one before. Unlike lead(), this can split a long trip.
    return (
        numbered.selectExpr(
            "trip_id",
            "vertex_id",
            "stack(2, position, true, position - 1, false) AS (leg, starts)",
        )
        .groupBy("trip_id", "leg")
        .agg(
            F.expr("max(vertex_id) FILTER (WHERE starts) AS src"),
            F.expr("max(vertex_id) FILTER (WHERE NOT starts) AS dst"),
            F.expr("bool_or(NOT starts) AS arrives"),
        )
        .filter("arrives")
        .drop("arrives")
    )


def weighted_legs(edges: DataFrame, steps: DataFrame) -> DataFrame:
    """``trip_legs`` with the ``weight`` of their cheapest edge. A broken leg has none."""
    return lookup_join(
        materialize(trip_legs(steps)), min_weight_edges(edges), ["src", "dst"], "left"
    )


def route_totals(edges: DataFrame, steps: DataFrame) -> DataFrame:
    """``(trip_id, first_id, last_id, n_legs, n_broken, known_cost)`` of each trip with a leg."""
    return (
        weighted_legs(edges, steps)
        .groupBy("trip_id")
        .agg(
            F.expr("min_by(src, leg) AS first_id"),
            F.expr("max_by(dst, leg) AS last_id"),
            F.expr("count(*) AS n_legs"),
            F.expr("count_if(weight IS NULL) AS n_broken"),
            F.expr("coalesce(sum(weight), 0) AS known_cost"),
        )
    )


def route_costs(edges: DataFrame, steps: DataFrame, trips: DataFrame) -> DataFrame:
    """``(trip_id, n_legs, n_broken, cost)`` for each trip. Only whole routes have a cost."""
    return (
        trips.select("trip_id")
        .distinct()
        .join(route_totals(edges, steps), "trip_id", "left")
        .selectExpr(
            "trip_id",
            "coalesce(n_legs, 0) AS n_legs",
            "coalesce(n_broken, 0) AS n_broken",
            "if(n_broken = 0, known_cost, NULL) AS cost",
        )
    )


@cleanup_scratch
def detours(edges: DataFrame, steps: DataFrame, sources: DataFrame) -> DataFrame:
    """``(trip_id, cost, distance, detour)`` of the whole routes that start at a source."""
    driven = materialize(
        route_totals(edges, steps)
        .filter("n_broken = 0")
        .selectExpr(
            "trip_id", "first_id AS source_id", "last_id AS id", "known_cost AS cost"
        )
    )
    compared = lookup_join(driven, distances_from(edges, sources), ["source_id", "id"])
    return compared.selectExpr(
        "trip_id", "cost", "distance", "cost - distance AS detour"
    )


@cleanup_scratch
def repair_routes(edges: DataFrame, steps: DataFrame) -> DataFrame:
    """``(trip_id, position, vertex_id, kind)``: the routes with their lost stretches filled in.

    A gap is two successive, different vertices without an edge between them. It gets the inner
    vertices of its best walk as ``filled``; without a walk, its end is marked ``after_gap``. All
    else is ``recorded``, except that steps without a vertex are dropped. Each distinct gap is
    searched once, however many trips have it.
    """
    arrivals = materialize(_legs_with_start(steps.filter("vertex_id IS NOT NULL")))
    legs = materialize(
        lookup_join(
            arrivals, min_weight_edges(edges), ["src", "dst"], "left"
        ).withColumn("is_gap", F.expr("weight IS NULL AND (src != dst) IS TRUE"))
    )
    gaps = legs.filter("is_gap").selectExpr("src AS origin_id", "dst AS target_id")
    walks = pair_routes(edges, gaps).selectExpr(
        "origin_id AS src", "target_id AS dst", "slice(route, 2, size(route)) AS stops"
    )
    kind = """CASE WHEN vertex_id != dst THEN 'filled'
        WHEN is_gap AND stops IS NULL THEN 'after_gap' ELSE 'recorded' END AS kind"""
    stops = materialize(
        lookup_join(legs, walks, ["src", "dst"], "left")
        .selectExpr(
            "*", "posexplode(coalesce(stops, array(dst))) AS (place, vertex_id)"
        )
        .selectExpr("trip_id", "leg", "place", "vertex_id", kind)
    )
    numbered = with_position(stops, ["leg", "place"], ["trip_id"])
    return numbered.select("trip_id", "position", "vertex_id", "kind")
