"""Estimate per-road travel times from total trip durations.

A road's travel time is the product of its free-flow time, the global traffic pace and a per-road
factor. The factors solve a ridge regression with one equation per trip and one unknown per road,
which is too large for one machine. It is solved by back-projection: each trip's duration is
compared with the sum over its roads, and each factor is updated by its trips' mean relative error.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.functions.arrays import register_pickle_by_value
from rankroute.learning.travel_time import BLOCKED_WEIGHT, time_slot, median_edge_weight
from rankroute.operators.graph import valid_edges
from rankroute.operators.trips import trip_legs
from rankroute.plans.blocks import Block, BlockGraph
from rankroute.plans.scratch import (
    IterationStore,
    cleanup_scratch,
    materialize,
    store_with_metrics,
)
from rankroute.plans.skew import lookup_join

register_pickle_by_value(__name__)

# Prior strengths, as pseudo-counts of trips. Roads are shrunk toward their free-flow time, and
# time slots toward the global pace.
ROAD_PRIOR_TRIPS = 1.0
SLOT_PRIOR_TRIPS = 5.0
# Each trip's relative error is clipped to this bound to limit the impact of faulty clocks.
MAX_ERROR = 0.5
MIN_FACTOR = 0.1


@cleanup_scratch
def learn_edge_weights(
    edges: DataFrame, steps: DataFrame, trips: DataFrame, tolerance: float = 0.002
) -> DataFrame:
    """Return ``(edge_id, src, dst, weight, learned_weight, n_trips)`` per edge with both endpoints.

    ``learned_weight`` is in whole seconds at a typical time of day and never negative, so it can
    replace ``weight`` in a path search. Trips are assumed to use the fastest of any parallel
    edges. Unknown weights and legs with no matching road are imputed with the median weight.
    Blocked roads stay blocked. Fitting stops when the root mean square change in the road
    factors is below ``tolerance``.
    """
    if not tolerance > 0:
        raise ValueError(f"tolerance must be positive, but is {tolerance}")
    median_weight = median_edge_weight(edges)
    has_travel_time = f"weight >= 0 AND weight < {BLOCKED_WEIGHT}"
    roads = valid_edges(edges, "edge_id", "weight").selectExpr(
        "*",
        f"({has_travel_time}) IS NOT TRUE AS guessed",
        f"double(if({has_travel_time}, weight, {median_weight})) AS free_flow",
    )
    fastest_roads = (
        roads.groupBy("src", "dst")
        .agg(F.expr("min(struct(guessed, free_flow, edge_id)) AS road"))
        .select("src", "dst", "road.edge_id", "road.free_flow")
    )
    legs = lookup_join(
        materialize(trip_legs(steps)), fastest_roads, ["src", "dst"], "left"
    )
    legs = materialize(legs.fillna({"free_flow": float(median_weight)}))
    observed_factors, global_pace = _compute_observed_factors(legs, trips)
    road_usage = materialize(
        lookup_join(legs.filter("edge_id IS NOT NULL"), observed_factors, ["trip_id"])
        .groupBy("trip_id", "edge_id", "observed")
        .agg(F.expr("sum(free_flow / route_time) AS share"))
    )
    return roads.join(
        _fit_road_factors(road_usage, tolerance), "edge_id", "left"
    ).selectExpr(
        "edge_id",
        "src",
        "dst",
        "weight",
        f"if(weight >= {BLOCKED_WEIGHT}, weight,"
        f" bigint(round(free_flow * {global_pace}D * coalesce(factor, 1)))) AS learned_weight",
        "coalesce(n_trips, 0) AS n_trips",
    )


def aggregate_drives_to_trips(drives: DataFrame) -> DataFrame:
    """Aggregate ``drives (drive_id, trip_id, duration_s)`` to the median duration per trip.

    Duplicate uploads and drives without a positive duration are dropped.
    """
    valid_drives = drives.filter("trip_id IS NOT NULL AND duration_s > 0").distinct()
    medians = valid_drives.groupBy("trip_id").agg(
        F.median("duration_s").alias("duration_s")
    )
    return medians.withColumn("started_at", F.lit(None).cast("timestamp"))


def _compute_observed_factors(
    legs: DataFrame, trips: DataFrame
) -> tuple[DataFrame, float]:
    """Return each trip's pace relative to its time slot's baseline, and the global pace."""
    routes = legs.groupBy("trip_id").agg(F.expr("sum(free_flow) AS route_time"))
    trip_paces = materialize(
        trips.filter("duration_s > 0")
        .selectExpr("trip_id", "duration_s", f"{time_slot('started_at')} AS slot")
        .distinct()
        .join(routes.filter("route_time > 0"), "trip_id")
        .selectExpr("trip_id", "slot", "route_time", "duration_s / route_time AS pace")
    )
    global_pace = trip_paces.agg(F.percentile_approx("pace", 0.5)).first()[0] or 1.0
    slot_paces = trip_paces.groupBy("slot").agg(
        F.expr(
            f"(percentile_approx(pace, 0.5) * count(*) + {global_pace * SLOT_PRIOR_TRIPS}D)"
            f" / (count(*) + {SLOT_PRIOR_TRIPS}D) AS usual_pace"
        )
    )
    # Safe to broadcast: one row per time slot, so at most 49 rows.
    joined = trip_paces.join(F.broadcast(slot_paces), "slot")
    return (
        joined.selectExpr("trip_id", "route_time", "pace / usual_pace AS observed"),
        global_pace,
    )


def _fit_road_factors(road_usage: DataFrame, tolerance: float) -> DataFrame:
    """Return ``(edge_id, factor, n_trips)``, fitted from each road's ``share`` of each trip."""
    road_type, trip_type = (
        road_usage.schema[name].dataType for name in ("edge_id", "trip_id")
    )
    # Edges go from roads to trips. A vertex may represent both, with separate values for each.
    id_type = road_type if road_type == trip_type else "string"
    road_id, trip_id = (F.col(name).cast(id_type) for name in ("edge_id", "trip_id"))
    edges = road_usage.select(
        road_id.alias("src"), trip_id.alias("dst"), "share", F.expr("1L AS copies")
    )
    roads = road_usage.groupBy(road_id.alias("id")).agg(F.expr("count(*) AS n_trips"))
    trips = road_usage.groupBy(trip_id.alias("id")).agg(
        F.expr("max(observed) AS observed")
    )
    vertices = roads.unionByName(trips, True).fillna(0, ["n_trips", "observed"])
    store, factors = IterationStore(), None
    with BlockGraph(edges, road_usage.count(), vertices) as graph:
        while True:
            factors, metrics = store_with_metrics(
                graph.exchange(
                    [_predict_trip_factors, _backpropagate_errors, _update_factors],
                    factors,
                ),
                store,
                change="coalesce(sqrt(try_divide(sum(figures[0]), sum(figures[1]))), 0)",
            )
            if metrics["change"] < tolerance:
                break
        fitted = graph.rows(
            lambda block: block.stored
            | {"n_trips": block.columns("n_trips")[0].astype(np.int64)},
            "factor DOUBLE, n_trips LONG",
            factors,
        )
        edge_id = F.col("id").cast(road_type).alias("edge_id")
        return materialize(
            fitted.filter("n_trips > 0").select(edge_id, "factor", "n_trips")
        )


def _get_factors(block: Block) -> np.ndarray:
    return block.stored["factor"] if block.stored else np.ones(block.size)


def _predict_trip_factors(block: Block) -> None:
    block.send_sums(_get_factors(block)[None] - 1, "share")


def _backpropagate_errors(block: Block) -> None:
    errors = block.columns("observed") - 1 - block.received_sums(1, "share")
    block.send_sums(errors.clip(-MAX_ERROR, MAX_ERROR), "copies", forward=False)


def _update_factors(block: Block) -> None:
    previous, (n_trips,) = _get_factors(block), block.columns("n_trips")
    (error_sum,) = block.received_sums(1, "copies", forward=False)
    updated = (n_trips * previous + error_sum + ROAD_PRIOR_TRIPS) / (
        n_trips + ROAD_PRIOR_TRIPS
    )
    factor = np.maximum(updated, MIN_FACTOR)
    block.keep(
        {"factor": factor},
        [np.square(factor - previous).sum(), np.count_nonzero(n_trips)],
    )
