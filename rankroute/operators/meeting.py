"""Shortest paths between pairs of vertices using bidirectional search.

The forward and backward searches are kept roughly equal in size. If a pair has no path, or only a
very expensive one, the work therefore scales with the smaller search rather than the whole graph.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.operators.graph import with_reversed_edges
from rankroute.plans.edge_index import EdgeIndex
from rankroute.plans.scratch import IterationStore, cleanup_scratch, store_with_metrics
from rankroute.plans.skew import lookup_join

# Pause a direction while the ratio of its reached vertices to the other's exceeds this value.
MAX_IMBALANCE = 4
# Steps between convergence checks. Most targets are nearby, so the first checks run earlier.
STEPS_PER_CHECK = 3


@cleanup_scratch
def bidirectional_search(
    edges: DataFrame,
    requests: DataFrame,
    usable: str = "true",
    with_routes: bool = True,
) -> DataFrame:
    """Return the shortest ``distance`` for the distinct ``requests (origin_id, target_id, ...)``.

    Requests without a path are omitted. Weights must be non-negative. ``usable`` is a SQL
    predicate on a request and an edge. ``with_routes`` adds the ``route``, breaking ties by fewest
    edges, then by lowest ids starting from the target.
    """
    store, results = IterationStore(), []
    with EdgeIndex.of(with_reversed_edges(edges), ["forward"]) as index:
        search = _BidirectionalSearch(index, requests.columns, usable, with_routes)
        state = search.start(requests)
        for steps in chain([1, 2], repeat(STEPS_PER_CHECK)):
            for _ in range(steps):
                state = search.step(state)
            state = store(state.drop("radius"))
            progress, metrics = store_with_metrics(
                search.look(state), n_open="count_if(gap >= 0)"
            )
            results.append(progress.filter("gap < 0 AND best IS NOT NULL"))
            if not metrics["n_open"]:
                break
            state = lookup_join(
                state, search.radii(progress), [*search.keys, "forward"]
            )
    route = ["reverse(best.back) AS route"] if with_routes else []
    return reduce(DataFrame.unionByName, results).selectExpr(
        *search.keys, "best.distance", *route
    )


@dataclass(frozen=True)
class _BidirectionalSearch:
    """Bidirectional search whose state has one row per request, direction and vertex.

    ``back`` holds the row's path in reverse order. A row stays ``active`` until its edges are
    relaxed, which happens only when its distance is within the search ``radius``.
    """

    index: EdgeIndex
    keys: list[str]
    usable: str
    with_routes: bool

    def start(self, requests: DataFrame) -> DataFrame:
        endpoints = requests.selectExpr(
            "*", "stack(2, true, origin_id, false, target_id) AS (forward, id)"
        )
        return endpoints.selectExpr(
            "*",
            "0L AS distance",
            "0 AS hops",
            "array(id) AS back",
            "true AS active",
            "0L radius",
        )

    def step(self, state: DataFrame) -> DataFrame:
        back = (
            "if(forward, array(dst) || back, back || array(dst))"
            if self.with_routes
            else "back"
        )
        candidate = f"""struct(
            if(moved, distance + weight, distance) AS distance,
            hops + int(moved) AS hops,
            if(moved, {back}, back) AS back,
            moved OR (active AND distance > radius) AS active)"""
        search_columns = [*self.keys, "forward", "radius"]
        return (
            self.index.spread(state, "active AND distance <= radius")
            .filter(f"NOT moved OR ({self.usable})")
            .selectExpr(
                *search_columns, "if(moved, dst, id) AS id", f"{candidate} AS walk"
            )
            .repartition(self.index.partitions, "forward", "id")
            .groupBy("forward", "id", *self.keys, "radius")
            .agg(F.expr("min(walk) AS walk"))
            .select(*search_columns, "id", "walk.*")
        )

    def look(self, state: DataFrame) -> DataFrame:
        """Return the ``best`` complete path so far and the remaining ``gap`` for each request.

        Each direction has settled every vertex closer than its minimum active distance. The gap is
        the best distance minus both minimums, and is negative once no path can beat or tie it.
        """
        partial_paths = state.groupBy(*self.keys, "id").agg(
            F.expr(
                "min(struct(distance, hops, back, active)) FILTER (WHERE forward) AS out"
            ),
            F.expr(
                "min(struct(distance, hops, back, active)) FILTER (WHERE NOT forward) AS home"
            ),
        )
        path = """struct(out.distance + home.distance AS distance, out.hops + home.hops AS hops,
            home.back || slice(out.back, 2, size(out.back)) AS back)"""
        gap = f"""CASE WHEN next_out IS NULL OR next_home IS NULL THEN -1
            ELSE coalesce(best.distance, {2**63 - 1}) - next_out - next_home END"""
        return (
            partial_paths.groupBy(*self.keys)
            .agg(
                F.expr(
                    f"min({path}) FILTER (WHERE out IS NOT NULL AND home IS NOT NULL) AS best"
                ),
                F.expr("min(out.distance) FILTER (WHERE out.active) AS next_out"),
                F.expr("min(home.distance) FILTER (WHERE home.active) AS next_home"),
                F.expr(f"count(out) <= {MAX_IMBALANCE} * count(home) AS goes_out"),
                F.expr(f"count(home) <= {MAX_IMBALANCE} * count(out) AS goes_home"),
            )
            .withColumn("gap", F.expr(gap))
        )

    def radii(self, progress: DataFrame) -> DataFrame:
        """Return the next ``radius`` for each direction of every unfinished request.

        The gap is split between the directions that are not paused.
        """
        increment = "if(goes_out AND goes_home, gap DIV 2, gap)"
        return progress.filter("gap >= 0").selectExpr(
            *self.keys,
            f"stack(2, true, if(goes_out, next_out + {increment}, -1),"
            f" false, if(goes_home, next_home + {increment}, -1)) AS (forward, radius)",
        )
