"""Synchronous Bellman-Ford relaxation, used for all distance computations in the library."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.errors import NegativeCycleError, NotConvergedError
from rankroute.operators.trees import find_unrooted_vertices
from rankroute.plans.edge_index import EdgeIndex
from rankroute.plans.lanes import Lanes
from rankroute.plans.scratch import (
    IterationStore,
    Store,
    materialize,
    store_with_metrics,
)
from rankroute.settings import FUSED_ITERATIONS, LARGE_STATE_ROWS

logger = logging.getLogger(__name__)

# State column updates for extending a path by one edge. Other columns pass through unchanged.
_RELAXATION_EXPRS = {
    "id": "dst",
    "distance": "distance + weight",
    "hops": "hops + 1",
    "prev": "id",
    "via": "if(from_stop, id, via)",
}
# Initial state column values for the zero-length path at a source.
_INITIAL_STATE_EXPRS = {
    "distance": "0L",
    "hops": "0",
    "prev": "id",
    "origin": "id",
    "via": "id",
}

# Number of iterations before the first negative-cycle check.
CONVERGENCE_PATIENCE = 40
# A state counts as mostly settled when at most this fraction of its rows is active.
SETTLED_ACTIVE_FRACTION = 0.1


@dataclass(frozen=True)
class SearchProgress:
    """A checkpointed state, its row count, and the number of rows the last iteration improved."""

    state: DataFrame
    reached: int = 0
    improved: int = 0


class RelaxationLoop(ABC):
    """Base class for the convergence loop, independent of the state representation."""

    def converge(
        self,
        state: DataFrame,
        max_iterations: int | None = None,
        store: Store | None = None,
        stride: int | None = None,
        on_suspicion: Callable[[DataFrame], DataFrame] | None = None,
        patience: int = CONVERGENCE_PATIENCE,
    ) -> DataFrame:
        """Iterate until no path improves. Unconverged distances are never returned.

        The state is checked for negative cycles after ``patience`` iterations, and again each time
        the iteration count doubles. A detected cycle raises ``NegativeCycleError``. If provided,
        the ``on_suspicion`` callback replaces this check and returns the state to continue from.
        Reaching ``max_iterations`` raises ``NotConvergedError``.
        """
        store = store or IterationStore()
        progress = SearchProgress(state)
        completed = 0
        stride = stride or FUSED_ITERATIONS.of(state.sparkSession)
        while True:
            steps = (
                stride
                if max_iterations is None
                else min(stride, max_iterations - completed)
            )
            progress = self._run_fused(progress, steps, store)
            completed = completed + steps
            if not progress.improved:
                return progress.state.drop("active")
            if cycle_check_due := completed >= patience:
                patience = 2 * completed
            if on_suspicion is None:
                if completed >= progress.reached or (
                    cycle_check_due and self._has_cycle(progress.state)
                ):
                    raise NegativeCycleError(
                        "the source reaches a cycle of negative weight"
                    )
            elif cycle_check_due:
                progress = replace(progress, state=on_suspicion(progress.state))
            if completed == max_iterations:
                raise NotConvergedError(
                    f"distances still improve after {completed} iterations"
                )

    @abstractmethod
    def _run_fused(
        self, progress: SearchProgress, steps: int, store: Store
    ) -> SearchProgress:
        """Run ``steps`` iterations as one query."""

    @abstractmethod
    def _has_cycle(self, state: DataFrame) -> bool:
        """Return whether ``state`` proves that the search has reached a negative cycle."""


@dataclass(frozen=True)
class ShortestPathSearch(RelaxationLoop):
    """One or more shortest-path searches over an indexed graph.

    The state has one row per search and reached vertex: the ``group`` columns, ``id``,
    ``distance``, the ``ties`` columns and ``active``. After k iterations it holds the shortest
    paths of at most k edges. Edges are relaxed only from active rows, those that just improved.

    Attributes:
        keys: columns that distinguish searches on the same graph.
        ties: tie-breaker columns for equal-cost paths, in priority order. ``hops`` is the
            number of edges, ``prev`` the predecessor and ``origin`` the source vertex.
            With ``hops`` before ``prev``, predecessors form a tree even with zero-weight cycles.
            ``via`` is the last vertex that the path left by an edge marked ``from_stop``.
        within: a SQL predicate that paths must satisfy, such as a cost limit. It may reference
            columns of the edge just traversed, which are null if the path was not extended.
    """

    index: EdgeIndex
    keys: tuple[str, ...] = ()
    ties: tuple[str, ...] = ("hops", "prev")
    within: str | None = None

    @property
    def group(self) -> list[str]:
        return [*self.index.graph, *self.keys]

    def start(self, sources: DataFrame) -> DataFrame:
        """Build the initial state from ``sources (*group, id)``, keeping existing state columns."""
        missing_cols = [
            name for name in ("distance", *self.ties) if name not in sources.columns
        ]
        default_exprs = (
            f"{_INITIAL_STATE_EXPRS[name]} AS {name}" for name in missing_cols
        )
        return sources.selectExpr("*", *default_exprs, "true AS active")

    def step(self, state: DataFrame) -> DataFrame:
        """Run one iteration, keeping the best of each vertex's current and candidate paths."""
        candidate_exprs = (
            f"if(moved, {_RELAXATION_EXPRS.get(name, name)}, {name}) AS {name}"
            for name in ("id", "distance", *self.ties)
        )
        candidates = self.index.spread(state, "active").selectExpr(
            *self.group, *candidate_exprs, "moved"
        )
        if self.within:
            candidates = candidates.filter(self.within)
        per_vertex = candidates.groupBy(*self.group, "id")
        if not self.ties:
            # min over longs uses hash aggregation, whereas min over a struct requires a sort.
            return per_vertex.agg(
                F.expr("min(distance) AS distance"),
                F.expr(f"{_distance_improved_sql('distance')} AS active"),
            )
        best_path_expr = (
            f"min(struct(distance, {', '.join(self.ties)}, moved AS active)) AS best"
        )
        return per_vertex.agg(F.expr(best_path_expr)).select(
            *self.group, "id", "best.*"
        )

    def advance(
        self,
        state: DataFrame,
        iterations: int,
        store: Store | None = None,
        stride: int | None = None,
    ) -> SearchProgress:
        """Run ``iterations`` steps or until convergence, checkpointing every ``stride`` steps."""
        store = store or IterationStore()
        stride = stride or FUSED_ITERATIONS.of(state.sparkSession)
        progress = SearchProgress(state)
        while True:
            steps = min(stride, iterations)
            progress = self._run_fused(progress, steps, store)
            iterations = iterations - steps
            if not iterations or not progress.improved:
                return progress

    def history(self, state: DataFrame, iterations: int) -> list[DataFrame]:
        """Like ``advance``, but return the initial ``state`` and a snapshot after every step."""
        snapshots = [state]

        def store_snapshot(next_state: DataFrame) -> DataFrame:
            snapshots.append(materialize(next_state))
            return snapshots[-1]

        self.advance(state, iterations, store_snapshot, stride=1)
        return snapshots

    def _run_fused(
        self, progress: SearchProgress, steps: int, store: Store
    ) -> SearchProgress:
        """Run ``steps`` iterations as one query."""
        if steps > 1 and self._is_mostly_settled(progress):
            return self._run_on_changes(progress.state, steps, store)
        state = progress.state
        for _ in range(steps):
            state = self.step(state)
        return _checkpoint_state(state, store)

    def _is_mostly_settled(self, progress: SearchProgress) -> bool:
        is_large = progress.reached >= LARGE_STATE_ROWS.of(progress.state.sparkSession)
        return (
            is_large and progress.improved <= progress.reached * SETTLED_ACTIVE_FRACTION
        )

    def _run_on_changes(
        self, state: DataFrame, steps: int, store: Store
    ) -> SearchProgress:
        """Iterate on changed rows only. The rest are shuffled once and then read from cache."""
        join_keys = [*self.group, "id"]
        value_cols = ["distance", *self.ties]
        base_state = (
            state.drop("active")
            .repartition(*join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        path_struct = f"struct({', '.join(value_cols)})"
        base_paths = base_state.selectExpr(
            *join_keys, f"{path_struct} AS to_beat"
        ).hint("merge")
        try:
            changed = state.filter("active")
            for _ in range(steps):
                joined = self.step(changed).join(base_paths, join_keys, "left")
                changed = joined.filter(
                    f"to_beat IS NULL OR {path_struct} < to_beat"
                ).drop("to_beat")
            updates = changed.selectExpr(
                *join_keys, f"{path_struct} AS winner", "active"
            )
            merged = base_paths.join(updates, join_keys, "full").selectExpr(
                *join_keys,
                "coalesce(winner, to_beat) AS winner",
                "active IS TRUE AS active",
            )
            return _checkpoint_state(
                merged.select(*join_keys, "winner.*", "active"), store
            )
        finally:
            base_state.unpersist()

    def _has_cycle(self, state: DataFrame) -> bool:
        """Check for a predecessor cycle, which reveals a negative cycle well before |V| steps."""
        if self.index.rows.filter("weight < 0").isEmpty():
            return False
        if "prev" in self.ties:
            return not find_unrooted_vertices(state, self.group).isEmpty()
        # Search from the active vertices with predecessor tracking. This raises on a negative cycle.
        cycle_search = ShortestPathSearch(self.index)
        cycle_search.converge(
            cycle_search.start(
                state.filter("active").select(*cycle_search.group, "id").distinct()
            )
        )
        return False


@dataclass(frozen=True, kw_only=True)
class VectorizedSearch(ShortestPathSearch):
    """Vectorized searches from a few sources, with one row per vertex and one lane per source.

    ``ties`` may contain ``hops`` and ``via``; ``via`` comes from an arbitrary shortest path.
    ``fresh`` is a bitmask of the lanes that just improved. Edges are relaxed only for those lanes.
    """

    lanes: Lanes

    def run(self, sources: DataFrame) -> DataFrame:
        """Converge from ``sources (*graph, key, id)`` and return one row per search and vertex."""
        value_cols = ["distance", *self.ties]
        packed = self.lanes.pack(self.start(sources), value_cols)
        final_state = self.converge(
            packed.selectExpr("*", "-1 AS fresh", "0 AS iteration")
        )
        return self.lanes.unpack(final_state.drop("fresh", "iteration"), value_cols)

    def step(self, state: DataFrame) -> DataFrame:
        candidate_exprs = []
        agg_exprs = []
        improved_exprs = []
        for lane, distance_col in enumerate(self.lanes.columns("distance")):
            relaxed_distance = (
                f"if(getbit(fresh, {lane}) = 1, {distance_col} + weight, NULL)"
            )
            candidate_exprs.append(
                f"if(moved, {relaxed_distance}, {distance_col}) AS {distance_col}"
            )
            agg_exprs.append(f"min({distance_col}) AS {distance_col}")
            improved_exprs.append(_distance_improved_sql(distance_col))
            for tie_breaker in self.ties:
                tie_col = self.lanes.columns(tie_breaker)[lane]
                if tie_breaker == "hops":
                    # An improving path in iteration k has k edges, or it would have been found earlier.
                    message_expr = "NULL"
                    best_expr = "max(iteration) + 1"
                else:
                    message_expr = f"if(from_stop, id, {tie_col})"
                    best_expr = f"min_by({tie_col}, {distance_col})"
                candidate_exprs.append(
                    f"if(moved, {message_expr}, {tie_col}) AS {tie_col}"
                )
                current_expr = f"max(if(moved, NULL, {tie_col}))"
                agg_exprs.append(
                    f"if({improved_exprs[-1]}, {best_expr}, {current_expr}) AS {tie_col}"
                )
        agg_exprs += [
            f"{_bitmask_sql(improved_exprs)} AS fresh",
            "max(iteration) + 1 AS iteration",
        ]
        return (
            self.index.spread(state, "active")
            .selectExpr(
                *self.group,
                "if(moved, dst, id) AS id",
                *candidate_exprs,
                "moved",
                "iteration",
            )
            .groupBy(*self.group, "id")
            .agg(*map(F.expr, agg_exprs))
            .withColumn("active", F.expr("fresh != 0"))
        )

    def _is_mostly_settled(self, progress: SearchProgress) -> bool:
        """Treat any large state as settled, since most lanes are unchanged even in active rows."""
        n_paths = progress.reached * len(self.lanes.values)
        return n_paths >= LARGE_STATE_ROWS.of(progress.state.sparkSession)

    def _run_on_changes(
        self, state: DataFrame, steps: int, store: Store
    ) -> SearchProgress:
        """Iterate on changed lanes only, masking the others with nulls."""
        join_keys = [*self.group, "id"]
        distance_cols = self.lanes.columns("distance")
        lane_cols = [
            (lane, column)
            for name in ("distance", *self.ties)
            for lane, column in enumerate(self.lanes.columns(name))
        ]

        def apply_lane_mask(df: DataFrame, mask_col: str) -> DataFrame:
            value_exprs = (
                f"if(getbit({mask_col}, {lane}) = 1, {name}, NULL) AS {name}"
                for lane, name in lane_cols
            )
            flag_exprs = (
                f"fresh & {mask_col} AS fresh",
                f"(fresh & {mask_col}) != 0 AS active",
            )
            return df.filter(f"{mask_col} != 0").selectExpr(
                *join_keys, *value_exprs, *flag_exprs, "iteration"
            )

        base_state = state.selectExpr(
            *join_keys, *(f"{name} AS old_{name}" for _, name in lane_cols)
        )
        base_state = (
            base_state.repartition(*join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        improved_mask = _bitmask_sql(
            [
                f"coalesce({name} < old_{name}, {name} IS NOT NULL)"
                for name in distance_cols
            ]
        )
        try:
            changed = apply_lane_mask(state, "fresh")
            for _ in range(steps - 1):
                joined = self.step(changed).join(
                    base_state.hint("merge"), join_keys, "left"
                )
                changed = apply_lane_mask(
                    joined.withColumn("wins", F.expr(improved_mask)), "wins"
                )
            joined = self.step(changed).join(
                base_state.hint("merge"), join_keys, "full"
            )
            merged = joined.withColumn("wins", F.expr(improved_mask)).selectExpr(
                *join_keys,
                *(
                    f"if(getbit(wins, {lane}) = 1, {name}, old_{name}) {name}"
                    for lane, name in lane_cols
                ),
                "coalesce(fresh & wins, 0) AS fresh",
                "iteration",
            )
            return _checkpoint_state(
                merged.withColumn("active", F.expr("fresh != 0")), store
            )
        finally:
            base_state.unpersist()


def _bitmask_sql(conditions: list[str]) -> str:
    """Build a SQL expression for an integer bitmask with one bit per condition."""
    return " | ".join(
        f"if({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )


def _checkpoint_state(state: DataFrame, store: Store) -> SearchProgress:
    stored_state, metrics = store_with_metrics(
        state, store, reached="count(*)", improved="count_if(active)"
    )
    logger.info("%(reached)d vertices reached, %(improved)d just improved", metrics)
    return SearchProgress(stored_state, **metrics)


def _distance_improved_sql(distance_col: str) -> str:
    """Build a SQL aggregate that is true if a candidate improves the vertex's current distance."""
    return (
        f"(min({distance_col}) IS DISTINCT FROM min(if(moved, NULL, {distance_col})))"
    )
