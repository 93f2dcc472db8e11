"""Incremental repair of a stored shortest-path tree after a small number of edge changes.

Only the subtrees below removed edges and the vertices whose paths improve are visited. Their rows
are looked up with pushed-down predicates, so neither the edges nor the tree are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankroute.functions.numeric import checked_sum
from rankroute.operators.paths import STATE_COLUMNS
from rankroute.operators.search import CONVERGENCE_PATIENCE
from rankroute.plans.scratch import materialize, store_with_metrics

# Lookups are only worthwhile up to this fraction of the vertices, capped at this number of ids.
MAX_LOOKUP_FRACTION = 0.01
MAX_LOOKUP_IDS = 10_000

# Returns the rows of a stored table that match a predicate.
Lookup = Callable[[Column], DataFrame]


class _RepairLimitExceeded(Exception):
    """Raised when a change affects so much of the graph that a full recomputation is cheaper."""


def repair_tree(
    lookup_edges: Lookup,
    lookup_tree: Lookup,
    source: int | None,
    n_vertices: int,
    added: DataFrame,
    removed: DataFrame,
) -> DataFrame | None:
    """Return the changed rows of the tree, with nulls for vertices that became unreachable.

    ``lookup_edges`` reads the graph with ``added`` and ``removed`` already applied. Returns None
    if the repair exceeds the lookup or iteration limit, or if the source may have lost its last
    out-edge or gained its first.
    """
    edges_to_check = (
        removed.union(added)
        if lookup_tree(F.col("id") == F.lit(source)).isEmpty()
        else removed
    )
    if not edges_to_check.filter(F.col("src") == F.lit(source)).isEmpty():
        return None
    max_ids = min(int(n_vertices * MAX_LOOKUP_FRACTION), MAX_LOOKUP_IDS)
    try:
        return _TreeRepair(lookup_edges, lookup_tree, max_ids).run(added, removed)
    except _RepairLimitExceeded:
        return None


@dataclass(frozen=True)
class _TreeRepair:
    edges: Lookup
    tree: Lookup
    limit: int

    def run(self, added: DataFrame, removed: DataFrame) -> DataFrame:
        has_added_edge = self._among("id", added.select("src"))
        updates = self._cut_off(removed)
        incoming_edges = self.edges(self._among("dst", updates.select("id")))
        src_rows = self.tree(
            has_added_edge | self._among("id", incoming_edges.select("src"))
        )
        frontier = src_rows.join(updates, "id", "left_anti")
        edges_to_relax = added.unionByName(incoming_edges)
        for _ in range(CONVERGENCE_PATIENCE):
            frontier, metrics = store_with_metrics(
                self._improved_by(frontier, edges_to_relax, updates), n="count(*)"
            )
            if not metrics["n"]:
                return updates
            updates = materialize(
                updates.join(frontier, "id", "left_anti").unionByName(frontier)
            )
            edges_to_relax = self.edges(self._among("src", frontier.select("id")))
        raise _RepairLimitExceeded

    def _cut_off(self, removed: DataFrame) -> DataFrame:
        """Return a row with null state for each vertex whose stored path uses a ``removed`` edge."""
        dst_rows = self.tree(self._among("id", removed.select("dst")))
        children = dst_rows.join(
            removed, F.expr("id = dst AND prev = src"), "left_semi"
        )
        levels = []
        for _ in range(CONVERGENCE_PATIENCE):
            level, metrics = store_with_metrics(children.select("id"), n="count(*)")
            levels.append(level)
            if not metrics["n"]:
                invalidated_ids = reduce(DataFrame.union, levels).distinct()
                return materialize(
                    dst_rows.limit(0).unionByName(
                        invalidated_ids, allowMissingColumns=True
                    )
                )
            children = self.tree(self._among("prev", level))
        raise _RepairLimitExceeded

    def _improved_by(
        self, frontier: DataFrame, edges_to_relax: DataFrame, updates: DataFrame
    ) -> DataFrame:
        """Relax edges from ``frontier`` (bounded by the lookup limit) and return improved paths."""
        path_fields = f"{checked_sum('distance', 'weight')} AS distance, hops + 1 AS hops, id AS prev"
        candidates = materialize(
            edges_to_relax.join(F.broadcast(frontier), F.expr("src = id"))
            .groupBy(F.col("dst").alias("id"))
            .agg(F.expr(f"min(struct({path_fields})) AS offer"))
        )
        stored_paths = self.tree(self._among("id", candidates.select("id")))
        current_paths = stored_paths.join(updates, "id", "left_anti").unionByName(
            updates
        )
        return (
            candidates.join(current_paths, "id", "left")
            .filter(
                f"distance IS NULL OR offer < struct({', '.join(STATE_COLUMNS[1:])})"
            )
            .select("id", "offer.*")
        )

    def _among(self, column: str, ids: DataFrame) -> Column:
        id_rows = ids.dropna().distinct().take(self.limit + 1)
        if len(id_rows) > self.limit:
            raise _RepairLimitExceeded
        in_list = ", ".join(f"{vertex_id}L" for (vertex_id,) in id_rows)
        return F.expr(f"{column} IN ({in_list})" if id_rows else "false")
