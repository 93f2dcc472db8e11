"""Operators on shortest-path trees: tables ``(id, hops, prev)`` whose roots have 0 hops.

All operators use pointer jumping. Each vertex points to an ancestor and adopts that ancestor's
pointer in every iteration, so a tree of depth d needs about log2(d) joins. ``group_cols`` lists
the columns that identify each tree.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.plans.scratch import IterationStore, store_with_metrics
from rankroute.plans.skew import lookup_join

_PARENT = "if(hops = 0, NULL, prev) AS ancestor"


def reconstruct_routes(
    tree: DataFrame, group_cols: Sequence[str] = (), vertex_expr: str = "id"
) -> DataFrame:
    """Return ``(*group_cols, id, distance, route)``, where ``route`` runs from the root to ``id``.

    ``vertex_expr`` is the SQL expression that represents each vertex in a route.
    """

    def prepend_ancestor_route(state: DataFrame) -> DataFrame:
        return _with_ancestor(state, group_cols, "route").selectExpr(
            *group_cols,
            "id",
            "distance",
            "above_ancestor AS ancestor",
            "if(above_route IS NULL, route, concat(above_route, route)) AS route",
        )

    initial_state = tree.selectExpr(
        *group_cols, "id", "distance", _PARENT, f"array({vertex_expr}) AS route"
    )
    return _run_pointer_jumping(initial_state, prepend_ancestor_route).drop("ancestor")


def subtree_sizes(tree: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``(*group_cols, id, prev, n_served)``, counting each vertex and its descendants."""

    def add_descendant_counts(state: DataFrame) -> DataFrame:
        # Each vertex has already counted the descendants less than one jump away. Those exactly
        # one jump away point to it and contribute their own counts.
        descendant_counts = (
            state.filter("ancestor IS NOT NULL")
            .groupBy(*group_cols, F.col("ancestor").alias("id"))
            .agg(F.expr("sum(n_served) AS n_deeper"))
        )
        return (
            _with_ancestor(state, group_cols)
            .join(descendant_counts, [*group_cols, "id"], "left")
            .selectExpr(
                *group_cols,
                "id",
                "prev",
                "above_ancestor AS ancestor",
                "n_served + coalesce(n_deeper, 0) AS n_served",
            )
        )

    initial_state = tree.selectExpr(
        *group_cols, "id", "prev", _PARENT, "1L AS n_served"
    )
    return _run_pointer_jumping(initial_state, add_descendant_counts).drop("ancestor")


def find_unrooted_vertices(
    tree: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*group_cols, id)`` for vertices whose predecessors lead to a cycle, not a root."""

    def advance_pointers(state: DataFrame) -> DataFrame:
        unresolved = _with_ancestor(state, group_cols).filter(
            "above_ancestor IS NOT NULL"
        )
        return unresolved.selectExpr(*group_cols, "id", "above_ancestor AS ancestor")

    return _run_pointer_jumping(
        tree.selectExpr(*group_cols, "id", _PARENT), advance_pointers
    ).drop("ancestor")


def _with_ancestor(
    state: DataFrame, group_cols: Sequence[str], *columns: str
) -> DataFrame:
    """Add the pointer and ``columns`` of each row's ancestor, prefixed with ``above_``."""
    ancestors = state.selectExpr(
        *group_cols,
        "id AS ancestor",
        *(f"{name} AS above_{name}" for name in ("ancestor", *columns)),
    )
    joined = lookup_join(
        state.filter("ancestor IS NOT NULL"),
        ancestors,
        [*group_cols, "ancestor"],
        "left",
    )
    return joined.unionByName(
        state.filter("ancestor IS NULL"), allowMissingColumns=True
    )


def _run_pointer_jumping(
    state: DataFrame, step_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step_fn`` until the number of non-null ancestors reaches zero or stops changing."""
    store, prev_active_count = IterationStore(), None
    while True:
        state, metrics = store_with_metrics(
            step_fn(state), store, climbing="count(ancestor)"
        )
        if metrics["climbing"] in (0, prev_active_count):
            return state
        prev_active_count = metrics["climbing"]
