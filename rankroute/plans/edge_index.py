"""Edge layout for iterative algorithms: shuffled and sorted once, then reused read-only."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankroute.plans.overrides import override_conf
from rankroute.plans.scratch import materialize
from rankroute.plans.skew import HotKeys
from rankroute.settings import LARGE_STATE_ROWS, SHUFFLE_PARTITIONS

# Small tasks pay off while cores are idle; partitions beyond the core count need more edges.
# No partition should hold more edges than a task can sort with minimal spill.
MIN_EDGES_PER_CORE = 20_000
MIN_EDGES_PER_PARTITION = 50_000
MAX_PARTITION_EDGES = 10_000_000
MAX_PARTITIONS = 100_000

LOOP_SETTINGS = {
    # Weight sums must fail on 64-bit overflow instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    # All iterations generate the same code, so with a fixed class name it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Inferred filters prune nothing in a loop and prevent shuffle reuse across iterations.
    "spark.sql.constraintPropagation.enabled": "false",
    # Materialized state no longer needs its shuffle files, which otherwise remain until driver GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class EdgeIndex:
    """Edges partitioned and sorted by source, with the out-edges of hubs salted into slices.

    Use it as a context manager to keep the edges cached. Joining a vertex state to it shuffles
    only the state. The cache keeps its lineage, so a lost partition is recomputed. Joins are
    sort-merge joins, which spill under memory pressure.

    Inside the context, the session's shuffle partitions match those of the edges. Since these are
    already fixed and balanced, adaptive execution is disabled: it would only replan the remaining
    iterations after every stage. The session's settings are restored on exit.

    ``graph`` lists the columns that identify independent graphs within one table. ``partitions``
    is None for the uncached layout of ``for_many_searches``.

    Rows may hold blocks of ``neighbors`` instead of single edges. These stay packed in the
    shuffle, the sort and the cache, and are unpacked only for the vertices that use them.
    """

    rows: DataFrame
    graph: tuple[str, ...]
    hubs: HotKeys
    partitions: int | None
    _exits: ExitStack = field(default_factory=ExitStack, init=False)

    @classmethod
    def of(
        cls,
        edges: DataFrame,
        graph: Sequence[str] = (),
        out_degrees: DataFrame | None = None,
        hubs: HotKeys | None = None,
    ) -> EdgeIndex:
        """Index ``edges``. Pass ``out_degrees`` or ``hubs`` to skip the hub detection scan."""
        keys, spark = [*graph, "id"], edges.sparkSession
        edges = edges.withColumnRenamed("src", "id")
        if out_degrees is None:
            find_hubs = partial(HotKeys.of, edges, keys)
        else:
            counts = out_degrees.selectExpr(*keys, "out_degree AS n_rows")
            find_hubs = partial(HotKeys.from_counts, counts, keys)
        hubs = find_hubs() if hubs is None else hubs
        n_partitions = _choose_num_partitions(spark, hubs.total_rows)
        if n_partitions > SHUFFLE_PARTITIONS.of(spark):
            hubs = find_hubs(n_partitions)
        aliases = _edge_column_aliases(hubs)
        indexed_edges = (
            hubs.scatter(edges)
            .withColumnsRenamed(aliases)
            .repartition(n_partitions, *aliases.values())
            .sortWithinPartitions(*aliases.values())
        )
        return cls(indexed_edges, tuple(graph), hubs, n_partitions)

    @classmethod
    def for_many_searches(
        cls, edges: DataFrame, graph: Sequence[str] = ()
    ) -> EdgeIndex:
        """Index ``edges`` for a state in which any number of searches may reach the same vertex.

        The skew of such a state changes with every iteration. The edges are therefore
        materialized instead of cached, and adaptive execution is enabled: with a shuffle on both
        sides of the join, it splits skewed partitions. Fused iterations reuse the edge shuffle.
        """
        edges = edges.withColumnRenamed("src", "id")
        hubs = HotKeys.of(edges, [*graph, "id"])
        indexed_edges = materialize(
            hubs.scatter(edges).withColumnsRenamed(_edge_column_aliases(hubs))
        )
        return cls(indexed_edges, tuple(graph), hubs, partitions=None)

    def __enter__(self) -> EdgeIndex:
        settings = {
            **LOOP_SETTINGS,
            "spark.sql.adaptive.enabled": self.partitions is None,
        }
        if self.partitions:
            settings[SHUFFLE_PARTITIONS.key] = self.partitions
        with ExitStack() as stack:
            stack.enter_context(override_conf(self.rows.sparkSession, settings))
            if self.partitions:
                stack.callback(self.rows.persist().unpersist)
            self._exits.push(stack.pop_all())
        return self

    def __exit__(self, *_) -> None:
        self._exits.close()

    @property
    def is_large(self) -> bool:
        """Whether iterations should exchange arrays between blocks instead of a row per edge."""
        return self.hubs.total_rows > LARGE_STATE_ROWS.of(self.rows.sparkSession)

    def senders(self) -> DataFrame:
        """Return ``(*graph, id)`` for vertices with at least one out-edge."""
        return self.rows.selectExpr(
            *(f"_edge_{key} AS {key}" for key in self.hubs.keys)
        ).distinct()

    def annotate(self, vertices: DataFrame, *columns: str) -> EdgeIndex:
        """Return the same layout with ``columns`` computed from each edge and its source vertex."""
        keys = _edge_column_aliases(self.hubs).values()
        annotated_edges = (
            self.follow(vertices)
            .selectExpr(*keys, *columns)
            .sortWithinPartitions(*keys)
        )
        return replace(self, rows=annotated_edges)

    def follow(self, state: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Join each ``state`` row to the out-edges of its ``id``, keeping the columns of both.

        With ``keep_unmatched``, rows without an out-edge are retained with null edge columns.
        Neighbor blocks stay packed.
        """
        state = self.hubs.replicate(state).hint("merge")
        join_type = "right" if keep_unmatched else "inner"
        return self.rows.join(state, self._leaves("true"), join_type)

    def spread(self, state: DataFrame, send_condition: str) -> DataFrame:
        """Join rows matching ``send_condition`` to their out-edges, and also keep all input rows.

        ``moved`` is true for rows propagated along an edge and false for the original rows. A
        hub's original row appears once per slice. Since ``state`` is referenced only once, the
        plan grows by one join per iteration instead of doubling, so iterations can run as one query.
        """
        expanded_state = state.selectExpr(
            "*",
            f"explode(if({send_condition}, array(false, true), array(false))) AS moved",
        )
        expanded_state = self.hubs.replicate(expanded_state).hint("merge")
        joined = expanded_state.join(self.rows, self._leaves("moved"), "left")
        if "neighbors" in self.rows.columns:
            joined = joined.selectExpr("*", "inline_outer(neighbors)").drop("neighbors")
        return joined.filter("NOT moved OR dst IS NOT NULL")

    def _leaves(self, condition: str) -> Column:
        key_conditions = (
            f"{key} = {alias}" for key, alias in _edge_column_aliases(self.hubs).items()
        )
        return F.expr(" AND ".join([*key_conditions, f"({condition})"]))


def _choose_num_partitions(spark: SparkSession, n_edges: int) -> int:
    """Return the session's shuffle partition count, clamped to a range suited to the graph size."""
    n_cores = min(
        spark.sparkContext.defaultParallelism, 2 + n_edges // MIN_EDGES_PER_CORE
    )
    upper_bound = max(n_cores, n_edges // MIN_EDGES_PER_PARTITION)
    lower_bound = min(n_edges // MAX_PARTITION_EDGES, MAX_PARTITIONS)
    return max(lower_bound, min(upper_bound, SHUFFLE_PARTITIONS.of(spark)))


def _edge_column_aliases(hubs: HotKeys) -> dict[str, str]:
    return {key: f"_edge_{key}" for key in (*hubs.keys, *hubs.slice_columns)}
