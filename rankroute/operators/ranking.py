"""PageRank and its variants.

In each iteration, a vertex distributes its rank evenly across its out-edges, counting parallel
edges separately. A dangling vertex (no out-edges) retains its rank and adds incoming
contributions, so ranks always sum to 1. Plain ``pagerank`` has no damping and ignores weights.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.errors import NotConvergedError, require_non_negative
from rankroute.operators.graph import (
    degrees,
    explode_endpoints,
    valid_edges,
    out_degrees,
)
from rankroute.operators.rank_blocks import RankBlocks, rank_blocks
from rankroute.plans.edge_index import EdgeIndex
from rankroute.plans.lanes import Lanes
from rankroute.plans.scratch import (
    IterationStore,
    cleanup_scratch,
    materialize,
    store_with_metrics,
)
from rankroute.plans.skew import lookup_join
from rankroute.settings import FUSED_ITERATIONS, LARGE_STATE_ROWS


class RankGraph:
    """A graph indexed for PageRank iterations. Use it as a context manager.

    Dangling vertices get a self-loop, so each iteration is one join and one aggregation. Rank
    DataFrames have ``id`` and ``rank`` columns. To compute several rankings at once, give each its
    own column prefixed with ``rank``, or distinguish their rows with additional key columns.

    ``graph`` lists the key columns that identify independent graphs in ``edges``. If ``weighted``,
    rank is distributed in proportion to edge weight, treating null and negative weights as 0.
    """

    def __init__(
        self, edges: DataFrame, graph: Sequence[str] = (), weighted: bool = False
    ):
        share_expr = "greatest(double(weight), 0D)" if weighted else "1D"
        edges = valid_edges(
            edges.withColumn("share", F.expr(share_expr)), *graph, "share"
        )
        if weighted:
            vertices = (
                explode_endpoints(edges, *graph, "share")
                .groupBy(*graph, "id")
                .agg(
                    F.expr("count_if(leaves) AS out_degree"),
                    F.expr("sum(if(leaves, share, 0)) AS out_shares"),
                )
            )
        else:
            vertices = degrees(edges, *graph).selectExpr(
                "*", "double(out_degree) AS out_shares"
            )
        self.vertices, metrics = store_with_metrics(vertices, size="count(*)")
        self.size: int = metrics["size"]
        self._graph = tuple(graph)
        self_loops = self.vertices.filter("out_shares = 0").selectExpr(
            *graph, "id AS src", "id AS dst", "1D AS share"
        )
        self._edges = edges.filter("share > 0")
        self._weighted = weighted
        self._index = EdgeIndex.of(
            self._edges.unionByName(self_loops), graph, self.vertices
        ).annotate(self.vertices, "dst", "greatest(out_shares / share, 1D) AS divisor")
        self.is_large = self._index.is_large

    def __enter__(self) -> RankGraph:
        self._index.__enter__()
        return self

    def __exit__(self, *exc_info) -> None:
        self._index.__exit__(*exc_info)

    def uniform(self, total: float = 1.0) -> DataFrame:
        """Return ranks that distribute ``total`` uniformly across the vertices of each graph."""
        vertex_ids = self.vertices.select(*self._graph, "id")
        if not self._graph:
            return vertex_ids.withColumn("rank", F.lit(total / max(self.size, 1)))
        rank_by_graph = vertex_ids.groupBy(*self._graph).agg(
            (total / F.count("*")).alias("rank")
        )
        return lookup_join(vertex_ids, rank_by_graph, self._graph)

    def step(
        self, ranks: DataFrame, base_ranks: DataFrame | None = None, alpha: float = 0.0
    ) -> DataFrame:
        """Run one iteration: scale incoming contributions by ``1 - alpha`` and add ``base_ranks``.

        Vertices with no incoming contributions are omitted unless they appear in ``base_ranks``.
        """
        rank_cols = _rank_columns(ranks)
        keys = [name for name in ranks.columns if name not in ("id", *rank_cols)]
        contributions = self._index.follow(ranks).selectExpr(
            *keys,
            "dst AS id",
            *(f"{name} / divisor * {1.0 - alpha}D AS {name}" for name in rank_cols),
        )
        if base_ranks is not None:
            contributions = contributions.unionByName(base_ranks)
        sum_exprs = (F.expr(f"sum({name}) AS {name}") for name in rank_cols)
        return contributions.groupBy(*keys, "id").agg(*sum_exprs)

    def in_blocks(self, initial_ranks: DataFrame) -> AbstractContextManager[RankBlocks]:
        """Set up block-based PageRank, which shuffles packed values, on one unweighted graph."""
        n_edges = self._index.hubs.total_rows + self.size
        return rank_blocks(self._edges, n_edges, initial_ranks, rescale=False)

    @cleanup_scratch
    def iterate(
        self, initial_ranks: DataFrame, iterations: int, alpha: float = 0.0
    ) -> DataFrame:
        """Run ``iterations`` steps, several per query, and return the materialized ranks.

        In each step, a fraction ``alpha`` of the total rank teleports according to
        ``initial_ranks``. Without teleportation, zero-rank vertices are omitted from intermediate
        results and restored in the last step.
        """
        _validate_rank_params(iterations, alpha)
        store = IterationStore()
        fused_iterations = FUSED_ITERATIONS.of(initial_ranks.sparkSession)
        supports_blocks = not self._weighted and set(initial_ranks.columns) == {
            "id",
            *_rank_columns(initial_ranks),
        }
        # Blocks cost more to build than rows, so use them only with enough iterations to amortize it.
        if supports_blocks and self.is_large and iterations > fused_iterations:
            with self.in_blocks(initial_ranks) as blocks:
                return blocks.finish(iterations, alpha)
        ranks = initial_ranks
        teleport_ranks = initial_ranks.withColumns(
            {c: F.col(c) * float(alpha) for c in _rank_columns(initial_ranks)}
        )
        for iteration in range(1, iterations + 1):
            is_last = iteration == iterations
            ranks = self.step(
                ranks, teleport_ranks if alpha or is_last else None, alpha
            )
            if is_last or iteration % fused_iterations == 0:
                ranks = store(ranks)
        return ranks


def _rank_columns(ranks: DataFrame) -> list[str]:
    return [name for name in ranks.columns if name.startswith("rank")]


def _validate_rank_params(iterations: int, alpha: float) -> None:
    require_non_negative("iterations", iterations)
    if not 0 <= alpha <= 1:
        raise ValueError(f"alpha must lie between 0 and 1, but is {alpha}")


def _edge_count_if_block_eligible(edges: DataFrame, iterations: int) -> int | None:
    """Return the edge count if both it and ``iterations`` justify using blocks, otherwise None."""
    if iterations <= FUSED_ITERATIONS.of(edges.sparkSession):
        return None
    n_edges = valid_edges(edges).count()
    return n_edges if n_edges > LARGE_STATE_ROWS.of(edges.sparkSession) else None


@cleanup_scratch
def _pagerank_from_uniform(
    edges: DataFrame, iterations: int, alpha: float
) -> DataFrame:
    """Run PageRank from uniform ranks of 1/N. The block-based path needs no vertex table."""
    _validate_rank_params(iterations, alpha)
    if n_edges := _edge_count_if_block_eligible(edges, iterations):
        with rank_blocks(valid_edges(edges), n_edges) as blocks:
            return blocks.finish(iterations, alpha)
    with RankGraph(edges) as graph:
        return graph.iterate(graph.uniform(), iterations, alpha)


def init_ranks(edges: DataFrame) -> DataFrame:
    """Return the initial state ``(id, rank, out_degree)``, with rank 1/N for all N vertices."""
    state, metrics = store_with_metrics(out_degrees(edges), size="count(*)")
    return state.select(
        "id", F.lit(1.0 / max(metrics["size"], 1)).alias("rank"), "out_degree"
    )


def rank_contributions(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Return the rank that ``state`` sends along each edge as ``(src, dst, contribution)``."""
    src_contributions = state.filter("out_degree > 0").selectExpr(
        "id AS src", "try_divide(rank, out_degree) AS contribution"
    )
    return lookup_join(valid_edges(edges), src_contributions, ["src"])


def pagerank_step(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Advance the state ``(id, rank, out_degree)`` one iteration. For loops, see ``RankGraph``."""
    contributions = rank_contributions(edges, state).selectExpr(
        "dst AS id", "contribution AS rank", "0L AS out_degree"
    )
    retained_ranks = state.selectExpr(
        "id", "if(out_degree = 0, rank, 0D) AS rank", "out_degree"
    )
    return (
        contributions.unionByName(retained_ranks)
        .groupBy("id")
        .agg(F.expr("sum(rank) AS rank"), F.expr("max(out_degree) AS out_degree"))
    )


def step_on_blocks(index: EdgeIndex, ranks: DataFrame) -> DataFrame:
    """Compute the next ``(id, rank)`` using an index with ``neighbors`` and ``out_degree``.

    Each vertex also contributes to itself to preserve its row: its full rank if dangling, else 0.
    """
    contribution_expr = "if(place = 0, if(out_degree = 0, rank, 0), rank / out_degree)"
    return (
        index.follow(ranks)
        .selectExpr("*", "posexplode(array_prepend(neighbors, id)) AS (place, dst)")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.expr(f"sum({contribution_expr}) AS rank"))
    )


def pagerank(edges: DataFrame, iterations: int) -> DataFrame:
    """Return ``(id, rank)`` after exactly ``iterations`` undamped iterations, starting from 1/N."""
    return _pagerank_from_uniform(edges, iterations, alpha=0.0)


def rank_state(edges: DataFrame, iterations: int) -> DataFrame:
    """Like ``pagerank``, but return a state ``(id, rank, out_degree)`` for single-step updates."""
    with RankGraph(edges) as graph:
        ranks = graph.iterate(graph.uniform(), iterations)
        return ranks.join(graph.vertices.select("id", "out_degree"), "id")


def ranks_above(ranks: DataFrame, threshold: float) -> DataFrame:
    """Return the rows whose rank is strictly above ``threshold``."""
    return ranks.filter(F.col("rank") > threshold)


def weighted_pagerank(edges: DataFrame, iterations: int) -> DataFrame:
    """Compute undamped PageRank with contributions proportional to the positive edge weights."""
    with RankGraph(edges, weighted=True) as graph:
        return graph.iterate(graph.uniform(), iterations)


def damped_pagerank(
    edges: DataFrame, iterations: int, alpha: float = 0.15
) -> DataFrame:
    """Compute PageRank with probability ``alpha`` of teleporting to a random vertex."""
    return _pagerank_from_uniform(edges, iterations, alpha)


@cleanup_scratch
def converged_pagerank(
    edges: DataFrame,
    alpha: float = 0.15,
    tolerance: float = 1e-4,
    max_iterations: int | None = None,
) -> DataFrame:
    """Run damped PageRank until the L1 distance to the fixed point is at most ``tolerance``.

    Each iteration multiplies this error by at most ``1 - alpha``. If ``c`` is the contraction
    factor for a batch of iterations, the error after the batch is at most ``c`` times the previous
    error, and at most ``c / (1 - c)`` times the batch's L1 change. The loop stops once either bound
    is within tolerance, and raises ``NotConvergedError`` if it reaches ``max_iterations`` first.

    On large graphs, sums are shuffled in single precision if the accumulated rounding error is
    well below the tolerance. That rounding error is included in the error bound.
    """
    if not 0 < alpha < 1 or not tolerance > 0:
        raise ValueError("convergence needs 0 < alpha < 1 and a positive tolerance")
    iteration_bound = math.ceil(math.log(tolerance / 2) / math.log(1 - alpha)) + 1
    remaining = iteration_bound if max_iterations is None else max_iterations
    graph = RankGraph(edges)
    fused_iterations = FUSED_ITERATIONS.of(edges.sparkSession)
    use_float32 = graph.is_large and np.finfo(np.float32).eps < alpha**2 * tolerance / 2
    dtype = np.float32 if use_float32 else np.float64
    error = 2.0
    rounding_error = float(np.finfo(dtype).eps) / alpha if use_float32 else 0.0
    with graph.in_blocks(graph.uniform()) as blocks:
        while error + rounding_error > tolerance:
            if remaining <= 0:
                raise NotConvergedError(
                    f"ranks may still be off by {error:.3g} in total"
                )
            steps = min(fused_iterations, remaining)
            blocks.advance(steps, alpha, dtype)
            (delta,) = (
                blocks.changes()
                .selectExpr("coalesce(sum(abs(rank - before)), 0)")
                .first()
            )
            remaining, contraction = remaining - steps, (1 - alpha) ** steps
            error = min(error * contraction, delta * contraction / (1 - contraction))
        return blocks.ranks()


@cleanup_scratch
def topic_pagerank(
    edges: DataFrame, starts: DataFrame, iterations: int, alpha: float = 0.15
) -> DataFrame:
    """Compute personalized PageRank ``(topic, id, rank)``, teleporting to ``starts (topic, id)``.

    All topics share each pass over the edges. Only vertices with a positive rank are returned.
    """
    _validate_rank_params(iterations, alpha)
    starts = (
        starts.filter("topic IS NOT NULL AND id IS NOT NULL")
        .select("topic", "id")
        .distinct()
    )
    if (n_edges := _edge_count_if_block_eligible(edges, iterations)) and (
        lanes := Lanes.of(starts, "topic")
    ):
        packed_seeds = lanes.pack(starts.withColumn("rank", F.lit(1.0)), ["rank"])
        with rank_blocks(
            _widen_edge_ids(valid_edges(edges), starts), n_edges, packed_seeds
        ) as blocks:
            return lanes.unpack(blocks.finish(iterations, alpha), ["rank"]).filter(
                "rank > 0"
            )
    with RankGraph(edges) as graph:
        seeds = materialize(starts.join(graph.vertices.select("id"), "id"))
        rank_by_topic = seeds.groupBy("topic").agg(F.expr("1 / count(*) AS rank"))
        ranks = materialize(lookup_join(seeds, rank_by_topic, ["topic"]))
        if lanes := Lanes.of(ranks, "topic"):
            packed = graph.iterate(
                materialize(lanes.pack(ranks, ["rank"])), iterations, alpha
            )
            return lanes.unpack(packed, ["rank"]).filter("rank > 0")
        return graph.iterate(ranks, iterations, alpha).filter("rank > 0")


def _widen_edge_ids(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Upcast ``edges (src, dst)`` to a type that can also hold the ids in ``vertices``."""
    return edges.union(vertices.select("id", "id").limit(0))


def warm_start_pagerank(
    edges: DataFrame, old_ranks: DataFrame, iterations: int
) -> DataFrame:
    """Warm-start PageRank from the ranks of an earlier subgraph and return ``(id, rank, is_new)``.

    New vertices start at 1/N. Existing vertices split the rest in proportion to their old ranks.
    """
    with RankGraph(edges) as graph:
        prior_ranks, metrics = store_with_metrics(
            graph.vertices.select("id").join(
                old_ranks.select("id", "rank"), "id", "left"
            ),
            n_old="count(rank)",
        )
        n_vertices = max(graph.size, 1)
        initial_rank = F.coalesce(
            F.col("rank") * metrics["n_old"] / n_vertices, F.lit(1.0 / n_vertices)
        )
        ranks = graph.iterate(prior_ranks.withColumn("rank", initial_rank), iterations)
        return ranks.join(prior_ranks.selectExpr("id", "rank IS NULL AS is_new"), "id")


@cleanup_scratch
def rank_by_round(edges: DataFrame, iterations: int) -> DataFrame:
    """Return ``(round, total_change, dangling_rank, max_rank, n_zero)`` per undamped iteration."""
    require_non_negative("iterations", iterations)
    graph = RankGraph(edges)
    rows = []
    dangling_rank = 0.0
    metric_exprs = (
        "sum(abs(rank - before)) AS total_change",
        "sum(if(out_degree = 0, rank, 0)) AS dangling_rank",
        "max(rank) AS max_rank",
        "count_if(rank = 0) AS n_zero",
    )
    with graph.in_blocks(graph.uniform()) as blocks:
        for iteration in range(1, iterations + 1 if graph.size else 0):
            blocks.advance(1)
            metrics = blocks.changes().selectExpr(*metric_exprs).first().asDict()
            # Dangling vertices never lose rank, so any decrease is rounding error in the sum.
            dangling_rank = max(dangling_rank, metrics["dangling_rank"])
            rows.append({**metrics, "round": iteration, "dangling_rank": dangling_rank})
    return edges.sparkSession.createDataFrame(
        rows,
        "round INT, total_change DOUBLE, dangling_rank DOUBLE, max_rank DOUBLE, n_zero LONG",
    )
