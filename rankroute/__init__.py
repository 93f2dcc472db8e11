"""PageRank and shortest paths on large directed graphs stored as Spark edge tables."""

from rankroute.errors import NegativeCycleError, NotConvergedError
from rankroute.operators.graph import (
    adjacency,
    dangling_vertices,
    degrees,
    join_blocks,
    out_degrees,
    vertex_count,
    vertices,
    weighted_adjacency,
)
from rankroute.operators.paths import (
    bounded_shortest_paths,
    init_distances,
    reach_by_round,
    reachable,
    relax_edges,
    shortest_path_step,
    shortest_paths,
)
from rankroute.operators.ranking import (
    converged_pagerank,
    damped_pagerank,
    init_ranks,
    pagerank,
    pagerank_step,
    rank_contributions,
    ranks_above,
)
from rankroute.plans.scratch import scratch_scope
from rankroute.session import build_session
from rankroute.sources.snapshots import snapshot_state

__all__ = [
    "NegativeCycleError",
    "NotConvergedError",
    "adjacency",
    "bounded_shortest_paths",
    "build_session",
    "converged_pagerank",
    "damped_pagerank",
    "dangling_vertices",
    "degrees",
    "init_distances",
    "init_ranks",
    "join_blocks",
    "out_degrees",
    "pagerank",
    "pagerank_step",
    "rank_contributions",
    "ranks_above",
    "reach_by_round",
    "reachable",
    "relax_edges",
    "scratch_scope",
    "shortest_path_step",
    "shortest_paths",
    "snapshot_state",
    "vertex_count",
    "vertices",
    "weighted_adjacency",
]
