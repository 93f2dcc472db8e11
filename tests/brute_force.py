"""Brute-force reference implementations of the graph algorithms, on lists of edge tuples."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np


def endpoints(edges) -> list:
    return sorted({vertex for edge in edges for vertex in edge[:2]})


def out_edges(edges) -> dict:
    edges_by_src = defaultdict(list)
    for edge in edges:
        edges_by_src[edge[0]].append(edge)
    return dict(edges_by_src)


def ranks(edges, iterations, alpha=0.0, start=None) -> dict:
    vertices = endpoints(edges)
    edges_by_src = out_edges(edges)
    start = start or dict.fromkeys(vertices, 1 / max(len(vertices), 1))
    current_ranks = {vertex: start.get(vertex, 0.0) for vertex in vertices}
    for _ in range(iterations):
        next_ranks = {vertex: alpha * start.get(vertex, 0.0) for vertex in vertices}
        for vertex, rank in current_ranks.items():
            targets = [edge[1] for edge in edges_by_src.get(vertex, [(vertex, vertex)])]
            for target in targets:
                next_ranks[target] += (1 - alpha) * rank / len(targets)
        current_ranks = next_ranks
    return current_ranks


def path_states(edges, source) -> Iterator[dict]:
    """Yield ``{id: (distance, hops, prev)}`` per Bellman-Ford iteration, until one is unchanged."""
    state = {source: (0, 0, source)} if any(edge[0] == source for edge in edges) else {}
    while state:
        next_state = dict(state)
        for src, dst, weight in edges:
            if src in state:
                candidate = (state[src][0] + weight, state[src][1] + 1, src)
                next_state[dst] = min(candidate, next_state.get(dst, candidate))
        yield next_state
        state = next_state if next_state != state else {}


def best_walks(edges, source, max_hops=None) -> dict | None:
    """Return the last of the ``path_states``, or None if a negative cycle prevents convergence."""
    limit = max_hops or len(endpoints(edges)) + 1
    states = [{}, *islice(path_states(edges, source), limit)]
    return None if not max_hops and len(states) > limit else states[-1]


def reach_masks(edges) -> Iterator[dict]:
    """Yield each vertex's bitmask of the vertices reachable within 1, 2, ... hops."""
    masks = {vertex: 1 << i for i, vertex in enumerate(endpoints(edges))}
    while True:
        next_masks = dict(masks)
        for src, dst in edges:
            next_masks[src] |= masks[dst]
        masks = next_masks
        yield masks


def strong_components(edges) -> list[list]:
    """Find strongly connected components by grouping vertices with identical reachable sets."""
    prev_masks = None
    for masks in reach_masks(edges):
        if masks == prev_masks:
            break
        prev_masks = masks
    components = defaultdict(list)
    for vertex, mask in prev_masks.items():
        components[mask].append(vertex)
    return list(components.values())


def betweenness(edges, sources) -> dict:
    """Compute betweenness centrality by enumerating all shortest paths from ``sources``."""
    scores = dict.fromkeys(endpoints(edges), 0.0)
    in_edges = out_edges({(dst, src, weight) for src, dst, weight in edges})
    for source in sources:
        best, routes = best_walks(edges, source), {source: [(source,)]}
        for target in sorted(best, key=lambda vertex: best[vertex][1])[1:]:
            routes[target] = [
                (*route, target)
                for _, src, weight in in_edges[target]
                if src in best
                and (best[src][0] + weight, best[src][1] + 1) == best[target][:2]
                for route in routes[src]
            ]
            interior_counts = Counter(
                vertex for route in routes[target] for vertex in route[1:-1]
            )
            for vertex, count in interior_counts.items():
                scores[vertex] += count / len(routes[target])
    return scores


def alternative_routes(weights: dict, origin, target) -> list[list]:
    """Return up to three cheapest simple paths within the overlap and stretch limits."""

    def enumerate_routes(route: list) -> Iterator[list]:
        if route[-1] == target:
            yield route
        for src, dst in weights:
            if src == route[-1] != target and dst not in route:
                yield from enumerate_routes([*route, dst])

    def length(legs) -> int:
        return sum(max(weights[leg], 1) for leg in legs)

    routes, selected = enumerate_routes([origin]), []
    candidates = [
        (sum(map(weights.get, pairwise(path))), len(path), path) for path in routes
    ]
    for cost, _, route in sorted(candidates):
        legs, selected_legs = set(pairwise(route)), [
            set(pairwise(path)) for path in selected
        ]
        has_low_overlap = all(
            length(legs & prev) <= 0.7 * length(prev) for prev in selected_legs
        )
        if has_low_overlap and cost <= 1.5 * min(candidates)[0]:
            selected.append(route)
    return selected[:3]


def stopping_probabilities(edges, starts, alpha=0.15) -> Iterator[tuple[int, dict]]:
    """Yield, for each start, the probability that a random walk stops at each reachable vertex."""
    vertices = endpoints(edges)
    edges_by_src = out_edges(edges)
    self_loops = [(vertex, vertex) for vertex in vertices if vertex not in edges_by_src]
    src, dst = np.searchsorted(vertices, np.array([*edges, *self_loops]).T)
    edge_probs = 1 / np.bincount(src)[src]
    for start in starts:
        residual, stop_probs = (np.array(vertices) == start).astype(float), 0.0
        for _ in range(60):
            stop_probs += alpha * residual
            residual = (1 - alpha) * np.bincount(
                dst, residual[src] * edge_probs, len(vertices)
            )
        yield start, {vertices[i]: stop_probs[i] for i in np.flatnonzero(stop_probs)}
