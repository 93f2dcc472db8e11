"""Check exact queries that have no reference SQL against brute-force implementations."""

from collections import defaultdict

import pytest

from rankroute.operators.run_queue import execute_path_runs
from rankroute.queries import link_paths, ranks, small_graphs, structure
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.odd_tables import MAX_BIGINT, load, parse_edges

EDGE_COLUMNS = ("src", "dst", "weight")


def group_by_graph(rows) -> dict:
    graphs = defaultdict(list)
    for graph_id, *edge in rows:
        graphs[graph_id].append(tuple(edge))
    return graphs


def compute_link_path_states(data_dir) -> list[dict]:
    (source,) = min(load(data_dir, "start_pages", "vertex_id"))
    return list(
        brute_force.path_states(load(data_dir, "link_edges", *EDGE_COLUMNS), source)
    )


@pytest.mark.parametrize("query", [ranks.converged_pagerank])
def test_converged_pagerank_is_within_tolerance(result, data_dir):
    expected = brute_force.ranks(
        load(data_dir, "link_edges", "src", "dst"), 120, alpha=0.15
    )
    actual = dict(collect_rows(result))
    assert actual.keys() == expected.keys()
    assert min(actual.values()) > 0
    assert sum(abs(actual[vertex] - expected[vertex]) for vertex in expected) <= 1e-4


@pytest.mark.parametrize("query", [ranks.topic_pagerank])
def test_topic_pagerank(result, data_dir):
    edges = load(data_dir, "link_edges", "src", "dst")
    seeds_by_topic = defaultdict(set)
    vertices = set(brute_force.endpoints(edges))
    for vertex, topic in load(data_dir, "start_pages", "vertex_id", "topic"):
        if vertex in vertices:
            seeds_by_topic[topic].add(vertex)
    expected = []
    for topic, seeds in seeds_by_topic.items():
        topic_ranks = brute_force.ranks(
            edges, 10, 0.15, dict.fromkeys(seeds, 1 / len(seeds))
        )
        expected += [
            (topic, vertex, rank) for vertex, rank in topic_ranks.items() if rank > 0
        ]
    assert_rows(result, expected)


@pytest.mark.parametrize("query", [link_paths.reach_by_round])
def test_reach_by_round(result, data_dir):
    expected = [
        (iteration, len(state), sum(hops == iteration for _, hops, _ in state.values()))
        for iteration, state in enumerate(compute_link_path_states(data_dir), start=1)
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("query", [link_paths.hop_limit_gap])
def test_hop_limit_gap(result, data_dir):
    states = compute_link_path_states(data_dir)
    expected = []
    for max_hops in range(1, 11):
        gaps = [
            walk[0] - states[-1][vertex][0]
            for vertex, walk in states[:max_hops][-1].items()
        ]
        n_exact = gaps.count(0)
        n_missing = len(states[-1]) - len(gaps)
        expected.append((max_hops, n_exact, len(gaps) - n_exact, n_missing, sum(gaps)))
    assert_rows(result, expected)


@pytest.mark.parametrize("query", [structure.weak_components])
def test_weak_components(result, data_dir):
    edges = load(data_dir, "link_edges", "src", "dst")
    components = brute_force.strong_components(
        edges + [(dst, src) for src, dst in edges]
    )
    expected = [
        (vertex, component[0], len(component))
        for component in components
        for vertex in component
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("query", [structure.rank_traps])
def test_rank_traps(result, data_dir):
    edges = load(data_dir, "link_edges", "src", "dst")
    scc_by_vertex = {
        vertex: scc for scc in brute_force.strong_components(edges) for vertex in scc
    }
    non_sink_ids = {
        scc_by_vertex[src][0]
        for src, dst in edges
        if scc_by_vertex[src] is not scc_by_vertex[dst]
    }
    expected = [
        (vertex, scc[0], len(scc), scc[0] not in non_sink_ids)
        for vertex, scc in scc_by_vertex.items()
    ]
    assert_rows(result, expected)


def reconstruct_path(vertex: int, tree: dict) -> list[int]:
    _, hops, prev = tree[vertex]
    return [*(reconstruct_path(prev, tree) if hops else []), vertex]


@pytest.mark.parametrize("query", [small_graphs.rank_runs_batch])
def test_rank_runs_batch(result, data_dir):
    graphs = group_by_graph(load(data_dir, "graph_edges", "graph_id", "src", "dst"))
    runs = load(
        data_dir, "graph_runs", "run_id", "graph_id", "job", "iterations", "threshold"
    )
    expected = [
        (run_id, vertex, rank)
        for run_id, graph_id, job, iterations, threshold in runs
        if job == "rank" and iterations >= 0
        for vertex, rank in brute_force.ranks(graphs[graph_id], iterations).items()
        if rank > threshold
    ]
    assert_rows(result, expected)


def test_paths_runs_batch(spark, data_dir, tmp_path):
    graphs = group_by_graph(load(data_dir, "graph_edges", "graph_id", *EDGE_COLUMNS))
    runs = load(
        data_dir, "graph_runs", "run_id", "graph_id", "job", "iterations", "source_id"
    )
    expected, expected_failures = [], []
    for run_id, graph_id, job, iterations, source in runs:
        if job == "paths" and iterations >= 0:
            shortest_paths = brute_force.best_walks(
                graphs[graph_id], source, iterations
            )
            if shortest_paths is None:
                expected_failures.append((run_id, graph_id, source, "negative_cycle"))
            else:
                expected += [
                    (run_id, vertex, walk[0], walk[2])
                    for vertex, walk in shortest_paths.items()
                ]
    failures_path = str(tmp_path / "ended")
    assert_rows(small_graphs.paths_runs_batch(spark, data_dir, failures_path), expected)
    assert_rows(spark.read.parquet(failures_path), expected_failures)


def test_overflow_fails_only_the_affected_run(spark):
    edges = parse_edges(
        f"1 1 2 5; 2 1 2 {MAX_BIGINT}; 2 2 3 1; 3 1 2 {MAX_BIGINT}; 3 2 1 1"
    )
    runs = [(*run, "paths", 1) for run in parse_edges("10 1 0; 20 2 0; 21 2 1; 30 3 0")]
    paths_df, failures_df = execute_path_runs(
        spark.createDataFrame(
            runs, ["run_id", "graph_id", "iterations", "job", "source_id"]
        ),
        spark.createDataFrame(edges, ["graph_id", *EDGE_COLUMNS]),
    )
    expected = f"10 1 0 1; 10 2 5 1; 21 1 0 1; 21 2 {MAX_BIGINT} 1; 30 1 0 1; 30 2 {MAX_BIGINT} 1"
    assert_rows(paths_df, parse_edges(expected))
    assert_rows(failures_df, [(20, 2, 1, "overflow")])
    assert dict(paths_df.dtypes)["distance"] == "bigint"


@pytest.mark.parametrize("query", [small_graphs.negative_cycle_vertices])
def test_negative_cycle_vertices(result, data_dir):
    expected = [
        (graph_id, vertex)
        for graph_id, edges in group_by_graph(
            load(data_dir, "graph_edges", "graph_id", *EDGE_COLUMNS)
        ).items()
        if any(weight < 0 for _, _, weight in edges)
        for vertex in brute_force.endpoints(edges)
        if brute_force.best_walks(edges, vertex) is None
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("query", [small_graphs.all_pairs_closeness])
def test_all_pairs_closeness(result, data_dir):
    rows = [
        row
        for row in load(data_dir, "graph_edges", "graph_id", *EDGE_COLUMNS)
        if row[3] >= 0
    ]
    expected = []
    for graph_id, edges in group_by_graph(rows).items():
        for vertex in brute_force.endpoints(edges):
            distances = [
                walk[0] for walk in brute_force.best_walks(edges, vertex).values()
            ] or [0]
            n_reachable = len(distances) - 1
            total_distance = sum(distances)
            closeness = n_reachable / total_distance if total_distance else None
            expected.append(
                (
                    graph_id,
                    vertex,
                    n_reachable,
                    total_distance,
                    max(distances),
                    closeness,
                )
            )
    assert_rows(result, expected)
