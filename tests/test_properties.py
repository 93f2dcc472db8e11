"""Property-based tests against brute force, using random multigraphs in arbitrary row order."""

import pyarrow as pa
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from rankroute import bounded_shortest_paths, pagerank
from rankroute.operators.run_queue import negative_cycle_vertices
from tests import brute_force
from tests.compare import assert_rows, collect_rows

vertex_ids = st.integers(-1, 6)
weighted_edges = st.tuples(vertex_ids, vertex_ids, st.integers(-2, 5))
multigraphs = st.lists(weighted_edges, min_size=6, max_size=20)


def make_hypothesis_settings(max_examples: int) -> settings:
    return settings(
        max_examples=max_examples,
        deadline=None,
        derandomize=True,
        phases=[Phase.generate],
    )


def create_dataframe(spark, rows, *columns):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=columns))


@make_hypothesis_settings(5)
@given(edges=multigraphs, iterations=st.integers(1, 6), partitions=st.integers(1, 5))
def test_pagerank_matches_brute_force(spark, edges, iterations, partitions):
    edges_df = create_dataframe(spark, edges, "src", "dst", "weight").repartition(
        partitions
    )
    ranks_df = pagerank(edges_df, iterations)
    assert_rows(ranks_df, brute_force.ranks(edges, iterations).items())
    assert sum(rank for _, rank in collect_rows(ranks_df)) == pytest.approx(1)


@make_hypothesis_settings(8)
@given(edges=multigraphs, max_hops=st.integers(1, 8))
def test_bounded_shortest_paths_match_brute_force(spark, edges, max_hops):
    source = edges[0][0]
    shortest_paths = brute_force.best_walks(edges, source, max_hops)
    assert_rows(
        bounded_shortest_paths(
            create_dataframe(spark, edges, "src", "dst", "weight"), source, max_hops
        ),
        [
            (vertex, distance, prev)
            for vertex, (distance, _, prev) in shortest_paths.items()
        ],
    )


@make_hypothesis_settings(2)
@given(graphs=st.lists(multigraphs, min_size=25, max_size=25))
def test_negative_cycle_vertices_match_brute_force(spark, graphs):
    rows = [
        (graph_id, *edge) for graph_id, edges in enumerate(graphs) for edge in edges
    ]
    assert_rows(
        negative_cycle_vertices(
            create_dataframe(spark, rows, "graph_id", "src", "dst", "weight")
        ),
        [
            (graph_id, vertex)
            for graph_id, edges in enumerate(graphs)
            for vertex in brute_force.endpoints(edges)
            if brute_force.best_walks(edges, vertex) is None
        ],
    )
