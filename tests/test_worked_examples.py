"""Tests against hand-computed results, and checks of the side outputs that queries write."""

from pathlib import Path

import pytest

from rankroute.operators import graph as structure_of
from rankroute.operators import multi_source, paths, rank_reports
from rankroute.operators.ranking import warm_start_pagerank
from rankroute.queries import small_graphs, structure
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.odd_tables import load, parse_edges

MULTIGRAPH = "1 3 7; 1 2 5; 1 2 4; 2 2 1; 2 -1 0"
TWO_DEPOT_GRAPH = "1 3 2; 2 3 2; 3 4 3; 2 4 4; 4 1 1; 5 1 1"


@pytest.fixture
def depots(spark):
    return spark.createDataFrame(
        [(1, 5), (2, 3), (9, 9)], "source_id LONG, budget LONG"
    )


def test_vertices_and_degrees(graph):
    edges = graph(MULTIGRAPH)
    assert_rows(structure_of.vertices(edges), [(-1,), (1,), (2,), (3,)])
    assert_rows(structure_of.dangling_vertices(edges), [(-1,), (3,)])
    assert_rows(structure_of.vertex_count(edges), [(4,)])
    assert_rows(structure_of.out_degrees(edges), [(-1, 0), (1, 3), (2, 2), (3, 0)])


def test_weighted_adjacency(graph):
    blocks = structure_of.weighted_adjacency(graph(MULTIGRAPH), block_size=2)
    assert_rows(
        blocks.select("id", "block", "neighbors.dst", "neighbors.weight"),
        [(1, 0, [2, 2], [4, 5]), (1, 1, [3], [7]), (2, 0, [-1, 2], [0, 1])],
    )


def test_nearest_source(graph, depots):
    result = multi_source.nearest_source(graph(TWO_DEPOT_GRAPH), depots)
    assert_rows(result, parse_edges("1 1 0; 2 2 0; 3 1 2; 4 2 4; 5 _ _"))


def test_service_areas(graph, depots):
    result = multi_source.service_areas(graph(TWO_DEPOT_GRAPH), depots)
    assert_rows(result, parse_edges("1 1 0 1; 1 3 2 2; 1 4 5 1; 2 2 0 1; 2 3 2 2"))


def test_equal_cost_predecessors(graph):
    edges = graph("1 2 1; 1 3 1; 2 4 1; 3 4 1; 1 4 3; 4 4 0; 2 1 -1")
    result = paths.equal_cost_predecessors(edges, paths.shortest_path_tree(edges, 1))
    assert_rows(result, parse_edges("2 1 1; 3 1 1; 4 2 2; 4 2 3"))


def test_top_contributors(spark):
    rows = [
        (1, 3, 0.25),
        (2, 3, 0.125),
        (2, 3, 0.125),
        (3, 3, 0.5),
        (4, 3, 0.0),
        (3, 1, 0.1),
    ]
    contributions = spark.createDataFrame(rows, ["src", "dst", "contribution"])
    assert_rows(
        rank_reports.top_contributors(contributions), [(3, 2, 1, 0.5), (1, 1, 3, 1.0)]
    )


def test_site_pagerank(spark, graph):
    pages = spark.createDataFrame(
        [(1, "a"), (2, "A"), (3, "b"), (4, "c")], ["id", "site"]
    )
    edges = graph("1 2 0; 1 3 0; 2 3 0; 2 3 0; 2 4 0; 3 1 0; 3 9 0")
    result = rank_reports.site_pagerank(edges, pages, 1)
    assert_rows(result, [("a", 1 / 3), ("b", 1 / 4), ("c", 5 / 12)])


def test_warm_start(spark, graph):
    previous_ranks = spark.createDataFrame(
        [(1, 0.25), (2, 0.75)], "id LONG, rank DOUBLE"
    )
    result = warm_start_pagerank(graph("1 2 1; 2 3 1; 3 4 1; 4 1 1"), previous_ranks, 1)
    assert_rows(
        result, [(1, 0.25, False), (2, 0.125, False), (3, 0.375, True), (4, 0.25, True)]
    )


def test_run_request_audit(spark, odd_tables):
    statuses = dict(collect_rows(small_graphs.run_request_audit(spark, odd_tables)))
    expected = {
        0: "ok",
        6: "bad_iterations",
        9: "missing_argument",
        10: "empty_graph",
        16: "ok",
    }
    expected |= {
        19: "dangling_source",
        20: "unknown_source",
        31: "empty_graph",
        34: "bad_job",
    }
    assert expected.items() <= statuses.items()


def test_order_by_id_sorts_numerically(spark, odd_tables):
    ids = [row.id for row in structure.order_by_id(spark, odd_tables).collect()]
    assert ids == brute_force.endpoints(load(odd_tables, "link_edges", "src", "dst"))


def test_renumbered_edges_are_written(spark, odd_tables, tmp_path):
    dense_ids = dict(
        collect_rows(
            structure.renumber_vertices(spark, odd_tables, str(tmp_path / "out"))
        )
    )
    edges = load(odd_tables, "link_edges", "src", "dst", "weight", complete=False)
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "edges")),
        [
            (dense_ids[src], dense_ids[dst], weight)
            for src, dst, weight in edges
            if None not in (src, dst)
        ],
    )
