"""Correctness and shuffle cost of critical edge detection in directed graphs."""

from rankroute.operators.closures import find_critical_edges
from tests.compare import assert_rows
from tests.traffic import measure_shuffle


def test_edges_are_not_replicated_per_source_target_pair(spark):
    size, n_sources = 3000, 12
    spokes = spark.range(1, size + 1).selectExpr(
        "id edge_id", "0L src", "id dst", "1L weight"
    )
    edges = spokes.union(spokes.selectExpr("-edge_id", "dst", "src", "weight"))
    sources = range(1, n_sources + 1)
    with measure_shuffle(spark) as shuffle:
        actual = find_critical_edges(
            edges, spark.range(1, n_sources + 1).toDF("source_id")
        )
    pairs = [(a, b) for a in sources for b in sources if a != b]
    assert_rows(
        actual, [(a, b, edge_id, 2, None) for a, b in pairs for edge_id in (-a, b)]
    )
    assert 0 < shuffle.rows < len(pairs) * size / 2


def test_finds_shortest_detour_through_one_way_edge(spark, graph):
    edges = graph("0 1 500; 1 2 1; 2 9 1; 9 4 1; 1 4 10; 4 2 1; 4 5 20; 5 9 30; 1 9 90")
    sources = spark.createDataFrame([(0,), (9,)], ["source_id"])
    actual = find_critical_edges(
        edges.selectExpr("*", "src * 10 + dst AS edge_id"), sources
    )
    assert_rows(
        actual, [(0, 9, 1, 502, None), (0, 9, 12, 502, 512), (0, 9, 29, 502, 560)]
    )
