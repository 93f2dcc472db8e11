"""Block-based labelling of strongly connected components in a large graph."""

from rankroute.operators.components import strong_components
from tests import brute_force
from tests.compare import assert_rows
from tests.large_graph import LINKS, assert_fewer_rows_than_edges


def test_sink_component_detection_shuffles_fewer_rows_than_edges(spark, large_graph):
    expected = []
    for members in map(set, brute_force.strong_components(LINKS)):
        is_sink = all(dst in members for src, dst in LINKS if src in members)
        expected += [
            (vertex, min(members), len(members), is_sink) for vertex in members
        ]
    with assert_fewer_rows_than_edges(spark):
        assert_rows(strong_components(large_graph), expected)
