"""Block-based shortest paths on a large, changing road network."""

import pytest
from pyspark.errors import ArithmeticException

from rankroute.errors import NegativeCycleError
from rankroute.operators.paths import shortest_paths
from rankroute.settings import LARGE_STATE_ROWS
from rankroute.streaming.roads import RoadDistances
from tests import brute_force
from tests.compare import assert_rows
from tests.large_graph import EDGES, assert_fewer_rows_than_edges


def test_road_network_search_shuffles_fewer_rows_than_edges(
    spark, large_graph, tmp_path
):
    roads = large_graph.selectExpr("monotonically_increasing_id() AS edge_id", "*")
    with assert_fewer_rows_than_edges(spark):
        job = RoadDistances(spark, str(tmp_path), roads, 0)
    closed_roads = job.network().filter("weight = 0 OR dst = 5").select(*roads.columns)
    job.process(
        closed_roads.selectExpr(
            "*", "edge_id change_id", "'delete' op", "now() changed_at"
        ),
        0,
    )
    expected_paths = brute_force.best_walks(
        [edge for edge in EDGES if edge[2] > 0 and edge[1] != 5], 0
    )
    assert_rows(
        job.result(), [(vertex, path[0]) for vertex, path in expected_paths.items()]
    )


@pytest.mark.usefixtures("split_small_keys")
@pytest.mark.parametrize(
    ("edges", "error"),
    [
        ("1 2 1; 2 3 -2; 3 2 1", NegativeCycleError),
        (f"1 2 {2**63 - 1}; 2 3 1", ArithmeticException),
    ],
)
def test_block_search_raises_same_errors_as_row_search(graph, configure, edges, error):
    configure(LARGE_STATE_ROWS.key, 1)
    with pytest.raises(error):
        shortest_paths(graph(edges), 1)
