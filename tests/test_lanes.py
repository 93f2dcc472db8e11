"""Vectorized search from a few sources, using one state row per vertex."""

from rankroute.operators.search import VectorizedSearch
from rankroute.plans.edge_index import EdgeIndex
from rankroute.plans.lanes import Lanes
from tests.compare import assert_rows


def test_step_relaxes_edges_only_for_newly_improved_lanes(spark, graph):
    state = spark.sql(
        "SELECT 1L id, 5L distance_0, 7L distance_1, true active, 2 fresh, 3 iteration"
    )
    lanes = Lanes.of(spark.range(2).toDF("source_id"), "source_id")
    with EdgeIndex.of(graph("1 2 10")) as index:
        next_state = VectorizedSearch(index, ties=(), lanes=lanes).step(state)
        assert_rows(
            next_state.select("id", "distance_0", "distance_1"),
            [(1, 5, 7), (2, None, 17)],
        )
