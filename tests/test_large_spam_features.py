"""Block-based spam feature computation on a large graph."""

from statistics import mean

import pytest

from rankroute.learning.spam import build_link_features
from tests import brute_force
from tests.large_graph import LINKS, assert_fewer_rows_than_edges


def test_neighbor_feature_averaging_shuffles_fewer_rows_than_edges(spark, large_graph):
    with assert_fewer_rows_than_edges(spark):
        features = build_link_features(large_graph, spark.range(3, 4).toDF("source_id"))
        rows_by_id = {row.id: row for row in features.collect()}
    paths = brute_force.best_walks([(*link, 1) for link in LINKS], 3)
    assert sorted(rows_by_id) == brute_force.endpoints(LINKS)
    for page, row in rows_by_id.items():
        out_neighbors = [
            rows_by_id[dst] for src, dst in LINKS if src == page != dst
        ] or [row]
        in_neighbors = [
            rows_by_id[src] for src, dst in LINKS if dst == page != src
        ] or [row]
        assert row.targets_log_in == pytest.approx(
            mean(x.log_in for x in out_neighbors)
        )
        assert row.backers_log_trust == pytest.approx(
            mean(x.log_trust for x in in_neighbors)
        )
        assert row.nearness == (1 / (paths[page][0] + 1) if page in paths else 0)
