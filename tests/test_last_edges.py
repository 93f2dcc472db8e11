"""Shortest-path predecessor edges are found without replicating the edges for each source."""

from rankroute.operators.multi_source import find_predecessor_edges
from tests.compare import assert_rows
from tests.traffic import measure_shuffle


def test_each_edge_is_shuffled_once_for_all_sources(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    size, n_sources = 500, 12
    edges = spark.range(1, size).selectExpr(
        "id - 1 AS src", "id AS dst", "2L AS weight"
    )
    paths = [
        (s, n, 2 * (n - s), n - s)
        for n in range(size)
        for s in range(min(n + 1, n_sources))
    ]
    paths_df = spark.createDataFrame(
        paths, "source_id LONG, id LONG, distance LONG, hops INT"
    )
    with measure_shuffle(spark) as shuffle:
        assert_rows(
            find_predecessor_edges(edges, paths_df),
            [(*path, path[1] - 1) for path in paths if path[3]],
        )
    assert 0 < shuffle.rows < n_sources * size
