"""Block-based incremental shortest paths on a large, growing graph."""

from rankroute.settings import LARGE_STATE_ROWS
from rankroute.streaming.links import IncrementalShortestPaths
from tests import brute_force
from tests.compare import assert_rows
from tests.large_graph import EDGES, assert_fewer_rows_than_edges
from tests.traffic import measure_shuffle


def test_large_batches_shuffle_fewer_rows_than_edges(spark, large_graph, tmp_path):
    job = IncrementalShortestPaths(spark, str(tmp_path), 3)
    with assert_fewer_rows_than_edges(spark):
        job.process(large_graph.filter("weight > 2"), 0)
        job.process(large_graph.filter("weight <= 2"), 1)
    paths = brute_force.best_walks(EDGES, 3)
    assert_rows(
        job.distances.read(), [(vertex, *path) for vertex, path in paths.items()]
    )


def test_detects_changes_without_shuffling_both_shortest_path_trees(
    spark, configure, graph, tmp_path
):
    configure(LARGE_STATE_ROWS.key, 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    job = IncrementalShortestPaths(spark, str(tmp_path), 0)
    size = 20_000
    job.process(
        spark.range(1, size).selectExpr("0L AS src", "id AS dst", "9L AS weight"), 0
    )
    chain_edges = spark.range(1, 500).selectExpr(
        "id AS src", "id + 1 AS dst", "1L AS weight"
    )
    with measure_shuffle(spark) as shuffle:
        job.process(chain_edges.union(graph("0 1 7; 5 -1 2")), 1)
    changed_df = spark.read.parquet(f"{tmp_path}/distances/batch=1/*")
    assert_rows(
        changed_df.select("id", "distance", "prev"), [(1, 7, 0), (2, 8, 1), (-1, 11, 5)]
    )
    assert shuffle.rows < 2 * size
