"""Block-based PageRank and shortest paths on the same large graph."""

from rankroute.operators.paths import shortest_paths
from rankroute.queries.ranks import ITERATIONS, rank_and_distance_report
from rankroute.settings import HOT_KEY_ROWS, LARGE_STATE_ROWS
from tests import brute_force
from tests.compare import assert_rows
from tests.large_graph import EDGES, LINKS, assert_fewer_rows_than_edges
from tests.traffic import measure_shuffle


def test_rank_and_distance_report_shuffles_fewer_rows_than_edges(
    spark, large_graph, tmp_path
):
    large_graph.write.parquet(f"{tmp_path}/link_edges.parquet")
    spark.sql("SELECT 3L AS vertex_id").write.parquet(f"{tmp_path}/start_pages.parquet")
    distances = {
        page: path[0] for page, path in brute_force.best_walks(EDGES, 3).items()
    }
    ranks = brute_force.ranks(LINKS, ITERATIONS)
    with assert_fewer_rows_than_edges(spark):
        actual = rank_and_distance_report(spark, str(tmp_path))
        assert_rows(
            actual, [(page, rank, distances.get(page)) for page, rank in ranks.items()]
        )


def test_parallel_hub_edges_are_deduplicated_without_row_level_shuffle(
    spark, configure
):
    configure(LARGE_STATE_ROWS.key, 1)
    configure(HOT_KEY_ROWS.key, 1000)
    size = 20_000
    edges = spark.range(3 * size).selectExpr(
        "-1L AS src", f"id % {size} AS dst", "id AS weight"
    )
    with measure_shuffle(spark) as shuffle:
        actual = shortest_paths(edges, -1)
    assert_rows(actual, [(-1, 0, -1), *((page, page, -1) for page in range(size))])
    assert shuffle.rows < size
