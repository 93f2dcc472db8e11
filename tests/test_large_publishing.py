"""Block-based path publishing on a large graph matches brute force, including predecessors."""

from rankroute.queries.link_paths import paths_publish_job
from tests import brute_force
from tests.compare import assert_rows
from tests.large_graph import EDGES, assert_fewer_rows_than_edges


def test_publish_job_shuffles_fewer_rows_than_edges(spark, large_graph, tmp_path):
    large_graph.write.parquet(f"{tmp_path}/link_edges.parquet")
    spark.sql("SELECT 0L AS vertex_id").write.parquet(f"{tmp_path}/start_pages.parquet")
    paths = sorted(brute_force.best_walks(EDGES, 0).items())
    lines = [f"{page}\t{distance} {prev}" for page, (distance, _, prev) in paths]
    with assert_fewer_rows_than_edges(spark):
        assert_rows(
            paths_publish_job(spark, str(tmp_path)), list(enumerate(lines, start=1))
        )
