"""Shortest-path queries on the link graph, using the start pages as sources."""

from pyspark.sql import DataFrame, SparkSession

from rankroute.operators import multi_source, paths
from rankroute.plans.scratch import write_table
from rankroute.queries.inputs import (
    first_start_page,
    link_edges,
    output_folder,
    start_pages,
)
from rankroute.sources import result_text

MAX_HOPS = 5
# Hop limit of the intermediate state that the single-step queries start from.
INSPECTED_HOPS = 3
LONGEST_COMPARED_LIMIT = 10


def _read_graph_and_source(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int | None]:
    return link_edges(spark, data_dir), first_start_page(spark, data_dir)


def init_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest-path state before the first iteration."""
    return paths.init_distances(*_read_graph_and_source(spark, data_dir))


def reachable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages reachable from any start page, each with its nearest start page."""
    edges = link_edges(spark, data_dir)
    return paths.reachable(
        multi_source.nearest_source(edges, start_pages(spark, data_dir))
    )


def relax_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relax edges after three iterations and flag the candidates that improve a distance."""
    edges, source = _read_graph_and_source(spark, data_dir)
    candidates = paths.relax_with_current_distance(
        edges, paths.bounded_path_state(edges, source, INSPECTED_HOPS)
    )
    return candidates.selectExpr(
        "id", "distance", "prev", "current IS NULL OR distance < current AS improves"
    )


def shortest_path_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one more iteration on the state after three iterations."""
    edges, source = _read_graph_and_source(spark, data_dir)
    return paths.shortest_path_step(
        edges, paths.bounded_path_state(edges, source, INSPECTED_HOPS)
    )


def bounded_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths of at most five hops."""
    return paths.bounded_shortest_paths(
        *_read_graph_and_source(spark, data_dir), MAX_HOPS
    )


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths with no hop limit."""
    return paths.shortest_paths(*_read_graph_and_source(spark, data_dir))


def write_paths(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the shortest paths of at most five hops as text and read them back."""
    out = output_folder(spark, out, "paths")
    result_text.write_paths(bounded_shortest_paths(spark, data_dir), out)
    return result_text.read_paths(spark, out)


def paths_publish_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the final distances, export them as text, and number the lines in output order."""
    out = output_folder(spark, out, "paths-publish")
    result_text.write_paths(
        write_table(shortest_paths(spark, data_dir), f"{out}/state"), f"{out}/paths"
    )
    return result_text.read_numbered_lines(spark, f"{out}/paths")


def reach_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices reached and improved per iteration, to track convergence."""
    return paths.reach_by_round(*_read_graph_and_source(spark, data_dir))


def hop_limit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hop limit up to ten with the unbounded result, to help tune the limit."""
    return paths.hop_limit_gap(
        *_read_graph_and_source(spark, data_dir), LONGEST_COMPARED_LIMIT
    )


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's hop count from the nearest start page, keeping unreachable pages."""
    return multi_source.hop_distances(
        link_edges(spark, data_dir), start_pages(spark, data_dir)
    )
