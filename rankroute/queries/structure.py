"""Structural queries on the link graph: vertices, degrees, adjacency lists and components."""

from pyspark.sql import DataFrame, SparkSession

from rankroute.operators import components, graph, rank_reports
from rankroute.plans.scratch import write_table
from rankroute.queries.inputs import link_edges, output_folder, pages
from rankroute.sources import result_text


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page that is the source or destination of a link."""
    return graph.vertices(link_edges(spark, data_dir))


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact vertex count."""
    return graph.vertex_count(link_edges(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's out-degree, the number of edges its rank is split across."""
    return graph.out_degrees(link_edges(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree and in-degree of each vertex."""
    return graph.degrees(link_edges(spark, data_dir))


def order_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vertex degrees sorted by id, the order used for published results."""
    return result_text.order_by_id(vertex_degrees(spark, data_dir))


def dangling_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertices with no out-edges, which are rank sinks and cannot be used as a source."""
    return graph.dangling_vertices(link_edges(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution, to identify high-degree vertices before a run."""
    return graph.degree_distribution(link_edges(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact graph statistics for sizing a run."""
    return graph.graph_summary(link_edges(spark, data_dir))


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vertex's adjacency list. High-degree vertices span multiple rows."""
    return graph.adjacency(link_edges(spark, data_dir))


def weighted_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted adjacency list of each vertex that has out-edges."""
    return graph.weighted_adjacency(link_edges(spark, data_dir))


def adjacency_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split weighted adjacency lists into blocks of 256, for consumers with record size limits."""
    return graph.weighted_adjacency(link_edges(spark, data_dir), block_size=256)


def collapse_parallel_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collapse parallel edges and write one row per ``(src, dst)`` pair."""
    out_dir = output_folder(spark, out_dir, "compact-edges")
    return write_table(
        graph.collapse_parallel_edges(link_edges(spark, data_dir)), out_dir
    )


def renumber_vertices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a dense id mapping and the renumbered edges, for consumers limited to 32-bit ids."""
    out_dir = output_folder(spark, out_dir, "renumbered")
    edges = graph.valid_edges(link_edges(spark, data_dir), "weight")
    mapping = write_table(graph.assign_dense_ids(edges), f"{out_dir}/mapping")
    renumbered = graph.relabel_edges(edges, mapping, "dense_id")
    write_table(renumbered.select("src", "dst", "weight"), f"{out_dir}/edges")
    return mapping


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogued pages with no inbound links from other pages."""
    return rank_reports.orphan_pages(
        link_edges(spark, data_dir), pages(spark, data_dir)
    )


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return components.weak_components(link_edges(spark, data_dir))


def rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and flag rank traps, which have no outgoing links."""
    return components.strong_components(link_edges(spark, data_dir))
