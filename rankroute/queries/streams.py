"""Streaming jobs, each backfilled by replaying a stored table in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from rankroute.operators.multi_source import distances_from
from rankroute.queries.inputs import (
    depots,
    first_depot,
    first_start_page,
    output_folder,
    roads,
)
from rankroute.sources.tables import read_table
from rankroute.streaming.job import StreamJob
from rankroute.streaming.links import (
    EdgeIngest,
    GraphGrowth,
    IncrementalShortestPaths,
    RankRefresh,
    VertexDegrees,
)
from rankroute.streaming.roads import RoadDistances, RoadUpserts, SlowTripAlerts

REFRESH_ITERATIONS = 5

_ARRIVAL_ORDER = {
    "edge_lines": "line_no",
    "link_edges": "unix_micros(loaded_at)",
    "road_changes": "change_id",
    "road_trips": "trip_id",
}


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    history = read_table(job.spark, data_dir, job.input_table)
    return job.backfill(history, _ARRIVAL_ORDER[job.input_table])


def stream_edge_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse edge lines as they arrive, and append each edge to a table exactly once."""
    return _backfill(
        EdgeIngest(spark, output_folder(spark, out, "edge-ingest")), data_dir
    )


def stream_vertex_degrees(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the vertices, their degrees and their dangling flags as links arrive."""
    return _backfill(
        VertexDegrees(spark, output_folder(spark, out, "vertex-degrees")), data_dir
    )


def stream_graph_growth(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track hourly graph growth, to decide when to recompute ranks."""
    return _backfill(
        GraphGrowth(spark, output_folder(spark, out, "graph-growth")), data_dir
    )


def stream_rank_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish updated ranks after each micro-batch of links."""
    out = output_folder(spark, out, "rank-refresh")
    return _backfill(RankRefresh(spark, out, REFRESH_ITERATIONS), data_dir)


def stream_shortest_paths(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the distances from the first start page as links arrive."""
    out = output_folder(spark, out, "growing-paths")
    return _backfill(
        IncrementalShortestPaths(spark, out, first_start_page(spark, data_dir)),
        data_dir,
    )


def stream_road_upserts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply upserts and deletes from the change stream to the road network."""
    out = output_folder(spark, out, "road-upserts")
    return _backfill(
        RoadUpserts(spark, out, read_table(spark, data_dir, "road_edges")), data_dir
    )


def stream_road_distances(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the travel times from the first depot as road changes arrive."""
    out = output_folder(spark, out, "road-distances")
    edges = read_table(spark, data_dir, "road_edges")
    return _backfill(
        RoadDistances(spark, out, edges, first_depot(spark, data_dir)), data_dir
    )


def stream_slow_trip_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit one alert for each trip from a depot that took far longer than its fastest route."""
    out = output_folder(spark, out, "slow-trips")
    distances = distances_from(roads(spark, data_dir), depots(spark, data_dir))
    return _backfill(SlowTripAlerts(spark, out, distances), data_dir)
