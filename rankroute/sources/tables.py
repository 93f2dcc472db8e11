"""The input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "edge_lines": "file_name STRING, line_no BIGINT, line STRING",
    "link_edges": "src BIGINT, dst BIGINT, weight BIGINT, seen_at TIMESTAMP, loaded_at TIMESTAMP",
    "link_pages": "vertex_id BIGINT, site STRING, url STRING",
    "start_pages": "vertex_id BIGINT, topic STRING",
    "spam_votes": "vertex_id BIGINT, is_spam BOOLEAN",
    "road_edges": "edge_id BIGINT, src BIGINT, dst BIGINT, weight BIGINT, energy BIGINT",
    "road_changes": (
        "change_id BIGINT, edge_id BIGINT, op STRING, src BIGINT, dst BIGINT, weight BIGINT, "
        "changed_at TIMESTAMP"
    ),
    "road_depots": "vertex_id BIGINT, depot_name STRING, budget BIGINT",
    "road_trips": (
        "trip_id BIGINT, origin_id BIGINT, target_id BIGINT, started_at TIMESTAMP, "
        "duration_s BIGINT"
    ),
    "trip_steps": "trip_id BIGINT, step_no BIGINT, vertex_id BIGINT",
    "timed_drives": "drive_id BIGINT, trip_id BIGINT, duration_s BIGINT",
    "graph_edges": "graph_id BIGINT, src BIGINT, dst BIGINT, weight BIGINT",
    "graph_runs": (
        "run_id BIGINT, graph_id BIGINT, job STRING, iterations INT, alpha DOUBLE, "
        "threshold DOUBLE, source_id BIGINT"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
