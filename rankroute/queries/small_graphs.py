"""Batch queries over many independent graphs and their queued run requests."""

from pyspark.sql import DataFrame, SparkSession

from rankroute.operators import run_queue
from rankroute.operators.closeness import closeness
from rankroute.operators.graph import non_negative_edges
from rankroute.plans.scratch import write_table
from rankroute.queries.inputs import output_folder
from rankroute.sources.tables import read_table


def _read_runs_and_edges(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "graph_runs"), read_table(
        spark, data_dir, "graph_edges"
    )


def run_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which queued runs would be rejected or return no rows, and why."""
    return run_queue.audit_runs(*_read_runs_and_edges(spark, data_dir))


def rank_runs_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all queued PageRank runs."""
    return run_queue.execute_rank_runs(*_read_runs_and_edges(spark, data_dir))


def paths_runs_batch(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Execute all queued shortest-path runs, recording the reason when a run has no result."""
    out = output_folder(spark, out, "ended-runs")
    results, terminated_runs = run_queue.execute_path_runs(
        *_read_runs_and_edges(spark, data_dir)
    )
    write_table(terminated_runs, out)
    return results


def negative_cycle_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sources whose shortest paths never converge because of a negative cycle."""
    return run_queue.negative_cycle_vertices(read_table(spark, data_dir, "graph_edges"))


def all_pairs_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closeness centrality of each vertex within its graph."""
    return closeness(
        non_negative_edges(read_table(spark, data_dir, "graph_edges"), "graph_id")
    )
