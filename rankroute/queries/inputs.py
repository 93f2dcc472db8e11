"""Readers that adapt the input tables to the schemas the operators expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankroute.operators.graph import non_negative_edges
from rankroute.plans.scratch import fresh_path
from rankroute.sources.files import require_absent
from rankroute.sources.tables import read_table


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_edges")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_pages").withColumnRenamed(
        "vertex_id", "id"
    )


def votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spam_votes").withColumnRenamed(
        "vertex_id", "id"
    )


def start_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "start_pages").withColumnRenamed(
        "vertex_id", "source_id"
    )


def first_start_page(spark: SparkSession, data_dir: str) -> int | None:
    """Return the minimum start page ID, used for single-source searches on the link graph."""
    return start_pages(spark, data_dir).agg(F.min("source_id")).first()[0]


def roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the road edges that have a non-null, non-negative travel time."""
    return non_negative_edges(read_table(spark, data_dir, "road_edges"))


def depots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_depots").withColumnRenamed(
        "vertex_id", "source_id"
    )


def first_depot(spark: SparkSession, data_dir: str) -> int | None:
    """Return the minimum depot ID, used for single-source searches on the road network."""
    return depots(spark, data_dir).agg(F.min("source_id")).first()[0]


def trip_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(trip_id, origin_id, target_id)`` per trip, deduplicating repeated uploads."""
    trips = read_table(spark, data_dir, "road_trips")
    return trips.select("trip_id", "origin_id", "target_id").distinct()


def output_folder(spark: SparkSession, out: str | None, label: str) -> str:
    """Return ``out``, which must not exist yet, or default to a new path named after ``label``."""
    if out is None:
        return fresh_path(spark, label)
    require_absent(spark, out)
    return out
