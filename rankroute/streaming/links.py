"""Streaming jobs on an append-only link graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankroute.functions.clock import HOUR_MICROS, utc_hour_start
from rankroute.operators.graph import explode_endpoints, valid_edges, weighted_edges
from rankroute.operators.paths import STATE_SCHEMA, update_shortest_paths
from rankroute.operators.ranking import pagerank
from rankroute.operators.repair import repair_tree
from rankroute.plans.scratch import store_with_metrics
from rankroute.sources.batch_tables import AppendTable, UpsertTable
from rankroute.sources.edge_text import malformed_lines, parse_lines, sound_edges
from rankroute.sources.snapshots import Snapshots
from rankroute.streaming.job import StreamJob

# A link is late if it is loaded more than this many hours after it was seen.
LATE_AFTER_HOURS = 2


class EdgeIngest(StreamJob):
    """Parses incoming edge lines into an edge table and quarantines malformed lines."""

    input_table = "edge_lines"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_ddl = "file_name STRING, line_no LONG"
        self.edges = AppendTable(
            spark,
            f"{folder}/edges",
            f"{key_ddl}, position INT, src LONG, dst LONG, weight LONG",
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{key_ddl}, line STRING, reason STRING"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_lines(stream_df)

    def process(self, df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            self.edges.append(batch_id, sound_edges(df, "file_name", "line_no"))
            self.quarantine.append(batch_id, malformed_lines(df))
        finally:
            df.unpersist()

    def result(self) -> DataFrame:
        return self.edges.read()


class VertexDegrees(StreamJob):
    """Maintains each vertex's degrees, dangling flag and first-seen timestamp."""

    input_table = "link_edges"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "id LONG, out_degree LONG, in_degree LONG, dangling BOOLEAN, first_seen TIMESTAMP"
        self.vertices = UpsertTable(spark, f"{folder}/vertices", schema, ["id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            explode_endpoints(stream_df, "seen_at")
            .groupBy("id")
            .agg(
                F.expr("count_if(leaves) AS out_degree"),
                F.expr("count_if(NOT leaves) AS in_degree"),
                F.expr("min(seen_at) AS first_seen"),
            )
            .withColumn("dangling", F.expr("out_degree = 0"))
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.vertices.upsert(batch_id, df)

    def result(self) -> DataFrame:
        return self.vertices.read()


class GraphGrowth(StreamJob):
    """Counts edges, distinct sources and late edges per UTC hour of event time (``seen_at``).

    Each hour's sources are stored in a table so that the distinct count is exact. A batch reads
    and updates only the range of hours it affects.
    """

    input_table = "link_edges"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "hour_start TIMESTAMP, n_edges LONG, n_sources LONG, n_late LONG"
        self.hours = UpsertTable(spark, f"{folder}/hours", schema, ["hour_start"])
        self.sources = AppendTable(
            spark, f"{folder}/sources", "hour_micros LONG, src LONG"
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        delay = "unix_micros(loaded_at) - unix_micros(seen_at)"
        batch_counts, hour_range = store_with_metrics(
            valid_edges(df.filter("seen_at IS NOT NULL"), "seen_at", "loaded_at")
            .groupBy(
                F.expr(f"unix_micros({utc_hour_start('seen_at')}) AS hour_micros"),
                "src",
            )
            .agg(
                F.expr("count(*) AS n_edges"),
                F.expr(
                    f"count_if({delay} > {LATE_AFTER_HOURS * HOUR_MICROS}) AS n_late"
                ),
            ),
            first="coalesce(min(hour_micros), 0)",
            last="coalesce(max(hour_micros), 0)",
        )
        existing_sources = self.sources.read(before=batch_id).filter(
            F.col("hour_micros").between(hour_range["first"], hour_range["last"])
        )
        new_sources = self.sources.append(
            batch_id,
            batch_counts.join(existing_sources, ["hour_micros", "src"], "left_anti"),
        )
        hour_start = "timestamp_micros(hour_micros) AS hour_start"
        count_cols = ("n_edges", "n_sources", "n_late")
        totals = (
            batch_counts.selectExpr(hour_start, "n_edges", "n_late", "true AS touched")
            .unionByName(new_sources.selectExpr(hour_start, "1L AS n_sources"), True)
            .unionByName(self.hours.read(before=batch_id), True)
            .groupBy("hour_start")
            .agg(
                F.expr("bool_or(touched) AS touched"),
                *(F.sum(c).alias(c) for c in count_cols),
            )
        )
        self.hours.upsert(batch_id, totals.filter("touched"))

    def result(self) -> DataFrame:
        return self.hours.read()


class RankRefresh(StreamJob):
    """Recomputes and publishes undamped PageRank over all ingested edges after each batch.

    Each result is a full snapshot that becomes visible to readers only once committed.
    """

    input_table = "link_edges"

    def __init__(self, spark: SparkSession, folder: str, iterations: int):
        super().__init__(spark, folder)
        self.iterations = iterations
        self.edges = AppendTable(spark, f"{folder}/edges", "src LONG, dst LONG")
        self.publications = Snapshots(spark, f"{folder}/ranks", "batch")

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.edges.append(batch_id, valid_edges(df))
        self.publications.write(batch_id, pagerank(self.edges.read(), self.iterations))

    def result(self) -> DataFrame:
        return self.publications.read()


class IncrementalShortestPaths(StreamJob):
    """Maintains single-source shortest path distances as edges arrive.

    New edges can only shorten paths, so each batch resumes the search from the stored distances,
    starting at the vertices that gained an out-edge. Small updates look up only the rows they
    need. The full graph is processed only when a batch changes much of the shortest-path tree.
    """

    input_table = "link_edges"

    def __init__(self, spark: SparkSession, folder: str, source: int | None):
        super().__init__(spark, folder)
        self.source = source
        self.edges = AppendTable(
            spark, f"{folder}/edges", "src LONG, dst LONG, weight LONG", "src"
        )
        self.distances = UpsertTable(spark, f"{folder}/distances", STATE_SCHEMA, ["id"])

    def process(self, df: DataFrame, batch_id: int) -> None:
        added = self.edges.append(batch_id, weighted_edges(df))
        edges = self.edges.read()
        state = self.distances.read(before=batch_id)
        state_size = self.distances.n_versions(before=batch_id)
        updates = repair_tree(
            edges.where,
            state.where,
            self.source,
            state_size,
            added=added,
            removed=added.limit(0),
        )
        if updates is None:
            updates = update_shortest_paths(
                edges, self.source, state, added, only_changes=True
            )
        self.distances.upsert(batch_id, updates)

    def result(self) -> DataFrame:
        return self.distances.read().select("id", "distance")
