"""Streaming jobs on a road network whose edges can be inserted, updated and deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankroute.operators import changes
from rankroute.operators.graph import non_negative_edges
from rankroute.operators.paths import (
    STATE_SCHEMA,
    update_shortest_paths,
    reachable,
    shortest_path_tree,
    prune_invalidated_paths,
)
from rankroute.operators.repair import repair_tree
from rankroute.plans.scratch import materialize, store_with_metrics, scratch_scope
from rankroute.plans.skew import lookup_join
from rankroute.sources.batch_tables import AppendTable, UpsertTable
from rankroute.sources.tables import SCHEMAS
from rankroute.streaming.job import StreamJob

# Batch id of the initial network load, which precedes the stream's first batch.
INITIAL_BATCH = -1


class RoadUpserts(StreamJob):
    """Applies a change data capture (CDC) stream to an edge table initialized from ``edges``.

    Deleted edges are kept as tombstones so that an older, late-arriving upsert cannot restore them.
    """

    input_table = "road_changes"

    def __init__(self, spark: SparkSession, folder: str, edges: DataFrame):
        super().__init__(spark, folder)
        self.versions = UpsertTable(
            spark,
            f"{folder}/edges",
            changes.VERSION_SCHEMA,
            ["edge_id"],
            changes.PRECEDENCE,
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", SCHEMAS[self.input_table]
        )
        if self.versions.is_new():
            self.versions.upsert(INITIAL_BATCH, changes.edges_to_versions(edges))

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch_id, changes.get_rejected_changes(df))
        self.versions.upsert(
            batch_id, changes.get_latest_versions(changes.changes_to_versions(df))
        )

    def network(self) -> DataFrame:
        """Return the active edges as of the latest batch."""
        return changes.get_active_edges(self.versions.read())

    def result(self) -> DataFrame:
        return self.network().drop("changed_at")


class RoadDistances(RoadUpserts):
    """Maintains single-source travel times in addition to the edge table.

    Each batch recomputes only the subtrees below changed roads and writes only the changed rows.
    Small updates look up only the roads and distances they need. The full network is processed
    only when a batch changes much of the shortest-path tree.
    """

    def __init__(
        self, spark: SparkSession, folder: str, edges: DataFrame, source: int | None
    ):
        super().__init__(spark, folder, edges)
        self.source = source
        self.distances = UpsertTable(spark, f"{folder}/distances", STATE_SCHEMA, ["id"])
        if self.distances.is_new():
            with scratch_scope():
                tree = shortest_path_tree(non_negative_edges(self.network()), source)
                self.distances.upsert(INITIAL_BATCH, tree)

    def process(self, df: DataFrame, batch_id: int) -> None:
        super().process(df, batch_id)
        updates = self._repaired(changes.changes_to_versions(df), batch_id)
        self.distances.upsert(
            batch_id, self._searched(batch_id) if updates is None else updates
        )

    def _repaired(self, changed_edges: DataFrame, batch_id: int) -> DataFrame | None:
        def get_usable_edges(versions: DataFrame) -> DataFrame:
            return non_negative_edges(changes.get_active_edges(versions))

        old = materialize(
            get_usable_edges(self.versions.at_keys(changed_edges, before=batch_id))
        )
        new = materialize(get_usable_edges(self.versions.at_keys(changed_edges)))
        return repair_tree(
            lambda condition: get_usable_edges(self.versions.lookup(condition)),
            lambda condition: reachable(
                self.distances.lookup(condition, before=batch_id)
            ),
            self.source,
            self.distances.n_versions(before=batch_id),
            added=new.subtract(old),
            removed=old.subtract(new),
        )

    def _searched(self, batch_id: int) -> DataFrame:
        edges = materialize(non_negative_edges(self.network()))
        state = materialize(reachable(self.distances.read(before=batch_id)))
        new_state = update_shortest_paths(
            edges, self.source, prune_invalidated_paths(edges, state)
        )
        unreachable = state.select("id").join(new_state, "id", "left_anti")
        return new_state.join(state, new_state.columns, "left_anti").unionByName(
            unreachable, True
        )

    def result(self) -> DataFrame:
        return (
            self.distances.read()
            .filter("distance IS NOT NULL")
            .select("id", "distance")
        )


class SlowTripAlerts(StreamJob):
    """Emits one alert per trip whose duration exceeds ``factor * distance + slack_s``.

    ``distances (source_id, id, distance)`` should be materialized, since every batch scans it.
    To deduplicate alerts, a batch reads only the existing ones within its own trip id range.
    """

    input_table = "road_trips"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        distances: DataFrame,
        factor: int = 2,
        slack_s: int = 120,
    ):
        super().__init__(spark, folder)
        self.distances = distances.select(
            F.col("source_id").alias("origin_id"),
            F.col("id").alias("target_id"),
            "distance",
            F.expr(
                f"try_add(try_multiply(distance, {factor}), {slack_s}) AS allowed_s"
            ),
        )
        schema = "trip_id LONG, duration_s LONG, distance LONG"
        self.alerts = AppendTable(spark, f"{folder}/alerts", schema, "trip_id")

    def process(self, df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so Spark knows its size and can broadcast it when it is small.
        trips, trip_id_range = store_with_metrics(
            df.select("trip_id", "origin_id", "target_id", "duration_s").distinct(),
            first="coalesce(min(trip_id), 0)",
            last="coalesce(max(trip_id), 0)",
        )
        slow_trips = materialize(
            lookup_join(trips, self.distances, ["origin_id", "target_id"])
            .filter("duration_s > allowed_s")
            .select("trip_id", "duration_s", "distance")
        )
        existing_alerts = (
            self.alerts.read(before=batch_id)
            .filter(
                F.col("trip_id").between(trip_id_range["first"], trip_id_range["last"])
            )
            .join(slow_trips, "trip_id", "left_semi")
        )
        self.alerts.append(
            batch_id, slow_trips.join(existing_alerts, "trip_id", "left_anti")
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
