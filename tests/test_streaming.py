"""Test streaming failure recovery and that results are independent of order and batch size."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rankroute.operators.multi_source import distances_from
from rankroute.operators.paths import shortest_path_tree, prune_invalidated_paths
from rankroute.plans.edge_index import EdgeIndex
from rankroute.queries import streams_sql
from rankroute.queries.inputs import depots, roads
from rankroute.sources.batch_tables import AppendTable, UpsertTable
from rankroute.sources.tables import read_table
from rankroute.streaming.links import (
    EdgeIngest,
    GraphGrowth,
    IncrementalShortestPaths,
    RankRefresh,
    VertexDegrees,
)
from rankroute.streaming.roads import RoadDistances, RoadUpserts, SlowTripAlerts
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows
from tests.odd_tables import EDGE_CASE_ROWS, timestamp_at, parse_edges, to_arrow


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes rows to a new landing file and returns its directory."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_landing_file(table_name: str, rows: list[tuple]) -> str:
        pq.write_table(
            to_arrow(table_name, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        return str(landing_dir)

    return write_landing_file


def crash_before_commit(job):
    original_process = job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise ConnectionError("lost between storing a batch and committing it")

    job.process = process_and_crash
    return job


def get_job_args(job_class, spark, data_dir) -> list:
    if job_class is SlowTripAlerts:
        return [distances_from(roads(spark, data_dir), depots(spark, data_dir))]
    road_edges_df = read_table(spark, data_dir, "road_edges")
    return {
        RankRefresh: [5],
        IncrementalShortestPaths: [100],
        RoadUpserts: [road_edges_df],
        RoadDistances: [road_edges_df, 1],
    }.get(job_class, [])


@pytest.mark.parametrize(
    ("job_class", "sql", "n_quarantined"),
    [
        pytest.param(EdgeIngest, streams_sql.INGESTED_EDGES, 16, id="ingest"),
        pytest.param(VertexDegrees, streams_sql.CURRENT_DEGREES, None, id="degrees"),
        pytest.param(GraphGrowth, streams_sql.HOURLY_GROWTH, None, id="growth"),
        pytest.param(RankRefresh, streams_sql.REFRESHED_RANKS, None, id="ranks"),
        pytest.param(
            IncrementalShortestPaths, streams_sql.LINK_DISTANCES, None, id="paths"
        ),
        pytest.param(RoadUpserts, streams_sql.CURRENT_ROADS, 4, id="upserts"),
        pytest.param(RoadDistances, streams_sql.ROAD_DISTANCES, 4, id="road distances"),
        pytest.param(SlowTripAlerts, streams_sql.SLOW_TRIPS, None, id="alerts"),
    ],
)
def test_batch_replay_is_idempotent(
    spark, odd_tables, tmp_path, deliver, job_class, sql, n_quarantined
):
    job_args = (
        spark,
        str(tmp_path / "job"),
        *get_job_args(job_class, spark, odd_tables),
    )
    table_name = job_class.input_table
    job_class(*job_args).catch_up(deliver(table_name, EDGE_CASE_ROWS[table_name][::2]))
    landing_dir = deliver(table_name, EDGE_CASE_ROWS[table_name][1::2])
    with pytest.raises(StreamingQueryException, match="lost between"):
        crash_before_commit(job_class(*job_args)).catch_up(landing_dir)
    restarted_job = job_class(*job_args)
    restarted_job.catch_up(landing_dir)
    assert_matches_sql(restarted_job.result(), sql, odd_tables)
    if n_quarantined:
        assert restarted_job.quarantine.read().count() == n_quarantined


def test_road_distances_reflect_edge_deletes_and_upserts(
    spark, graph, tmp_path, deliver
):
    edges_df = graph("1 2 1; 2 3 1; 2 4 9; 3 4 1").selectExpr(
        "src * 10 + dst AS edge_id", "*"
    )
    job = RoadDistances(spark, str(tmp_path / "job"), edges_df, 1)
    assert_rows(job.result(), [(1, 0), (2, 1), (3, 2), (4, 3)])
    for change, expected in [
        (
            (1, 23, "delete", None, None, None, timestamp_at(1)),
            [(1, 0), (2, 1), (4, 10)],
        ),
        ((2, 24, "upsert", 2, 4, 20, timestamp_at(2)), [(1, 0), (2, 1), (4, 21)]),
        ((3, 12, "upsert", 1, 2, -1, timestamp_at(3)), []),
        ((4, 12, "upsert", 1, 3, 0, timestamp_at(4)), [(1, 0), (3, 0), (4, 1)]),
    ]:
        job.catch_up(deliver("road_changes", [change]))
        assert_rows(job.result(), expected)


# A small subgraph affected by the updates, plus many unaffected vertices.
WIDE_GRAPH = parse_edges("1 2 1; 2 3 1; 3 4 1; 3 5 1; 2 4 9") + [
    (1, n, 1) for n in range(10, 900)
]


def brute_force_distances(edges) -> list[tuple]:
    return [
        (vertex, walk[0]) for vertex, walk in brute_force.best_walks(edges, 1).items()
    ]


def test_edge_delete_recomputes_only_affected_subtree(
    spark, tmp_path, deliver, monkeypatch
):
    edge_rows = [(edge_id, *edge) for edge_id, edge in enumerate(WIDE_GRAPH)]
    edges_df = spark.createDataFrame(edge_rows, ["edge_id", "src", "dst", "weight"])
    job = RoadDistances(spark, str(tmp_path / "job"), edges_df, 1)
    monkeypatch.delattr(EdgeIndex, "of")
    job.catch_up(
        deliver("road_changes", [(1, 1, "delete", None, None, None, timestamp_at(1))])
    )
    assert_rows(job.result(), brute_force_distances(WIDE_GRAPH[:1] + WIDE_GRAPH[2:]))
    written_df = spark.read.parquet(*map(str, tmp_path.glob("job/distances/batch=0/*")))
    assert_rows(written_df.select("id", "distance"), [(3, None), (4, 10), (5, None)])


def test_edge_insert_does_not_rebuild_edge_index(spark, tmp_path, deliver, monkeypatch):
    job = IncrementalShortestPaths(spark, str(tmp_path / "job"), 1)
    job.catch_up(
        deliver("link_edges", [(*edge, None, timestamp_at(0)) for edge in WIDE_GRAPH])
    )
    monkeypatch.delattr(EdgeIndex, "of")
    job.catch_up(deliver("link_edges", [(1, 3, -4, None, timestamp_at(1))]))
    assert_rows(job.result(), brute_force_distances([*WIDE_GRAPH, (1, 3, -4)]))


def test_pruning_removes_only_subtree_of_invalidated_edge(graph):
    tree_df = shortest_path_tree(graph("1 2 1; 2 3 1; 1 4 50; 4 5 50"), 1)
    pruned_df = prune_invalidated_paths(graph("1 2 2; 2 3 1; 1 4 50; 4 5 49"), tree_df)
    assert_rows(pruned_df.select("id"), [(1,), (4,), (5,)])


def test_negative_cycle_fails_stream_and_preserves_last_distances(
    spark, tmp_path, deliver
):
    job = IncrementalShortestPaths(spark, str(tmp_path / "job"), 1)
    job.catch_up(deliver("link_edges", [(1, 2, 1, None, timestamp_at(0))]))
    with pytest.raises(StreamingQueryException, match="NegativeCycleError"):
        job.catch_up(deliver("link_edges", [(2, 1, -2, None, timestamp_at(1))]))
    assert_rows(job.result(), [(1, 0), (2, 1)])


def test_catch_up_processes_multiple_micro_batches(
    spark, odd_tables, tmp_path, deliver
):
    for offset in range(3):
        landing_dir = deliver("link_edges", EDGE_CASE_ROWS["link_edges"][offset::3])
    job = VertexDegrees(spark, str(tmp_path / "job"))
    job.catch_up(landing_dir, files_per_batch=1)
    assert len(list(tmp_path.glob("job/vertices/batch=*"))) == 3
    assert_matches_sql(job.result(), streams_sql.CURRENT_DEGREES, odd_tables)


def test_upsert_table_compaction_limits_read_amplification(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id LONG, value LONG", ["id"], compact_every=2
    )
    for batch_id in range(4):
        table.upsert(
            batch_id,
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS value"
            ),
        )
    assert_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])
    assert_rows(table.read(before=2), [(0, 0), (1, 1), (2, 1)])
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "through=2",
        "batch=3",
    }


def test_append_table_compacts_batches_into_tiers(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id LONG", "id", compact_every=2)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        table.append(batch_id, spark.range(batch_id, batch_id + 1))
    assert_rows(table.read(), [(n,) for n in range(7)])
    assert_rows(table.read(before=3), [(0,), (1,), (2,)])
    scanned_dirs = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert scanned_dirs == {"tier2=0", "tier1=2", "batch=6"}
