"""Test cluster scalability: partition balance, shuffle counts and durable scratch storage."""

from collections import Counter
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from rankroute.operators.graph import adjacency, degrees
from rankroute.operators.ranking import RankGraph
from rankroute.operators.search import ShortestPathSearch
from rankroute.plans import edge_index
from rankroute.plans.edge_index import EdgeIndex
from rankroute.plans.numbering import with_position
from rankroute.plans.overrides import override_conf
from rankroute.plans.scratch import (
    CHECKPOINT_SETTING,
    IterationStore,
    cleanup_scratch,
    materialize,
    scratch_scope,
    shared_root,
)
from rankroute.plans.skew import HotKeys, lookup_join, many_to_many_join
from rankroute.queries.inputs import link_edges
from tests.compare import assert_rows, collect_rows

N_EDGES = 12_000


def make_skewed_edges(spark, n_edges: int):
    """Generate edges where half start at vertex 0 and two thirds of those are identical."""
    return spark.range(0, n_edges, 1, 24).selectExpr(
        "if(id % 6 < 3, 0, id % 997) AS src",
        "if(id % 6 < 2, 1, id % 1009) AS dst",
        "1L AS weight",
    )


@pytest.fixture
def skewed(spark, split_small_keys):
    return make_skewed_edges(spark, N_EDGES)


def get_max_partition_rows(df) -> int:
    return max(Counter(collect_rows(df.select(F.spark_partition_id()))).values())


def get_first_input_file(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://"))


def count_plan_operators(df, capsys) -> Counter:
    """Count physical plan operators, excluding those in the lineage of cached tables."""
    capsys.readouterr()
    df.explain()
    counts, cache_depth = Counter(), None
    for line in capsys.readouterr().out.splitlines()[1:]:
        operator = line.lstrip(" :+-*()0123456789")
        depth = len(line) - len(line.lstrip(" :+-"))
        if operator and (cache_depth is None or depth <= cache_depth):
            counts[operator.split()[0].split("(")[0]] += 1
            cache_depth = depth if operator.startswith("InMemoryTableScan") else None
    return counts


def test_edge_index_balances_hot_key_with_duplicate_edges(spark):
    n_edges = 300_000
    edges_df = make_skewed_edges(spark, n_edges)
    assert get_max_partition_rows(edges_df.repartition(8, "src")) > n_edges / 2
    with EdgeIndex.of(edges_df) as index:
        assert get_max_partition_rows(index.rows) < n_edges / 4


def test_edge_index_increases_partition_count_for_large_graphs(spark, monkeypatch):
    monkeypatch.setattr(edge_index, "MAX_PARTITION_EDGES", 10_000)
    index = EdgeIndex.of(make_skewed_edges(spark, 300_000))
    assert index.partitions > 20 and get_max_partition_rows(index.rows) < 30_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    facts_df = skewed.selectExpr("if(dst = 1, NULL, src) AS src", "dst")
    lookup_df = spark.range(0, 997, 2).selectExpr("id AS src", "id * 2 AS value")
    assert_rows(
        lookup_join(facts_df, lookup_df, ["src"], how),
        collect_rows(facts_df.join(lookup_df, "src", how)),
    )


def test_lookup_join_balances_partitions_without_broadcast(spark, skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    joined_df = lookup_join(skewed, spark.range(997).selectExpr("id AS src"), ["src"])
    assert get_max_partition_rows(joined_df) < N_EDGES / 4


@pytest.mark.usefixtures("split_small_keys")
def test_many_to_many_join_handles_hot_keys_on_both_sides(spark):
    left_df = spark.range(60).selectExpr("if(id < 40, id % 2, id) AS key", "id AS one")
    right_df = spark.range(60).selectExpr(
        "if(id < 40, id % 2 * 50, id) AS key", "id AS other"
    )
    assert_rows(
        many_to_many_join(left_df, right_df, ["key"]),
        collect_rows(left_df.join(right_df, "key")),
    )


@pytest.mark.usefixtures("split_small_keys")
def test_uniformly_frequent_keys_are_not_hot(spark):
    assert not HotKeys.of(spark.range(1000).selectExpr("id % 20 AS key"), ["key"])


def test_positions_are_contiguous_for_hot_keys(skewed):
    counts_by_src, expected = Counter(), []
    for src, dst, weight in sorted(collect_rows(skewed)):
        expected.append((src, dst, weight, counts_by_src[src]))
        counts_by_src[src] += 1
    assert_rows(with_position(skewed, ["dst"], ["src"]), expected)


def test_hub_adjacency_blocks_are_full_and_sorted(skewed):
    blocks = sorted(collect_rows(adjacency(skewed, 256).filter("id = 0").drop("id")))
    neighbors = sorted(dst for src, dst, _ in collect_rows(skewed) if src == 0)
    assert blocks == [
        (n // 256, neighbors[n : n + 256]) for n in range(0, len(neighbors), 256)
    ]


@pytest.mark.parametrize(("hot_key_rows", "shuffles_per_step"), [(N_EDGES, 1), (4, 2)])
def test_iterations_shuffle_state_but_not_edges(
    skewed, configure, capsys, hot_key_rows, shuffles_per_step
):
    configure("spark.rankroute.hotKeyRows", hot_key_rows)
    configure("spark.sql.adaptive.enabled", False)
    with RankGraph(skewed) as graph, EdgeIndex.of(skewed) as index:
        search = ShortestPathSearch(index)
        cases = [
            (graph, graph.uniform()),
            (search, materialize(search.start(index.senders()))),
        ]
        for algorithm, initial_df in cases:
            state_df = algorithm.step(initial_df)
            added_ops = count_plan_operators(
                algorithm.step(algorithm.step(state_df)), capsys
            ) - count_plan_operators(state_df, capsys)
            assert added_ops["InMemoryTableScan"] == 2 and not added_ops["Range"]
            assert added_ops["Exchange"] == 2 * shuffles_per_step


def test_edge_scan_prunes_columns_and_pushes_down_filters(spark, odd_tables, capsys):
    degrees(link_edges(spark, odd_tables)).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan


def test_iteration_store_keeps_only_latest_state_in_checkpoint_dir(spark):
    store = IterationStore()
    first_df = store(spark.range(3))
    second_df = store(first_df.selectExpr("id + 1 AS id"))
    old_path = get_first_input_file(first_df)
    new_path = get_first_input_file(second_df)
    assert new_path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
    assert new_path.exists() and not old_path.exists()


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_df = materialize(outer_df)
    assert (
        get_first_input_file(outer_df).exists()
        and not get_first_input_file(inner_df).exists()
    )


def test_edge_index_restores_conf_and_unpersists_on_error(spark, skewed):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), EdgeIndex.of(skewed) as index:
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf and not index.rows.storageLevel.useMemory


def test_overlapping_conf_overrides_restore_original_value(spark):
    key = "spark.sql.shuffle.partitions"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(override_conf(spark, {key: 2}))
        second.enter_context(override_conf(spark, {key: 3}))
        first.close()
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == "8"


def mock_session_without_shared_storage(
    spark, master: str, warehouse_dir: Path
) -> SimpleNamespace:
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    conf = {"spark.sql.warehouse.dir": str(warehouse_dir)}
    return SimpleNamespace(
        sparkContext=spark_context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_cluster_session_requires_checkpoint_dir(spark, tmp_path):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_root(mock_session_without_shared_storage(spark, "yarn", tmp_path))


def test_local_session_falls_back_to_warehouse_dir(spark, tmp_path):
    session = mock_session_without_shared_storage(spark, "local[2]", tmp_path)
    assert Path(shared_root(session)).parent == tmp_path
    assert shared_root(session) == shared_root(session)


def test_cleanup_scratch_removes_tables_not_referenced_by_result(spark):
    scratch_dfs = []

    @cleanup_scratch
    def run_operator():
        scratch_dfs.append(materialize(spark.range(3)))
        scratch_dfs.append(materialize(scratch_dfs[0]))
        return scratch_dfs[1].filter("id > 0")

    with scratch_scope():
        assert run_operator().count() == 2
        assert [get_first_input_file(df).exists() for df in scratch_dfs] == [
            False,
            True,
        ]
    assert not get_first_input_file(scratch_dfs[1]).exists()
