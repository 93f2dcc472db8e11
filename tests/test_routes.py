"""Test routing and connected-component operators on worst-case graph topologies."""

import random

import pytest

from rankroute.operators import closeness
from rankroute.operators.changes import apply_changes
from rankroute.operators.closures import find_critical_edges
from rankroute.operators.components import weak_components
from rankroute.operators.graph import non_negative_edges
from rankroute.operators.trees import (
    subtree_sizes,
    reconstruct_routes,
    find_unrooted_vertices,
)
from rankroute.plans import lanes
from rankroute.settings import SMALL_GRAPH_EDGES
from rankroute.sources.tables import read_table
from tests.compare import assert_rows, collect_rows, run_sql
from tests.odd_tables import load, parse_edges


def test_pointer_doubling_handles_deep_trees(spark):
    chain_df = spark.range(70).selectExpr(
        "id", "id AS distance", "id AS hops", "id - 1 AS prev"
    )
    assert_rows(
        reconstruct_routes(chain_df), [(n, n, list(range(n + 1))) for n in range(70)]
    )
    assert_rows(subtree_sizes(chain_df), [(n, n - 1, 70 - n) for n in range(70)])


def test_vertices_with_cyclic_predecessor_chains_are_unrooted(spark):
    rows = parse_edges("1 0 1; 2 1 1; 3 2 2; 4 3 3; 5 4 4; 6 9 7; 7 9 6; 8 9 7; 9 9 9")
    tree_df = spark.createDataFrame(rows, "id LONG, hops INT, prev LONG")
    assert_rows(find_unrooted_vertices(tree_df), [(6,), (7,), (8,), (9,)])


def test_weak_components_handles_long_chains(spark):
    chains_df = (
        spark.range(1200)
        .filter("id % 400 != 399")
        .selectExpr("id + 1 AS src", "id AS dst")
    )
    assert_rows(
        weak_components(chains_df), [(n, n // 400 * 400, 400) for n in range(1200)]
    )


def test_closeness_matches_across_small_and_large_graph_strategies(
    spark, odd_tables, configure, monkeypatch
):
    edges_df = non_negative_edges(
        read_table(spark, odd_tables, "graph_edges"), "graph_id"
    )
    monkeypatch.setattr(closeness, "SOURCES_PER_SHARE", 3)
    monkeypatch.setattr(closeness, "CELLS_AT_A_TIME", 10)
    expected = collect_rows(closeness.closeness(edges_df))
    configure(SMALL_GRAPH_EDGES.key, 2)
    monkeypatch.setattr(closeness, "WAVE_ROWS_PER_PARTITION", 6)
    assert_rows(closeness.closeness(edges_df), expected)


def test_closeness_implementations_match_on_thousands_of_vertices(spark, monkeypatch):
    tree_df = spark.range(1, 3000).selectExpr(
        "0L graph_id", "id DIV 8 src", "id dst", "id % 5 weight"
    )
    edges_df = tree_df.union(tree_df.selectExpr("graph_id", "src DIV 8", "dst", "3L"))
    expected = collect_rows(closeness.closeness(edges_df))
    monkeypatch.setattr(closeness, "MAX_SHARES", 11)
    monkeypatch.setattr(closeness, "CELLS_AT_A_TIME", None)
    assert_rows(closeness.closeness(edges_df), expected)
    assert len(expected) == 3000 and max(row[2] for row in expected) == 2999


def test_detour_can_visit_vertex_whose_shortest_path_uses_closed_edge(spark, graph):
    edges_df = graph("1 2 1; 2 9 1; 9 4 1; 1 4 10; 4 2 1; 4 5 20; 5 9 30")
    sources_df = spark.createDataFrame([(1,), (9,)], ["source_id"])
    result_df = find_critical_edges(
        edges_df.selectExpr("*", "src * 10 + dst AS edge_id"), sources_df
    )
    assert_rows(result_df, [(1, 9, 12, 2, 12), (1, 9, 29, 2, 60)])


def test_apply_changes_is_idempotent(spark, odd_tables):
    changes_df = read_table(spark, odd_tables, "road_changes")
    merged_df = apply_changes(read_table(spark, odd_tables, "road_edges"), changes_df)
    assert_rows(apply_changes(merged_df, changes_df), collect_rows(merged_df))
