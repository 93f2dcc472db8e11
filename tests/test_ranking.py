"""Test PageRank against hand-computed ranks."""

import pytest

from rankroute import (
    NotConvergedError,
    converged_pagerank,
    init_ranks,
    pagerank,
    pagerank_step,
    ranks_above,
    snapshot_state,
)
from rankroute.functions.numeric import rounded_sort_key
from rankroute.operators.ranking import rank_state, topic_pagerank, weighted_pagerank
from rankroute.plans import lanes
from tests.compare import assert_rows, collect_rows

BASIC_EDGES = "1 2 1; 1 3 1; 2 3 1; 3 1 1; 4 3 1"
DANGLING_VERTEX_EDGES = "1 2 1; 2 3 1; 2 4 1; 3 1 1"
PARALLEL_EDGES = "1 2 1; 1 2 7; 1 2 9; 1 1 1; 2 1 1"


@pytest.mark.parametrize(
    ("edges", "iterations", "expected"),
    [
        (BASIC_EDGES, 0, [0.25, 0.25, 0.25, 0.25]),
        (BASIC_EDGES, 1, [0.25, 0.125, 0.625, 0.0]),
        (BASIC_EDGES, 2, [0.625, 0.125, 0.25, 0.0]),
        (DANGLING_VERTEX_EDGES, 1, [0.25, 0.25, 0.125, 0.375]),
        (DANGLING_VERTEX_EDGES, 2, [0.125, 0.25, 0.125, 0.5]),
        (PARALLEL_EDGES, 1, [0.625, 0.375]),
        (PARALLEL_EDGES, 2, [0.53125, 0.46875]),
    ],
)
def test_pagerank_matches_known_ranks(graph, edges, iterations, expected):
    assert sorted(collect_rows(pagerank(graph(edges), iterations))) == list(
        enumerate(expected, start=1)
    )


def test_rank_threshold_is_exclusive(graph):
    ranks_df = pagerank(graph(BASIC_EDGES), 2)
    assert_rows(ranks_above(ranks_df, 0.25).select("id"), [(1,)])
    assert_rows(ranks_above(ranks_df, 0).select("id"), [(1,), (2,), (3,)])


def test_pagerank_rejects_negative_iterations(graph):
    with pytest.raises(ValueError, match="iterations"):
        pagerank(graph(BASIC_EDGES), -1)


def test_pagerank_step_resumes_from_snapshot(graph, tmp_path):
    edges_df = graph(DANGLING_VERTEX_EDGES)
    snapshot_df = snapshot_state(
        pagerank_step(edges_df, init_ranks(edges_df)), str(tmp_path), 1
    )
    assert_rows(
        pagerank_step(edges_df, snapshot_df), collect_rows(rank_state(edges_df, 2))
    )
    with pytest.raises(FileExistsError):
        snapshot_state(snapshot_df, str(tmp_path), 1)


def test_weighted_pagerank_handles_weight_sum_exceeding_bigint(graph):
    edges_df = graph(f"1 2 {2**61}; 1 3 {3 * 2**61}; 1 4 -5; 2 1 0; 3 4 1")
    assert_rows(
        weighted_pagerank(edges_df, 1), [(1, 0.0), (2, 0.3125), (3, 0.1875), (4, 0.5)]
    )


def test_topic_pagerank_is_unchanged_when_topics_exceed_max_lanes(
    spark, graph, monkeypatch
):
    seeds_df = spark.sql(
        "SELECT * FROM VALUES ('a', 1L), ('b', 2L), ('b', 4L) AS starts(topic, id)"
    )
    expected = collect_rows(topic_pagerank(graph(BASIC_EDGES), seeds_df, 3))
    monkeypatch.setattr(lanes, "MAX_LANES", 1)
    assert_rows(topic_pagerank(graph(BASIC_EDGES), seeds_df, 3), expected)


def test_converged_pagerank_raises_at_iteration_limit(graph):
    with pytest.raises(NotConvergedError):
        converged_pagerank(graph(BASIC_EDGES), max_iterations=2)


def test_sort_key_rounds_to_nine_significant_digits(spark):
    groups = [
        [0.0],
        [1e-300],
        [9.99999999e-5],
        [9.9999999996e-5, 1e-4, 1.000000004e-4],
        [1.0],
    ]
    ranks_df = spark.createDataFrame(
        [(value,) for group in groups for value in group], "rank DOUBLE"
    )
    sort_keys = dict(
        collect_rows(ranks_df.selectExpr("rank", rounded_sort_key("rank")))
    )
    assert all(len({sort_keys[value] for value in group}) == 1 for group in groups)
    assert [sort_keys[group[0]] for group in groups] == sorted(set(sort_keys.values()))
