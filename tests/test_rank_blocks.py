"""Test that PageRank on large graphs shuffles edges once, then shuffles only packed values."""

import random

import pytest

from rankroute.operators import ranking
from rankroute.settings import HOT_KEY_ROWS, LARGE_STATE_ROWS
from tests.compare import collect_rows
from tests.traffic import measure_shuffle

SIZE = 3000


@pytest.fixture
def links(configure) -> list[tuple[int, int]]:
    """Build a graph with a hub, a closed cycle and dangling vertices, configured as large."""
    configure(LARGE_STATE_ROWS.key, 1)
    configure(HOT_KEY_ROWS.key, 100)
    rng = random.Random(7)
    hub_edges = [(0, n) for n in range(SIZE)]
    cycle_edges = [(1, 2), (2, 1), (3, 0), (3, 1), (3, 1)]
    return (
        hub_edges
        + cycle_edges
        + [(n, rng.randrange(SIZE)) for n in range(4, SIZE - 300)]
    )


def history(
    edges: list[tuple[int, int]], iterations: int, alpha: float
) -> list[list[float]]:
    adjacency = [[] for _ in range(SIZE)]
    states = [[1 / SIZE] * SIZE]
    for src, dst in edges:
        adjacency[src].append(dst)
    for _ in range(iterations):
        next_ranks = [alpha / SIZE] * SIZE
        for src, rank in enumerate(states[-1]):
            for dst in adjacency[src] or [src]:
                next_ranks[dst] += (1 - alpha) * rank / max(len(adjacency[src]), 1)
        states.append(next_ranks)
    return states


def test_converged_pagerank_meets_tolerance_with_bounded_shuffle(spark, links):
    with measure_shuffle(spark) as shuffle_metrics:
        result_df = ranking.converged_pagerank(
            spark.createDataFrame(links, ["src", "dst"])
        )
    actual = dict(collect_rows(result_df))
    expected = history(links, 150, 0.15)[-1]
    assert (
        len(actual) == SIZE
        and sum(abs(actual[n] - expected[n]) for n in range(SIZE)) <= 1e-4
    )
    assert 0 < shuffle_metrics.rows < 15 * SIZE


def test_damped_pagerank_matches_reference_with_bounded_shuffle(spark, links):
    with measure_shuffle(spark) as shuffle_metrics:
        result_df = ranking.damped_pagerank(
            spark.createDataFrame(links, ["src", "dst"]), 17
        )
    expected = dict(enumerate(history(links, 17, 0.15)[-1]))
    assert dict(collect_rows(result_df)) == pytest.approx(expected, rel=1e-12)
    assert 0 < shuffle_metrics.rows < 15 * SIZE


def test_rank_by_round_matches_reference_with_bounded_shuffle(spark, links):
    with measure_shuffle(spark) as shuffle_metrics:
        result_df = ranking.rank_by_round(
            spark.createDataFrame(links, ["src", "dst"]), 6
        )
    expected = dict(enumerate(map(max, history(links, 6, 0.0)[1:]), start=1))
    assert dict(collect_rows(result_df.select("round", "max_rank"))) == pytest.approx(
        expected, rel=1e-12
    )
    assert 0 < shuffle_metrics.rows < 15 * SIZE
