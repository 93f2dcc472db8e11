"""Block-based PageRank comparison of two large crawls."""

from rankroute.operators.rank_reports import rank_shift
from rankroute.settings import LARGE_STATE_ROWS
from tests import brute_force
from tests.compare import assert_rows
from tests.large_graph import LINKS, assert_fewer_rows_than_edges
from tests.traffic import measure_shuffle


def test_rank_shift_shuffles_fewer_rows_than_edges(spark, large_graph):
    crawls = [(src, dst) for src, dst in LINKS if src < dst], LINKS
    old_scores, new_scores = (
        {page: rank * len(ranks) for page, rank in ranks.items()}
        for ranks in (brute_force.ranks(links, 6) for links in crawls)
    )
    with assert_fewer_rows_than_edges(spark):
        actual = rank_shift(large_graph.filter("src < dst"), large_graph, 6, 0.1).drop(
            "trend"
        )
        assert_rows(
            actual,
            [(page, old_scores.get(page), score) for page, score in new_scores.items()],
        )


def test_rank_shift_shuffles_fewer_rows_than_vertices(spark, configure):
    configure(LARGE_STATE_ROWS.key, 1)
    size = 20_000
    edges = spark.range(0, size, 2).selectExpr("id AS src", "id + 1 AS dst")
    with measure_shuffle(spark) as shuffle:
        actual = rank_shift(edges.filter("src < 100"), edges, 6, 0.1).drop("trend")
    scores = [2.0 * (page % 2) for page in range(size)]
    assert_rows(
        actual,
        [(n, score if n < 100 else None, score) for n, score in enumerate(scores)],
    )
    assert shuffle.rows < size
