"""Block-based PageRank on a large graph, with and without spam pages."""

from rankroute.operators.rank_reports import pagerank_without_spam
from tests import brute_force
from tests.compare import assert_rows
from tests.large_graph import LINKS, assert_fewer_rows_than_edges


def test_full_and_spam_filtered_pagerank_shuffle_fewer_rows_than_edges(
    spark, large_graph
):
    full_ranks = brute_force.ranks(LINKS, 6)
    clean_ranks = brute_force.ranks([link for link in LINKS if 1 not in link], 6)
    with assert_fewer_rows_than_edges(spark):
        actual = pagerank_without_spam(
            large_graph, spark.sql("SELECT 1L id, true is_spam"), 6
        )
        assert_rows(
            actual,
            [
                (page, page == 1, full_ranks[page], clean_ranks.get(page))
                for page in full_ranks
            ],
        )
