"""Topic-sensitive PageRank on a large graph shares blocks across topics."""

import numpy as np

from rankroute.functions.arrays import pack, unpack
from rankroute.operators.ranking import topic_pagerank
from rankroute.settings import LARGE_STATE_ROWS
from tests import brute_force
from tests.compare import assert_rows
from tests.large_graph import LINKS, assert_fewer_rows_than_edges
from tests.traffic import measure_shuffle


def test_topic_pagerank_shuffles_fewer_rows_than_edges(spark, large_graph):
    seeds, expected = [("hub", 0), ("ring", -1)], []
    for topic, seed_page in seeds:
        personalization = {
            page: float(page == seed_page) for page in brute_force.endpoints(LINKS)
        }
        ranks = brute_force.ranks(LINKS, 6, 0.15, personalization)
        expected += [(topic, page, rank) for page, rank in ranks.items() if rank > 0]
    with assert_fewer_rows_than_edges(spark):
        actual = topic_pagerank(
            large_graph, spark.createDataFrame(seeds, ["topic", "id"]), 6
        )
        assert_rows(actual, expected)


def test_seed_page_lookup_shuffles_fewer_rows_than_vertices(spark, configure):
    configure(LARGE_STATE_ROWS.key, 1)
    size = 20_000
    edges = spark.range(0, size, 2).selectExpr("int(id) AS src", "int(id + 1) AS dst")
    seeds = [
        ("a", 0),
        ("a", 0),
        ("a", 3),
        ("a", 2**40),
        ("a", None),
        ("b", -5),
        (None, 4),
    ]
    with measure_shuffle(spark) as shuffle:
        actual = topic_pagerank(edges, spark.createDataFrame(seeds, ["topic", "id"]), 6)
    assert_rows(actual, [("a", 0, 0.075), ("a", 1, 0.425), ("a", 3, 0.5)])
    assert shuffle.rows < size


def test_sparse_ranks_pack_compactly_and_losslessly():
    rng = np.random.default_rng(5)
    ranks = rng.random((4, 50_000)) * (rng.random((4, 50_000)) < 0.2)
    ranks[0, :2] = -0.0, np.nan
    packed = pack({"ranks": ranks})
    assert unpack(packed)["ranks"].tobytes() == ranks.tobytes()
    assert len(packed) < 8 * np.count_nonzero(ranks)
