"""Link predictions match brute force while shuffling each link only a few times."""

from collections import Counter

from rankroute.learning.links import LinkHistory
from rankroute.plans.scratch import materialize
from tests import brute_force
from tests.compare import assert_rows
from tests.large_graph import LINKS, SIZE
from tests.traffic import measure_shuffle


def test_link_predictions_match_brute_force_with_bounded_shuffle(
    spark, large_graph, configure
):
    known_links = {(src, dst) for src, dst in LINKS if src != dst}
    out_degree, in_degree = map(Counter, zip(*known_links))
    pages = brute_force.endpoints(known_links)
    sites = {page: str(page % 3) for page in range(-3, SIZE - 40)}
    totals = Counter(
        sites.get(page) for page in pages for _ in range(in_degree[page] + 1)
    )

    def score_link(src: int, dst: int) -> float:
        is_same_site = src in sites and sites[src] == sites.get(dst)
        site_score = (
            out_degree[src] * ((in_degree[dst] + 1) / totals[sites[src]])
            if is_same_site
            else 0
        )
        global_score = out_degree[src] * ((in_degree[dst] + 1) / totals.total())
        return 0.125 * ((dst, src) in known_links) + 0.5 * site_score + 2 * global_score

    expected = []
    for src in out_degree:
        candidates = [
            (-score_link(src, n), n)
            for n in pages
            if n != src and (src, n) not in known_links
        ]
        top_k = enumerate(sorted(candidates)[:5], start=1)
        expected += [
            (src, position, dst, -neg_score) for position, (neg_score, dst) in top_k
        ]
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    history = LinkHistory(
        materialize(large_graph.select("src", "dst").filter("src != dst").distinct()),
        spark.createDataFrame(list(sites.items()), "id LONG, site STRING"),
    )
    weights = {"returned": 0.125, "on_site": 0.5, "anywhere": 2}
    with measure_shuffle(spark) as shuffle:
        assert_rows(history.propose(weights, 5), expected)
    assert 0 < shuffle.rows < 7 * len(known_links)
