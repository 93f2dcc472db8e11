"""Reports on PageRank results. ``pages`` is a catalogue ``(id, site, url)`` with unique ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.functions.numeric import rounded_sort_key
from rankroute.operators.graph import explode_endpoints, valid_edges, relabel_edges
from rankroute.operators.ranking import pagerank, weighted_pagerank
from rankroute.plans.scratch import cleanup_scratch, materialize
from rankroute.plans.skew import lookup_join


def top_pages(ranks: DataFrame, pages: DataFrame, count: int) -> DataFrame:
    """Return ``(position, id, rank, url)`` for the ``count`` highest-ranked pages.

    Ties are broken by lowest id.
    """
    top_ranks = (
        ranks.selectExpr(f"-{rounded_sort_key('rank')} AS standing", "id", "rank")
        .orderBy("standing", "id")
        .limit(count)
    )
    numbered_ranks = materialize(
        top_ranks.agg(F.expr("sort_array(collect_list(struct(*))) AS leaders"))
        .selectExpr("posexplode(leaders) AS (place, leader)")
        .selectExpr("place + 1 AS position", "leader.id", "leader.rank")
    )
    # Broadcast at most ``count`` ids to avoid shuffling the catalogue.
    urls = pages.select("id", "url").join(
        F.broadcast(numbered_ranks), "id", "left_semi"
    )
    return numbered_ranks.join(urls, "id", "left").select(
        "position", "id", "rank", "url"
    )


def _sites(pages: DataFrame) -> DataFrame:
    return pages.filter("site IS NOT NULL").selectExpr("id", "lower(site) AS site")


def rank_by_site(ranks: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(site, n_pages, rank_sum, best_id)``, grouping vertices with no site under null."""
    return (
        ranks.join(_sites(pages), "id", "left")
        .groupBy("site")
        .agg(
            F.expr("count(*) AS n_pages"),
            F.expr("sum(rank) AS rank_sum"),
            F.expr(f"min(struct(-{rounded_sort_key('rank')}, id)).id AS best_id"),
        )
    )


@cleanup_scratch
def site_pagerank(edges: DataFrame, pages: DataFrame, iterations: int) -> DataFrame:
    """Return ``(site, rank)`` for the graph of cross-site links.

    Before iterating, the links from one site to another are aggregated into a single edge
    weighted by their count.
    """
    site_edges = materialize(
        relabel_edges(valid_edges(edges), _sites(pages), "site")
        .filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.expr("count(*) AS weight"))
    )
    return weighted_pagerank(site_edges, iterations).withColumnRenamed("id", "site")


def top_contributors(contributions: DataFrame) -> DataFrame:
    """Find the largest rank contributor to each vertex, excluding self-loops.

    Returns ``(id, n_supporters, supporter_id, share)``.
    """
    return (
        contributions.filter("src != dst AND contribution > 0")
        .groupBy("src", F.col("dst").alias("id"))
        .agg(F.expr("sum(contribution) AS amount"))
        .groupBy("id")
        .agg(
            F.expr("count(*) AS n_supporters"),
            F.expr("sum(amount) AS total"),
            F.expr(f"min(struct(-{rounded_sort_key('amount')}, src, amount)) AS main"),
        )
        .selectExpr(
            "id",
            "n_supporters",
            "main.src AS supporter_id",
            "main.amount / total AS share",
        )
    )


def rank_shift(
    old_edges: DataFrame, new_edges: DataFrame, iterations: int, threshold: float
) -> DataFrame:
    """Return ``(id, old_score, new_score, trend)`` for the vertices of the new graph.

    A score is a rank multiplied by its graph's vertex count, so the mean is 1 in both graphs. The
    trend is ``new`` for added vertices, ``up`` or ``down`` if the score changed by more than
    ``threshold``, and ``steady`` otherwise.
    """

    def compute_scores(edges: DataFrame, column: str) -> DataFrame:
        ranks = pagerank(edges, iterations)
        return ranks.selectExpr("id", f"rank * {ranks.count()} AS {column}")

    trend = f"""CASE WHEN old_score IS NULL THEN 'new'
        WHEN new_score - old_score > {threshold}D THEN 'up'
        WHEN old_score - new_score > {threshold}D THEN 'down' ELSE 'steady' END"""
    scores = compute_scores(old_edges, "old_score").join(
        compute_scores(new_edges, "new_score"), "id", "right"
    )
    return scores.withColumn("trend", F.expr(trend))


def majority_spam_labels(votes: DataFrame) -> DataFrame:
    """Return the majority label ``(id, is_spam)`` from ``votes (id, is_spam)``, omitting ties."""
    return (
        votes.groupBy("id")
        .agg(F.expr("count_if(is_spam) - count_if(NOT is_spam) AS lead"))
        .filter("lead != 0")
        .selectExpr("id", "lead > 0 AS is_spam")
    )


@cleanup_scratch
def pagerank_without_spam(
    edges: DataFrame, votes: DataFrame, iterations: int
) -> DataFrame:
    """Compute PageRank with and without the edges incident to spam vertices.

    Returns ``(id, is_spam, rank, clean_rank)``.
    """
    edges = valid_edges(edges)
    spam = materialize(majority_spam_labels(votes).filter("is_spam"))
    clean = edges
    for key in ("src", "dst"):
        clean = lookup_join(
            clean, spam.selectExpr(f"id AS {key}"), [key], "left_anti", edges
        )
    clean_ranks = pagerank(materialize(clean), iterations).withColumnRenamed(
        "rank", "clean_rank"
    )
    return (
        pagerank(edges, iterations)
        .join(clean_ranks, "id", "left")
        .join(spam, "id", "left")
        .selectExpr("id", "is_spam IS NOT NULL AS is_spam", "rank", "clean_rank")
    )


def rank_by_hops(ranks: DataFrame, depths: DataFrame) -> DataFrame:
    """Return ``(hops, n_vertices, rank_sum)`` for ``depths (id, hops)``, including null hops."""
    return (
        ranks.join(depths.select("id", "hops"), "id", "left")
        .groupBy("hops")
        .agg(F.expr("count(*) AS n_vertices"), F.expr("sum(rank) AS rank_sum"))
    )


def orphan_pages(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(id, url, in_graph)`` for catalogue pages with no inbound links from other pages."""
    inbound_flags = (
        explode_endpoints(edges.withColumn("is_loop", F.expr("src = dst")), "is_loop")
        .groupBy("id")
        .agg(F.expr("bool_or(NOT leaves AND NOT is_loop) AS linked"))
    )
    return (
        pages.join(inbound_flags, "id", "left")
        .filter("linked IS NOT TRUE")
        .selectExpr("id", "url", "linked IS NOT NULL AS in_graph")
    )
