"""PageRank queries and reports on the link graph."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rankroute.functions.clock import timestamp_literal
from rankroute.jobs.runs import RankRun
from rankroute.operators import multi_source, paths, rank_reports, ranking
from rankroute.plans.scratch import write_table
from rankroute.queries.inputs import (
    first_start_page,
    link_edges,
    output_folder,
    pages,
    start_pages,
    votes,
)
from rankroute.sources import result_text, snapshots
from rankroute.sources.batch_tables import UpsertTable

ITERATIONS = 10
DAMPED_ITERATIONS = 20
TRACED_ITERATIONS = 15
WARM_ITERATIONS = 3

# Thresholds, as multiples of the mean rank 1/N.
NOTABLE_FACTOR = 1.501
PUBLISHED_FACTORS = (0, 0.501, 1.501, 10.001, 100.001)

EARLIER_CRAWL_END = datetime(2025, 3, 15, tzinfo=UTC)
EARLIER_LOAD_END = datetime(2025, 3, 22, tzinfo=UTC)
# A score must change by more than this margin to count as a trend.
TREND_MARGIN = 0.1001


def init_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the rank of every vertex."""
    return ranking.init_ranks(link_edges(spark, data_dir))


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one PageRank iteration from the initial ranks."""
    return ranking.pagerank_step(
        link_edges(spark, data_dir), init_ranks(spark, data_dir)
    )


def snapshot_state(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Snapshot the state after the first iteration and read it back."""
    out = output_folder(spark, out, "rank-states")
    return snapshots.snapshot_state(pagerank_step(spark, data_dir), out, 1)


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge's rank contribution in the third iteration."""
    edges = link_edges(spark, data_dir)
    return ranking.rank_contributions(edges, ranking.rank_state(edges, 2))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten iterations of undamped PageRank."""
    return ranking.pagerank(link_edges(spark, data_dir), ITERATIONS)


def ranks_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices whose rank exceeds ``NOTABLE_FACTOR`` times the mean rank."""
    ranks = pagerank(spark, data_dir)
    return ranking.ranks_above(ranks, NOTABLE_FACTOR / max(ranks.count(), 1))


def write_ranks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all ranks as text and read them back."""
    out = output_folder(spark, out, "ranks")
    result_text.write_ranks(pagerank(spark, data_dir), out)
    return result_text.read_ranks(spark, out)


def damped_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run damped PageRank, where teleportation keeps rank from accumulating in sinks."""
    return ranking.damped_pagerank(link_edges(spark, data_dir), DAMPED_ITERATIONS)


def converged_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run damped PageRank until the total error is guaranteed to be at most 0.0001."""
    return ranking.converged_pagerank(link_edges(spark, data_dir))


def weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank with contributions proportional to edge weights."""
    return ranking.weighted_pagerank(link_edges(spark, data_dir), ITERATIONS)


def topic_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run topic-sensitive PageRank, seeded with each topic's start pages."""
    seeds = start_pages(spark, data_dir).withColumnRenamed("source_id", "id")
    return ranking.topic_pagerank(link_edges(spark, data_dir), seeds, ITERATIONS)


def site_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the page graph to site level and run PageRank on it."""
    edges = link_edges(spark, data_dir)
    return rank_reports.site_pagerank(edges, pages(spark, data_dir), ITERATIONS)


def pagerank_without_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranks before and after removing the pages voted as spam."""
    edges = link_edges(spark, data_dir)
    return rank_reports.pagerank_without_spam(edges, votes(spark, data_dir), ITERATIONS)


def pagerank_warm_start(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the ranks of the earlier loads, then warm-start from them and upsert the result."""
    out = output_folder(spark, out, "rank-table")
    edges = link_edges(spark, data_dir)
    table = UpsertTable(spark, out, "id LONG, rank DOUBLE, is_new BOOLEAN", ["id"])
    previous_edges = edges.filter(f"loaded_at < {timestamp_literal(EARLIER_LOAD_END)}")
    table.upsert(
        0,
        ranking.pagerank(previous_edges, ITERATIONS).selectExpr("*", "true AS is_new"),
    )
    table.upsert(1, ranking.warm_start_pagerank(edges, table.read(), WARM_ITERATIONS))
    return table.read()


def rank_restart_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stop an eight-iteration run after three, then resume it using only its saved state."""
    initial_run = RankRun(spark, out)
    initial_run.prepare(link_edges(spark, data_dir))
    initial_run.advance(3)
    resumed_run = RankRun(spark, initial_run.folder)
    return resumed_run.advance(8).join(resumed_run.out_degrees(), "id")


def rank_publish_job(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export one rank snapshot at five thresholds and summarize each output directory."""
    out = output_folder(spark, out, "rank-levels")
    ranks = snapshots.snapshot_state(
        pagerank(spark, data_dir), f"{out}/run", ITERATIONS
    )
    n_vertices, summaries = max(ranks.count(), 1), []
    for level, factor in enumerate(PUBLISHED_FACTORS, start=1):
        level_dir = f"{out}/level-{level}"
        result_text.write_ranks(
            ranking.ranks_above(ranks, factor / n_vertices), level_dir
        )
        published = result_text.parse_ranks(
            result_text.read_placed_lines(spark, level_dir)
        )
        summaries.append(
            published.selectExpr(
                f"{level} AS level",
                "count(*) AS n_lines",
                "coalesce(sum(rank), 0) AS rank_sum",
                "min_by(id, place) AS first_id",
                "max_by(id, place) AS last_id",
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def rank_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track convergence and dangling rank mass per iteration, to help tune the iteration count."""
    return ranking.rank_by_round(link_edges(spark, data_dir), TRACED_ITERATIONS)


def top_ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pages by rank, with their URLs."""
    return rank_reports.top_pages(
        pagerank(spark, data_dir), pages(spark, data_dir), 100
    )


def rank_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's total rank and its top-ranked page."""
    return rank_reports.rank_by_site(pagerank(spark, data_dir), pages(spark, data_dir))


def main_rank_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vertex's top contributor in the last iteration, to detect reliance on one page."""
    edges = link_edges(spark, data_dir)
    contributions = ranking.rank_contributions(
        edges, ranking.rank_state(edges, ITERATIONS - 1)
    )
    return rank_reports.top_contributors(contributions)


def rank_shift_between_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an earlier crawl with the current one, to find rising, falling and new pages."""
    edges = link_edges(spark, data_dir)
    previous_edges = edges.filter(f"seen_at < {timestamp_literal(EARLIER_CRAWL_END)}")
    return rank_reports.rank_shift(previous_edges, edges, ITERATIONS, TREND_MARGIN)


def rank_by_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ranks by hop count from the start pages, with a separate group for unreachable pages."""
    depths = multi_source.hop_distances(
        link_edges(spark, data_dir), start_pages(spark, data_dir)
    )
    return rank_reports.rank_by_hops(pagerank(spark, data_dir), depths)


def rank_and_distance_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write ranks and shortest-path distances to separate tables, then join them on vertex ID."""
    out = output_folder(spark, out, "rank-and-distance")
    paths_df = paths.shortest_paths(
        link_edges(spark, data_dir), first_start_page(spark, data_dir)
    )
    distances = write_table(paths_df, f"{out}/paths")
    ranks = write_table(pagerank(spark, data_dir), f"{out}/ranks")
    return ranks.join(distances.select("id", "distance"), "id", "left")
