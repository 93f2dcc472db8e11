"""DuckDB reference SQL for the ``ranks`` queries."""

from rankroute.queries.link_paths_sql import HOP_DISTANCES, SHORTEST_PATHS
from rankroute.queries.shared_sql import LINKS, degrees, rank_history, ranks, rounded

_RANKS = ranks(LINKS, 10)
_SITES = "(SELECT vertex_id AS id, lower(site) AS site FROM link_pages)"
_SITE_LINKS = f"""(
    SELECT here.site AS src, there.site AS dst
    FROM link_edges link
    JOIN {_SITES} here ON here.id = link.src JOIN {_SITES} there ON there.id = link.dst
    WHERE here.site != there.site)"""
_SPAM = """(
    SELECT vertex_id FROM spam_votes GROUP BY vertex_id
    HAVING count(*) FILTER (is_spam) > count(*) FILTER (NOT is_spam))"""
_CLEAN_LINKS = (
    f"(SELECT * FROM {LINKS} WHERE src NOT IN {_SPAM} AND dst NOT IN {_SPAM})"
)
_EARLIER_LOADS = (
    f"(SELECT * FROM {LINKS} WHERE loaded_at < TIMESTAMPTZ '2025-03-22 00:00:00+00')"
)
_EARLIER_CRAWL = (
    f"(SELECT * FROM {LINKS} WHERE seen_at < TIMESTAMPTZ '2025-03-15 00:00:00+00')"
)


def _rank_state_sql(iterations: int) -> str:
    return f"""
        SELECT id, rank, out_degree
        FROM {ranks(LINKS, iterations)} JOIN {degrees(LINKS)} USING (id)"""


def _contributions_sql(iterations: int) -> str:
    return f"""
        SELECT src, dst, rank / out_degree AS contribution
        FROM {LINKS} JOIN ({_rank_state_sql(iterations)}) ON id = src"""


INITIAL_STATE = _rank_state_sql(0)

STATE_AFTER_ONE_STEP = _rank_state_sql(1)

CONTRIBUTIONS = _contributions_sql(2)

PAGERANK = f"SELECT id, rank FROM {_RANKS}"

NOTABLE_RANKS = f"{PAGERANK} QUALIFY rank > 1.501 / count(*) OVER ()"

DAMPED_PAGERANK = f"SELECT id, rank FROM {ranks(LINKS, 20, alpha=0.15)}"

WEIGHTED_PAGERANK = f"SELECT id, rank FROM {ranks(LINKS, 10, share='weight')}"

SITE_PAGERANK = f"SELECT id AS site, rank FROM {ranks(_SITE_LINKS, 10)}"

PAGERANK_WITHOUT_SPAM = f"""
    SELECT id, id IN {_SPAM} AS is_spam, whole.rank, clean.rank AS clean_rank
    FROM {_RANKS} whole LEFT JOIN {ranks(_CLEAN_LINKS, 10)} clean USING (id)"""

WARM_STARTED_PAGERANK = f"""
    WITH warm AS MATERIALIZED (
        SELECT id, earlier.rank IS NULL AS is_new,
               coalesce(earlier.rank * count(earlier.rank) OVER (), 1) / count(*) OVER () AS rank
        FROM {degrees(LINKS)} LEFT JOIN {ranks(_EARLIER_LOADS, 10)} earlier USING (id))
    SELECT id, later.rank, is_new FROM {ranks(LINKS, 3, start="warm")} later JOIN warm USING (id)"""

STATE_AFTER_EIGHT_STEPS = _rank_state_sql(8)

PUBLISHED_LEVELS = f"""
    SELECT level, count(id) AS n_lines, coalesce(sum(rank), 0) AS rank_sum,
           min(id) AS first_id, max(id) AS last_id
    FROM (VALUES (1, 0), (2, 0.501), (3, 1.501), (4, 10.001), (5, 100.001)) levels(level, factor)
    LEFT JOIN (SELECT *, count(*) OVER () AS n FROM {_RANKS}) ON rank > factor / n
    GROUP BY level"""

RANK_TRACE = f"""
    SELECT iteration AS round, sum(abs(rank - earlier)) AS total_change,
           coalesce(sum(rank) FILTER (out_degree = 0), 0) AS dangling_rank,
           max(rank) AS max_rank, count(*) FILTER (rank = 0) AS n_zero
    FROM (SELECT *, lag(rank) OVER (PARTITION BY id ORDER BY iteration) AS earlier
          FROM {rank_history(LINKS, 15)})
    JOIN {degrees(LINKS)} USING (id)
    WHERE iteration > 0 GROUP BY iteration"""

TOP_PAGES = f"""
    SELECT (row_number() OVER (ORDER BY {rounded("rank")} DESC, id))::INT AS position, id, rank, url
    FROM {_RANKS} LEFT JOIN link_pages ON vertex_id = id
    QUALIFY position <= 100"""

RANK_BY_SITE = f"""
    SELECT site, count(*) AS n_pages, sum(rank) AS rank_sum,
           first(id ORDER BY {rounded("rank")} DESC, id) AS best_id
    FROM {_RANKS} LEFT JOIN {_SITES} USING (id) GROUP BY site"""

MAIN_SUPPORTERS = f"""
    SELECT dst AS id, count(*) AS n_supporters,
           first(src ORDER BY {rounded("amount")} DESC, src) AS supporter_id,
           first(amount ORDER BY {rounded("amount")} DESC, src) / sum(amount) AS share
    FROM (SELECT src, dst, sum(contribution) AS amount FROM ({_contributions_sql(9)}) GROUP BY src, dst)
    WHERE src != dst AND amount > 0 GROUP BY dst"""

RANK_SHIFT = f"""
    SELECT id, old_score, new_score,
           CASE WHEN old_score IS NULL THEN 'new'
                WHEN new_score - old_score > 0.1001 THEN 'up'
                WHEN old_score - new_score > 0.1001 THEN 'down' ELSE 'steady' END AS trend
    FROM (SELECT id, rank * count(*) OVER () AS new_score FROM {_RANKS})
    LEFT JOIN (SELECT id, rank * count(*) OVER () AS old_score FROM {ranks(_EARLIER_CRAWL, 10)})
    USING (id)"""

RANK_BY_HOPS = f"""
    SELECT hops, count(*) AS n_vertices, sum(rank) AS rank_sum
    FROM {_RANKS} JOIN ({HOP_DISTANCES}) USING (id) GROUP BY hops"""

RANK_AND_DISTANCE = f"""
    SELECT id, rank, distance FROM {_RANKS} LEFT JOIN ({SHORTEST_PATHS}) USING (id)"""
