"""DuckDB reference SQL for the ``link_paths`` queries."""

from rankroute.queries.shared_sql import (
    FIRST_START_PAGE,
    LINKS,
    START_PAGES,
    WEIGHTED_LINKS,
    best_walks,
    nearest_sources,
)


def _best_walks_sql(max_hops: int | None = None) -> str:
    return best_walks(WEIGHTED_LINKS, FIRST_START_PAGE, max_hops)


INITIAL_DISTANCES = f"""
    SELECT id, CASE WHEN is_source THEN 0::BIGINT END AS distance,
           CASE WHEN is_source THEN 0 END AS hops, CASE WHEN is_source THEN id END AS prev
    FROM (SELECT DISTINCT src AS id, src = {FIRST_START_PAGE} AS is_source
          FROM {WEIGHTED_LINKS})"""

REACHABLE_PAGES = f"""
    SELECT * FROM {nearest_sources(WEIGHTED_LINKS, START_PAGES)} WHERE distance IS NOT NULL"""

CANDIDATE_DISTANCES = f"""
    WITH state AS MATERIALIZED {_best_walks_sql(3)}
    SELECT dst AS id, sender.distance + weight AS distance, src AS prev,
           coalesce(sender.distance + weight < receiver.distance, true) AS improves
    FROM {WEIGHTED_LINKS}
    JOIN state sender ON sender.id = src
    LEFT JOIN state receiver ON receiver.id = dst"""

FOUR_HOP_STATE = f"SELECT id, distance, hops, prev FROM {_best_walks_sql(4)}"

BOUNDED_PATHS = f"SELECT id, distance, prev FROM {_best_walks_sql(5)}"

SHORTEST_PATHS = f"SELECT id, distance, prev FROM {_best_walks_sql()}"

PUBLISHED_LINES = f"""
    SELECT row_number() OVER (ORDER BY id) AS position,
           id || chr(9) || distance || ' ' || prev AS line
    FROM {_best_walks_sql()}"""

HOP_DISTANCES = f"""
    SELECT id, distance::INT AS hops, source_id
    FROM {nearest_sources(f"(SELECT src, dst, 1 AS weight FROM {LINKS})", START_PAGES)}"""
