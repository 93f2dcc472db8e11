"""DuckDB reference SQL for the final results of the ``streams`` queries."""

from rankroute.queries.edge_files_sql import TEXT_EDGES
from rankroute.queries.link_paths_sql import SHORTEST_PATHS
from rankroute.queries.roads_sql import CHANGED_NETWORK, CHANGED_ROADS, DEPOT_DISTANCES
from rankroute.queries.shared_sql import FIRST_DEPOT, LINKS, best_walks, degrees, ranks

INGESTED_EDGES = (
    f"SELECT file_name, line_no, position, src, dst, weight FROM {TEXT_EDGES}"
)

CURRENT_DEGREES = f"""
    SELECT id, out_degree, in_degree, out_degree = 0 AS dangling, min(seen_at) AS first_seen
    FROM {degrees(LINKS)} JOIN (SELECT unnest([src, dst]) AS id, seen_at FROM {LINKS}) USING (id)
    GROUP BY id, out_degree, in_degree"""

HOURLY_GROWTH = f"""
    SELECT to_timestamp(floor(epoch(seen_at) / 3600) * 3600) AS hour_start,
           count(*) AS n_edges, count(DISTINCT src) AS n_sources,
           count(*) FILTER (epoch_us(loaded_at) - epoch_us(seen_at) > 7200000000) AS n_late
    FROM {LINKS} WHERE seen_at IS NOT NULL GROUP BY hour_start"""

REFRESHED_RANKS = f"SELECT id, rank FROM {ranks(LINKS, 5)}"

LINK_DISTANCES = f"SELECT id, distance FROM ({SHORTEST_PATHS})"

CURRENT_ROADS = f"SELECT edge_id, src, dst, weight, change_id FROM {CHANGED_NETWORK}"

ROAD_DISTANCES = f"SELECT id, distance FROM {best_walks(CHANGED_ROADS, FIRST_DEPOT)}"

SLOW_TRIPS = f"""
    SELECT DISTINCT trip_id, duration_s, distance
    FROM road_trips JOIN ({DEPOT_DISTANCES}) ON depot_id = origin_id AND id = target_id
    WHERE duration_s > 2 * distance + 120"""
