"""DuckDB SQL equivalents of the ``trips`` queries."""

from rankroute.queries.shared_sql import DEPOTS, ROADS, best_walks

_TRIPS = "(SELECT DISTINCT trip_id, origin_id, target_id FROM road_trips)"

_ROUTES = f"""(
    SELECT trip_id, count(*) AS n_legs, count(*) - count(weight) AS n_broken,
           sum(weight)::BIGINT AS cost,
           first(src ORDER BY step_no) AS first_id, last(dst ORDER BY step_no) AS last_id
    FROM (SELECT trip_id, step_no, vertex_id AS src, lead(vertex_id) OVER onward AS dst
          FROM (SELECT DISTINCT * FROM trip_steps)
          WINDOW onward AS (PARTITION BY trip_id ORDER BY step_no)
          QUALIFY lead(step_no) OVER onward IS NOT NULL)
    LEFT JOIN (SELECT src, dst, min(weight) AS weight FROM {ROADS} GROUP BY src, dst)
    USING (src, dst)
    GROUP BY trip_id)"""

ROUTE_COSTS = f"""
    SELECT trip_id, coalesce(n_legs, 0) AS n_legs, coalesce(n_broken, 0) AS n_broken,
           CASE WHEN n_broken = 0 THEN cost END AS cost
    FROM {_TRIPS} LEFT JOIN {_ROUTES} USING (trip_id)"""

DETOURS = f"""
    SELECT trip_id, cost, distance, cost - distance AS detour
    FROM {_ROUTES} JOIN {best_walks(ROADS, DEPOTS)} ON source_id = first_id AND id = last_id
    WHERE n_broken = 0"""

PAIR_DISTANCES = f"""
    SELECT trip_id, distance, hops
    FROM {_TRIPS} LEFT JOIN {best_walks(ROADS, "(SELECT origin_id FROM road_trips)", 6)}
    ON source_id = origin_id AND id = target_id"""

LANDMARK_BOUNDS = f"""
    SELECT trip_id, upper_bound, landmark_id
    FROM {_TRIPS} LEFT JOIN (
        SELECT trip_id, inward.distance + outward.distance AS upper_bound,
               inward.source_id AS landmark_id
        FROM {_TRIPS}
        JOIN {best_walks(ROADS, DEPOTS, backwards=True)} inward ON inward.id = origin_id
        JOIN {best_walks(ROADS, DEPOTS)} outward
          ON outward.id = target_id AND outward.source_id = inward.source_id
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY upper_bound, landmark_id) = 1)
    USING (trip_id)"""
