"""DuckDB reference SQL for the ``roads`` queries."""

from rankroute.queries.shared_sql import (
    DEPOTS,
    FIRST_DEPOT,
    ROADS,
    best_walks,
    degrees,
    nearest_sources,
)

CHANGED_NETWORK = """(
    WITH winners AS (
        SELECT * FROM road_changes
        WHERE op IN ('upsert', 'delete') AND edge_id IS NOT NULL AND changed_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY edge_id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT edge_id, src, dst, weight, changed_at, change_id FROM winners WHERE op = 'upsert'
    UNION ALL
    SELECT edge_id, src, dst, weight, NULL, NULL
    FROM road_edges ANTI JOIN winners USING (edge_id))"""

CHANGED_ROADS = f"""(
    SELECT * FROM {CHANGED_NETWORK} WHERE src IS NOT NULL AND dst IS NOT NULL AND weight >= 0)"""

_TREE = best_walks(ROADS, FIRST_DEPOT)
_ENERGY_EDGES = """(
    SELECT src, dst, energy AS weight FROM road_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND energy IS NOT NULL)"""

DEPOT_DISTANCES = f"""
    SELECT source_id AS depot_id, id, distance, hops FROM {best_walks(ROADS, DEPOTS)}"""

NEAREST_DEPOT = (
    f"SELECT id, source_id AS depot_id, distance FROM {nearest_sources(ROADS, DEPOTS)}"
)

SERVICE_AREAS = f"""
    SELECT depot_id, id, distance, count(*) OVER (PARTITION BY id) AS n_depots
    FROM ({DEPOT_DISTANCES}) JOIN road_depots ON vertex_id = depot_id WHERE distance <= budget"""

ROUND_TRIPS = f"""
    SELECT id, outward.distance AS out_distance, homeward.distance AS back_distance,
           outward.distance + homeward.distance AS round_trip
    FROM {degrees(ROADS)}
    LEFT JOIN {_TREE} outward USING (id)
    LEFT JOIN {best_walks(ROADS, FIRST_DEPOT, backwards=True)} homeward USING (id)
    WHERE {FIRST_DEPOT} IN (SELECT src FROM {ROADS})"""

ROUTE_TREE = f"SELECT id, distance, hops, prev FROM {_TREE}"

FULL_ROUTES = f"""
    WITH RECURSIVE tree AS MATERIALIZED {_TREE},
    routes AS (
        SELECT id, distance, [id] AS route FROM tree WHERE hops = 0
        UNION ALL
        SELECT tree.id, tree.distance, list_append(route, tree.id)
        FROM routes JOIN tree ON prev = routes.id AND hops > 0)
    SELECT * FROM routes"""

TREE_LOAD = f"""
    SELECT id, prev, count(*) AS n_served
    FROM (SELECT unnest(route) AS id FROM ({FULL_ROUTES})) JOIN {_TREE} USING (id)
    GROUP BY id, prev"""

EQUAL_COST_PREDECESSORS = f"""
    WITH tree AS MATERIALIZED {_TREE}
    SELECT dst AS id, there.distance, list(DISTINCT src ORDER BY src) AS prevs
    FROM {ROADS} JOIN tree here ON here.id = src JOIN tree there ON there.id = dst
    WHERE src != dst AND there.hops > 0 AND here.distance + weight = there.distance
    GROUP BY dst, there.distance"""

LEAST_ENERGY_PATHS = f"""
    SELECT id, distance AS energy, prev FROM {best_walks(_ENERGY_EDGES, FIRST_DEPOT)}"""

MERGED_EDGES = f"SELECT edge_id, src, dst, weight, changed_at FROM {CHANGED_NETWORK}"

CHANGE_IMPACT = f"""
    SELECT id, earlier.distance AS old_distance, later.distance AS new_distance
    FROM {_TREE} earlier FULL JOIN {best_walks(CHANGED_ROADS, FIRST_DEPOT)} later USING (id)
    WHERE earlier.distance IS DISTINCT FROM later.distance"""
