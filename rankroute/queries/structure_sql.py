"""DuckDB SQL equivalents of the ``structure`` queries."""

from rankroute.queries.shared_sql import LINKS, WEIGHTED_LINKS, degrees


def _adjacency_blocks_sql(edges: str, neighbor_expr: str, block_size: int) -> str:
    return f"""
        SELECT src AS id, ((place - 1) // {block_size})::INT AS block,
               list({neighbor_expr} ORDER BY place) AS neighbors
        FROM (SELECT *, row_number() OVER (PARTITION BY src ORDER BY dst, weight) AS place
              FROM {edges})
        GROUP BY src, block"""


DEGREES = f"SELECT id, out_degree, in_degree FROM {degrees(LINKS)}"

DEGREES_BY_ID = f"{DEGREES} ORDER BY id"

VERTICES = f"SELECT id FROM {degrees(LINKS)}"

VERTEX_COUNT = f"SELECT count(*) AS n FROM {degrees(LINKS)}"

OUT_DEGREES = f"SELECT id, out_degree FROM {degrees(LINKS)}"

DANGLING_VERTICES = f"SELECT dst AS id FROM {LINKS} EXCEPT SELECT src FROM {LINKS}"

DEGREE_DISTRIBUTION = f"""
    SELECT direction, degree, count(*) AS n_vertices,
           (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS n_at_least
    FROM (SELECT 'out' AS direction, out_degree AS degree FROM {degrees(LINKS)}
          UNION ALL SELECT 'in', in_degree FROM {degrees(LINKS)})
    GROUP BY direction, degree"""

GRAPH_SUMMARY = f"""
    SELECT count(*) AS n_vertices,
           (SELECT count(*) FROM {LINKS}) AS n_edges,
           (SELECT count(*) FROM link_edges WHERE src IS NULL OR dst IS NULL) AS n_skipped,
           (SELECT count(*) FROM link_edges WHERE src = dst) AS n_self_loops,
           (SELECT count(*) - count(DISTINCT (src, dst)) FROM {LINKS}) AS n_parallel,
           count(*) FILTER (out_degree = 0) AS n_dangling,
           count(*) FILTER (in_degree = 0) AS n_unlinked,
           coalesce(max(out_degree), 0) AS max_out_degree
    FROM {degrees(LINKS)}"""

ADJACENCY = f"""
    {_adjacency_blocks_sql(LINKS, "dst", 1024)} UNION ALL SELECT id, 0, [] FROM ({DANGLING_VERTICES})"""

WEIGHTED_ADJACENCY = _adjacency_blocks_sql(
    WEIGHTED_LINKS, "struct_pack(dst, weight)", 1024
)

ADJACENCY_BLOCKS = _adjacency_blocks_sql(
    WEIGHTED_LINKS, "struct_pack(dst, weight)", 256
)

COMPACT_EDGES = f"""
    SELECT src, dst, count(*) AS n_edges, min(weight) AS min_weight,
           count(*) / sum(count(*)) OVER (PARTITION BY src) AS share
    FROM {LINKS} GROUP BY src, dst"""

DENSE_IDS = (
    f"SELECT id, row_number() OVER (ORDER BY id) - 1 AS dense_id FROM {degrees(LINKS)}"
)

ORPHAN_PAGES = f"""
    SELECT vertex_id AS id, url, vertex_id IN ({VERTICES}) AS in_graph
    FROM link_pages WHERE vertex_id NOT IN (SELECT dst FROM link_edges WHERE src != dst)"""
