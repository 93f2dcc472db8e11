"""Shared fragments of the DuckDB reference SQL that the tests validate query results against."""

LINKS = "(SELECT * FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"
WEIGHTED_LINKS = f"(SELECT * FROM {LINKS} WHERE weight IS NOT NULL)"
ROADS = "(SELECT * FROM road_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight >= 0)"

START_PAGES = "(SELECT vertex_id FROM start_pages)"
FIRST_START_PAGE = "(SELECT min(vertex_id) FROM start_pages)"
DEPOTS = "(SELECT vertex_id FROM road_depots)"
FIRST_DEPOT = "(SELECT min(vertex_id) FROM road_depots)"


def degrees(edges: str) -> str:
    """Build a subquery returning ``(id, out_degree, in_degree)``."""
    return f"""(
        SELECT id, sum(leaves)::BIGINT AS out_degree, sum(1 - leaves)::BIGINT AS in_degree
        FROM (SELECT src AS id, 1 AS leaves FROM {edges} UNION ALL SELECT dst, 0 FROM {edges})
        GROUP BY id)"""


def rounded(expr: str) -> str:
    """Build a SQL expression that rounds ``expr`` to nine significant digits."""
    return f"printf('%.8e', {expr})::DOUBLE"


def rank_history(
    edges: str,
    iterations: int,
    alpha: float = 0,
    share: str = "1",
    start: str | None = None,
) -> str:
    """Build a PageRank subquery returning ``(iteration, id, rank)``.

    ``start`` provides the initial ``(id, rank)`` rows and defaults to uniform ranks.
    """
    start = (
        start or f"(SELECT id, 1 / count(*) OVER () AS rank FROM {degrees('ranked')})"
    )
    return f"""(
        WITH RECURSIVE
        ranked AS MATERIALIZED (SELECT src, dst, ({share})::DOUBLE AS share FROM {edges}),
        initial AS MATERIALIZED (SELECT * FROM {start}),
        flow AS MATERIALIZED (
            SELECT src, dst, share / sum(share) OVER (PARTITION BY src) AS part
            FROM ranked WHERE share > 0
            UNION ALL
            SELECT id, id, (id NOT IN (SELECT src FROM ranked WHERE share > 0))::DOUBLE
            FROM initial),
        history AS (
            SELECT 0 AS iteration, id, rank::DOUBLE AS rank FROM initial
            UNION ALL
            SELECT iteration + 1, dst,
                   {alpha}::DOUBLE * initial.rank + {1 - alpha}::DOUBLE * sum(history.rank * part)
            FROM history JOIN flow ON src = history.id JOIN initial ON initial.id = dst
            WHERE iteration < {iterations}
            GROUP BY iteration, dst, initial.rank)
        SELECT * FROM history)"""


def ranks(edges: str, iterations: int, **options) -> str:
    """Build a subquery returning ``(id, rank)`` for the final iteration of ``rank_history``."""
    history = rank_history(edges, iterations, **options)
    return f"(SELECT id, rank FROM {history} WHERE iteration = {iterations})"


def best_walks(
    edges: str, sources: str, max_hops: int | None = None, backwards: bool = False
) -> str:
    """Build a shortest-path subquery returning ``(source_id, id, distance, hops, prev)``.

    Sources with no outgoing edges are excluded.
    """
    from_col, to_col = ("dst", "src") if backwards else ("src", "dst")
    return f"""(
        WITH RECURSIVE
        searched AS MATERIALIZED (SELECT src, dst, weight FROM {edges}),
        best(source_id, id, distance, hops, prev) USING KEY (source_id, id) AS (
            SELECT DISTINCT src, src, 0::BIGINT, 0, src FROM searched WHERE src IN {sources}
            UNION ALL
            SELECT walk.source_id, {to_col}, walk.distance + weight, walk.hops + 1, {from_col}
            FROM best walk
            JOIN searched ON {from_col} = walk.id
            LEFT JOIN recurring.best known ON known.source_id = walk.source_id AND known.id = {to_col}
            WHERE (known.id IS NULL OR walk.distance + weight < known.distance)
              AND {"true" if max_hops is None else f"walk.hops < {max_hops}"}
            QUALIFY row_number() OVER (
                PARTITION BY walk.source_id, {to_col} ORDER BY walk.distance + weight, {from_col}) = 1)
        SELECT * FROM best)"""


def nearest_sources(edges: str, sources: str) -> str:
    """Build a nearest-source subquery returning ``(id, source_id, distance)`` for every vertex."""
    return f"""(
        SELECT id, source_id, distance
        FROM {degrees(edges)} LEFT JOIN {best_walks(edges, sources)} USING (id)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, source_id) = 1)"""
