"""DuckDB reference SQL for the ``edge_files`` queries."""

from rankroute.queries.shared_sql import WEIGHTED_LINKS, best_walks, degrees, ranks

_PARSED_LINES = r"""(
    SELECT *, CASE
        WHEN len(numbers) % 3 != 0 THEN 'partial_triple'
        WHEN len(list_filter(numbers, lambda n, i: n IS NULL AND i % 3 != 0)) > 0 THEN 'bad_id'
        WHEN list_count(numbers) < len(numbers) THEN 'bad_weight' END AS reason
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(line, '[^ \t\n\r\f]+'),
            lambda token: CASE WHEN regexp_full_match(token, '[+-]?[0-9]+')
                               THEN try_cast(token AS BIGINT) END) AS numbers
        FROM edge_lines))"""

_TRIPLES = f"""(
    SELECT file_name, line_no, reason, place::INT AS position,
           numbers[3 * place - 2] AS src, numbers[3 * place - 1] AS dst,
           numbers[3 * place] AS weight
    FROM (SELECT *, unnest(generate_series(1, len(numbers) // 3)) AS place FROM {_PARSED_LINES}))"""

TEXT_EDGES = f"(SELECT * EXCLUDE (reason) FROM {_TRIPLES} WHERE reason IS NULL)"
_TEXT_LINKS = (
    f"(SELECT src, dst FROM {_TRIPLES} WHERE reason IS NULL OR reason = 'bad_weight')"
)

FILE_AUDIT = f"""
    SELECT file_name, count(*) AS n_lines,
           count(*) FILTER (len(numbers) = 0) AS n_blank,
           count(*) FILTER (reason IN ('partial_triple', 'bad_id')) AS n_bad_lines,
           count(*) FILTER (reason = 'bad_weight') AS n_bad_weights,
           coalesce(sum(len(numbers) // 3) FILTER (reason IS NULL), 0)::BIGINT AS n_edges,
           n_bad_lines = 0 AS rank_ok, n_bad_lines + n_bad_weights = 0 AS paths_ok
    FROM {_PARSED_LINES} GROUP BY file_name"""

MALFORMED_LINES = f"""
    SELECT file_name, line_no, line, reason FROM {_PARSED_LINES} WHERE reason IS NOT NULL"""

WEIGHTED_EDGES = f"SELECT src, dst, weight FROM {TEXT_EDGES}"

UNWEIGHTED_EDGES = f"SELECT src, dst FROM {_TEXT_LINKS}"

EXPORTED_LINES = f"""
    SELECT concat_ws(' ', src, dst, weight) AS line, count(*) AS copies
    FROM {WEIGHTED_LINKS} GROUP BY line"""

RANK_RECORDS = f"""
    SELECT id, 1 / count(*) OVER () AS rank, coalesce(neighbors, []) AS neighbors
    FROM {degrees(_TEXT_LINKS)}
    LEFT JOIN (SELECT src AS id, list(dst ORDER BY dst) AS neighbors
               FROM {_TEXT_LINKS} GROUP BY src) USING (id)"""

PATH_RECORDS = f"""
    SELECT src AS id, CASE WHEN src = 0 THEN 0::BIGINT END AS distance,
           CASE WHEN src = 0 THEN src END AS prev,
           list(struct_pack(dst, weight) ORDER BY dst, weight) AS neighbors
    FROM {TEXT_EDGES} GROUP BY src"""

PUBLISHED_RANKS = f"""
    SELECT id, rank FROM {ranks(_TEXT_LINKS, 10)} QUALIFY rank > 1.501 / count(*) OVER ()"""

BOUNDED_PATHS = f"SELECT id, distance, prev FROM {best_walks(TEXT_EDGES, '(0)', 4)}"

CONVERGED_PATHS = f"SELECT id, distance, prev FROM {best_walks(TEXT_EDGES, '(0)')}"
