"""DuckDB reference SQL for the ``small_graphs`` queries."""

_RUN_EDGES = """
    SELECT 1 FROM graph_edges edge
    WHERE edge.graph_id = run.graph_id AND src IS NOT NULL AND dst IS NOT NULL
      AND (job = 'rank' OR weight IS NOT NULL)"""

RUN_STATUS = f"""
    SELECT run_id, CASE
        WHEN job IS NULL OR job NOT IN ('rank', 'paths') THEN 'bad_job'
        WHEN iterations IS NULL OR iterations < 0 THEN 'bad_iterations'
        WHEN job = 'rank' AND (threshold IS NULL OR isnan(threshold)) THEN 'missing_argument'
        WHEN job = 'paths' AND source_id IS NULL THEN 'missing_argument'
        WHEN NOT EXISTS ({_RUN_EDGES}) THEN 'empty_graph'
        WHEN job = 'rank' THEN 'ok'
        WHEN NOT EXISTS ({_RUN_EDGES} AND source_id IN (src, dst)) THEN 'unknown_source'
        WHEN NOT EXISTS ({_RUN_EDGES} AND source_id = src) THEN 'dangling_source'
        ELSE 'ok' END AS status
    FROM graph_runs run"""
