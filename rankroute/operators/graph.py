"""Structural operations on a directed multigraph represented as an edge list.

Any DataFrame with ``src`` and ``dst`` (plus ``weight`` for weighted operations) is a graph.
Parallel edges and self-loops are ordinary edges. Rows with a null in a required column are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankroute.plans.numbering import with_position
from rankroute.plans.scratch import materialize
from rankroute.plans.skew import HotKeys, lookup_join
from rankroute.settings import MAX_LIST_LENGTH

# Maximum neighbors per row. Longer adjacency lists are split across rows.
BLOCK_SIZE = 1024


def valid_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(*extra_cols, src, dst)`` for rows with non-null endpoints."""
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL").select(
        *extra_cols, "src", "dst"
    )


def weighted_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(*extra_cols, src, dst, weight)`` for rows with non-null endpoints and weight."""
    non_null_edges = edges.filter(
        "src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL"
    )
    return non_null_edges.select(*extra_cols, "src", "dst", "weight")


def non_negative_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``weighted_edges`` without negative weights, for tables where those mean unknown."""
    return weighted_edges(edges, *extra_cols).filter("weight >= 0")


def min_weight_edges(edges: DataFrame, *graph_keys: str) -> DataFrame:
    """Deduplicate parallel edges, keeping the minimum weight for each pair of vertices."""
    pairs = weighted_edges(edges, *graph_keys).groupBy(*graph_keys, "src", "dst")
    return pairs.agg(F.expr("min(weight) AS weight"))


def with_reversed_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, distinguished by the ``forward`` column."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)", *other_cols
    )


def explode_endpoints(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(*extra_cols, id, leaves)`` per edge endpoint. ``leaves`` is true for the source."""
    return valid_edges(edges, *extra_cols).selectExpr(
        *extra_cols, "stack(2, src, true, dst, false) AS (id, leaves)"
    )


def vertices(edges: DataFrame, *graph_keys: str) -> DataFrame:
    """Return the distinct endpoints as ``(*graph_keys, id)``."""
    return explode_endpoints(edges, *graph_keys).drop("leaves").distinct()


def vertex_count(edges: DataFrame) -> DataFrame:
    """Return one row ``(n)`` with the exact number of vertices."""
    return vertices(edges).agg(F.expr("count(*) AS n"))


def degrees(edges: DataFrame, *graph_keys: str) -> DataFrame:
    """Return ``(*graph_keys, id, out_degree, in_degree)`` per vertex in one scan and shuffle."""
    return (
        explode_endpoints(edges, *graph_keys)
        .groupBy(*graph_keys, "id")
        .agg(
            F.expr("count_if(leaves) AS out_degree"),
            F.expr("count_if(NOT leaves) AS in_degree"),
        )
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, out_degree)`` for every vertex, with 0 for dangling vertices."""
    return degrees(edges).select("id", "out_degree")


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """Return the ``id`` of each vertex with no outgoing edges."""
    return degrees(edges).filter("out_degree = 0").select("id")


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return ``(direction, degree, n_vertices, n_at_least)`` for each out-degree and in-degree."""
    histogram = (
        degrees(edges)
        .selectExpr(
            "stack(2, 'out', out_degree, 'in', in_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(F.expr("count(*) AS n_vertices"))
    )
    # Distinct degrees sum to at most E, so each window partition has at most about sqrt(2E) rows.
    degree_window = Window.partitionBy("direction").orderBy(F.desc("degree"))
    return histogram.withColumn("n_at_least", F.sum("n_vertices").over(degree_window))


def graph_summary(edges: DataFrame) -> DataFrame:
    """Return one row of exact graph statistics for sizing a job, in a single scan of the edges."""
    pairs = edges.groupBy("src", "dst").agg(F.expr("count(*) AS copies"))
    # Rows with a null endpoint are grouped under a null id, which is not counted as a vertex.
    per_vertex = (
        pairs.selectExpr(
            "copies",
            "src = dst AS is_loop",
            "stack(2, src, true, dst, false) AS (id, leaves)",
        )
        .groupBy(F.expr("if(is_loop IS NULL, NULL, id) AS id"))
        .agg(
            F.expr("sum(if(leaves, copies, 0)) AS n_out"),
            F.expr("sum(if(leaves, 0, copies)) AS n_in"),
            F.expr("sum(if(leaves AND is_loop, copies, 0)) AS n_loops"),
            F.expr("count_if(leaves) AS n_targets"),
        )
    )
    metrics = {
        "n_vertices": "count(id)",
        "n_edges": "sum(n_out) FILTER (WHERE id IS NOT NULL)",
        "n_skipped": "sum(n_out) FILTER (WHERE id IS NULL)",
        "n_self_loops": "sum(n_loops)",
        "n_parallel": "sum(n_out - n_targets) FILTER (WHERE id IS NOT NULL)",
        "n_dangling": "count_if(n_out = 0)",
        "n_unlinked": "count_if(n_in = 0)",
        "max_out_degree": "max(n_out) FILTER (WHERE id IS NOT NULL)",
    }
    columns = (f"coalesce({expr}, 0) AS {name}" for name, expr in metrics.items())
    return per_vertex.selectExpr(*columns)


def collapse_parallel_edges(edges: DataFrame) -> DataFrame:
    """Aggregate edges to ``(src, dst, n_edges, min_weight, share)`` for ranking and path search."""
    pairs = materialize(
        valid_edges(edges, "weight")
        .groupBy("src", "dst")
        .agg(F.expr("count(*) AS n_edges"), F.expr("min(weight) AS min_weight"))
    )
    totals = pairs.groupBy("src").agg(F.expr("sum(n_edges) AS out_degree"))
    return lookup_join(pairs, totals, ["src"]).selectExpr(
        *pairs.columns, "n_edges / out_degree AS share"
    )


def assign_dense_ids(edges: DataFrame) -> DataFrame:
    """Return ``(id, dense_id)``, numbering the vertices consecutively from 0 in id order."""
    return with_position(vertices(edges), ["id"]).withColumnRenamed(
        "position", "dense_id"
    )


def relabel_edges(edges: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Map both endpoints to ``label_col`` in ``labels``, dropping edges where either is missing."""
    joined = edges
    for endpoint in ("src", "dst"):
        mapping = labels.selectExpr(
            f"id AS {endpoint}", f"{label_col} AS _new_{endpoint}"
        )
        joined = lookup_join(joined, mapping, [endpoint], counted=edges)
    renames = {"_new_src": "src", "_new_dst": "dst"}
    return joined.drop("src", "dst").withColumnsRenamed(renames).select(*edges.columns)


def adjacency(
    edges: DataFrame,
    block_size: int = BLOCK_SIZE,
    known_degrees: DataFrame | None = None,
) -> DataFrame:
    """Return ``(id, block, neighbors)`` with each vertex's sorted targets, including duplicates.

    Each list is split into consecutive blocks of ``block_size``, numbered from 0, to avoid
    oversized rows for high-degree vertices. A dangling vertex has one empty block. Precomputed
    ``out_degrees`` can be passed as ``known_degrees`` to identify hot keys and dangling vertices.
    """
    counts = materialize(out_degrees(edges)) if known_degrees is None else known_degrees
    hot_keys = HotKeys.from_counts(
        counts.selectExpr("id AS src", "out_degree AS n_rows"), ["src"]
    )
    empty_blocks = counts.filter("out_degree = 0").selectExpr(
        "id", "0 AS block", "array() AS neighbors"
    )
    return _build_adjacency_blocks(
        valid_edges(edges), ["dst"], "dst", block_size, hot_keys
    ).unionByName(empty_blocks)


def weighted_adjacency(edges: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Like ``adjacency``, with ``(dst, weight)`` pairs. Dangling vertices are omitted."""
    return _build_adjacency_blocks(
        weighted_edges(edges), ["dst", "weight"], "struct(dst, weight)", block_size
    )


def _build_adjacency_blocks(
    edges: DataFrame,
    order_by: Sequence[str],
    neighbor_expr: str,
    block_size: int,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    return (
        with_position(edges, order_by, ["src"], hot=hot_keys)
        .groupBy(
            F.col("src").alias("id"), F.expr(f"int(position DIV {block_size}) AS block")
        )
        .agg(F.expr(f"sort_array(collect_list({neighbor_expr})) AS neighbors"))
    )


def validate_list_lengths(lengths: DataFrame) -> None:
    """Raise ``ValueError`` before building lists if any ``(id, length)`` exceeds the limit."""
    limit = MAX_LIST_LENGTH.of(lengths.sparkSession)
    if (
        longest := lengths.filter(F.col("length") > limit)
        .orderBy(F.desc("length"), "id")
        .first()
    ):
        raise ValueError(
            f"vertex {longest.id} needs a list of {longest.length} entries, but "
            f"{MAX_LIST_LENGTH.key} allows {limit} in one row"
        )


def join_blocks(blocks: DataFrame) -> DataFrame:
    """Concatenate each vertex's blocks into one ``neighbors`` list.

    Even a high-degree vertex's list is a single value and must fit in task memory. This view is for
    consumers that need whole lists; no job uses it as input. See ``validate_list_lengths``.
    """
    validate_list_lengths(
        blocks.groupBy("id").agg(F.expr("sum(size(neighbors)) AS length"))
    )
    group_cols = [name for name in blocks.columns if name not in ("block", "neighbors")]
    return blocks.groupBy(*group_cols).agg(
        F.expr(
            "flatten(sort_array(collect_list(struct(block, neighbors))).neighbors) AS neighbors"
        )
    )
