"""Weakly and strongly connected components.

Both use minimum-label propagation, implemented as a shortest-path search over zero-weight edges.
A label is the 64-bit hash of a vertex id. The hash is one-to-one on longs, so labels never collide,
and their random order keeps the number of phases low regardless of how the ids are ordered.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.operators.block_search import block_search, should_use_block_search
from rankroute.operators.graph import (
    with_reversed_edges,
    degrees,
    valid_edges,
    relabel_edges,
    vertices,
)
from rankroute.operators.search import ShortestPathSearch
from rankroute.plans.edge_index import EdgeIndex
from rankroute.plans.scratch import (
    IterationStore,
    cleanup_scratch,
    materialize,
    store_with_metrics,
)
from rankroute.plans.skew import lookup_join

# Number of hops that labels propagate before vertices with the same label are contracted.
HOPS_PER_CONTRACTION = 5


@cleanup_scratch
def weak_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, size)``, identifying each component by its lowest vertex id.

    After a few propagation steps, vertices with the same label are contracted into one. The graph
    shrinks geometrically, so even a long chain needs only a logarithmic number of phases.
    """
    edges = valid_edges(edges)
    store = IterationStore()
    phase_labels = []
    while True:
        with EdgeIndex.of(
            _with_zero_weights(with_reversed_edges(edges).drop("forward"))
        ) as index:
            search = ShortestPathSearch(index, ties=())
            start = search.start(_with_hash_labels(index.senders()))
            progress = search.advance(start, HOPS_PER_CONTRACTION)
        phase_labels.append(progress.state.selectExpr("id", "distance AS label"))
        if not progress.improved:
            break
        contracted = (
            relabel_edges(edges, phase_labels[-1], "label")
            .filter("src != dst")
            .distinct()
        )
        edges, metrics = store_with_metrics(contracted, store, n="count(*)")
        if not metrics["n"]:
            break
    labels = phase_labels.pop()
    for previous_labels in reversed(phase_labels):
        label_mapping = labels.selectExpr("id AS label", "label AS merged")
        # Rehash groups with no remaining edges too, so their labels cannot collide with the rest.
        labels = materialize(
            lookup_join(previous_labels, label_mapping, ["label"], "left").selectExpr(
                "id", "coalesce(merged, xxhash64(label)) AS label"
            )
        )
    return lookup_join(labels, _summarize_components(labels), ["label"]).drop("label")


@cleanup_scratch
def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, size, is_trap)``. A trap has no outgoing edges (a rank sink).

    Each vertex gets the minimum upstream label and the minimum downstream label. If they match,
    the vertex belongs to that label's component. An edge whose endpoints have different labels
    cannot lie within a component and is dropped. The next phase runs on the remaining edges.
    """
    edges = valid_edges(edges)
    store = IterationStore()
    join_store = IterationStore()
    resolved = []
    remaining_edges = edges.filter("src != dst")
    while True:
        min_labels = _propagate_min_labels(remaining_edges)
        resolved.append(
            min_labels.filter("upstream = downstream").selectExpr(
                "id", "upstream AS label"
            )
        )
        unresolved = min_labels.filter("upstream != downstream")
        same_label_edges = _filter_same_label_edges(
            remaining_edges, unresolved, join_store
        )
        remaining_edges, metrics = store_with_metrics(
            same_label_edges, store, n="count(*)"
        )
        if not metrics["n"]:
            break
    labels = materialize(
        _with_hash_labels(vertices(edges))
        .join(reduce(DataFrame.unionByName, resolved), "id", "left")
        .selectExpr("id", "coalesce(label, distance) AS label")
    )
    cross_component_edges = relabel_edges(edges, labels, "label").filter("src != dst")
    components = _summarize_components(labels).join(
        cross_component_edges.selectExpr("src AS label", "true AS leaks").distinct(),
        "label",
        "left",
    )
    return lookup_join(labels, components, ["label"]).selectExpr(
        "id", "component", "size", "leaks IS NULL AS is_trap"
    )


def _with_zero_weights(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("*", "0L AS weight")


def _with_hash_labels(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "xxhash64(bigint(id)) AS distance")


def _summarize_components(labels: DataFrame) -> DataFrame:
    return labels.groupBy("label").agg(
        F.expr("min(id) AS component"), F.expr("count(*) AS size")
    )


@cleanup_scratch
def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    bidirectional_edges = _with_zero_weights(with_reversed_edges(edges))
    index = EdgeIndex.of(bidirectional_edges, ["forward"])
    search = ShortestPathSearch(index, ties=())
    if should_use_block_search(bidirectional_edges, index):
        labels = _propagate_labels_in_blocks(edges, search)
    else:
        with index:
            labels = search.converge(
                search.start(
                    _with_hash_labels(vertices(bidirectional_edges, "forward"))
                )
            )
    return materialize(
        labels.groupBy("id").agg(
            F.expr("min(distance) FILTER (WHERE forward) AS upstream"),
            F.expr("min(distance) FILTER (WHERE NOT forward) AS downstream"),
        )
    )


def _propagate_labels_in_blocks(
    edges: DataFrame, search: ShortestPathSearch
) -> DataFrame:
    """Propagate labels in both directions, giving the best-connected vertex the lowest label.

    This resolves a giant component in one phase, even if a lower label lies just outside it.
    XORing all labels with the same mask produces that ordering and keeps them distinct.
    """
    vertex_degrees, metrics = store_with_metrics(
        degrees(edges),
        n_edges="sum(out_degree)",
        flip=f"xxhash64(max(struct(least(out_degree, in_degree), id)).id) ^ {-(1 << 63)}L",
    )
    xor_cols = {"distance": F.col("distance").bitwiseXOR(metrics["flip"])}
    start = search.start(_with_hash_labels(vertex_degrees).withColumns(xor_cols))
    with block_search(
        _with_zero_weights(edges), metrics["n_edges"], start
    ) as forward_search:
        forward_labels, backward_labels = (
            directed_search.run().withColumn("forward", F.lit(directed_search.forward))
            for directed_search in (forward_search, forward_search.backwards())
        )
    return forward_labels.unionByName(backward_labels).withColumns(xor_cols)


def _filter_same_label_edges(
    edges: DataFrame, labels: DataFrame, store: IterationStore
) -> DataFrame:
    """Return the distinct edges whose endpoints both appear in ``labels`` with matching labels."""
    labeled_edges = store(
        lookup_join(edges, labels.withColumnRenamed("id", "src"), ["src"])
    )
    join_keys = ["dst", "upstream", "downstream"]
    matched = lookup_join(
        labeled_edges, labels.withColumnRenamed("id", "dst"), join_keys, "left_semi"
    )
    return matched.select("src", "dst").distinct()
