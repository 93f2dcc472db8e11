"""A link-spam classifier that uses only graph features.

Link farms accumulate high PageRank, but little of it comes from trusted pages (TrustRank,
Gyöngyi et al.). The features therefore include both ranks for each vertex and its neighbors.
"""

from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.functions.arrays import Arrays, register_pickle_by_value
from rankroute.operators.graph import valid_edges
from rankroute.operators.multi_source import hop_distances
from rankroute.operators.ranking import RankGraph
from rankroute.plans.blocks import Block, BlockGraph
from rankroute.plans.scratch import cleanup_scratch, materialize, store_with_metrics

register_pickle_by_value(__name__)

ALPHA = 0.15
RANK_ITERATIONS = 10
# Ranks are scaled to a mean of 1. This is added before taking logarithms, as trust may be 0.
RANK_FLOOR = 1e-4
REGULARIZATION = 1e-3

_OWN_FEATURES = ("log_out", "log_in", "log_rank", "log_trust", "nearness")


@cleanup_scratch
def build_link_features(edges: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return ``id`` and numeric features per vertex. ``trusted`` needs a ``source_id`` column."""
    edges = valid_edges(edges)
    vertex_features = materialize(
        _compute_pagerank_and_trustrank(edges, trusted)
        .join(hop_distances(edges, trusted), "id")
        .selectExpr(
            "id",
            "log1p(out_degree) AS log_out",
            "log1p(in_degree) AS log_in",
            f"ln(rank + {RANK_FLOOR}) AS log_rank",
            f"ln(rank_trusted + {RANK_FLOOR}) AS log_trust",
            "coalesce(1 / (hops + 1), 0) AS nearness",
            "double(out_degree = 0) AS dangling",
            "double(in_degree = 0) AS unlinked",
        )
    )
    names = vertex_features.columns[1:]
    mean_names = [
        f"{prefix}_{name}"
        for prefix in ("targets", "backers")
        for name in _OWN_FEATURES
    ]
    neighbor_edges = edges.filter("src != dst").selectExpr("*", "1L AS copies")
    graph = BlockGraph(neighbor_edges, neighbor_edges.count(), vertex_features)
    schema = ", ".join(f"{name} DOUBLE" for name in (*names, *mean_names))
    return graph.rows(
        partial(_with_neighbor_means, names),
        schema,
        mail=graph.exchange([_send_features_to_neighbors]),
    )


def _send_features_to_neighbors(block: Block) -> None:
    counts_and_features = np.vstack(
        [np.ones(block.size), block.columns(*_OWN_FEATURES)]
    )
    for forward in (True, False):
        block.send_sums(counts_and_features, "copies", forward)


def _with_neighbor_means(names: list[str], block: Block) -> Arrays:
    """Return each vertex's features and their means over its out-neighbors and in-neighbors.

    If a vertex has no neighbors in a direction, the means default to its own values.
    """
    features = dict(zip(names, block.columns(*names)))
    for prefix, forward in (("targets", False), ("backers", True)):
        count, *totals = block.received_sums(1 + len(_OWN_FEATURES), "copies", forward)
        for name, total in zip(_OWN_FEATURES, totals):
            mean = total / np.maximum(count, 1)
            features[f"{prefix}_{name}"] = np.where(count > 0, mean, features[name])
    return features


def _compute_pagerank_and_trustrank(edges: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return degrees, damped PageRank and TrustRank, which teleports only to trusted vertices."""
    seeds = trusted.selectExpr("source_id AS id", "true AS trusted").distinct()
    with RankGraph(edges) as graph:
        vertices, metrics = store_with_metrics(
            graph.vertices.join(seeds, "id", "left"), n="count(trusted)"
        )
        seed_rank = graph.size / max(metrics["n"], 1)
        initial_ranks = vertices.selectExpr(
            "id", "1D AS rank", f"if(trusted, {seed_rank}D, 0) AS rank_trusted"
        )
        return graph.vertices.join(
            graph.iterate(initial_ranks, RANK_ITERATIONS, ALPHA), "id"
        )


@cleanup_scratch
def predict_spam_scores(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``labels (id, is_spam)`` and return ``(id, score)`` per vertex.

    If either class is missing from the labels, every score is the smoothed spam rate.
    """
    features = materialize(features)
    names = [name for name in features.columns if name != "id"]
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    examples, metrics = store_with_metrics(
        features.join(labels.selectExpr("id", "double(is_spam) AS label"), "id"),
        n="count(*)",
        n_spam="count_if(label = 1)",
    )
    if metrics["n_spam"] in (0, metrics["n"]):
        spam_rate = (metrics["n_spam"] + 1) / (metrics["n"] + 2)
        return features.select("id", F.lit(spam_rate).alias("score"))
    model = LogisticRegression(regParam=REGULARIZATION).fit(
        assembler.transform(examples)
    )
    terms = (f"{weight}D * {name}" for name, weight in zip(names, model.coefficients))
    log_odds = " + ".join([f"{model.intercept}D", *terms])
    # Round off floating-point noise, which varies with the order in which gradients are summed.
    return features.selectExpr("id", f"round(1 / (1 + exp(-({log_odds}))), 6) AS score")
