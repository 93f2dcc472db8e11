"""Connect similar members within groups of any size without enumerating all pairs.

Each group is split into blocks of bounded size. A task compares one tile (one or two blocks) and
returns its spanning forest, which has at most one edge per member.

Every block is first compared with block 0, a random sample of the group. Members connected to the
sample's largest component form the core and are never compared with each other again, so a large
cluster of near-duplicates takes linear work. Only the unmatched members, those outside the core,
are then compared with every block, which ensures that no connection is missed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankroute.plans.scratch import materialize, store_with_metrics
from rankroute.plans.skew import lookup_join

Comparison = Callable[[pa.Array], np.ndarray]


def connect_within_groups(members: DataFrame, compare: Comparison) -> DataFrame:
    """Return ``(src, dst)`` edges with the same connectivity as all similar pairs in each group.

    ``members`` has columns ``(group, n_blocks, id, payload)``. ``compare`` maps an array of
    payloads to a symmetric boolean similarity matrix.
    """
    sample_results, metrics = store_with_metrics(
        _compare_sample_tiles(members, compare),
        strays="count_if(payload IS NOT NULL AND NOT in_core)",
    )
    edges = sample_results.filter("id != root").select("id", "root")
    if metrics["strays"]:
        edges = edges.union(
            _compare_unmatched_members(
                sample_results.filter("payload IS NOT NULL"), compare
            )
        )
    return materialize(edges.distinct().toDF("src", "dst"))


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each row's connected component of a symmetric boolean matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _compare_sample_tiles(members: DataFrame, compare: Comparison) -> DataFrame:
    """Compare each block with the sample block and return each member's ``root`` in its tile.

    Only members that may need further comparisons retain their payload.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([(name, "ascending") for name in ("block", "id", "hash")])
        adjacency = compare(tile["payload"].combine_chunks())
        roots = find_component_roots(adjacency)
        n_sampled = int((tile["block"].to_numpy() == 0).sum())
        in_core = is_pending = np.zeros(len(tile), bool)
        if tile["n_blocks"][0].as_py() > 2:
            is_pending = np.arange(len(tile)) >= n_sampled
            if n_sampled:
                pivot = np.bincount(
                    find_component_roots(adjacency[:n_sampled, :n_sampled])
                ).argmax()
                in_core = roots == roots[pivot]
        return pa.table(
            {name: tile[name] for name in ("group", "n_blocks", "id")}
            | {
                "root": tile["id"].take(roots),
                "in_core": in_core,
                "payload": tile["payload"].take(
                    pa.array(np.arange(len(tile)), mask=~is_pending)
                ),
            }
        )

    tiles_expr = (
        "if(block = 0 AND n_blocks > 1, sequence(1, n_blocks - 1), array(block))"
    )
    output_template = members.selectExpr(
        "group", "n_blocks", "id", "id AS root", "true AS in_core", "payload"
    )
    return (
        members.withColumns(
            {"hash": _member_hash(), "block": _assign_block(F.col("n_blocks"))}
        )
        .withColumn("tile", F.explode(F.expr(tiles_expr)))
        .groupBy("group", "tile")
        .applyInArrow(compare_tile, output_template.schema.toNullable())
    )


def _compare_unmatched_members(members: DataFrame, compare: Comparison) -> DataFrame:
    """Re-block unmatched and core members, then compare each unmatched block with all blocks."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        roots = tile["id"].take(
            find_component_roots(compare(tile["payload"].combine_chunks()))
        )
        return pa.table({"id": tile["id"], "root": roots}).filter(
            pc.not_equal(tile["id"], roots)
        )

    block_counts = members.groupBy("group").agg(
        F.expr("ceil(max(n_blocks) * avg(int(NOT in_core))) AS stray_blocks"),
        F.expr("ceil(max(n_blocks) * avg(int(in_core))) AS core_blocks"),
    )
    unmatched_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    block = F.when(
        F.col("in_core"), unmatched_blocks + _assign_block(core_blocks)
    ).otherwise(_assign_block(unmatched_blocks))
    n_partners = F.when(F.col("in_core"), unmatched_blocks).otherwise(
        unmatched_blocks + core_blocks
    )
    return (
        lookup_join(members, block_counts.filter(unmatched_blocks > 0), ["group"])
        .select(
            "group",
            "id",
            "payload",
            block.alias("block"),
            n_partners.alias("n_partners"),
        )
        # Repartition before the explode so that a large group is processed by many tasks.
        .repartition("group", "block")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1)))
        .selectExpr(
            "group",
            "least(block, partner) low",
            "greatest(block, partner) high",
            "id",
            "payload",
        )
        .groupBy("group", "low", "high")
        .applyInArrow(compare_tile, "id LONG, root LONG")
    )


def _member_hash() -> Column:
    return F.xxhash64("id", "payload")


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(_member_hash(), n_blocks)
