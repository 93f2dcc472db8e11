"""The approximate queries stay within their error bounds."""

import random

import pytest
from rankroute.operators.sketches import daily_summaries, hub_vertices, vertex_growth
from rankroute.queries.inputs import link_edges
from tests.compare import assert_rows, collect_rows
from tests.odd_tables import load


def test_daily_summaries_from_separate_batches_are_mergeable(spark, odd_tables):
    edges = link_edges(spark, odd_tables)
    first, second = (
        daily_summaries(edges.filter(predicate))
        for predicate in ("src > dst", "src <= dst")
    )
    assert_rows(
        vertex_growth(first.union(second)),
        collect_rows(vertex_growth(daily_summaries(edges))),
    )


def test_finds_global_hub_among_partition_local_heavy_hitters(spark):
    edges = spark.range(0, 6000, 1, 60).selectExpr(
        "if(id % 10 = 0, -1, id DIV 100) src", "id dst"
    )
    assert_rows(hub_vertices(edges, 0.1), [("out", -1, 600)])
