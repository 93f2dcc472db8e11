"""Reachability estimation on a large graph shuffles packed sketches."""

from types import SimpleNamespace

import numpy as np

from rankroute.operators import ball_blocks
from rankroute.operators.sketches import REACH_LOG_REGISTERS, reach_counts
from rankroute.plans.blocks import ChannelEndpoint
from rankroute.settings import FUSED_ITERATIONS
from tests import brute_force
from tests.compare import collect_rows
from tests.large_graph import LINKS, assert_fewer_rows_than_edges


def test_reach_estimation_shuffles_fewer_rows_than_edges(spark, large_graph):
    for max_hops, masks in zip((1, 2), brute_force.reach_masks(LINKS)):
        with assert_fewer_rows_than_edges(spark):
            actual = dict(collect_rows(reach_counts(large_graph, max_hops)))
        expected = {vertex: mask.bit_count() for vertex, mask in masks.items()}
        assert actual.keys() == expected.keys() and min(actual.values()) == 1
        n_within_tolerance = sum(
            abs(actual[vertex] - n) <= max(1, 0.15 * n)
            for vertex, n in expected.items()
        )
        assert n_within_tolerance >= 0.95 * len(expected)


def test_unchanged_registers_are_not_resent():
    """On a chain, each hop adds one reachable vertex, so at most one register is sent per edge."""
    ids, messages = np.arange(50), []
    sources, targets = (
        ChannelEndpoint(side, 0, {"slots": slots, "opens": np.ones(len(slots), bool)})
        for side, slots in (("out", ids[:-1]), ("in", ids[1:]))
    )
    block = SimpleNamespace(size=len(ids), ids=ids, stored={}, kept={})
    block.ports = lambda forward: [targets]
    block.received = lambda forward: [(sources, dict(messages[-1]))]
    block.send = lambda port, arrays: messages.append(arrays)
    block.keep = lambda arrays, figures: setattr(block, "kept", arrays)
    ball_blocks._send_initial_sketches(REACH_LOG_REGISTERS, block)
    for _ in range(3):
        ball_blocks._run_hop(REACH_LOG_REGISTERS, True, True, block)
    assert np.median(block.kept["reach"]) == 4
    assert len(messages) == 4 and all(
        len(message["levels"]) < len(ids) for message in messages
    )


def test_register_deltas_give_same_reach_as_full_sketches(large_graph, configure):
    actual = dict(collect_rows(reach_counts(large_graph, 3)))
    configure(FUSED_ITERATIONS.key, 1)
    assert actual == dict(collect_rows(reach_counts(large_graph, 3)))
