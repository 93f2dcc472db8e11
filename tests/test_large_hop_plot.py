"""The hop plot of a large graph shuffles packed sketches."""

from itertools import islice

import numpy as np
import pytest

from rankroute.functions.arrays import pack, unpack
from rankroute.operators.sketches import hop_plot
from tests import brute_force
from tests.compare import collect_rows
from tests.large_graph import LINKS, assert_fewer_rows_than_edges


def test_hop_plot_shuffles_fewer_rows_than_edges(spark, large_graph):
    with assert_fewer_rows_than_edges(spark):
        actual = dict(collect_rows(hop_plot(large_graph, 6)))
    masks_by_hop = enumerate(islice(brute_force.reach_masks(LINKS), 6), start=1)
    expected = {
        hops: sum(map(int.bit_count, masks.values())) for hops, masks in masks_by_hop
    }
    assert actual == pytest.approx(expected, rel=0.15)


@pytest.mark.parametrize(
    "values",
    [
        [],
        [0, 128],
        [-129, 5],
        [-(2**63), 2**63 - 1],
        [[0.1, 1e300]],
        [0.5] * 9,
        [True] * 9,
        ["é"],
    ],
)
def test_pack_round_trip_is_lossless(values):
    array = np.array(values)
    np.testing.assert_array_equal(
        unpack(pack({"values": array}))["values"], array, strict=True
    )
