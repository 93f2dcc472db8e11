"""Block-partitioned HyperLogLog sketches of each vertex's reachable set in a large graph.

A block holds one row of registers per vertex. Only the registers that just increased are sent,
once per channel. They are compressed together, because sketches of small balls are sparse and
those of large balls are highly similar.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.functions.arrays import Arrays, register_pickle_by_value
from rankroute.operators.graph import explode_endpoints
from rankroute.plans.blocks import Block, BlockGraph
from rankroute.plans.scratch import IterationStore, materialize, store_with_metrics
from rankroute.settings import FUSED_ITERATIONS

register_pickle_by_value(__name__)

# Number of registers that use about as much task memory as one edge.
REGISTERS_PER_EDGE = 64
# Number of sketches processed per batch, sized to fit in the CPU cache.
SKETCH_BATCH_SIZE = 512
# Unions of up to this many sketches merge one sketch at a time, vectorized across unions.
SMALL_UNION = 16
# Up to this fraction of nonzero registers, delta-encoded indices are smaller than a bitmap.
SPARSE_THRESHOLD = 1 / 16


def estimate_ball_sizes(
    edges: DataFrame, max_hops: int, log_registers: int
) -> tuple[DataFrame, list[float]]:
    """Return estimated ``(id, reach)`` within ``max_hops`` and the total reach after each hop."""
    n_endpoints, n_vertices = (
        explode_endpoints(edges)
        .agg(F.count("*"), F.approx_count_distinct("id"))
        .first()
    )
    graph_size = max(
        n_endpoints // 2, (n_vertices << log_registers) // REGISTERS_PER_EDGE
    )
    store = IterationStore()
    n_fused = FUSED_ITERATIONS.of(edges.sparkSession)
    state = None
    totals = []
    with BlockGraph(edges, graph_size) as graph:
        while remaining_hops := max_hops - len(totals):
            hops = range(1, min(n_fused, remaining_hops) + 1)
            passes = [partial(_send_initial_sketches, log_registers)] + [
                partial(_run_hop, log_registers, hop < len(hops), hop < remaining_hops)
                for hop in hops
            ]
            metric_exprs = {
                f"hop_{hop}": f"coalesce(sum(figures[{hop - 1}]), 0)" for hop in hops
            }
            state, metrics = store_with_metrics(
                graph.exchange(passes, state), store, **metric_exprs
            )
            totals += [metrics[name] for name in metric_exprs]
        reach = graph.rows(lambda block: block.stored, "reach LONG", state)
        return materialize(reach), totals


def _send_initial_sketches(log_registers: int, block: Block) -> None:
    changed = block.stored["grown"] if block.stored else np.ones(block.size, np.bool)
    _send_sketches(
        block, _load_or_init_sketches(block, block.stored, log_registers), changed
    )


def _run_hop(log_registers: int, sends: bool, goes_on: bool, block: Block) -> None:
    state = block.kept or block.stored
    sketches = _load_or_init_sketches(block, state, log_registers)
    changed = _merge_incoming_sketches(block, sketches, sends)
    reach = state["reach"] if state else np.ones(block.size, np.int64)
    for rows in _split_batches(np.flatnonzero(changed)):
        reach[rows] = _estimate_cardinality(sketches[rows])
    totals = np.append(block.kept.get("totals", []), reach.sum(dtype=np.float64))
    next_state = _to_sparse(sketches) | {"grown": changed} if goes_on else {}
    block.keep(next_state | {"reach": reach, "totals": totals}, totals)


def _merge_incoming_sketches(
    block: Block, sketches: np.ndarray, sends: bool
) -> np.ndarray:
    """Merge incoming messages into ``sketches`` in place and return a mask of the changed rows.

    If ``sends`` is true, also send the updated registers to neighbours.
    """
    prev_sums = sketches.sum(axis=1, dtype=np.uint32)
    updates = sketches.copy() if sends else None
    for port, message in block.received(forward=False):
        order = _sort_channels_by_density(message["fullness"])
        rows = np.zeros(port.size, np.int64)
        rows[order] = np.arange(len(order))
        active = message["fullness"][port.channels] > 0
        _union_sketches(
            sketches,
            port.slots[active],
            _to_dense(message),
            rows[port.channels[active]],
        )
    changed = sketches.sum(axis=1, dtype=np.uint32) > prev_sums
    if sends:
        # Unchanged registers were already sent to all neighbours in an earlier hop.
        np.multiply(sketches, updates < sketches, out=updates)
        _send_sketches(block, updates, changed)
    return changed


def _send_sketches(block: Block, sketches: np.ndarray, changed: np.ndarray) -> None:
    for port in block.ports(forward=False):
        if (active := changed[port.slots]).any():
            unions = np.zeros((port.size, sketches.shape[1]), np.uint8)
            _union_sketches(unions, port.channels[active], sketches, port.slots[active])
            _, density = np.frexp((unions > 0).sum(axis=1, dtype=np.uint32))
            unions = unions[_sort_channels_by_density(density)]
            block.send(port, _to_sparse(unions) | {"fullness": density})


def _sort_channels_by_density(density: np.ndarray) -> np.ndarray:
    """Return the non-empty channels sorted by sketch density, which improves compression."""
    channels = np.flatnonzero(density)
    return channels[np.argsort(density[channels].astype(np.uint8), kind="stable")]


def _load_or_init_sketches(
    block: Block, state: Arrays, log_registers: int
) -> np.ndarray:
    """Load sketches from ``state``, or initialize each with its own vertex if there is no state."""
    if state:
        return _to_dense(state)
    high_bits, register = np.divmod(pd.util.hash_array(block.ids), 1 << log_registers)
    sketches = np.zeros((block.size, 1 << log_registers), np.uint8)
    sketches[np.arange(block.size), register] = np.bitwise_count(
        high_bits ^ (high_bits - 1)
    )
    return sketches


def _to_sparse(sketches: np.ndarray) -> Arrays:
    is_set = sketches > 0
    if np.count_nonzero(is_set) > SPARSE_THRESHOLD * is_set.size:
        return {"is_set": is_set, "levels": sketches[is_set]}
    indices = np.flatnonzero(is_set)
    shape = np.array(sketches.shape)
    return {
        "gaps": np.diff(indices, prepend=0),
        "levels": sketches.take(indices),
        "shape": shape,
    }


def _to_dense(sparse: Arrays) -> np.ndarray:
    """Decode the output of ``_to_sparse``, popping its arrays to free memory."""
    if "gaps" in sparse:
        sketches = np.zeros(sparse["shape"], np.uint8)
        sketches.put(np.cumsum(sparse.pop("gaps")), sparse.pop("levels"))
        return sketches
    is_set = sparse.pop("is_set")
    sketches = np.zeros(is_set.shape, np.uint8)
    sketches[is_set] = sparse.pop("levels")
    return sketches


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[i : i + SKETCH_BATCH_SIZE] for i in range(0, len(rows), SKETCH_BATCH_SIZE)
    ]


def _union_sketches(
    unions: np.ndarray, targets: np.ndarray, sketches: np.ndarray, rows: np.ndarray
) -> None:
    """Merge each ``sketches[rows[i]]`` into ``unions[targets[i]]`` in place."""
    rows = rows[np.argsort(targets)]
    targets, sizes = np.unique(targets, return_counts=True)
    starts = np.cumsum(sizes) - sizes
    for group in np.flatnonzero(sizes > SMALL_UNION):
        union = unions[targets[group]]
        for batch in _split_batches(rows[starts[group] : starts[group] + sizes[group]]):
            np.maximum(union, sketches[batch].max(axis=0), out=union)
    pending = np.flatnonzero(sizes <= SMALL_UNION)
    for offset in range(SMALL_UNION):
        pending = pending[sizes[pending] > offset]
        for batch in _split_batches(pending):
            dst = targets[batch]
            unions[dst] = np.maximum(
                unions[dst], sketches[rows[starts[batch] + offset]]
            )


def _estimate_cardinality(sketches: np.ndarray) -> np.ndarray:
    """Apply Ertl's estimator, which is valid from cardinality 1 without a bias correction table."""
    n_registers = sketches.shape[1]
    powers_of_two = 2.0 ** np.arange(1, 21)
    n_empty = n_registers - np.count_nonzero(sketches, axis=1)
    empty_ratios, inverse = np.unique(n_empty / n_registers, return_inverse=True)
    correction = n_registers * (
        empty_ratios[:, None] ** powers_of_two * powers_of_two / 2
    ).sum(axis=1)
    harmonic_sum = (0.5 ** np.arange(65)).take(sketches).sum(axis=1) + correction[
        inverse
    ]
    return np.rint(n_registers**2 / (2 * math.log(2) * harmonic_sum))
