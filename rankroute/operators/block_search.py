"""Shortest-path search for large graphs that exchanges candidate arrays between vertex blocks.

It finds the same paths in the same iterations as ``ShortestPathSearch``. A block holds one cell
per (vertex, lane) pair, and only changed cells are shuffled between two materialized states.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.errors import ArithmeticException, PythonException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.functions.arrays import Arrays, take, register_pickle_by_value
from rankroute.operators.search import (
    SearchProgress,
    RelaxationLoop,
    ShortestPathSearch,
)
from rankroute.plans.blocks import Block, BlockGraph
from rankroute.plans.edge_index import EdgeIndex
from rankroute.plans.lanes import Lanes
from rankroute.plans.scratch import (
    Store,
    cleanup_scratch,
    materialize,
    store_with_metrics,
)

register_pickle_by_value(__name__)

# With more lanes than this, blocks get fewer edges.
LANES_PER_FULL_BLOCK = 4

_OVERFLOW_MESSAGE = "[ARITHMETIC_OVERFLOW] long overflow in the weight of a walk"


def should_use_block_search(edges: DataFrame, index: EdgeIndex) -> bool:
    """Return whether the graph is large and has the integer column types the arrays require."""
    dtypes = dict(edges.dtypes)
    is_integral = dtypes["src"] == dtypes["dst"] == "bigint" and dtypes["weight"] in (
        "int",
        "bigint",
    )
    return is_integral and index.is_large


@contextmanager
def block_search(
    edges: DataFrame,
    n_edges: int,
    start: DataFrame,
    ties: tuple[str, ...] = (),
    lanes: Lanes | None = None,
) -> Iterator[BlockSearch]:
    """Partition ``edges (src, dst, weight)`` into blocks and yield a search from state ``start``.

    ``n_edges`` is the approximate edge count. The tie-breaker columns in ``ties`` may include
    ``hops``, ``prev`` and ``origin``. Searches that use ``lanes`` do not support ``prev``.
    """
    kernel = _BlockSearchKernel(("distance", *ties), len(lanes.values) if lanes else 1)
    start = start.filter("distance IS NOT NULL").select(
        "id",
        (lanes.number() if lanes else F.lit(0)).alias("lane"),
        *kernel.names,
        "active",
    )
    size = max(n_edges, n_edges * kernel.n_lanes // LANES_PER_FULL_BLOCK)
    with BlockGraph(edges, size, start, merge="min") as graph:
        yield BlockSearch(edges, graph, kernel, lanes)


@dataclass(frozen=True)
class BlockSearch(RelaxationLoop):
    """A shortest-path search that stores its state as one set of arrays per block."""

    edges: DataFrame
    graph: BlockGraph
    cells: _BlockSearchKernel
    lanes: Lanes | None
    forward: bool = True

    def backwards(self) -> BlockSearch:
        """Return a search over the reversed edges with the same initial state and partitioning."""
        edges = self.edges.selectExpr("dst AS src", "src AS dst", "weight")
        return replace(self, edges=edges, forward=not self.forward)

    @cleanup_scratch
    def run(
        self, max_iterations: int | None = None, condition: str = "true"
    ) -> DataFrame:
        """Return ``id`` and the shortest-path columns for every vertex, null if it is unreached.

        Only rows matching the SQL ``condition`` are materialized. It may reference ``improved``,
        which is true if a vertex has a better path than in the initial state.
        """
        try:
            final_state = self.converge(
                self.graph.exchange([self.cells.start]), max_iterations
            )
        except PythonException as error:
            if _OVERFLOW_MESSAGE in str(error):
                raise ArithmeticException(_OVERFLOW_MESSAGE) from error
            raise
        return self._rows(final_state, condition).drop("active")

    def _run_fused(
        self, progress: SearchProgress, steps: int, store: Store
    ) -> SearchProgress:
        passes = (
            partial(self.cells.relax, self.forward, step > 0, step < steps)
            for step in range(steps + 1)
        )
        state, metrics = store_with_metrics(
            self.graph.exchange(passes, progress.state),
            store,
            reached="bigint(coalesce(sum(figures[0]), 0))",
            improved="bigint(coalesce(sum(figures[1]), 0))",
        )
        return SearchProgress(state, **metrics)

    def _has_cycle(self, state: DataFrame) -> bool:
        if self.edges.filter("weight < 0").isEmpty():
            return False
        ties = self.cells.names[1:]
        rows = self._rows(state).filter(
            "prev IS NOT NULL" if "prev" in ties else "active"
        )
        return ShortestPathSearch(EdgeIndex.of(self.edges), ties=ties)._has_cycle(rows)

    def _rows(self, state: DataFrame, condition: str = "true") -> DataFrame:
        columns = {
            name: self.lanes.columns(name) if self.lanes else [name]
            for name in self.cells.names
        }
        fields = (
            f"{col} {'INT' if n == 'hops' else 'LONG'}"
            for n in columns
            for col in columns[n]
        )
        schema = ", ".join([*fields, "active BOOLEAN", "improved BOOLEAN"])
        rows = self.graph.rows(partial(self.cells.columns, columns), schema, state)
        return materialize(rows.filter(condition).drop("improved"))


class _BlockSearchKernel:
    """Per-task search logic. State is flat arrays for ``names``, ``reached`` and ``active``."""

    def __init__(self, names: tuple[str, ...], n_lanes: int):
        self.names, self.n_lanes = names, n_lanes

    def start(self, block: Block) -> None:
        block.keep(self._at_the_start(block))

    def relax(self, forward: bool, receive: bool, send: bool, block: Block) -> None:
        """Finish the current iteration if ``receive`` is set, and start the next if ``send`` is."""
        state = block.stored
        changed = block.kept["listed"] if block.kept else np.zeros_like(state["active"])
        if block.kept:
            self._fill(state, block.kept)
        if receive:
            state["active"][:] = False
            for port, message in block.received(forward):
                incoming = self._blank(port.size) | {"active": message["listed"]}
                self._fill(incoming, message)
                _, cells, candidates = self._offers(
                    incoming, port.channels, port.slots, port.weights
                )
                self._improve(state, cells, candidates)
        if not send:
            flags = (
                state[name].reshape(block.size, -1) for name in ("reached", "active")
            )
            block.keep(state, [flag.any(axis=1).sum() for flag in flags])
            return
        block.keep(self._listed(state, changed | (state["active"] & receive)))
        for port in block.ports(forward) if state["active"].any() else ():
            senders, cells, candidates = self._offers(
                state, port.slots, port.channels, port.weights
            )
            if not len(cells):
                continue
            if "hops" in candidates:
                candidates["hops"] += 1
            if "prev" in candidates:
                candidates["prev"] = block.ids[senders]
            best = self._blank(port.size)
            self._improve(best, cells, candidates)
            block.send(port, self._listed(best, best["reached"]))

    def columns(self, columns: dict[str, list[str]], block: Block) -> Arrays:
        state = {
            name: flat.reshape(block.size, -1).T for name, flat in block.stored.items()
        }
        initial = self._at_the_start(block)
        changed = np.any(
            [initial[n] != block.stored[n] for n in ("reached", *self.names)], axis=0
        )
        improved = changed.reshape(block.size, -1).any(axis=1)
        return {
            column: np.ma.array(
                state[name][lane], mask=~state["reached"][lane], copy=True
            )
            for name in self.names
            for lane, column in enumerate(columns[name])
        } | {"active": state["active"].any(axis=0), "improved": improved}

    def _at_the_start(self, block: Block) -> Arrays:
        state = self._blank(block.size)
        if initial := block.members:
            cells = initial["slots"] * self.n_lanes + initial["lane"]
            self._improve(state, cells, initial)
            state["active"][:] = False
            state["active"][cells[initial["active"]]] = True
        return state

    def _blank(self, size: int) -> Arrays:
        dtypes = dict.fromkeys(self.names, np.int64) | {
            "reached": np.bool,
            "active": np.bool,
        }
        return {
            name: np.zeros(size * self.n_lanes, dtype) for name, dtype in dtypes.items()
        }

    def _listed(self, state: Arrays, mask: np.ndarray) -> Arrays:
        cells = np.flatnonzero(mask)
        return {name: state[name][cells] for name in self.names} | {"listed": mask}

    def _fill(self, state: Arrays, updates: Arrays) -> None:
        """Apply the sparse ``updates`` produced by ``_listed`` to ``state`` in place."""
        cells = np.flatnonzero(updates["listed"])
        state["reached"][cells] = True
        for name in self.names:
            state[name][cells] = updates[name]

    def _offers(
        self, state: Arrays, src: np.ndarray, dst: np.ndarray, weights: Arrays
    ) -> tuple[np.ndarray, np.ndarray, Arrays]:
        """Extend active paths from ``src`` to ``dst``; return sources, target cells and values."""
        is_active = state["active"].reshape(-1, self.n_lanes).take(src, axis=0)
        entries, lanes = np.divmod(np.flatnonzero(is_active), self.n_lanes)
        src = src[entries]
        weight = weights["weight"][entries].astype(np.int64)
        candidates = take(
            {name: state[name] for name in self.names}, src * self.n_lanes + lanes
        )
        distance = candidates["distance"] + weight
        if ((distance < candidates["distance"]) != (weight < 0)).any():
            raise OverflowError(_OVERFLOW_MESSAGE)
        return (
            src,
            dst[entries] * self.n_lanes + lanes,
            candidates | {"distance": distance},
        )

    def _improve(self, state: Arrays, cells: np.ndarray, candidates: Arrays) -> None:
        """Update and activate each cell whose best candidate improves on its current path."""
        is_better, tied = ~state["reached"][cells], True
        for name in self.names:
            current = state[name][cells]
            is_better = is_better | (tied & (candidates[name] < current))
            tied = tied & (candidates[name] == current)
        best = np.flatnonzero(is_better)
        state["reached"][cells[best]] = state["active"][cells[best]] = True
        for name in self.names:
            indices = cells[best]
            values = candidates[name][best]
            state[name][indices] = values
            np.minimum.at(state[name], indices, values)
            best = best[values == state[name][indices]]
