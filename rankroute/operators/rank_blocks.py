"""Rank iterations that shuffle packed sums instead of a row per edge."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from rankroute.functions.arrays import Arrays, register_pickle_by_value
from rankroute.plans.blocks import Block, BlockGraph
from rankroute.plans.scratch import IterationStore, materialize, store_with_metrics
from rankroute.settings import FUSED_ITERATIONS

register_pickle_by_value(__name__)


@contextmanager
def rank_blocks(
    edges: DataFrame, n_edges: int, start: DataFrame | None = None, rescale: bool = True
) -> Iterator[RankBlocks]:
    """Lay out about ``n_edges`` ``edges`` for one ranking. Blocks count the out-degrees themselves.

    All columns of ``start`` but ``id`` are ranks, which are 0 where they are missing. Ids that are
    no endpoints are ignored. Without a ``start``, all vertices are equal. With ``rescale``, the
    first ranks of each column are made to sum to 1.
    """
    lanes = (
        ["rank"] if start is None else [name for name in start.columns if name != "id"]
    )
    if start is not None:
        start = start.selectExpr(
            "id", *(f"coalesce(double({n}), 0D) AS {n}" for n in lanes)
        )
    with BlockGraph(
        edges.selectExpr("src", "dst", "1L AS copies"), n_edges, start
    ) as graph:
        yield RankBlocks(
            graph, _RankPropagation(lanes, is_uniform=start is None), rescale
        )


class RankBlocks:
    """A ranking in progress. Its stored state is the ranks and out-degrees of each block."""

    def __init__(self, graph: BlockGraph, flow: _RankPropagation, rescale: bool):
        self._graph, self._before = graph, None
        self._stores = [IterationStore(), IterationStore()]
        sums = {name: f"sum(figures[{lane}])" for lane, name in enumerate(flow.lanes)}
        counted = graph.exchange([flow.call_back, flow.count_edges])
        self._ranks, totals = store_with_metrics(counted, self._stores[0], **sums)
        self._flow = (
            replace(flow, totals=tuple(totals[n] or 1 for n in sums))
            if rescale
            else flow
        )

    def advance(
        self, iterations: int, alpha: float = 0.0, precision: type = np.float64
    ) -> None:
        """Run one or more ``iterations`` as one query. Sums travel with the given ``precision``."""
        passes = [
            *self._sending(iterations, alpha, precision),
            partial(self._flow.rest, alpha),
        ]
        state = self._graph.exchange(passes, self._ranks)
        self._stores.reverse()
        self._before, self._ranks = self._ranks, self._stores[0](state)

    def finish(self, iterations: int, alpha: float = 0.0) -> DataFrame:
        """The ``ranks`` after one or more last ``iterations``, which are stored only as rows."""
        while iterations > (fused := FUSED_ITERATIONS.of(self._ranks.sparkSession)):
            self.advance(fused, alpha)
            iterations -= fused
        sent = self._graph.exchange(
            self._sending(iterations, alpha, np.float64), self._ranks
        )
        return materialize(self._rows(partial(self._flow.last_columns, alpha), sent))

    def ranks(self) -> DataFrame:
        """The stored ranks, with one row per vertex."""
        return materialize(self._rows(self._flow.stored_columns, None))

    def changes(self) -> DataFrame:
        """``id``, ``out_degree``, the ranks, and the first of them ``before`` the last advance."""
        return self._rows(
            self._flow.changes, self._before, "out_degree LONG", "before DOUBLE"
        )

    def _sending(
        self, iterations: int, alpha: float, precision: type
    ) -> list[Callable]:
        return [
            partial(self._flow.send, alpha, precision, done > 0)
            for done in range(iterations)
        ]

    def _rows(
        self, columns: Callable, mail: DataFrame | None, *others: str
    ) -> DataFrame:
        doubles = (f"{name} DOUBLE" for name in self._flow.lanes)
        schema = ", ".join([*doubles, "linked BOOLEAN", *others])
        return (
            self._graph.rows(columns, schema, self._ranks, mail)
            .filter("linked")
            .drop("linked")
        )


@dataclass(frozen=True)
class _RankPropagation:
    """The work of a task. The first ranks of the ``lanes`` are divided by their ``totals``."""

    lanes: list[str]
    is_uniform: bool
    totals: tuple[float, ...] = (1.0,)

    def call_back(self, block: Block) -> None:
        block.send_sums(np.ones((1, block.size)), "copies", forward=False)

    def count_edges(self, block: Block) -> None:
        """A vertex has as many out-edges as ones come back to it."""
        out_degree = block.received_sums(1, "copies", forward=False)[0].astype(np.int64)
        linked = out_degree > 0
        for port in block.ports(forward=False):
            linked[port.slots] = True
        totals = self._first(block, linked).sum(axis=1)
        block.keep({"out_degree": out_degree, "linked": linked}, totals)

    def send(self, alpha: float, precision: type, receives: bool, block: Block) -> None:
        """Begin an iteration, after ending one if the block ``receives`` sums."""
        ranks = (
            self._arrived(alpha, block) if receives else self._held(block.stored, block)
        )
        out_degree = block.stored["out_degree"]
        block.send_sums(
            ranks / np.maximum(out_degree, 1), "copies", precision=precision
        )
        block.keep({"dangling": ranks[:, out_degree == 0]})

    def rest(self, alpha: float, block: Block) -> None:
        block.keep(block.stored | {"ranks": self._arrived(alpha, block)})

    def last_columns(self, alpha: float, block: Block) -> Arrays:
        return self._columns(self._arrived(alpha, block), block)

    def stored_columns(self, block: Block) -> Arrays:
        return self._columns(self._held(block.stored, block), block)

    def changes(self, block: Block) -> Arrays:
        return self.stored_columns(block) | {
            "out_degree": block.stored["out_degree"],
            "before": self._held(block.kept, block)[0],
        }

    def _columns(self, ranks: np.ndarray, block: Block) -> Arrays:
        return dict(zip(self.lanes, ranks)) | {"linked": block.stored["linked"]}

    def _first(self, block: Block, linked: np.ndarray) -> np.ndarray:
        given = (
            np.ones((1, block.size)) if self.is_uniform else block.columns(*self.lanes)
        )
        return given * linked / np.array(self.totals)[:, None]

    def _held(self, state: Arrays, block: Block) -> np.ndarray:
        return (
            state["ranks"]
            if "ranks" in state
            else self._first(block, block.stored["linked"])
        )

    def _arrived(self, alpha: float, block: Block) -> np.ndarray:
        arriving = block.received_sums(len(self.lanes), "copies")
        arriving[:, block.stored["out_degree"] == 0] += block.kept["dangling"]
        if not alpha:
            return arriving
        return (
            alpha * self._first(block, block.stored["linked"]) + (1 - alpha) * arriving
        )
