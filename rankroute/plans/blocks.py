"""Block partitioning for large graphs, so iterations shuffle packed arrays, not a row per edge.

Vertices are hash-partitioned into blocks. The edges from one block to another are grouped into
channels, each carrying one value: a channel either aggregates the edges into one target or fans
out over the edges of one source. Channels are static, so ids are exchanged only once, and they
can be used in both directions. A hub's edges are stored in its neighbours' blocks, so block size
does not grow with any single vertex's degree.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankroute.functions.arrays import (
    Arrays,
    concatenate,
    pack,
    split,
    take,
    register_pickle_by_value,
    unpack,
)
from rankroute.plans.edge_index import MIN_EDGES_PER_CORE, LOOP_SETTINGS
from rankroute.plans.overrides import override_conf
from rankroute.plans.skew import HotKeys
from rankroute.settings import SHUFFLE_PARTITIONS

register_pickle_by_value(__name__)

# A task holds one block in memory, as a few arrays of this length.
EDGES_PER_BLOCK = 4_000_000
# A vertex is a hub if this many vertices of its degree would fill a block. This bounds the
# number of hubs.
HUBS_PER_BLOCK = 8
# Number of rows a scan buffers before packing them into per-block messages.
PACK_BATCH_ROWS = 1_000_000

_MESSAGE_SCHEMA = (
    "block INT, part STRING, peer INT, content BINARY, figures ARRAY<DOUBLE>"
)
# Identity weight for the endpoint shared by all edges of a channel.
_IDENTITY_VALUES = {"min": 0, "sum": 1}
_COMBINERS = {"min": np.minimum, "sum": np.add}


class BlockGraph:
    """``edges (src, dst, *weights)`` partitioned into blocks, cached while the context is open.

    ``size`` is the approximate edge count, or more if each edge needs a lot of memory.
    ``members`` is any table with an ``id`` column and no nulls; each block stores the rows for
    its own vertices. ``merge`` sets how the weights of parallel edges may be combined: ``min``
    if weights are added to the propagated values, and ``sum`` if they multiply them.
    """

    def __init__(
        self,
        edges: DataFrame,
        size: int,
        members: DataFrame | None = None,
        merge: str = "sum",
    ):
        spark = edges.sparkSession
        n_cores = min(
            spark.sparkContext.defaultParallelism, 2 + size // MIN_EDGES_PER_CORE
        )
        self.n_blocks = max(n_cores, math.ceil(size / EDGES_PER_BLOCK))
        self._id_type = edges.select(F.coalesce("src", "dst")).dtypes[0][1]
        messages = self._plan_channels(edges, merge)
        if members is not None:
            members = members.withColumn("id", F.col("id").cast(self._id_type))
            members = members.withColumn("block", F.expr(self._home("id")))
            messages = messages.unionByName(_pack_rows(members, "members", "id"))
        self._layout = self._placed(
            _map_blocks(self._placed(messages), _assign_vertex_slots)
        )
        self._exits = ExitStack()

    def __enter__(self) -> BlockGraph:
        settings = {
            "spark.sql.adaptive.enabled": False,
            SHUFFLE_PARTITIONS.key: self.n_blocks,
        }
        with ExitStack() as stack:
            stack.enter_context(
                override_conf(self._layout.sparkSession, LOOP_SETTINGS | settings)
            )
            stack.callback(self._layout.persist().unpersist)
            self._exits.push(stack.pop_all())
        return self

    def __exit__(self, *_) -> None:
        self._exits.close()

    def exchange(
        self,
        supersteps: Iterable[Callable[[Block], None]],
        stored_state: DataFrame | None = None,
    ) -> DataFrame:
        """Chain ``supersteps`` over all blocks in one query; return the final state and messages.

        Each superstep sees the state and messages of the previous one, as well as
        ``stored_state``, the result of an earlier exchange that emitted only state arrays.
        ``stored_state`` is shuffled once for all supersteps.
        """
        messages = None
        for step_fn in supersteps:
            messages = self._visit(
                lambda block, step_fn=step_fn: block.run(step_fn),
                _MESSAGE_SCHEMA,
                stored_state,
                messages,
            )
        return messages

    def rows(
        self,
        columns_fn: Callable[[Block], Arrays],
        schema: str,
        stored_state: DataFrame | None = None,
        mail: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``id`` and the ``schema`` columns for every vertex. Masked values become nulls."""
        schema = f"id {self._id_type}, {schema}"
        return self._visit(
            lambda block: {"id": block.ids} | columns_fn(block),
            schema,
            stored_state,
            mail,
        )

    def _visit(
        self,
        block_fn: Callable,
        schema: str,
        stored_state: DataFrame | None,
        mail: DataFrame | None,
    ) -> DataFrame:
        # Generate new column ids, since the layout also appears in the query plan of ``mail``.
        layout = self._layout.toDF(*self._layout.columns)
        if stored_state is not None:
            stored_state = self._placed(stored_state).selectExpr(
                "block AS home", "content AS stored"
            )
            join_condition = F.expr("block = home AND part = 'ids'")
            layout = layout.join(stored_state.hint("merge"), join_condition, "left")
        mail = None if mail is None else self._placed(mail)
        return _map_blocks(layout, lambda *args: block_fn(Block(*args)), schema, mail)

    def _plan_channels(self, edges: DataFrame, merge: str) -> DataFrame:
        endpoint_cols = ["src", "dst"]
        weight_cols = [name for name in edges.columns if name not in endpoint_cols]
        edges = edges.select(
            *(F.col(endpoint).cast(self._id_type) for endpoint in endpoint_cols),
            *weight_cols,
        )
        src_block, dst_block = map(self._home, endpoint_cols)
        # ``route`` encodes the other endpoint: 2 * its block id, plus 1 if it is a hub.
        block_expr = f"if(is_hot, {dst_block}, {src_block})"
        route_expr = f"if(is_hot, 2 * {src_block} + 1, 2 * {dst_block})"
        hubs = HotKeys.of(edges, ["src"], self.n_blocks * HUBS_PER_BLOCK)
        flagged_edges = (
            hubs.mark(edges) if hubs else edges.withColumn("is_hot", F.lit(False))
        )
        routed_edges = flagged_edges.selectExpr(
            *edges.columns, f"{block_expr} AS block", f"{route_expr} AS route"
        )
        messages = _pack_rows(
            routed_edges, "edges", "src", lambda batch: _merge_hub_edges(batch, merge)
        )
        return _map_blocks(
            self._placed(messages),
            lambda block, table: _assign_channels(block, table, merge),
        )

    def _home(self, vertex_col: str) -> str:
        return f"int(pmod(xxhash64({vertex_col}), {self.n_blocks}))"

    def _placed(self, parcels: DataFrame) -> DataFrame:
        return parcels.repartitionById(self.n_blocks, "block").sortWithinPartitions(
            "block"
        )


class ChannelEndpoint:
    """One endpoint of the channels between two blocks, with an entry per vertex on a channel.

    ``slots`` are indices into the block's ids. ``channels`` ascends from 0 to ``size - 1``.
    """

    def __init__(self, side: str, peer: int, entries: Arrays):
        self.side = side
        self.peer = peer
        self.slots = entries.pop("slots")
        self.channels = np.cumsum(entries.pop("opens")) - 1
        self.size = int(self.channels[-1]) + 1
        self.weights = entries


class Block:
    """A task's view of one block during a superstep, including its output for the next one."""

    def __init__(self, block_id: int, layout: pa.Table, mail: pa.Table | None = None):
        self._number, self._outbox = block_id, []
        self._layout = _index_messages(layout)
        self._mail = {} if mail is None else _index_messages(mail)
        self.size = int(self._layout["ids", 0]["figures"][0])

    @cached_property
    def ids(self) -> np.ndarray:
        """The block's vertex ids in ascending order."""
        return unpack(self._layout["ids", 0]["content"])["id"]

    @cached_property
    def members(self) -> Arrays:
        """The block's rows of the ``members`` table, if any, with ids replaced by ``slots``."""
        return _unpack_message(self._layout.get(("members", 0)))

    @cached_property
    def stored(self) -> Arrays:
        """The final state arrays of an earlier exchange. Empty during the first exchange."""
        return _unpack_message(self._layout["ids", 0], "stored")

    @cached_property
    def kept(self) -> Arrays:
        """The state arrays saved by the previous superstep, if any."""
        return _unpack_message(self._mail.get(("kept", 0)))

    def columns(self, *names: str) -> np.ndarray:
        """Sum the named ``members`` columns per vertex, returning one row of floats per column."""
        if not (member_rows := self.members):
            return np.zeros((len(names), self.size))
        return np.stack(
            [
                np.bincount(member_rows["slots"], member_rows[name], self.size)
                for name in names
            ]
        )

    def ports(self, forward: bool = True) -> Iterator[ChannelEndpoint]:
        """Yield the endpoints for sending along the edges, or in reverse if not ``forward``."""
        for side, peer in self._layout:
            if side == ("out" if forward else "in"):
                yield ChannelEndpoint(
                    side, peer, _unpack_message(self._layout[side, peer])
                )

    def received(
        self, forward: bool = True
    ) -> Iterator[tuple[ChannelEndpoint, Arrays]]:
        """Yield the receiving endpoint and payload of each message sent in the given direction."""
        sender_side, receiver_side = ("out", "in") if forward else ("in", "out")
        for (part, peer), message in self._mail.items():
            if part == sender_side:
                yield ChannelEndpoint(
                    receiver_side,
                    peer,
                    _unpack_message(self._layout[receiver_side, peer]),
                ), _unpack_message(message)

    def send(self, endpoint: ChannelEndpoint, arrays: Arrays) -> None:
        self._outbox.append(
            (endpoint.peer, endpoint.side, self._number, pack(arrays), None)
        )

    def keep(self, arrays: Arrays, metrics: Sequence[float] = ()) -> None:
        """Save ``arrays`` as this block's next state, with ``metrics`` in the ``figures`` column."""
        self._outbox.append(
            (self._number, "kept", 0, pack(arrays), list(map(float, metrics)))
        )

    def send_sums(
        self,
        lanes: np.ndarray,
        weight_col: str,
        forward: bool = True,
        precision: type = np.float64,
    ) -> None:
        """Send each vertex's values in ``lanes`` along its edges, multiplied by ``weight_col``."""
        nonzero_lanes = {
            str(lane_id): lane for lane_id, lane in enumerate(lanes) if lane.any()
        }
        for endpoint in self.ports(forward) if nonzero_lanes else ():
            contributions = (
                lane[endpoint.slots] * endpoint.weights[weight_col]
                for lane in nonzero_lanes.values()
            )
            sums = (
                np.bincount(endpoint.channels, values).astype(precision)
                for values in contributions
            )
            self.send(endpoint, dict(zip(nonzero_lanes, sums)))

    def received_sums(
        self, n_lanes: int, weight_col: str, forward: bool = True
    ) -> np.ndarray:
        """Return the total received from ``send_sums`` for each lane and vertex."""
        lanes = np.zeros((n_lanes, self.size))
        for endpoint, sums in self.received(forward):
            for lane_id, values in sums.items():
                contributions = (
                    values.astype(np.float64)[endpoint.channels]
                    * endpoint.weights[weight_col]
                )
                np.add.at(lanes[int(lane_id)], endpoint.slots, contributions)
        return lanes

    def run(self, step_fn: Callable[[Block], None]) -> dict[str, list]:
        step_fn(self)
        return _to_message_columns(self._outbox)


def _to_message_columns(rows: Sequence[tuple]) -> dict[str, list]:
    names = [column.split()[0] for column in _MESSAGE_SCHEMA.split(",")]
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def _index_messages(parcels: pa.Table) -> dict[tuple[str, int], dict]:
    return dict(
        sorted(((row["part"], row["peer"]), row) for row in parcels.to_pylist())
    )


def _unpack_message(message: dict | None, column: str = "content") -> Arrays:
    return unpack(message[column]) if message and message.get(column) else {}


def _map_blocks(
    parcels: DataFrame,
    block_fn: Callable,
    schema: str = _MESSAGE_SCHEMA,
    mail: DataFrame | None = None,
) -> DataFrame:
    """Apply ``block_fn`` to each block's id and rows, cogrouped with ``mail`` if provided."""
    schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(key, table):
        return pa.table(block_fn(key[0].as_py(), table), schema=arrow_schema)

    def apply_to_cogroup(key, table, messages):
        return pa.table(block_fn(key[0].as_py(), table, messages), schema=arrow_schema)

    if mail is None:
        return parcels.groupBy("block").applyInArrow(apply_to_group, schema)
    return (
        parcels.groupBy("block")
        .cogroup(mail.groupBy("block"))
        .applyInArrow(apply_to_cogroup, schema)
    )


def _pack_rows(
    df: DataFrame,
    part: str,
    sort_col: str,
    combine_fn: Callable[[Arrays], Arrays] = dict,
) -> DataFrame:
    """Pack ``df`` into a few messages per ``block``, sorted by ``sort_col`` to compress better.

    ``combine_fn`` can pre-aggregate each batch of rows that a task buffers.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_MESSAGE_SCHEMA))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = filter(len, batches)
        for first_batch in batches:
            buffer = [first_batch]
            while sum(map(len, buffer)) < PACK_BATCH_ROWS and (
                next_batch := next(batches, None)
            ):
                buffer.append(next_batch)
            table = pa.Table.from_batches(buffer)
            columns = combine_fn(
                {name: table[name].to_numpy() for name in table.column_names}
            )
            block_groups = split(take(columns, np.argsort(columns[sort_col])), "block")
            messages = [
                (block, part, 0, pack(arrays), None) for block, arrays in block_groups
            ]
            yield pa.RecordBatch.from_pydict(
                _to_message_columns(messages), arrow_schema
            )

    return df.mapInArrow(pack_batches, _MESSAGE_SCHEMA)


def _merge_hub_edges(edges: Arrays, merge: str) -> Arrays:
    """Merge the parallel out-edges of hubs, since an unbounded number could land in one block."""
    from_hub = edges["route"] % 2 == 1
    if not from_hub.any():
        return edges
    hub_edges = take(edges, np.flatnonzero(from_hub))
    src_index, dst_index = (
        np.unique(hub_edges[endpoint], return_inverse=True)[1]
        for endpoint in ("src", "dst")
    )
    pair_keys = src_index * len(dst_index) + dst_index
    order = np.argsort(pair_keys)
    group_starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    merged = take(hub_edges, order[group_starts])
    for weight_col in hub_edges.keys() - {"src", "dst", "block", "route"}:
        merged[weight_col] = _COMBINERS[merge].reduceat(
            hub_edges[weight_col][order], group_starts
        )
    return concatenate([take(edges, np.flatnonzero(~from_hub)), merged])


def _assign_channels(block: int, parcels: pa.Table, merge: str) -> dict[str, list]:
    """Assign each edge to its higher-degree endpoint's channel and emit entries for both blocks.

    Channel numbering depends only on the vertex ids, so it is deterministic across task retries.
    """
    edges = concatenate(map(unpack, parcels["content"].to_pylist()))
    outbox = []
    edges = _merge_hub_edges(edges, merge)
    identity = _IDENTITY_VALUES[merge]
    for route, route_edges in split(edges, "route"):
        other_block, from_hub = divmod(route, 2)
        sender, receiver = (other_block, block) if from_hub else (block, other_block)
        _, src_index, out_degrees = np.unique(
            route_edges["src"], return_inverse=True, return_counts=True
        )
        _, dst_index, in_degrees = np.unique(
            route_edges["dst"], return_inverse=True, return_counts=True
        )
        is_fan_out = (out_degrees[src_index] > in_degrees[dst_index]) | bool(from_hub)
        channels = np.where(is_fan_out, src_index, len(out_degrees) + dst_index)
        order = np.argsort(channels)
        route_edges, is_fan_out = take(route_edges, order), is_fan_out[order]
        is_channel_start = np.diff(channels[order], prepend=-1) != 0
        endpoints = [
            (sender, "out", receiver, route_edges.pop("src"), ~is_fan_out),
            (receiver, "in", sender, route_edges.pop("dst"), is_fan_out),
        ]
        for owner_block, side, peer, ids, has_edge in endpoints:
            weights = {
                name: np.where(has_edge, column, identity)
                for name, column in route_edges.items()
            }
            entries = take(
                {"id": ids, "opens": is_channel_start} | weights,
                has_edge | is_channel_start,
            )
            outbox.append((owner_block, side, 2 * peer + from_hub, pack(entries), None))
    return _to_message_columns(outbox)


def _assign_vertex_slots(block: int, parcels: pa.Table) -> dict[str, list]:
    """Index the block's vertices and replace ids with slots in its endpoints and members."""
    payloads_by_key = defaultdict(list)
    for message in sorted(parcels.to_pylist(), key=lambda message: message["peer"]):
        payloads_by_key[message["part"], message["peer"] // 2].append(
            message["content"]
        )
    tables = {
        key: concatenate(map(unpack, payloads))
        for key, payloads in payloads_by_key.items()
    }
    id_arrays = [table.pop("id") for table in tables.values()]
    ids, slots = np.unique(np.concatenate(id_arrays), return_inverse=True)
    outbox = [(block, "ids", 0, pack({"id": ids}), [float(len(ids))])]
    for key, table_slots in zip(
        tables, np.split(slots, np.cumsum(list(map(len, id_arrays))))
    ):
        outbox.append((block, *key, pack(tables[key] | {"slots": table_slots}), None))
    return _to_message_columns(outbox)
