"""Small edge-case tables for tests. All data, including the malformed lines, is synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rankroute.sources.tables import SCHEMAS

MAX_BIGINT = 2**63 - 1
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def parse_edges(text: str) -> list[tuple]:
    """Parse text such as ``1 2 10; 2 3 _`` into rows of integers, reading ``_`` as null."""
    rows = (row.split() for row in text.split(";"))
    return [
        tuple(None if token == "_" else int(token) for token in row)
        for row in rows
        if row
    ]


def timestamp_at(hours: float | None) -> datetime | None:
    return None if hours is None else START_TIME + timedelta(hours=hours)


def _build_edge_lines() -> list[tuple]:
    files = {
        "day-1/clean.txt": [
            "0 1 5",
            "",
            " \t\f ",
            "\t0\t2  1 2 1 1 \r",
            "+1 -1 007",
            "0 1 5",
            "-1\r3\f-2",
            "3 3 0 3 4 1\n4 5 1",
            f"5 {MAX_BIGINT} 2000000000 5 {-MAX_BIGINT - 1} 2000000000",
            "0000000000000000000000009 -0 1",
        ],
        "day-1/weights.txt": [
            "6 7 NULL",
            "7 0 1.5",
            f"7 8 {MAX_BIGINT + 1}",
            "0 6 1 6 8 x",
        ],
        "day-2/Dirty.txt": [
            "\N{ZERO WIDTH NO-BREAK SPACE}0 20 1",
            "src dst weight",
            "# comment",
            "0,21,1",
            "0 22 1 23",
            "0\N{NO-BREAK SPACE}24 1",
            "0 25\N{NEXT LINE} 1",
            "0 \x0b26 1",
            "0 \N{ARABIC-INDIC DIGIT THREE} 1",
            "0 27 x + 1 1",
            f"{MAX_BIGINT + 1} 0 1",
            "0 1e3 1",
        ],
        "day-2/blank.txt": [""],
    }
    return [
        (file_name, line_number, line)
        for file_name, lines in sorted(
            files.items(), key=lambda item: "Dirty" not in item[0]
        )
        for line_number, line in enumerate(lines, start=1)
    ]


def _build_link_edges() -> list[tuple]:
    edges = parse_edges(
        "100 1 4; 100 2 1; 2 1 3; 1 3 0; 3 1 0; 3 7 -2; 100 7 50; 7 100 9; 101 2 1; 101 2 _;"
        f"3 -1 2000000000; -1 {MAX_BIGINT} 2000000000; {MAX_BIGINT} {MAX_BIGINT - 1} 2000000000; {MAX_BIGINT - 1} 8 1;"
        "8 9 1; 9 0 1; 5 5 3; 30 31 1; 31 32 1; 32 30 1; 9 30 0; 40 41 _; 41 40 -7; 50 100 1;"
        "_ 60 1; 61 _ 1; _ _ _; 102 _ 1; 2 102 1; 10 0 1; 11 0 1; 12 0 2; 13 0 1; 14 0 1; 10 7 5"
    )
    edges += [(7, target, 6) for target in range(10, 20)] + [(7, 0, 7)] * 9
    return [
        (
            *edge,
            timestamp_at(None if n % 11 == 5 else n * 37 % 41 * 16.25),
            timestamp_at(n * 37 % 41 * 16.25 + n % 4),
        )
        for n, edge in enumerate(edges)
    ]


def _build_road_edges() -> list[tuple]:
    edges = parse_edges(
        "1 10 2 5; 1 11 2 -1; 10 12 3 -4; 11 12 3 2; 1 12 5 1; 12 2 0 0; 2 12 0 0; 2 13 4 9;"
        "13 1 1 7; 13 13 0 1; 10 12 9 1; 12 14 -1 2; 14 15 1 _; 13 3 2000000000 1; 10 _ 1 1;"
        f"_ 10 1 1; 13 -1 1 -3; -1 {MAX_BIGINT} 1 1; {MAX_BIGINT} 16 1 1; 16 17 1 1; 17 18 0 1; 18 17 0 1;"
        "13 18 40 9; 5 20 1 1; 20 5 0 1; 6 1 0 1; 11 10 _ 3; 18 6 2 4"
    )
    edges += [(12, n, 1, 1) for n in range(30, 38)] + [
        (n, 13, 3, 9) for n in range(30, 38)
    ]
    return [(edge_id, *edge) for edge_id, edge in enumerate(edges)]


def _build_road_changes() -> list[tuple]:
    return [
        (1, 0, "delete", None, None, None, timestamp_at(9)),
        (2, 1, "upsert", 1, 11, 7, timestamp_at(2)),
        (3, 900, "upsert", 1, 40, 1, timestamp_at(2)),
        (3, 900, "upsert", 1, 40, 1, timestamp_at(2)),
        (4, 901, "delete", None, None, None, timestamp_at(3)),
        (5, 4, "UPSERT", 1, 12, 0, timestamp_at(4)),
        (6, 1, "upsert", 1, 11, 1, timestamp_at(2)),
        (7, None, "upsert", 1, 41, 1, timestamp_at(5)),
        (8, 16, "delete", None, None, None, timestamp_at(5)),
        (9, 7, None, 2, 13, 0, timestamp_at(5)),
        (10, 8, "upsert", 13, 1, 0, None),
        (11, 0, "upsert", 1, 10, 1, timestamp_at(8)),
        (12, 16, "upsert", 13, -1, 6, timestamp_at(6)),
        (13, 900, "upsert", 1, None, 1, timestamp_at(7)),
        (14, 13, "upsert", 13, 3, -1, timestamp_at(7)),
    ]


def _build_road_trips() -> list[tuple]:
    trips = parse_edges(
        "0 1 12 500; 1 1 12 130; 2 1 12 131; 3 1 1 121; 4 1 18 _; 5 1 99 900; 6 _ 12 900; 7 1 _ 9;"
        f"8 3 3 900; 9 10 {MAX_BIGINT} 0; 10 2 11 999; 10 2 11 999; 11 20 1 5; 12 1 17 7; 13 1 13 20;"
        "14 31 35 9; 15 14 14 _; 16 1 3 8; -5 6 2 300"
    )
    return [
        (*trip[:3], timestamp_at(None if trip[0] in (5, 7) else trip[0] * 5), trip[3])
        for trip in trips
    ]


def _build_trip_steps() -> list[tuple]:
    routes = {
        0: [1, 10, 12],
        1: [1, 12, 2, 12, 2, 12],
        2: [1, None, 12],
        3: [1, 12, 30, 13, 13, 1],
        4: [1],
        9: [10, 12, 14, 15],
        13: [1, 13],
        16: [1, *[12, 2] * 8, 13, 3],
        77: [2, 13, 1],
    }
    steps = [
        (trip_id, 3 * n, vertex)
        for trip_id, route in routes.items()
        for n, vertex in enumerate(route)
    ]
    return steps + steps[:2]


def _build_graph_edges() -> list[tuple]:
    graphs = {
        1: "1 2 1; 2 3 1; 3 4 1; 4 5 1; 1 3 100; 1 5 100; 1 5 100; 2 2 0; 6 1 -4; 5 7 _; 8 _ 1",
        2: "1 2 1; 2 3 1; 3 2 -3; 3 4 1; 4 5 1; 6 4 1",
        3: "1 1 -1; 2 1 5; 3 4 0; 4 3 0",
        4: "1 2 _",
        5: "1 _ 1",
        -6: "0 -1 2147483647; -1 2 2147483647; 2 0 -4294967294",
    }
    return [
        (graph_id, *edge)
        for graph_id, text in graphs.items()
        for edge in parse_edges(text)
    ]


def _build_graph_runs() -> list[tuple]:
    rank_params = [
        (1, 0, 0.0),
        (1, 3, 0.0),
        (1, 3, -1.0),
        (1, 3, 0.11),
        (2, 7, 0.01),
        (4, 1, -1.0),
    ]
    rank_params += [
        (1, -1, 0.0),
        (1, None, 0.0),
        (1, 2, None),
        (1, 2, float("nan")),
        (5, 1, 0.0),
    ]
    rank_params += [(None, 1, 0.0), (99, 1, 0.0), *[(1, 3, 0.0)] * 3]
    path_params = parse_edges(
        "1 0 6; 1 0 6; 1 2 1; 1 0 5; 1 0 7; 1 0 8; 1 0 _; 1 -1 1; 2 0 1; 2 0 6; 2 6 1; 2 23 1;"
        "3 0 2; 3 0 3; 3 3 1; 4 0 1; -6 0 0; _ 0 1"
    )
    runs = [
        (graph_id, "rank", n, 0.15, threshold, None)
        for graph_id, n, threshold in rank_params
    ]
    runs += [
        (graph_id, "paths", n, None, None, source)
        for graph_id, n, source in path_params
    ]
    runs += [(1, "Rank", 1, 0.15, 0.0, None), (1, None, 1, None, 0.0, 1)]
    return [(run_id, *run) for run_id, run in enumerate(runs)]


EDGE_CASE_ROWS = {
    "edge_lines": _build_edge_lines(),
    "link_edges": _build_link_edges(),
    "link_pages": [
        (100, "Start.example", "https://start.example/"),
        (1, "start.EXAMPLE", None),
        (2, "ÄRGER.example", "https://ärger.example/"),
        (3, "ärger.example", "https://ärger.example/"),
        (7, "hub.example", "https://hub.example/"),
        (0, "sink.example", "https://sink.example/"),
        (5, None, "https://alone.example/"),
        (50, "start.example ", None),
        (60, "unlinked.example", None),
        *((page, "hub.example", None) for page in range(10, 18)),
    ],
    "start_pages": [
        (100, "a"),
        (100, "a"),
        (101, "a"),
        (101, None),
        (102, "A"),
        (999, "b"),
    ],
    "spam_votes": [
        (2, True),
        (2, True),
        (2, False),
        (3, True),
        (3, False),
        (8, None),
        (9, False),
    ]
    + [(31, True), (30, True), (7, False), (100, False), (777, True)],
    "road_edges": _build_road_edges(),
    "road_changes": _build_road_changes(),
    "road_depots": [
        (vertex, f"Depot {vertex}", budget)
        for vertex, budget in parse_edges("1 6; 2 0; 3 50; 4 50; 5 _; 6 -1")
    ],
    "road_trips": _build_road_trips(),
    "trip_steps": _build_trip_steps(),
    "timed_drives": parse_edges(
        "1 0 9; 1 0 9; 2 0 11; 3 0 900; 4 1 _; 5 _ 7; 6 3 0; 7 99 5"
    ),
    "graph_edges": _build_graph_edges(),
    "graph_runs": _build_graph_runs(),
}


def to_arrow(table: str, rows: list[tuple]) -> pa.Table:
    fields = (column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_edge_case_tables(data_dir: Path, **overrides: list[tuple]) -> str:
    """Write all tables to ``data_dir`` as Parquet, replacing the rows of those in ``overrides``."""
    data_dir.mkdir(exist_ok=True)
    for table, rows in {**EDGE_CASE_ROWS, **overrides}.items():
        pq.write_table(to_arrow(table, rows), data_dir / f"{table}.parquet")
    return str(data_dir)


def load(
    data_dir: str, table: str, *columns: str, complete: bool = True
) -> list[tuple]:
    """Read the given columns as tuples, dropping rows with nulls unless ``complete`` is false."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return [row for row in rows if not complete or None not in row]
