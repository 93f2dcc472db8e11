"""A graph with far more edges than vertices, used to detect shuffles of one row per edge."""

import random
from collections.abc import Iterator
from contextlib import contextmanager

from tests.traffic import measure_shuffle

SIZE = 300


def _edges() -> list[tuple[int, int, int]]:
    rng = random.Random(11)
    dense_edges = [
        (src, rng.randrange(SIZE), rng.randrange(9))
        for src in range(SIZE - 20)
        for _ in range(70)
    ]
    hub_edges = [(0, dst % SIZE, 4 + dst % 7) for dst in range(6 * SIZE)]
    corner_cases = [
        (1, -1, -3),
        (-1, -2, 0),
        (-2, -1, 0),
        (-3, 1, 2),
        (-4, -4, 1),
        (2, 4 * 10**18, 1),
    ]
    return dense_edges + hub_edges + corner_cases


EDGES = _edges()
LINKS = [edge[:2] for edge in EDGES]


@contextmanager
def assert_fewer_rows_than_edges(spark) -> Iterator[None]:
    with measure_shuffle(spark) as shuffle_metrics:
        yield
    assert 0 < shuffle_metrics.rows < len(EDGES)
