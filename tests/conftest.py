import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from rankroute.plans.scratch import materialize
from rankroute.session import build_session
from rankroute.settings import HOT_KEY_ROWS, LARGE_STATE_ROWS
from tests.large_graph import EDGES
from tests.odd_tables import parse_edges, write_edge_case_tables

HAND_BUILT = "hand-built"
# Low enough that even tiny tables have hot keys, which exercises the skew handling.
TINY_HOT_KEY_ROWS = 4
PARALLEL_QUERIES = 4


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"run the queries on this folder below TEST_DATA_DIR, or on the {HAND_BUILT} tables",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables") or [HAND_BUILT, "sf0.001"]
        metafunc.parametrize("data_dir", datasets, indirect=True)


def pytest_collection_modifyitems(items):
    """Order tests that use ``result`` last, so the others overlap with the background queries."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "rankroute tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tables are tiny, so the JVM's optimising compiler would cost more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Results must not depend on the time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def split_small_keys(configure) -> None:
    configure(HOT_KEY_ROWS.key, TINY_HOT_KEY_ROWS)


@pytest.fixture
def graph(spark) -> Callable[[str], DataFrame]:
    """Build an edge DataFrame from text such as ``1 2 10; 2 3 5``."""

    def make_edges_df(text: str) -> DataFrame:
        rows = ", ".join(
            f"({src}L, {dst}L, {weight}L)" for src, dst, weight in parse_edges(text)
        )
        return spark.sql(f"SELECT * FROM VALUES {rows} AS edges(src, dst, weight)")

    return make_edges_df


@pytest.fixture
def large_graph(spark, configure) -> DataFrame:
    """Materialize ``EDGES``, lowering thresholds so it counts as large and vertex 0 as a hot key."""
    configure(LARGE_STATE_ROWS.key, 1000)
    configure(HOT_KEY_ROWS.key, 1000)
    return materialize(
        spark.createDataFrame(EDGES, "src LONG, dst LONG, weight LONG").coalesce(2)
    )


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to a dataset large enough to measure model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def resolve_data_dir(dataset: str, odd_tables: str) -> str:
    return (
        odd_tables
        if dataset == HAND_BUILT
        else os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    )


@pytest.fixture
def data_dir(request, odd_tables) -> str:
    return resolve_data_dir(request.param, odd_tables)


@pytest.fixture(scope="session", autouse=True)
def started_queries(request, spark, odd_tables) -> Iterator[dict[str, Future]]:
    """Start each selected test's ``query`` in a thread pool, as a single query leaves cores idle."""

    def run_query(query: Callable, dataset: str) -> DataFrame:
        session = spark.newSession()
        if dataset == HAND_BUILT:
            session.conf.set(HOT_KEY_ROWS.key, TINY_HOT_KEY_ROWS)
            session.conf.set(LARGE_STATE_ROWS.key, 1)
        return materialize(query(session, resolve_data_dir(dataset, odd_tables)))

    with ThreadPoolExecutor(PARALLEL_QUERIES) as pool:
        yield {
            item.nodeid: pool.submit(
                run_query, *map(item.callspec.params.get, ("query", "data_dir"))
            )
            for item in request.session.items
            if "result" in item.fixturenames
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_queries, query, data_dir) -> DataFrame:
    """Wait for ``query`` to finish on ``data_dir`` and return its result."""
    return started_queries[request.node.nodeid].result()
