"""Lineage truncation that survives executor loss.

Intermediate results are Parquet tables in the shared folder set by ``spark.checkpoint.dir``.
Unlike ``DataFrame.checkpoint()``, a table is compressed, supports column pruning and gives the
planner accurate size statistics. Scratch tables are removed when the application ends, or earlier
by a ``scratch_scope`` or by an operator decorated with ``cleanup_scratch``.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankroute.sources.files import OwnedFolder, is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    If none is configured, create one in the warehouse for the lifetime of the application. On a
    cluster, node-local storage is rejected.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        sc.setCheckpointDir(_default_root(spark).path)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def _default_root(spark: SparkSession) -> OwnedFolder:
    is_local_mode = spark.sparkContext.master.startswith("local")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    # Fall back to Hadoop's temp directory on the default file system if the warehouse is read-only.
    for parent in (warehouse, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")):
        if is_local_mode or not is_local(spark, parent):
            with suppress(OSError):
                return OwnedFolder(spark, f"{parent}/rankroute-{uuid.uuid4().hex}")
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root. Data written there lasts as long as the root."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create an empty scratch folder under the shared root."""
    folder = OwnedFolder(spark, fresh_path(spark, "scratch"))
    _register_in_scope([folder])
    return folder


def _register_in_scope(folders: list[OwnedFolder]) -> None:
    if (scope_folders := _scope.get()) is not None:
        scope_folders.extend(folders)


@contextmanager
def scratch_scope() -> Iterator[list[OwnedFolder]]:
    """Track the scratch tables created in this context and remove them on exit.

    Operator results read from these tables, so write the results elsewhere before exiting.
    """
    scope_folders: list[OwnedFolder] = []
    token = _scope.set(scope_folders)
    try:
        yield scope_folders
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.remove()


def cleanup_scratch[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to remove any of its scratch tables that its result does not read."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope() as scope_folders:
            result = operator(*args, **kwargs)
            input_dirs = {
                name for path in result.inputFiles() for name in path.split("/")[:-1]
            }
            referenced_folders = [
                folder for folder in scope_folders if folder.name in input_dirs
            ]
            scope_folders[:] = [
                folder for folder in scope_folders if folder.name not in input_dirs
            ]
        _register_in_scope(referenced_folders)
        return result

    return wrapper


def write_table(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fail if ``path`` exists."""
    frame.write.partitionBy(*partition_by).parquet(path)
    stored = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored.select(*frame.columns) if partition_by else stored


def materialize(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Compute ``frame`` once into a scratch table and return a DataFrame that reads it."""
    return write_table(
        frame, f"{scratch_folder(frame.sparkSession).path}/table", *partition_by
    )


class IterationStore:
    """Checkpoints the state of each loop iteration and retains only the latest."""

    def __init__(self) -> None:
        self._newest: OwnedFolder | None = None

    def __call__(self, state: DataFrame) -> DataFrame:
        folder = scratch_folder(state.sparkSession)
        stored = write_table(state, f"{folder.path}/table")
        if self._newest:
            self._newest.remove()
        self._newest = folder
        return stored


def store_with_metrics(
    frame: DataFrame, store: Store = materialize, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Store ``frame`` and evaluate the aggregate expressions ``metric_exprs`` in the same pass.

    Metrics are collected in the write stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    metric_cols = [
        F.expr(expression).alias(name) for name, expression in metric_exprs.items()
    ]
    return store(frame.observe(observation, *metric_cols)), observation.get
