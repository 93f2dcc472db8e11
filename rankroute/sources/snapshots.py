"""Versioned Parquet snapshots, such as iteration states or streaming micro-batches."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from rankroute.sources.files import find

# Spark creates this file in the output folder once a write is fully committed.
SUCCESS_MARKER = "_SUCCESS"
_WRITE_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Snapshots:
    """Versioned tables stored at ``<folder>/<label>=<version>/<attempt>``.

    Each write goes to a new attempt folder and becomes visible only once committed. Partial
    writes are ignored, so nothing ever has to be overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, label: str = "round"):
        self.spark = spark
        self.folder = folder
        self.label = label

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as ``version`` and return a DataFrame that reads it back from storage."""
        path = f"{self.folder}/{self.label}={version}/attempt-{uuid.uuid4().hex}"
        df.write.option(_WRITE_MARKER, "true").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def complete(self, versions: range | None = None) -> dict[int, str]:
        """Map each committed version to its attempt path, optionally limited to ``versions``."""
        version_glob = (
            "*" if versions is None else f"{{{','.join(map(str, versions))}}}"
        )
        pattern = f"{self.label}={version_glob}/attempt-*/{SUCCESS_MARKER}"
        paths = {}
        for marker in find(self.spark, self.folder, pattern):
            version_folder = marker.split("/")[-3]
            paths[int(version_folder.split("=")[1])] = marker.removesuffix(
                f"/{SUCCESS_MARKER}"
            )
        return paths

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.complete(), default=None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot for ``version``, defaulting to the latest."""
        paths = self.complete()
        if version is None:
            version = max(paths, default=0)
        if version not in paths:
            raise FileNotFoundError(
                f"{self.folder} holds no complete {self.label} {version}"
            )
        return self.spark.read.parquet(paths[version])


def snapshot_state(state: DataFrame, path: str, iteration: int) -> DataFrame:
    """Snapshot an iteration's vertex state under ``path``, for inspection or to resume a run."""
    snapshots = Snapshots(state.sparkSession, path)
    if iteration in snapshots.complete():
        raise FileExistsError(
            f"{path} already holds the state of iteration {iteration}"
        )
    return snapshots.write(iteration, state)
