"""Hadoop FileSystem helpers for HDFS, object store and local paths."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_GLOB_CHARACTERS = "\\*?[]{}"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return True if ``path`` is on the local file system, which is not shared across nodes."""
    return _locate(spark, path)[0].getUri().getScheme() == "file"


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if ``path`` exists, to avoid computing a result that cannot be written."""
    if exists(spark, path):
        raise FileExistsError(f"the output folder already exists: {path}")


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match the glob ``pattern``, sorted by name."""
    escaped_folder = "".join(
        f"\\{char}" if char in _GLOB_CHARACTERS else char for char in folder
    )
    fs, hadoop_path = _locate(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Fails if ``new_path`` already exists."""
    require_absent(spark, new_path)
    fs, hadoop_path = _locate(spark, path)
    if not fs.rename(hadoop_path, _locate(spark, new_path)[1]):
        raise OSError(f"cannot rename {path}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if the file already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class OwnedFolder:
    """A temporary folder created by this process, which may only delete folders it created."""

    def __init__(self, spark: SparkSession, path: str):
        require_absent(spark, path)
        self.path = path
        self.name = path.rpartition("/")[2]
        self._file_system, self._located = _locate(spark, path)
        try:
            created = self._file_system.mkdirs(self._located)
        except Py4JJavaError as error:
            raise OSError(f"cannot create {path}") from error
        if not created:
            raise OSError(f"cannot create {path}")
        self._file_system.deleteOnExit(self._located)

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._file_system.delete(self._located, True)
        self._file_system.cancelDeleteOnExit(self._located)


def publish_table(df: DataFrame, path: str) -> None:
    """Stage a Parquet table and rename it to ``path``, so readers never see a partial write."""
    parent, slash, _ = path.rstrip("/").rpartition("/")
    staging = OwnedFolder(
        df.sparkSession, f"{parent}{slash}_staging-{uuid.uuid4().hex}"
    )
    try:
        df.write.parquet(f"{staging.path}/table")
        rename(df.sparkSession, f"{staging.path}/table", path)
    finally:
        staging.remove()
