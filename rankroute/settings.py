"""Performance settings read from the Spark session config. They never affect exact results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A Spark config entry whose value must be a positive integer."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Skew threshold: keys with at most this many rows are never split, whatever their share of rows.
HOT_KEY_ROWS = Setting("spark.rankroute.hotKeyRows", 100_000)

# Number of iterations fused into one Spark query before a loop materializes its state.
FUSED_ITERATIONS = Setting("spark.rankroute.fusedIterations", 5)

# A search separates settled vertices from its active state only after reaching at least this many.
# A ranking packs its state into blocks only if an iteration would otherwise emit more rows.
LARGE_STATE_ROWS = Setting("spark.rankroute.largeStateRows", 500_000)

# Maximum adjacency list length per row. A row cannot exceed 2 GB.
MAX_LIST_LENGTH = Setting("spark.rankroute.maxListLength", 50_000_000)

# Maximum edge count for in-memory search, where each task handles a subset of the vertices.
SMALL_GRAPH_EDGES = Setting("spark.rankroute.smallGraphEdges", 250_000)
