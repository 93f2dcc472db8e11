"""Consecutive row numbering within a few groups, each of which may be too large for one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType, StringType

from rankroute.llm.documents import quoted_col
from rankroute.settings import SHUFFLE_PARTITIONS


def row_hash(df: DataFrame) -> Column:
    """Hash the integer, string and binary columns. The result is stable across task retries."""
    hash_columns = [
        quoted_col(field.name)
        for field in df.schema
        if isinstance(field.dataType, IntegralType | StringType | BinaryType)
    ]
    return F.xxhash64(*hash_columns)


def with_rank(df: DataFrame, group_key: str, shuffle_key: str) -> DataFrame:
    """Add a zero-based ``rank`` per ``group_key``, in pseudo-random order based on ``shuffle_key``.

    Each group is split into one slice per shuffle partition. Slices are numbered independently,
    then offset by the cumulative size of the preceding slices. ``df`` is read twice, so it should
    be materialized.
    """
    n_slices = SHUFFLE_PARTITIONS.of(df.sparkSession)
    sliced = df.withColumn("slice", F.pmod(F.xxhash64(shuffle_key), F.lit(n_slices)))
    running_total = F.sum("count").over(Window.partitionBy(group_key).orderBy("slice"))
    offsets = (
        sliced.groupBy(group_key, "slice")
        .count()
        .withColumn("first", running_total - F.col("count"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy(group_key, "slice").orderBy(shuffle_key))
        - 1
    )
    return sliced.join(offsets, [group_key, "slice"]).select(
        *df.columns, (F.col("first") + local_rank).alias("rank")
    )
