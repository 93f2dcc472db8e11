"""Row numbers for groups of any size, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankroute.plans.scratch import materialize
from rankroute.plans.skew import HotKeys


def with_position(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    distinct: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group by ascending ``order_cols``.

    Without ``group_cols`` the whole table is numbered. Group columns must not contain nulls. Tied
    rows get consecutive positions; ``distinct`` deduplicates identical rows first. Pass
    precomputed ``hot`` keys to skip the skew detection scan.
    """

    def number_regular_groups(rows: DataFrame) -> DataFrame:
        # Partition by group first so that deduplication needs no additional shuffle.
        rows = rows.repartition(*group_cols).distinct() if distinct else rows
        return _number_by_window(rows, order_cols, group_cols)

    def number_large_groups(rows: DataFrame) -> DataFrame:
        return _number_by_ranges(
            rows.distinct() if distinct else rows, order_cols, group_cols
        )

    if not group_cols:
        return number_large_groups(df)
    hot = HotKeys.of(df, group_cols) if hot is None else hot
    if not hot:
        return number_regular_groups(df)
    regular_rows, skewed_rows = hot.separate(df)
    return number_regular_groups(regular_rows).unionByName(
        number_large_groups(skewed_rows)
    )


def _number_by_window(
    df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn("position", (F.row_number().over(window) - 1).cast("long"))


def _number_by_ranges(
    df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Range-partition the rows, number each range, and offset it by the preceding range sizes."""
    # The input partition id breaks ties, so a large run of equal rows can span ranges. The result
    # is materialized because Spark would choose different range boundaries on recomputation.
    partitioned = materialize(
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*group_cols, *order_cols, "_range")
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    # Neither ranges nor hot groups outnumber the partitions, so the window and broadcast stay small.
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - F.col("_size")
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(F.expr("count(*) AS _size"), F.expr("min(_row) AS _first"))
        .select(
            *group_cols, "_range", (preceding_count - F.col("_first")).alias("_offset")
        )
    )
    joined = partitioned.join(F.broadcast(offsets), [*group_cols, "_range"])
    return joined.selectExpr(*df.columns, "_row + _offset AS position")
