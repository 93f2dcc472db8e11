"""Batch a few computations on one graph by pivoting them into columns, with one row per vertex.

In Spark, an extra row costs far more than an extra column. A state with a column per source or
topic is many times cheaper to iterate than one with a row for each, and stays partitioned by vertex.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Wider states would push Spark's aggregates past the whole-stage code generation limit.
MAX_LANES = 24


@dataclass(frozen=True)
class Lanes:
    """A pivoted layout with one lane for each of the ``values`` of the ``key`` column."""

    key: str
    key_type: DataType
    values: tuple

    @classmethod
    def of(cls, df: DataFrame, key: str) -> Lanes | None:
        """Return the lanes for ``df``, or None if ``key`` has zero or too many distinct values."""
        key_rows = df.select(key).distinct().take(MAX_LANES + 1)
        if not 0 < len(key_rows) <= MAX_LANES:
            return None
        return cls(
            key, df.schema[key].dataType, tuple(sorted(row[key] for row in key_rows))
        )

    def columns(self, name: str) -> list[str]:
        """Return the pivoted column names for ``name``, one per lane."""
        return [f"{name}_{lane_id}" for lane_id in range(len(self.values))]

    def number(self) -> Column:
        """Return the zero-based lane index for a row's ``key`` value."""
        return F.array_position(self._keys(), F.col(self.key)) - 1

    def pack(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Pivot ``names`` on ``key``, grouping by all other columns. Missing lanes are null."""
        group_cols = [name for name in df.columns if name not in (self.key, *names)]
        return df.groupBy(*group_cols).agg(
            *(
                F.max(F.when(F.col(self.key) == value, F.col(name))).alias(column)
                for name in names
                for value, column in zip(self.values, self.columns(name))
            )
        )

    def unpack(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Unpivot the lane columns into rows, reversing ``pack``."""
        lanes = list(zip(*map(self.columns, names)))
        group_cols = [
            name for name in df.columns if not any(name in lane for lane in lanes)
        ]
        stack_args = ", ".join(
            f"{lane_id}, {', '.join(lane)}" for lane_id, lane in enumerate(lanes)
        )
        return (
            df.selectExpr(
                *group_cols,
                f"stack({len(lanes)}, {stack_args}) AS (lane, {', '.join(names)})",
            )
            .filter(f"{names[0]} IS NOT NULL")
            .select(F.get(self._keys(), "lane").alias(self.key), *group_cols, *names)
        )

    def _keys(self) -> Column:
        return F.array(*(F.lit(value).cast(self.key_type) for value in self.values))
