"""Small test corpora. All texts, names and identifiers are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "digest",
    "hash",
    "rank",
    "slice",
    "count",
    "unit",
    "rows",
    "bucket",
    "kind",
    "payload",
    "verdict",
    "spans",
    "word",
    "position",
    "value",
    "id",
    "kept",
    "first",
    "a.b c",
)

SYLLABLES = {
    "aa": ("th", "ing", "er", "wh", "ou", "ed", "ly", "an"),
    "bb": ("sch", "ung", "keit", "ü", "ein", "tz", "ver", "an"),
    "cc": ("eau", "é", "que", "oi", "ç", "ment", "aux", "an"),
    "dd": ("до", "ра", "ни", "ст", "ов", "ка", "ть", "же"),
}


def generate_text(n_words: int, seed: object, language: str = "aa") -> str:
    rng = random.Random(str(seed))
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


LONG_TEXT = generate_text(40_000, "long")

# Nulls, blanks, a very long text, a duplicate row, a duplicate id and one text under different ids.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, "Twice the very same row."),
    (5, "Twice the very same row."),
    (6, "One id, with this text"),
    (6, "and with quite another."),
    (None, "No id at all, and 😀 beyond the basic plane."),
    (None, None),
    (-(2**63), "Word"),
    (2**63 - 1, "Word"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build ``(doc_id, text, *extra_cols)`` plus ``CONFLICTING_COLUMNS`` in three partitions."""
    schema = pa.schema(
        {"doc_id": pa.int64()} | dict.fromkeys(("text", *extra_cols), pa.string())
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_cols = (F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).repartition(3).select("*", *conflicting_cols)


def run_sql(sql: str, data_dir: str, table: str = "documents") -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(connection.sql(sql))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_native(df: DataFrame) -> bool:
    return not any(
        marker in physical_plan(df) for marker in ("Python", "Pandas", "Arrow")
    )
