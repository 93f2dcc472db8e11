"""Shards balance bytes, tokens and rows, keep groups together and have contiguous slots."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankroute.llm import queries
from rankroute.llm.sharding import (
    assign_shards,
    place_vectors,
    with_load_columns,
    write_shards,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.odd_tables import load


def assert_contiguous_slots(sharded_df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def shard_imbalance(sharded_df, n_shards: int) -> np.ndarray:
    """Return the maximum relative deviation from an even split of bytes, tokens and rows."""
    shard_totals = sharded_df.groupBy("shard").agg(
        F.sum("size"), F.sum("tokens"), F.count("*")
    )
    loads = np.array(shard_totals.drop("shard").collect())
    return np.abs(n_shards * loads / loads.sum(axis=0) - 1).max(axis=0)


def test_place_vectors_picks_best_matching_residual_capacity():
    residual = np.array([[9.0, 2.0], [2.0, 9.0], [6.0, 6.0]])
    vectors = np.array([[1.0, 1.0], [5.0, 0.0], [0.0, 5.0], [4.0, 0.0]])
    assert place_vectors(vectors, residual, np.ones(2)).tolist() == [2, 0, 1, 2]


@pytest.mark.usefixtures("split_small_keys")
def test_assign_shards_balances_all_loads_with_skewed_groups(spark):
    # Group -1 has a third of the rows. Token count is negatively correlated with size,
    # so balancing on bytes alone is not enough.
    items = spark.range(0, 9000, 1, 5).selectExpr(
        "id",
        "if(id % 3 = 0, -1, id DIV 3) AS group",
        "if(id % 499 = 1, 40000, 20 + pmod(hash(id), 400)) AS size",
        "if(id % 701 = 2, 9000, 500 - least(size, 480)) AS tokens",
    )
    sharded_df = assign_shards(items, 8, groups_per_lane=400).persist()
    bytes_only_df = assign_shards(items, 8, weights=(1, 0, 0), groups_per_lane=400)
    assert (shard_imbalance(sharded_df, 8) < [0.03, 0.1, 0.1]).all()
    assert (shard_imbalance(sharded_df, 8) < shard_imbalance(bytes_only_df, 8))[
        1:
    ].all()
    shards_per_group = sharded_df.groupBy("group").agg(
        F.count_distinct("shard").alias("n")
    )
    assert_rows(shards_per_group.filter("n > 1").select("group"), [(-1,)])
    assert_contiguous_slots(sharded_df)
    sharded_df.unpersist()


def test_edge_case_documents_round_trip(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_DOCUMENTS).selectExpr(
        "*", "'mine' AS group", "'mine' AS size"
    )
    write_shards(docs, str(tmp_path / "shards"), 3)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(stored_df.drop("shard", "slot"), collect_rows(docs))
    loads_df = (
        with_load_columns(docs).filter("doc_id IN (1, 5)").select("size", "tokens")
    )
    assert_rows(loads_df, [(16, 0), (40, 5), (40, 5)])
    assert_contiguous_slots(stored_df)


def test_assignment_with_ties_and_nulls_is_independent_of_row_order(spark):
    items = spark.range(30).selectExpr(
        "id", "nullif(id, 3) group", "5 size", "int(NULL) tokens"
    )
    expected = collect_rows(assign_shards(items, 4))
    assert_rows(assign_shards(items.orderBy(F.desc("id")).repartition(7), 4), expected)


def test_empty_input(spark):
    assert_rows(assign_shards(with_load_columns(documents(spark, [])), 3), [])


def test_balanced_shards_have_even_sizes_and_colocate_duplicates(spark, sample_tables):
    texts = {
        n: text.encode()
        for n, text in load(sample_tables, "documents", "doc_id", "text")
    }
    sharded_df = queries.balanced_shards(spark, sample_tables)
    expected = [(n, len(text) + 16, zlib.crc32(text)) for n, text in texts.items()]
    assert_rows(sharded_df.select("doc_id", "size", "text_crc32"), expected)
    assert_contiguous_slots(sharded_df)
    rows = sharded_df.collect()
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(sizes) == 40 and sizes.max() < 1.05 * sizes.min()
