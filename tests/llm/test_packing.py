"""Tests that packing keeps all tokens, respects capacity and uses optimality-preserving reductions."""

import json
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rankroute.llm import queries
from rankroute.llm.bin_packing import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from rankroute.llm.packing import assemble_sequences, pack_documents, pack_pieces
from rankroute.llm.tokenizing import TextEncoder, tokenizer_path
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.odd_tables import load

TOKENIZER_FILE = tokenizer_path(queries.BYTE_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
ENCODER = TextEncoder(TOKENIZER_FILE)


@cache
def optimal_bin_count(items: tuple[int, ...], capacity: int) -> int:
    """Return the minimum bin count by trying every feasible bin containing the first item."""
    if not items:
        return 0
    return 1 + min(
        optimal_bin_count(remaining, capacity)
        for size in range(len(items))
        for remaining in set(combinations(items[1:], size))
        if sum(items) - sum(remaining) <= capacity
    )


def bin_loads(placements) -> list[int]:
    """Return sorted bin loads from ``(bin, offset, length)`` tuples, asserting there are no gaps."""
    loads = Counter()
    for bin_id, offset, length in sorted(placements):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


def expand_runs(runs) -> list[tuple]:
    return [
        (run.first_bin + bin_index, run.offset + slot * run.length, run.length)
        for run in runs
        for bin_index in range(run.n_bins)
        for slot in range(run.per_bin)
    ]


def expected_pieces(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
        for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            pieces.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
    return pieces


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, bin_sizes = random.Random(1), Counter()
    for _ in range(1500):
        items = sorted(rng.choices(range(rng.randint(1, 12), 27), k=rng.randint(1, 9)))
        fixed_bins, remaining = reduce_by_dominance(Counter(items), 40)
        bins = [lengths for lengths, count in fixed_bins for _ in range(count)]
        assert (
            sorted(
                [
                    *remaining.elements(),
                    *(length for lengths in bins for length in lengths),
                ]
            )
            == items
        )
        assert all(sum(lengths) <= 40 for lengths in bins)
        n_remaining_bins = optimal_bin_count(tuple(sorted(remaining.elements())), 40)
        assert len(bins) + n_remaining_bins == optimal_bin_count(tuple(items), 40)
        bin_sizes.update(map(len, bins))
    assert bin_sizes.keys() == {1, 2, 3}


def test_dominance_reduction_can_improve_on_best_fit():
    rng = random.Random(2)
    histograms = (Counter(rng.choices(range(20, 60), k=12)) for _ in range(500))
    assert any(
        len(bin_loads(expand_runs(plan_bins(histogram, 100))))
        < len(bin_loads(expand_runs(best_fit_decreasing(histogram, 100))))
        for histogram in histograms
    )


@given(st.lists(st.integers(1, 20), max_size=80))
def test_bulk_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    assert bin_loads(expand_runs(best_fit_decreasing(Counter(items), 20))) == sorted(
        loads
    )


def test_plan_stays_compact_for_billions_of_pieces():
    histogram = {length: 10**9 // (length + 7) for length in range(1, 2049)}
    runs = plan_bins(histogram, 2048)
    packed_counts = Counter()
    for run in runs:
        packed_counts[run.length] += run.n_bins * run.per_bin
    assert packed_counts == histogram and len(runs) < 20_000


EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "'s",
    "'LL",
    "  ",
    "\n\n",
    "\x1c",
    "\x85",
    "\xa0",
    "12",
    "日本",
    "😀",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text(max_size=6) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)
def test_encoder_matches_reference_tokenizer(text):
    assert (
        ENCODER(text).tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("run", ["a", " ", "\n ", "語"])
def test_encoder_handles_long_character_runs(run):
    assert ENCODER(run * 50_000).tolist() == TOKENIZER.encode(run * 50_000).ids


def test_encoder_supports_tokenizer_with_normalizer(tmp_path):
    lowercase_config = json.loads(Path(TOKENIZER_FILE).read_bytes()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(lowercase_config))
    encoder = TextEncoder(str(tmp_path / "lower.json"))
    assert encoder("A Word").tolist() == ENCODER("a word").tolist()


def test_edge_case_documents(spark):
    packed = pack_documents(
        documents(spark, EDGE_CASE_DOCUMENTS), TOKENIZER_FILE, capacity=64
    )
    rows = collect_rows(packed)
    assert Counter(row[:5] for row in rows) == Counter(
        expected_pieces(EDGE_CASE_DOCUMENTS, 64)
    )
    assert max(bin_loads((*row[5:], row[3]) for row in rows)) == 64
    sequences = defaultdict(bytes)
    for *_, ids, sequence_id, _ in sorted(rows, key=lambda row: row[5:]):
        sequences[sequence_id] += ids
    assert_rows(assemble_sequences(packed).drop("pieces"), sequences.items())


def test_pack_pieces_preserves_other_columns(spark):
    rows = [(n % 7 + 1, "a") for n in range(40)]
    pieces = documents(spark, rows).selectExpr("*", "doc_id AS length")
    packed = pack_pieces(pieces, capacity=8)
    assert_rows(packed.drop("sequence_id", "offset"), collect_rows(pieces))
    assert (
        len(bin_loads(collect_rows(packed.select("sequence_id", "offset", "length"))))
        == 20
    )


def test_empty_input(spark):
    assert_rows(pack_documents(documents(spark, []), TOKENIZER_FILE), [])


@pytest.mark.parametrize("length", ["0", "9", "int(NULL)"])
def test_pack_pieces_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(spark.sql(f"SELECT {length} AS length"), capacity=8)


def test_packed_sequences_cover_all_tokens_with_high_utilization(spark, sample_tables):
    pieces = expected_pieces(load(sample_tables, "documents", "doc_id", "text"), 2048)
    rows = collect_rows(queries.packed_sequences(spark, sample_tables))
    expected = sorted((*piece, zlib.crc32(ids)) for *piece, ids in pieces)
    assert sorted(row[:5] for row in rows) == expected
    loads = bin_loads((*row[5:], row[3]) for row in rows)
    assert max(loads) == 2048 and len(loads) <= 1.01 * sum(loads) / 2048
