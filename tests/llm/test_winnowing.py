"""Winnowing selects each window's rightmost minimum hash and always detects shared passages."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from rankroute.llm.winnowing import (
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    is_native,
    physical_plan,
    generate_text,
)

# The seed of Spark's xxhash64.
SEED = 42


def brute_force_fingerprints(tokens: list[str], k: int, window: int) -> list[dict]:
    """Compute fingerprints by hashing every k-gram from scratch and scanning every window."""
    hashes = []
    for start in range(max(len(tokens) - k + 1, bool(tokens))):
        value = 0
        for token in tokens[start : start + k]:
            value = (value << 1 | value >> 63) % 2**64
            value ^= xxhash.xxh64_intdigest(token.encode(), SEED)
        hashes.append(value - (value >> 63 << 64))
    starts = range(max(len(hashes) - window + 1, bool(hashes)))
    windows = (range(len(hashes))[start : start + window] for start in starts)
    selected = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [
        {"position": position, "hash": hashes[position]}
        for position in sorted(selected)
    ]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (2, 3), (20, 30)])
def test_fingerprints_match_brute_force(spark, k, window):
    rng = random.Random(5)
    rows = EDGE_CASE_DOCUMENTS + [
        (n, " ".join(rng.choices("aAb", k=n))) for n in range(90)
    ]
    expected = [
        (n, brute_force_fingerprints((text or "").lower().split(), k, window))
        for n, text in rows
    ]
    assert_rows(fingerprint_documents(documents(spark, rows), k, window), expected)


def test_ties_select_rightmost_position(spark):
    positions = spark.range(1).select(
        winnow(F.lit("la " * 7), k=2, window=4)["position"]
    )
    assert_rows(positions, [([3, 4, 5],)])


def test_supports_character_level_tokens(spark):
    by_character = winnow(F.lit("A do run"), 3, 2, r"\S")
    actual = spark.range(1).select(by_character, winnow(F.lit("ab日本語"), 2, 1))
    assert_rows(
        actual,
        [
            (
                brute_force_fingerprints(list("adorun"), 3, 2),
                brute_force_fingerprints(["ab", *"日本語"], 2, 1),
            )
        ],
    )


def test_shared_twelve_word_passage_is_always_located(spark):
    rows = [
        (
            n,
            f"{generate_text(n, n)} {passage} {generate_text(20, -n)}",
            f"{generate_text(33, n, 'bb')} {passage} end",
        )
        for n in range(1, 120)
        for passage in [generate_text(12, n, "cc")]
    ]
    docs = documents(spark, rows, "other")
    for start, left, right in docs.select(
        "doc_id", winnow(docs.text), winnow(docs.other)
    ).collect():
        offsets = [
            (a.position - start, b.position - 33)
            for a in left
            for b in right
            if a[1] == b[1]
        ]
        assert offsets and all(
            0 <= left_offset == right_offset <= 7
            for left_offset, right_offset in offsets
        )


def test_jaccard_similarity(spark):
    text = generate_text(400, 1)
    pairs = [
        (text, other)
        for other in (text.upper(), text[: len(text) // 2], generate_text(400, 2), None)
    ]
    docs = documents(
        spark, [(n, *pair) for n, pair in enumerate([*pairs, (None, "")])], "other"
    )
    actual = dict(
        docs.select(
            "doc_id", jaccard_similarity(winnow(docs.text), winnow(docs.other))
        ).collect()
    )
    assert actual == {0: 1.0, 1: pytest.approx(0.5, abs=0.1), 2: 0.0, 3: 0.0, 4: 1.0}


def test_handles_empty_input_and_avoids_python_udfs_and_shuffles(spark):
    assert_rows(fingerprint_documents(documents(spark, [])), [])
    formatted_df = spark.range(1).select(
        format_fingerprint(winnow(F.col("id").cast("string")))
    )
    assert_rows(formatted_df, [(f"{xxhash.xxh64_intdigest(b'0', SEED):X}@0",)])
    assert is_native(formatted_df) and "Exchange" not in physical_plan(formatted_df)
