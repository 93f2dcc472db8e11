"""Tests near-duplicate components against exact all-pairs Jaccard, including multi-block groups."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rankroute.llm import queries, queries_sql
from rankroute.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from rankroute.llm.shingles import Similarity, hash_shingles
from rankroute.llm.tiles import connect_within_groups
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    run_sql,
)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def components(edges) -> dict:
    groups = brute_force.strong_components([*edges, *(edge[::-1] for edge in edges)])
    return {member: group[0] for group in groups for member in group}


def expected_rows(rows, similarity: Similarity) -> list[tuple]:
    shingled_docs = [
        (doc_id, shingles(text, similarity.width)) for doc_id, text in rows
    ]
    eligible_docs = [
        (doc_id, ngrams)
        for doc_id, ngrams in shingled_docs
        if ngrams and doc_id is not None
    ]
    threshold = Fraction(str(similarity.threshold))
    pairs = combinations(eligible_docs, 2)
    roots = components(
        [(a, b) for (a, x), (b, y) in pairs if len(x & y) >= threshold * len(x | y)]
    )
    return [
        (n, len(ngrams), roots.get(n, n), roots.get(n, n) == n)
        for n, ngrams in shingled_docs
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def number_range_text(start: int, end: int) -> str:
    return " ".join(map(str, range(start, end)))


def test_shingling_normalizes_only_ascii_case_and_whitespace():
    def shingles_match(left: str, right: str) -> bool:
        return np.array_equal(
            hash_shingles(left.encode(), 3), hash_shingles(right.encode(), 3)
        )

    assert shingles_match("A\tb\x0b\r\nC d ", "a b c d") and shingles_match(
        "a b c a b c a b", "b c a b c"
    )
    assert not any(
        shingles_match(*pair)
        for pair in [("É", "é"), ("a\xa0b", "a b"), ("a b", "b a")]
    )


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    similarity = Similarity(1, 0.85)
    pass_counts = Counter()
    for start in range(0, 600_000, 2000):
        for shift in (30, 220):
            texts = number_range_text(start, start + 370), number_range_text(
                start + shift, start + shift + 370
            )
            sketches = [hash_shingles(text.encode(), 1)[:64] for text in texts]
            pass_counts[shift] += similarity.plausible(sketches, np.array([370, 370]))[
                0, 1
            ]
    assert pass_counts == {30: 300, 220: 0}


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="miss"):
        Similarity(threshold=0.1, sketch_size=16)


@pytest.mark.usefixtures("split_small_keys")
def test_components_match_brute_force(spark):
    rng = random.Random(6)
    boilerplate = generate_text(70, "boilerplate")
    base = generate_text(120, "base")
    texts = [apply_random_edits(base, rng.randint(0, 5), rng) for _ in range(90)]
    texts += [
        f"{boilerplate} {generate_text(rng.randint(1, 30), n)}" for n in range(50)
    ]
    # A transitive chain whose ends share no shingles, then pairs at and just below the threshold.
    texts += [number_range_text(start, start + 100) for start in range(0, 120, 6)]
    texts += [
        number_range_text(1000, 1022),
        number_range_text(1000, 1019),
        number_range_text(2000, 2202),
        number_range_text(2000, 2172),
    ]
    texts += [
        number_range_text(3000, 3202),
        number_range_text(3000, 3171),
        f"{LONG_TEXT} and more",
    ]
    rng.shuffle(texts)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, base),
        (9, "AND with quite another."),
        *enumerate(texts, 10),
    ]
    result = find_near_duplicates(
        documents(spark, rows), queries.NEAR_DUPLICATE_SIMILARITY, block_members=16
    )
    assert_rows(
        result.drop("digest"), expected_rows(rows, queries.NEAR_DUPLICATE_SIMILARITY)
    )


def test_large_cluster_takes_linear_work_without_missing_outlier_matches(spark):
    n_compared = spark.sparkContext.accumulator(0)

    def is_within_one(payloads) -> np.ndarray:
        n_compared.add(len(payloads))
        return np.abs(np.subtract.outer(payloads.to_numpy(), payloads.to_numpy())) <= 1

    # One outlier joins the cluster through a single member; two others match only each other.
    payload_by_id = {7: 1, 8: 2, 9: 3, 1500: 50, 2500: 51, 2999: 90}
    rows = [(0, 100, n, payload_by_id.get(n, 0)) for n in range(3000)]
    members = spark.createDataFrame(
        rows, "group LONG, n_blocks LONG, id LONG, payload LONG"
    )
    roots = components(collect_rows(connect_within_groups(members, is_within_one)))
    assert roots == dict.fromkeys(range(2999), 0) | {1500: 1500, 2500: 1500}
    assert n_compared.value < 4 * len(rows)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(100, 1)
    docs = documents(spark, [(3, text), *[(2, f"{text} more")] * 2, (1, None), (0, "")])
    assert_rows(
        drop_near_duplicates(docs), {row for row in collect_rows(docs) if row[0] != 3}
    )


def test_near_duplicate_groups_match_reference_sql(spark, sample_tables):
    expected = collect_rows(run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, sample_tables))
    assert_rows(queries.near_duplicate_groups(spark, sample_tables), expected)
