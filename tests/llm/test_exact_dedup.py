"""Tests that the cuckoo filter has no false negatives and the index never merges distinct texts."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from rankroute.llm import queries, queries_sql
from rankroute.llm.cuckoo import INITIAL_ROWS, CuckooFilter
from rankroute.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, run_sql


def digest(text: object) -> bytes:
    return sha256(str(text or "").encode()).digest()


def expected_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[digest(text)].append(doc_id)
    return [
        (doc_id, key, keep_id, len(ids), doc_id == keep_id)
        for key, ids in groups.items()
        for keep_id in [
            max((member_id for member_id in ids if member_id is not None), default=None)
        ]
        for doc_id in ids
    ]


def test_filter_membership_after_removal_and_serialization():
    retained, removed, absent = (
        [digest((group, n)) for n in range(3000)] for group in range(3)
    )
    cuckoo_filter = CuckooFilter.of(retained + removed)
    for key in removed:
        cuckoo_filter.remove(key)
    cuckoo_filter = CuckooFilter(bytes(cuckoo_filter))
    assert all(key in cuckoo_filter for key in retained)
    assert sum(key in cuckoo_filter for key in removed + absent) <= 5


def test_filter_overflows_only_at_high_load_factor():
    cuckoo_filter = CuckooFilter.of([], n_rows=256)
    n_inserted = next(
        n for n in range(2000) if not cuckoo_filter.add(digest(f"text {n}"))
    )
    assert 0.9 * 1024 < n_inserted <= 1024


def test_edge_case_documents(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    expected = expected_groups(EDGE_CASE_DOCUMENTS)
    assert_rows(find_exact_duplicates(docs), expected)
    retained_keys = {row[:2] for row in expected if row[4]}
    retained_rows = {
        row for row in collect_rows(docs) if (row[0], digest(row[1])) in retained_keys
    }
    assert_rows(drop_exact_duplicates(docs), retained_rows)


def test_empty_input(spark):
    assert_rows(find_exact_duplicates(documents(spark, [])), [])


def test_false_positive_is_not_treated_as_duplicate(spark):
    cuckoo_filter = CuckooFilter.of([digest("stored")])
    false_positive = next(
        text for text in map(str, range(1, 10**7)) if digest(text) in cuckoo_filter
    )
    index = DigestIndex.empty(spark, n_buckets=1).insert(
        documents(spark, [(1, "stored")])
    )
    new_docs = documents(spark, [(2, false_positive), (3, "stored")])
    assert_rows(index.lookup(new_docs), [(3, 1, 1)])
    all_rows = [(1, "stored"), (2, false_positive), (3, "stored")]
    assert_rows(index.insert(new_docs).documents(), expected_groups(all_rows))


@pytest.mark.usefixtures("split_small_keys")
def test_index_handles_inserts_deletes_and_resizing(spark, tmp_path):
    first_batch = [(n, "hot" if n % 3 == 0 else f"text {n % 200}") for n in range(300)]
    index = DigestIndex.empty(spark, n_buckets=2).insert(documents(spark, first_batch))
    assert all(
        CuckooFilter(row.payload).n_rows > INITIAL_ROWS
        for row in index.filters.collect()
    )

    deleted_ids = {297, 1, 202, 100, 101, 999}
    index.delete(documents(spark, [(n, None) for n in deleted_ids])).save(
        str(tmp_path / "index")
    )
    index = DigestIndex.load(spark, str(tmp_path / "index"))
    remaining_rows = [row for row in first_batch if row[0] not in deleted_ids]
    assert_rows(index.documents(), expected_groups(remaining_rows))
    assert index.content.count() == len({text for _, text in remaining_rows})
    filters = [CuckooFilter(row.payload) for row in index.filters.collect()]
    assert not any(digest("text 100") in cuckoo_filter for cuckoo_filter in filters)

    second_batch = [(-n, f"text {n}") for n in range(90, 400)]
    resized_index = index.insert(documents(spark, second_batch), keys_per_bucket=100)
    assert resized_index.n_buckets == 8
    assert_rows(
        resized_index.documents(), expected_groups(remaining_rows + second_batch)
    )


def test_digest_match_is_verified_against_stored_text(spark):
    docs = documents(spark, [(1, "text")])
    index = DigestIndex.empty(spark).insert(docs)
    # Deliberately corrupt the stored text.
    corrupted = index.content.withColumn("payload", F.lit(b"other"))
    with pytest.raises(PythonException, match="differs"):
        DigestIndex(**vars(index) | {"content": corrupted}).insert(docs)


def test_exact_duplicate_groups_match_reference_sql(spark, sample_tables):
    expected = run_sql(queries_sql.EXACT_DUPLICATE_GROUPS, sample_tables)
    assert_rows(
        queries.exact_duplicate_groups(spark, sample_tables), collect_rows(expected)
    )
