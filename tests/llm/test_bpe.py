"""Tests that join-based BPE encoding and decoding match the reference tokenizer."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankroute.llm import bpe, queries
from rankroute.llm.tokenizing import tokenizer_path
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, physical_plan
from tests.odd_tables import load

WORD_FILE, BYTE_FILE = map(
    tokenizer_path, (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER)
)
TOKENIZER = Tokenizer.from_file(WORD_FILE)

FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'",
        ".",
        ",",
        "!",
        "?",
        "-",
        "a",
        "The",
        "42",
    ),
    *(
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "ΟΔΟΣ",
        "İ",
        "e\u0301",
        "\u0301",
        "語",
        "😀",
    ),
]


def reference_token_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "broadcast_words", [0, 300], ids=["all shuffled", "some broadcast"]
)
def test_encode_matches_reference_tokenizer(spark, monkeypatch, broadcast_words):
    monkeypatch.setattr(bpe, "REGROUP_ROWS", 1)
    rng = random.Random(4)
    rows = EDGE_CASE_DOCUMENTS + [
        (n, "".join(rng.choices(FRAGMENTS, k=n))) for n in range(200)
    ]
    encoded = bpe.encode(documents(spark, rows), WORD_FILE, broadcast_words)
    assert_rows(encoded, [(doc_id, reference_token_ids(text)) for doc_id, text in rows])


def test_encode_reuses_exchange_to_avoid_rescanning_texts(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    encoded = bpe.encode(
        documents(spark, EDGE_CASE_DOCUMENTS[:3]), WORD_FILE, broadcast_words=0
    )
    assert "ReusedExchange" in physical_plan(encoded)


def test_word_table_has_one_row_per_distinct_word(spark):
    word_table = bpe.build_word_table(
        documents(spark, [(1, "to be, to be."), (2, "To be")]), WORD_FILE
    )
    counts = {"to": 2, "be": 3, ",": 1, ".": 1, "To": 1}
    assert_rows(
        word_table,
        [(word, count, reference_token_ids(word)) for word, count in counts.items()],
    )


def test_decode_skips_invalid_ids_and_preserves_other_columns(spark):
    id_arrays_sql = (
        "array(array(320, NULL, -1, 99999, 49407), array(), NULL, array(-1))"
    )
    docs = documents(spark, [(n, "old") for n in (0, 0, 1, 2, 3)])
    decoded = bpe.decode(
        docs.withColumn("ids", F.expr(f"{id_arrays_sql}[doc_id]")), WORD_FILE
    )
    text = TOKENIZER.decode([320, 49407], skip_special_tokens=False)
    assert_rows(
        decoded, [(n, *rest, "" if n else text) for n, _, *rest in collect_rows(docs)]
    )


def test_byte_level_decode_restores_original_text(spark):
    text = "Bytes come  back\nas they were: 😀"
    ids = Tokenizer.from_file(BYTE_FILE).encode(text).ids
    encoded = spark.range(1).select(F.lit(ids).alias("ids"))
    assert_rows(bpe.decode(encoded, BYTE_FILE), [(text,)])


def test_encode_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="independently"):
        bpe.encode(documents(spark, []), BYTE_FILE)


def test_empty_input(spark):
    assert_rows(bpe.decode(bpe.encode(documents(spark, []), WORD_FILE), WORD_FILE), [])


def test_token_round_trip_matches_reference_tokenizer(spark, smallest_tables):
    expected = []
    for doc_id, text in load(smallest_tables, "documents", "doc_id", "text"):
        ids = reference_token_ids(text)
        hash_inputs = " ".join(map(str, ids)), TOKENIZER.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_rows(queries.token_round_trip(spark, smallest_tables), expected)
