"""Tests for language identification on held-out texts and flagging of ambiguous texts."""

import zlib
from itertools import combinations

import numpy as np
import pytest

from rankroute.llm import queries
from rankroute.llm.language import (
    LanguageModel,
    codewords,
    drop_unidentified,
    identify_language,
    train_language_model,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    documents,
    generate_text,
)
from tests.odd_tables import load

TRAINING = [
    (n, generate_text(60, n, language), language)
    for language in SYLLABLES
    for n in range(20)
]
TRAINING += [
    (90, None, "aa"),
    (91, "123", "zz"),
    (None, generate_text(60, 0, "bb"), None),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_language_model(documents(spark, TRAINING, "lang"), max_passages=400)


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 9), (60, 15)]
)
def test_codewords_meet_minimum_hamming_distance(n_languages, distance):
    codebook = codewords(n_languages)
    assert len(codebook) == n_languages
    assert (
        min((left != right).sum() for left, right in combinations(codebook, 2))
        >= distance
    )


def test_decode_corrects_single_bit_errors(model):
    for language, codeword in zip(model.languages, model.codewords):
        for flips in 1 - 2 * np.eye(len(codeword)):
            assert model.decode(codeword * flips, 1.5)[0] == language


def test_decode_downweights_unreliable_bits(model):
    codebook = np.array([[1, 1], [-1, -1]])
    reliability = np.array([[0.1, 0.9], [0.1, 0.9]])
    weighted_model = LanguageModel(
        ("aa", "bb"), codebook, reliability, model.weights, model.letters
    )
    assert weighted_model.decode(np.array([1.0, -0.8]), 1.5)[0] == "bb"
    assert weighted_model.decode(np.zeros(2), 1.5) == ("aa", 0.5, True)


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (n, generate_text(12, -n, language).upper())
        for n, language in enumerate([*SYLLABLES] * 9, 1)
    ]
    predictions = identify_language(documents(spark, rows), model)
    assert model.languages == tuple(SYLLABLES)
    assert_rows(
        predictions.drop("score"),
        [(n, language, False) for n, language in enumerate([*SYLLABLES] * 9, 1)],
    )


def test_prediction_uses_full_text(model):
    text_with_foreign_prefix = f"{generate_text(9_000, 1, 'bb')} {LONG_TEXT}"
    assert model.decode(model.margins(text_with_foreign_prefix), 1.5)[0] == "aa"
    evenly_mixed_text = (
        f"{generate_text(2000, 1, 'bb')[:6000]} {generate_text(2000, 1, 'cc')[:6000]}"
    )
    assert model.decode(model.margins(evenly_mixed_text), 1.5)[2]


def test_edge_case_documents(spark, model):
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, (7, "12 + ½ = 😀")])
    predictions = identify_language(docs, model).collect()
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS) + 1 and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {tuple(row) for row in predictions if row.language == "und"}
    assert undetermined == {(doc_id, "und", 0.0, True) for doc_id in (1, 2, 3, 7, None)}
    retained = collect_rows(drop_unidentified(docs, model))
    assert set(retained) <= set(collect_rows(docs)) and LONG_TEXT in {
        row[1] for row in retained
    }
    assert len(retained) == sum(not row.ambiguous for row in predictions)


@pytest.mark.parametrize(
    ("training", "verdict"), [([], ("und", 0.0)), (TRAINING[:1], ("aa", 1.0))]
)
def test_fewer_than_two_languages(spark, training, verdict):
    model = train_language_model(documents(spark, training, "lang"))
    assert_rows(
        identify_language(documents(spark, [(1, "word")]), model),
        [(1, *verdict, False)],
    )
    assert_rows(identify_language(documents(spark, []), model), [])


def test_training_is_independent_of_ids_and_row_order(spark, model):
    renumbered = [(n, *row[1:]) for n, row in enumerate(reversed(TRAINING))]
    retrained_model = train_language_model(
        documents(spark, renumbered, "lang"), max_passages=400
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "secret" if zlib.crc32(b"%d" % n) % 5 == 0 else language)
        for n, (_, text, language) in enumerate(TRAINING)
    ]
    documents(spark, rows, "lang").write.parquet(str(tmp_path / "documents.parquet"))
    predictions = queries.predicted_languages(spark, str(tmp_path)).collect()
    assert {row.lang_pred for row in predictions} == {*SYLLABLES, "und"}
    assert all(row.held_out == (rows[row.doc_id][2] == "secret") for row in predictions)


def test_accuracy_on_held_out_documents(spark, sample_tables):
    labels = dict(load(sample_tables, "documents", "doc_id", "lang"))
    predictions = (
        queries.predicted_languages(spark, sample_tables).filter("held_out").collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in predictions)
        >= 0.98 * len(predictions)
        > 0
    )
    assert sum(row.ambiguous for row in predictions) <= 0.02 * len(predictions)
