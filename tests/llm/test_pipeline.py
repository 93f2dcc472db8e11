"""Tests that the packed sequences reflect every pipeline stage. The email address is synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rankroute.llm.queries import BYTE_TOKENIZER
from rankroute.llm.tokenizing import tokenizer_path
from tests.compare import assert_rows
from tests.llm.corpus import LONG_TEXT, SYLLABLES, documents, generate_text

CLEAN_ROWS = [
    (n, generate_text(150, n, language), language)
    for n, language in enumerate([*SYLLABLES] * 5, 10)
]
PII_TEXT = f"{generate_text(80, 'private')} kim [at] example [dot] org"
ROWS = [
    *CLEAN_ROWS,
    CLEAN_ROWS[5],
    (1, None, "aa"),
    (2, "", None),
    (3, "12 + 34", "bb"),
    (4, CLEAN_ROWS[0][1], None),
    (5, PII_TEXT, "aa"),
    (6, LONG_TEXT, None),
    (None, generate_text(50, "no id"), "aa"),
    (99, f"{CLEAN_ROWS[1][1]} ung", "bb"),
]


@pytest.fixture
def inputs(monkeypatch) -> dict[str, list]:
    """Capture the input rows of each pipeline stage, keyed by stage name."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def capture_and_run(spark, docs, sf_dir):
            stage_inputs[name] = docs.collect()
            return stage(spark, docs, sf_dir)

        return name, capture_and_run

    stages = [wrap_stage(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return stage_inputs


def test_stages_drop_and_redact_only_expected_documents(spark, tmp_path, inputs):
    docs = documents(spark, ROWS, "lang").selectExpr("*", "bigint(NULL) AS n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect()

    ids = [{row.doc_id for row in rows} for rows in inputs.values()]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {1, 2, 3},
        {4},
        {99},
        set(),
    ]
    assert all(rows[0].__fields__ == docs.columns for rows in inputs.values())
    assert all(
        row.n_chars == len(row.text) and row.key == "my key"
        for row in inputs["packing"]
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    expected = {n: text for n, text, _ in ROWS if n in ids[-1]}
    expected[5] = PII_TEXT.replace("kim [at] example [dot] org", "[EMAIL]")
    for doc_id, text in expected.items():
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert tokenizer.decode(token_ids[:-1].tolist()) == text


def test_empty_input(spark, tmp_path):
    documents(spark, [], "lang").write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")], spark)
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [])
