"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns, regardless of their names. All stages
accept empty input, and texts are never truncated.

Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankroute.llm.documents import read_corpus
from rankroute.llm.exact_dedup import drop_exact_duplicates
from rankroute.llm.language import drop_unidentified, train_language_model
from rankroute.llm.near_dedup import drop_near_duplicates
from rankroute.llm.packing import assemble_sequences, pack_documents
from rankroute.llm.pii import redact_pii
from rankroute.llm.queries import BYTE_TOKENIZER
from rankroute.llm.tokenizing import tokenizer_path
from rankroute.plans.scratch import IterationStore, cleanup_scratch
from rankroute.session import build_session
from rankroute.sources.files import require_absent


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or has no single identifiable language.

    The model is trained on rows with a non-null ``lang`` and applied to all rows, including
    duplicates. If no rows are labeled, only texts without letters are dropped.
    """
    return drop_unidentified(docs, train_language_model(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text counts as empty; null ids rank last."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity).

    Rows with no words or a null id are kept. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. Null text stays null."""
    masked = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of 2,048 tokens.

    Returns ``(doc_id, piece, start, length, ids, sequence_id, offset)``. Every row is packed,
    including duplicates. Null or empty text produces only the end-of-text token.
    """
    return pack_documents(docs, tokenizer_path(BYTE_TOKENIZER))


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("pii", mask_pii),
    ("packing", pack_sequences),
]


@cleanup_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_corpus(spark, sf_dir)
    store = IterationStore()
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main(arguments: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean documents and pack them into sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="folder for one Parquet row per sequence; must not exist"
    )
    args = parser.parse_args(arguments)
    spark = spark or build_session("corpus pipeline")
    require_absent(spark, args.output)
    assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
