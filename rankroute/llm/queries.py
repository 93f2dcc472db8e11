"""Predefined queries that run the operators on the ``documents`` table in a data directory.

Each returns a compact report, with digests in place of full texts and token lists.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankroute.llm import bpe, packing, pii, sharding
from rankroute.llm.documents import read_corpus, text_bytes
from rankroute.llm.exact_dedup import find_exact_duplicates
from rankroute.llm.language import identify_language, train_language_model
from rankroute.llm.near_dedup import find_near_duplicates
from rankroute.llm.shingles import Similarity
from rankroute.llm.tokenizing import tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
N_FOLDS = 5
N_SHARDS = 40
NEAR_DUPLICATE_SIMILARITY = Similarity(width=3, threshold=0.85)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id that is kept."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds.

    The remaining fold is marked ``held_out``. Rows with a null id belong to no fold and are also
    excluded from training.
    """
    docs = read_corpus(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0
    return identify_language(
        docs, train_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        "ambiguous",
    )


def pii_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of plain-text matches, plus all spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return pii.detect_pii(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    pieces = packing.chunk_documents(
        read_corpus(spark, data_dir), tokenizer_path(BYTE_TOKENIZER)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    # to_json formats numbers several times faster than casting each element to a string.
    ids_string = F.replace(
        F.btrim(F.to_json("ids"), F.lit("[]")), F.lit(","), F.lit(" ")
    )
    encoded = bpe.encode(read_corpus(spark, data_dir), tokenizer_file).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
    )
    decoded = bpe.decode(encoded, tokenizer_file)
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating exact duplicates."""
    doc_loads = sharding.with_load_columns(read_corpus(spark, data_dir)).select(
        "doc_id", "group", "size", "tokens", F.crc32(text_bytes()).alias("text_crc32")
    )
    return sharding.assign_shards(doc_loads, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "tokens",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.85 on three-word shingles)."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    ).drop("digest")
