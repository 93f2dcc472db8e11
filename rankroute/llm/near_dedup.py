"""Near-duplicate detection with bottom-k MinHash sketches.

1. Hash each text's shingles with a single hash function and keep the k smallest as its sketch.
   Texts with identical shingle sets are collapsed to one representative.
2. Find overlapping sketches with an inverted index. A matching pair shares most of its values, so
   each sketch is indexed only under its rarest ones (prefix filtering). This keeps boilerplate
   and common phrases from producing long posting lists.
3. Within each posting list, prune pairs using the similarity estimated from the sketch of their
   union. The remaining pairs connect the documents into candidate clusters.
4. Within each cluster, verify pairs using the Jaccard similarity of the full sets. Each text is
   shuffled to one cluster, regardless of how many pairs it belongs to.

Posting lists and clusters are not capped; see ``tiles`` for how large ones are handled.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rankroute.llm.documents import (
    limit_arrow_batch_size,
    filter_documents,
    text_bytes,
    text_digest,
)
from rankroute.llm.shingles import Similarity, hash_shingles
from rankroute.llm.tiles import connect_within_groups
from rankroute.operators.components import weak_components
from rankroute.plans.scratch import cleanup_scratch, materialize
from rankroute.plans.skew import lookup_join

BLOCK_MEMBERS = 400
BLOCK_SHINGLES = 400_000

_SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "sketch": pa.list_(pa.int64()),
    }
)


@cleanup_scratch
def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return ``(doc_id, digest, n_shingles, component_id, kept)`` for each row of ``docs``.

    Near duplicates are grouped into connected components. Each component is identified by its
    smallest id, which is the document that is kept. Texts are never truncated. Rows with a null
    text, no words or a null id match nothing and are kept. Rows that share an id are treated as
    one document, which can match on any of its texts. ``digest`` is the SHA-256 of the text. Other
    columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    rows = materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            text_digest().alias("digest"),
            _compute_sketch(similarity),
        ).select("doc_id", "digest", "sketched.*")
    )
    eligible_rows = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = materialize(
        eligible_rows.groupBy("set_digest").agg(
            F.min("doc_id").alias("id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("sketch").alias("sketch"),
        )
    )
    same_set_links = lookup_join(
        eligible_rows.selectExpr("doc_id AS src", "set_digest"),
        sets.selectExpr("id AS dst", "set_digest"),
        ["set_digest"],
    )
    candidates = weak_components(_find_candidate_links(sets, similarity, block_members))
    links = _verify_links(docs, rows, candidates, similarity, block_members)
    links = materialize(
        links.union(same_set_links.where("src != dst").select("src", "dst"))
    )
    components = weak_components(links).selectExpr("id AS doc_id", "component")
    return materialize(
        rows.join(components, "doc_id", "left")
        .selectExpr(
            "doc_id", "digest", "n_shingles", "coalesce(component, doc_id) component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the full rows kept by ``find_near_duplicates``, deduplicated on id and text."""
    return filter_documents(docs, find_near_duplicates(docs, similarity).where("kept"))


def _compute_sketch(similarity: Similarity) -> Column:
    @F.arrow_udf(from_arrow_type(_SKETCH_TYPE))
    def build_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = (hash_shingles(text.as_py(), similarity.width) for text in texts)
        sketches = [
            (
                len(hashes),
                xxhash.xxh3_128_digest(hashes),
                hashes[: similarity.sketch_size].copy(),
            )
            for hashes in shingle_sets
        ]
        return pa.array(sketches, _SKETCH_TYPE)

    return build_sketches(text_bytes()).alias("sketched")


def _build_prefix_postings(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``(key, value)`` postings for each set after prefix filtering.

    Values are sorted by the number of sketches that contain them. If two sketches share ``s``
    values, the first shared value must precede the last ``s - 1`` values of each. Values unique to
    one sketch sort first and need no posting list.
    """
    postings = sets.select("key", F.explode("sketch").alias("value"))
    value_counts = materialize(postings.groupBy("value").count().where("count > 1"))
    threshold = similarity.fraction
    min_overlap = F.least(
        F.lit(int(similarity.least_shared[similarity.sketch_size])),
        F.expr(
            f"(n_shingles * {threshold.numerator} - 1) DIV {threshold.denominator} + 1"
        ),
    )
    prefix_length = F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")
    return (
        lookup_join(postings, value_counts, ["value"])
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "value")))["value"].alias(
                "shared"
            )
        )
        .join(sets.select("key", "n_shingles"), "key")
        .select("key", F.explode(F.slice("shared", 1, prefix_length)).alias("value"))
    )


@cleanup_scratch
def _find_candidate_links(
    sets: DataFrame, similarity: Similarity, block_members: int
) -> DataFrame:
    def compare_sketches(payloads: pa.Array) -> np.ndarray:
        sketches = payloads.field("sketch").to_numpy(zero_copy_only=False)
        return similarity.plausible(sketches, payloads.field("n_shingles").to_numpy())

    sets = sets.withColumn("key", F.xxhash64("set_digest"))
    postings = materialize(_build_prefix_postings(sets, similarity))
    # Near duplicates co-occur in many posting lists, so deduplicate lists with identical members.
    posting_lists = (
        postings.groupBy("value")
        .agg(F.count("*").alias("n"), F.bit_xor("key").alias("members"))
        .where("n > 1")
        .groupBy("members", "n")
        .agg(F.min("value").alias("value"))
        .select("value", F.ceil(F.col("n") / block_members).alias("n_blocks"))
    )
    members = (
        lookup_join(postings, posting_lists, ["value"])
        .join(sets, "key")
        .selectExpr(
            "value AS group", "n_blocks", "id", "struct(n_shingles, sketch) AS payload"
        )
    )
    return connect_within_groups(members, compare_sketches)


@cleanup_scratch
def _verify_links(
    docs: DataFrame,
    rows: DataFrame,
    suspects: DataFrame,
    similarity: Similarity,
    block_members: int,
) -> DataFrame:
    suspects = materialize(suspects.selectExpr("id", "component AS group"))
    sizes = (
        rows.selectExpr("doc_id AS id", "digest", "n_shingles")
        .join(suspects, "id")
        .distinct()
    )
    n_blocks = F.greatest(
        F.count("*") / block_members, F.sum("n_shingles") / BLOCK_SHINGLES
    )
    clusters = sizes.groupBy("group").agg(
        F.least(F.ceil(n_blocks), F.count("*")).alias("n_blocks")
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), text_bytes().alias("payload")
    )
    members = texts.join(
        materialize(lookup_join(suspects, clusters, ["group"])), "id"
    ).distinct()
    return connect_within_groups(
        members, lambda payloads: similarity.linked(payloads.tolist())
    )
