"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit is predicted by a linear classifier over hashed
character n-grams. Loss-weighted decoding selects the language whose codeword minimizes the loss
against the predicted bits, weighting each bit by its reliability for that language (Escalera,
Pujol and Radeva, 2008). Codewords are well separated, so decoding tolerates a few bit errors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rankroute.llm.documents import limit_arrow_batch_size, row_struct, sanitized_text

UNDETERMINED = "und"
MAX_LANGUAGES = 500
PASSAGE_CHARS = 64
MAX_ORDER = 4
FEATURE_BITS = 17
EPOCHS = 4
# L2 regularization strength, on the scale of a passage's squared feature norm.
REGULARIZATION = 0.003
# Pseudo-count added to the number of n-grams, which lowers confidence for short texts.
SMOOTHING_NGRAMS = 8
# The per-bit loss is exp(-LOSS_SLOPE * margin).
LOSS_SLOPE = 2.0
# Texts are processed in chunks of this many characters to bound task memory.
CHUNK_CHARS = 1 << 16

_PREDICTION_TYPE = pa.struct(
    {"language": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)
# There are no letters at or above this code point.
_LETTER_TABLE_SIZE = 0x40000


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained ECOC language classifier.

    ``codewords`` and ``reliability`` have one row per language; ``weights`` has one per feature.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    letters: np.ndarray

    def margins(self, text: str) -> np.ndarray | None:
        """Return each bit classifier's margin for the full text, or None if it has no letters."""
        margin_sum = np.zeros(self.weights.shape[1])
        n_ngrams = 0
        for start in range(0, len(text), CHUNK_CHARS):
            features = _extract_ngram_features(
                text[start : start + CHUNK_CHARS], self.letters
            )
            margin_sum += np.ones(len(features), np.float32) @ self.weights.take(
                features, axis=0
            )
            n_ngrams += len(features)
        return margin_sum / (n_ngrams + SMOOTHING_NGRAMS) if n_ngrams else None

    def decode(
        self, margins: np.ndarray | None, min_odds: float
    ) -> tuple[str, float, bool]:
        """Return the lowest-loss language, its normalized inverse loss and an ambiguity flag."""
        if margins is None or not self.languages:
            return UNDETERMINED, 0.0, margins is None
        losses = (
            self.reliability * np.exp(-LOSS_SLOPE * self.codewords * margins)
        ).sum(axis=1)
        best, *runners_up = np.argsort(losses, kind="stable")
        is_ambiguous = bool(
            runners_up and losses[runners_up[0]] < min_odds * losses[best]
        )
        return (
            self.languages[best],
            float(1 / (losses[best] / losses).sum()),
            is_ambiguous,
        )


def train_language_model(docs: DataFrame, max_passages: int = 20_000) -> LanguageModel:
    """Train a model on rows that have a ``lang`` label and at least one letter in ``text``.

    The classifiers are fitted on at most ``max_passages`` passages of 64 characters, with an equal
    quota per language. Passages are sampled from any position in the texts by content hash, so
    the sampling order is independent of ids, row order and duplicate rows.
    """
    labelled_docs = docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    return fit_passages(_sample_passages(labelled_docs, max_passages))


def identify_language(
    docs: DataFrame, model: LanguageModel, min_odds: float = 1.5
) -> DataFrame:
    """Predict ``(doc_id, language, score, ambiguous)`` for each row, using only its full text.

    A prediction is ambiguous if the runner-up's loss is below ``min_odds`` times the lowest loss.
    Ties are broken by language name. Null texts and texts without letters get ``und`` with score 0
    and are flagged as ambiguous. A model with no languages also returns ``und`` for all other
    texts, but does not flag them. Duplicate rows get the same prediction, other columns are
    ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select("doc_id", _predict_language(model, min_odds)).select(
        "doc_id", "verdict.*"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_odds: float = 1.5
) -> DataFrame:
    """Drop the rows that ``identify_language`` flags as ambiguous, preserving all columns."""
    limit_arrow_batch_size(docs.sparkSession)
    predictions = docs.select(row_struct(), _predict_language(model, min_odds))
    return predictions.where("NOT verdict.ambiguous").select("row.*")


def codewords(n_languages: int) -> np.ndarray:
    """Build the +1/-1 code matrix, with one row per language (Dietterich and Bakiri, 1995).

    Up to six languages use an exhaustive code, with one bit per binary split. Larger sets use the
    best-separated of several random codes of ``ceil(10 * log2(n_languages))`` bits.
    """
    if n_languages <= 6:
        splits = [
            (1, *rest) for rest in product((-1, 1), repeat=max(n_languages - 1, 0))
        ]
        return np.array(splits[:-1] or splits).T[:n_languages]
    shape = (50, n_languages, math.ceil(10 * math.log2(n_languages)))
    candidates = np.random.default_rng(0).choice((-1, 1), shape)
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def fit_passages(passages: Sequence[tuple[str, str]]) -> LanguageModel:
    """Fit a model to ``(language, passage)`` pairs."""
    letters = _build_letter_table()
    languages = tuple(sorted({language for language, _ in passages}))
    code = codewords(len(languages))
    labels, examples = [], []
    for language, passage in passages:
        features, counts = np.unique(
            _extract_ngram_features(passage, letters), return_counts=True
        )
        if len(features):
            labels.append(languages.index(language))
            examples.append(
                (features, (counts / (counts.sum() + SMOOTHING_NGRAMS)).astype("f4"))
            )
    weights = _fit_bit_classifiers(examples, code[labels])
    # Add-one smoothing keeps a language decodable even if it has no usable passages.
    n_correct = np.ones(code.shape)
    for label, (features, values) in zip(labels, examples):
        n_correct[label] += code[label] * (values @ weights[features]) > 0
    return LanguageModel(
        languages, code, n_correct / n_correct.sum(axis=1)[:, None], weights, letters
    )


def _fit_bit_classifiers(
    examples: Sequence[tuple[np.ndarray, np.ndarray]], targets: np.ndarray
) -> np.ndarray:
    """Fit one squared-hinge classifier per column of ``targets`` by dual coordinate descent."""
    weights = np.zeros((1 << FEATURE_BITS, targets.shape[1]), np.float32)
    duals = np.zeros(targets.shape)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for row in rng.permutation(len(examples)):
            features, values = examples[row]
            active_weights = weights.take(features, axis=0)
            gradient = (
                targets[row] * (values @ active_weights)
                - 1
                + REGULARIZATION * duals[row]
            )
            step = np.maximum(
                -gradient / (values @ values + REGULARIZATION), -duals[row]
            )
            if step.any():
                duals[row] += step
                weights[features] = active_weights + np.outer(
                    values, step * targets[row]
                )
    return weights


def _sample_passages(
    labelled_docs: DataFrame, max_passages: int
) -> list[tuple[str, str]]:
    labelled_docs = labelled_docs.withColumns(
        {
            "n": F.ceil(F.length("text") / PASSAGE_CHARS).cast("int"),
            "seed": F.xxhash64("text"),
        }
    )
    lang_counts = labelled_docs.groupBy("lang").sum("n").take(MAX_LANGUAGES + 1)
    if len(lang_counts) > min(MAX_LANGUAGES, max_passages):
        raise ValueError(
            f"lang has over {min(MAX_LANGUAGES, max_passages)} different values"
        )
    if not lang_counts:
        return []
    quota = max_passages // len(lang_counts)
    # Oversample by 3x so the quota is still met when many rows are duplicates.
    rates = F.create_map(
        *(F.lit(x) for lang, n in lang_counts for x in (lang, 3.0 * quota / n))
    )
    passage_expr = (
        f"substr(text, number * {PASSAGE_CHARS} + 1, {PASSAGE_CHARS}) AS passage"
    )
    sample_window = Window.partitionBy("lang").orderBy("draw", "passage")
    sampled = (
        labelled_docs.withColumn("rate", rates[F.col("lang")])
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .withColumn("draw", F.xxhash64("seed", "number") / 2.0**64 + 0.5)
        .where("draw < rate")
        .selectExpr("lang", "draw", passage_expr)
        .distinct()
        .withColumn("place", F.row_number().over(sample_window))
        .where(f"place <= {quota}")
    )
    return sorted(map(tuple, sampled.select("lang", "passage").collect()))


def _predict_language(model: LanguageModel, min_odds: float) -> Column:
    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            model.decode(model.margins(text.as_py()), min_odds) for text in texts
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    return predict(sanitized_text()).alias("verdict")


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lowercase and everything else to 0."""
    chars = map(chr, range(_LETTER_TABLE_SIZE))
    return np.array(
        [ord(char.lower()[0]) if char.isalpha() else 0 for char in chars], np.uint32
    )


def _extract_ngram_features(text: str, letters: np.ndarray) -> np.ndarray:
    """Hash each n-gram to a feature index, collapsing runs of non-letters to one word boundary."""
    code_points = letters.take(
        np.frombuffer(f"  {text} ".encode("utf-32-le"), "<u4"), mode="clip"
    )
    code_points = code_points[1:][(code_points[1:] | code_points[:-1]) != 0]
    if len(code_points) == 1:
        return code_points[:0]
    ngram_hashes = [(code_points + 1) * np.uint32(0x9E3779B1)]
    for order in range(1, MAX_ORDER):
        prefixes = ngram_hashes[-1][:-1]
        ngram_hashes.append(
            ((prefixes ^ prefixes >> 15) + code_points[order:]) * np.uint32(0x9E3779B1)
        )
    return np.concatenate(ngram_hashes) >> (32 - FEATURE_BITS)
