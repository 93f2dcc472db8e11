"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), in plain Spark SQL.

A rolling hash is computed over every ``k`` consecutive tokens. From every ``window`` consecutive
hashes, the minimum is selected along with its position, and ties go to the rightmost. Two texts
that share ``k + window - 1`` consecutive tokens at any offset are therefore guaranteed to share a
selected hash.

Each document is processed within its own row, so no shuffle is needed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word boundaries besides a space: other whitespace, or a kana or Chinese character (group 1).
WORD_BREAKS = r"[\t-\r\u3040-\u9fff](?<=(\S)|\s)"
K = 5
WINDOW = 8
# Texts are split into chunks of 2 ** CHUNK_BITS k-grams, whose rolling hashes advance in lockstep.
CHUNK_BITS = 4
# When hashes are compared, these low bits hold the inverted position. Only the upper 33 bits
# determine the minimum hash, and ties go to the rightmost position.
POSITION_MASK = 2**31 - 1


def fingerprint_documents(
    docs: DataFrame, k: int = K, window: int = WINDOW, token_pattern: str | None = None
) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for every row, including duplicates; see ``winnow``.

    Ids may be null, other columns are ignored, and empty input produces no rows.
    """
    return docs.select(
        "doc_id", winnow(F.col("text"), k, window, token_pattern).alias("fingerprint")
    )


def winnow(
    text: Column, k: int = K, window: int = WINDOW, token_pattern: str | None = None
) -> Column:
    r"""Return the fingerprint of the full text as an ordered array of ``(position, hash)``.

    Positions are zero-based token offsets. By default tokens are words, with each kana or Chinese
    character counted as one token. If ``token_pattern`` is given, its matches are the tokens; for
    example, ``\S`` gives character-level winnowing.

    Case and whitespace are ignored. A text with fewer than ``k`` tokens is treated as one k-gram,
    and one with fewer than ``window`` k-grams as one window. A text that is null or has no tokens
    has an empty fingerprint.
    """
    if not 0 < k < 64 or window < 1:
        raise ValueError("k must lie between 1 and 63, and window must be positive")
    text = F.lower(F.coalesce(text, F.lit("")))
    tokens = (
        F.regexp_extract_all(text, F.lit(token_pattern), 0)
        if token_pattern
        else _split_words(text)
    )

    def build_fingerprint(token_hashes: Column) -> Column:
        n_grams = F.greatest(F.size(token_hashes) - k + 1, F.lit(1))
        fingerprint = _let(
            _rolling_hashes(token_hashes, n_grams, k),
            lambda gram_hashes: _window_minima(gram_hashes, n_grams, window),
        )
        return F.when(F.size(token_hashes) > 0, fingerprint).otherwise(F.array())

    return _let(F.transform(tokens, lambda token: F.xxhash64(token)), build_fingerprint)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    n_shared = F.size(F.array_intersect(left["hash"], right["hash"]))
    n_union = F.size(F.array_union(left["hash"], right["hash"]))
    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
        F.try_divide(n_shared, n_union)
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``HASH@position`` (hex hash, decimal position)."""
    formatted = F.transform(
        fingerprint,
        lambda entry: F.concat(F.hex(entry["hash"]), F.lit("@"), entry["position"]),
    )
    return F.array_join(formatted, " ")


def _split_words(text: Column) -> Column:
    """Split text into words. Splitting on spaces is over twice as fast as matching each word."""
    return F.array_remove(F.split(F.regexp_replace(text, WORD_BREAKS, " $1 "), " "), "")


def _rolling_hashes(token_hashes: Column, n_grams: Column, k: int) -> Column:
    """Compute cyclic-polynomial k-gram hashes, indexed by step and then chunk; see ``_gram_at``.

    Each step rotates the previous hash by one bit, removes the outgoing token and adds the incoming
    one. Appending to an array in SQL copies it, so all chunks advance together in each step.
    """
    initial_hashes = F.transform(
        F.sequence(F.lit(1), n_grams, F.lit(1 << CHUNK_BITS)),
        lambda start: F.aggregate(
            F.slice(token_hashes, start, k), F.lit(0).cast("long"), _roll_hash
        ),
    )

    def roll_chunks(deltas: Column) -> Column:
        def advance(acc: Column, step: Column) -> Column:
            def next_hash(prev_hash: Column, chunk_index: Column) -> Column:
                position = F.shiftleft(chunk_index, CHUNK_BITS).bitwiseOR(step)
                return _roll_hash(prev_hash, F.get(deltas, position))

            return F.concat(acc, F.array(F.transform(acc[step], next_hash)))

        return F.aggregate(
            F.lit(list(range((1 << CHUNK_BITS) - 1))), F.array(initial_hashes), advance
        )

    return _let(
        _zip_with_shifted(
            token_hashes, k, lambda old, new: _rotate_left(old, k).bitwiseXOR(new)
        ),
        roll_chunks,
    )


def _gram_at(gram_hashes: Column, position: Column) -> Column:
    step = position.bitwiseAND((1 << CHUNK_BITS) - 1)
    return gram_hashes[step][F.shiftright(position, CHUNK_BITS)]


def _window_minima(gram_hashes: Column, n_grams: Column, window: int) -> Column:
    """Return the distinct sliding-window minima as ``(position, hash)`` structs.

    Each pass merges the minima of two shorter windows, so this takes O(log window) passes.
    """

    def to_entry(key: Column) -> Column:
        position = F.bitwise_not(key).bitwiseAND(POSITION_MASK).cast("int")
        return F.struct(
            position.alias("position"), _gram_at(gram_hashes, position).alias("hash")
        )

    minima = F.transform(
        F.sequence(F.lit(0), n_grams - 1),
        lambda index: _gram_at(gram_hashes, index)
        .bitwiseOR(POSITION_MASK)
        .bitwiseXOR(index),
    )
    width = 1
    while width < window:
        offset = min(width, window - width)
        minima = _zip_with_shifted(
            minima, offset, lambda left, right: F.least(left, right)
        )
        width += offset
    full_windows = F.slice(minima, 1, F.greatest(n_grams - window + 1, F.lit(1)))
    return F.transform(F.array_distinct(full_windows), to_entry)


def _zip_with_shifted(
    values: Column, offset: int, merge: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``merge`` to each value and the one ``offset`` positions later (null past the end)."""
    return _let(
        values,
        lambda arr: F.zip_with(arr, F.slice(arr, offset + 1, F.size(arr)), merge),
    )


def _roll_hash(state: Column, change: Column) -> Column:
    return _rotate_left(state, 1).bitwiseXOR(change)


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of for each element using it."""
    return F.transform(F.array(value), body)[0]
