"""Shingle hashing, bottom-k sketches and pairwise similarity checks within a tile."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import xxhash

# Shared values are counted in batches of this size to bound memory per tile.
SLAB_VALUES = 4096


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles in a UTF-8 text.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A text with at least one
    but fewer than ``width`` words yields a single shingle.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    n_shingles = max(len(word_hashes) - width + 1, min(len(word_hashes), 1))
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(min(width, len(word_hashes))):
        hashes += word_hashes[offset : offset + n_shingles]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes = np.sort(hashes.view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def count_pairwise_overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes of ``sets`` from their incidence matrix.

    Only the off-diagonal entries are meaningful.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    _, value_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[value_ids]
    set_ids = set_ids[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[value_ids[is_shared]]
    n_columns = (counts > 1).sum()
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, SLAB_VALUES):
        in_batch = (columns >= start) & (columns < start + SLAB_VALUES)
        incidence = np.zeros(
            (len(sets), min(SLAB_VALUES, n_columns - start)), np.float32
        )
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria, with sketch-based and exact Jaccard similarity checks.

    A sketch keeps the ``sketch_size`` smallest hashes of a set. The false negative rate of a sketch
    check is about ``miss_probability`` for pairs exactly at ``threshold``, and far lower for more
    similar pairs. Sets that fit entirely in their sketches have no false negatives.
    """

    width: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_probability: float = 1e-7

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        if not self.least_shared[self.sketch_size]:
            raise ValueError(
                "sketches this small would miss too many pairs at this threshold"
            )

    @cached_property
    def fraction(self) -> Fraction:
        """The threshold as a rational number, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def least_shared(self) -> np.ndarray:
        """The minimum overlap required of a pair, indexed by the sample size from its union."""
        binomial_pmf, min_overlaps = np.ones(1), []
        for _ in range(2 * self.sketch_size + 1):
            min_overlaps.append(
                np.searchsorted(np.cumsum(binomial_pmf), self.miss_probability)
            )
            binomial_pmf = np.convolve(
                binomial_pmf, [1 - self.threshold, self.threshold]
            )
        return np.array(min_overlaps)

    def plausible(
        self, sketches: Sequence[np.ndarray], sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidate pairs, given the sketches and their full set ``sizes``.

        Two sketches truncated at the smaller of their maximum values form a sketch of the union.
        The fraction of those values present in both estimates the Jaccard similarity.
        """
        is_complete = sizes <= self.sketch_size
        cutoffs = np.where(
            is_complete, np.iinfo(np.int64).max, [sketch[-1] for sketch in sketches]
        )
        n_usable = np.array(
            [np.searchsorted(sketch, cutoffs, "right") for sketch in sketches]
        )
        overlaps = count_pairwise_overlaps(sketches)
        union_sizes = n_usable + n_usable.T - overlaps
        similarity_mask = np.where(
            np.outer(is_complete, is_complete),
            self._reaches(overlaps, union_sizes),
            overlaps >= self.least_shared[union_sizes],
        )
        size_mask = self._reaches(
            np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
        )
        return similarity_mask & size_mask

    def linked(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a mask of pairs whose full sets meet the threshold. Empty sets never match."""
        sets = [hash_shingles(text, self.width) for text in texts]
        sizes = np.array([len(hashes) for hashes in sets])
        overlaps = count_pairwise_overlaps(sets)
        return (overlaps > 0) & self._reaches(
            overlaps, np.add.outer(sizes, sizes) - overlaps
        )

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator * self.fraction.denominator
            >= denominator * self.fraction.numerator
        )
