"""Bin packing on a histogram of lengths: dominance reduction, then best-fit decreasing.

Items of equal length are interchangeable, so both steps process them in bulk. Runtime and plan
size depend on the bin capacity and are nearly independent of the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class BinRun(NamedTuple):
    """``n_bins`` consecutive bins, each holding ``per_bin`` items of ``length`` from ``offset``."""

    length: int
    first_bin: int
    n_bins: int
    per_bin: int
    offset: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinRun]:
    """Assign ``histogram[length]`` items of each positive length to bins numbered from 0."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    runs, n_bins = [], 0
    for lengths, repeats in fixed_bins:
        runs += (
            BinRun(length, n_bins, repeats, 1, sum(lengths[:i]))
            for i, length in enumerate(lengths)
        )
        n_bins += repeats
    return [*runs, *best_fit_decreasing(remaining, capacity, n_bins)]


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[tuple[tuple[int, ...], int]], Counter]:
    """Return bins that belong to an optimal packing, with their counts, and the remaining items.

    Applies the Martello and Toth (1990) reduction until it reaches a fixed point. A dominant set
    stays dominant when other items are removed, so it is repeated until its items run out.
    """
    remaining, fixed_bins = +Counter(histogram), []
    # Dominance checks inspect at most three other items, so four items per length are enough.
    items = sorted(
        length for length, count in remaining.items() for _ in range(min(count, 4))
    )
    while True:
        n_fixed = len(fixed_bins)
        for length in sorted(+remaining, reverse=True):
            while remaining[length] and (
                dominant_set := _find_dominant_set(length, items, capacity)
            ):
                required = Counter(dominant_set)
                repeats = min(
                    remaining[size] // count for size, count in required.items()
                )
                fixed_bins.append((dominant_set, repeats))
                for size, count in required.items():
                    remaining[size] -= count * repeats
                    del items[
                        bisect_left(items, size)
                        + remaining[size] : bisect_right(items, size)
                    ]
        if len(fixed_bins) == n_fixed:
            return fixed_bins, +remaining


def _find_dominant_set(
    length: int, items: list[int], capacity: int
) -> tuple[int, ...] | None:
    """Return a dominant set of at most three items that includes one of ``length``, or None."""
    free_space = capacity - length
    candidates = items[: bisect_right(items, free_space)]
    if length <= free_space:
        candidates.remove(length)
    if not candidates:
        return (length,)
    largest = candidates[-1]
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[0] + candidates[1] > free_space
    ):
        return length, largest
    if len(candidates) > 2 and sum(candidates[:3]) <= free_space:
        return None
    low, high = _find_best_fit_pair(candidates, free_space)
    if candidates[low] + candidates[high] <= largest:
        return length, largest
    # The pair must dominate all others element-wise, so no two items above its smaller one may fit.
    if candidates[high] == largest and (
        high - low <= 2 or sum(candidates[low + 1 : low + 3]) > free_space
    ):
        return length, largest, candidates[low]
    return None


def _find_best_fit_pair(items: list[int], free_space: int) -> tuple[int, int]:
    """Return the indices of the best-fitting pair in sorted ``items``; the outermost wins ties."""
    low, high, best = 0, len(items) - 1, (0, 0, 0)
    while low < high:
        total = items[low] + items[high]
        if total > free_space:
            high -= 1
        else:
            best = max(best, (total, high, low))
            low += 1
    return best[2], best[1]


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, first_bin: int = 0
) -> Iterator[BinRun]:
    """Assign each item, longest first, to the bin with the least free space that still fits it."""
    # Map free space to (first bin, number of bins) ranges. Start with one empty bin per item.
    bins = defaultdict(list, {capacity: [(first_bin, sum(histogram.values()))]})
    free_spaces = [capacity]

    def add_bins(free_space: int, start_bin: int, count: int) -> None:
        if count:
            if not bins[free_space]:
                insort(free_spaces, free_space)
            bins[free_space].append((start_bin, count))

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            free_space = free_spaces[bisect_left(free_spaces, length)]
            start_bin, count = bins[free_space].pop()
            if not bins[free_space]:
                free_spaces.remove(free_space)
            # The best-fit bin stays the best fit for this length, so add as many items as fit.
            per_bin = min(free_space // length, n_remaining)
            n_used = min(count, n_remaining // per_bin)
            yield BinRun(length, start_bin, n_used, per_bin, capacity - free_space)
            n_remaining -= n_used * per_bin
            add_bins(free_space, start_bin + n_used, count - n_used)
            add_bins(free_space - per_bin * length, start_bin, n_used)
