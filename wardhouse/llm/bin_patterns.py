"""Bin packing on a histogram of sizes: dominance reduction, then best fit decreasing.

Items of the same size are interchangeable, so each packing decision is made once and applied as often as the counts
allow. Time and memory depend on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A packing pattern: the item ``sizes`` in one bin, and the number of ``bins`` packed that way."""

    sizes: tuple[int, ...]
    bins: int


class UnpackedItems:
    """A size histogram of the items that remain to be packed."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = {size: count for size, count in counts.items() if count}
        self.sizes = sorted(self.counts)

    def largest(self, max_size: int, reserved: tuple[int, ...]) -> int | None:
        """Return the largest available size up to ``max_size``, excluding ``reserved`` items, or None."""
        candidates = (
            self.sizes[index]
            for index in reversed(range(bisect_right(self.sizes, max_size)))
        )
        return next(
            (size for size in candidates if self.counts[size] > reserved.count(size)),
            None,
        )

    def fit_together(
        self, num_items: int, free_space: int, reserved: tuple[int, ...], above: int = 0
    ) -> bool:
        """Return whether ``num_items`` unreserved items, each larger than ``above``, fit in ``free_space``."""

        def iter_available_sizes() -> Iterator[int]:
            for size in islice(self.sizes, bisect_right(self.sizes, above), None):
                yield from [size] * min(
                    num_items, self.counts[size] - reserved.count(size)
                )

        smallest = list(islice(iter_available_sizes(), num_items))
        return len(smallest) == num_items and sum(smallest) <= free_space

    def take_all(self, sizes: tuple[int, ...]) -> BinPattern:
        """Pack as many bins as possible with ``sizes``, remove the items used, and return the pattern."""
        num_bins = min(self.counts[size] // sizes.count(size) for size in sizes)
        for size in set(sizes):
            self.counts[size] -= num_bins * sizes.count(size)
            if not self.counts[size]:
                del self.counts[size]
                self.sizes.remove(size)
        return BinPattern(sizes, num_bins)


def find_dominant_set(
    items: UnpackedItems, size: int, capacity: int
) -> tuple[int, ...] | None:
    """Find a set of at most three items, including one of ``size``, that dominates all other sets for that item's bin.

    Set A dominates set B if B can be partitioned into subsets that each fit in place of a distinct item of A.
    Swapping them never requires an extra bin, so some optimal packing contains the dominant set.
    """
    free_space = capacity - size
    second = items.largest(free_space, (size,))
    if second is None:
        return (size,)
    if second == free_space or not items.fit_together(2, free_space, (size,)):
        return size, second
    if items.fit_together(3, free_space, (size,)):
        return None
    third = items.largest(free_space - second, (size, second))
    if third is not None:
        return (
            None
            if items.fit_together(2, free_space, (size,), above=third)
            else (size, second, third)
        )
    small_sizes = (
        s for s in items.sizes if 2 * s <= free_space and items.counts[s] > (s == size)
    )
    has_larger_pair = any(
        s + (items.largest(free_space - s, (size, s)) or 0) > second
        for s in small_sizes
    )
    return None if has_larger_pair else (size, second)


def reduce_by_dominance(items: UnpackedItems, capacity: int) -> list[BinPattern]:
    """Pack dominant sets into fixed bins, largest items first, until none remain (Martello and Toth, 1990).

    Removing items only eliminates alternatives, so a set stays dominant while items of its sizes are available.
    """
    patterns, previous_count = [], None
    while len(patterns) != previous_count:
        previous_count = len(patterns)
        for size in items.sizes[::-1]:
            while size in items.counts and (
                sizes := find_dominant_set(items, size, capacity)
            ):
                patterns.append(items.take_all(sizes))
    return patterns


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack each item, largest first, into the bin with the least free space that still fits it."""
    open_bins = [(capacity, BinPattern((), sum(counts.values())))]
    for size, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, (sizes, num_bins) = open_bins.pop(
                bisect_left(open_bins, (size,))
            )
            # The chosen bin remains the best fit for this size until it runs out of space.
            per_bin = min(free_space // size, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            insort(
                open_bins,
                (
                    free_space - per_bin * size,
                    BinPattern(sizes + (size,) * per_bin, num_filled),
                ),
            )
            if num_filled < num_bins:
                insort(
                    open_bins, (free_space, BinPattern(sizes, num_bins - num_filled))
                )
            remaining -= num_filled * per_bin
    return [pattern for _, pattern in open_bins if pattern.sizes]


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], list[BinPattern]]:
    """Return the patterns fixed by dominance reduction and the best fit decreasing patterns for the remaining items."""
    if not all(0 < size <= capacity for size in counts):
        raise ValueError(f"sizes must be between 1 and {capacity}")
    items = UnpackedItems(counts)
    return reduce_by_dominance(items, capacity), best_fit_decreasing(
        items.counts, capacity
    )
