"""Bin packing for one shard using bin completion (Korf, 2002), seeded with a best-fit solution."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress

import numpy as np

Bin = Sequence[int]


def pack_best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin that can still hold it."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(index) if index < len(open_bins) else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, based on total length plus unavoidable waste.

    Items larger than half the capacity each need their own bin. Remaining gaps of size at most g
    can only be filled by items of size at most g, so any shortfall in such items is wasted space.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
    waste = np.cumsum(sizes * (counts[::-1] - counts))[: (capacity + 1) // 2]
    return -(-(sum(lengths) + int(waste.max())) // capacity)


class _StepLimitExceeded(Exception):
    """Raised when the search exceeds its step limit."""


class _RemainingItems:
    """Tracks unpacked items and enumerates the bin completions they allow."""

    def __init__(self, lengths: Iterable[int], steps: int) -> None:
        self.counts = Counter(lengths)
        self.sizes = sorted(self.counts)
        self._steps = steps

    def take(self, size: int, count: int = 1) -> None:
        self.counts[size] -= count
        if not self.counts[size]:
            del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, size: int, count: int = 1) -> None:
        if not self.counts[size]:
            insort(self.sizes, size)
        self.counts[size] += count

    def fillings(self, capacity: int, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bin completions containing the largest item, fullest first.

        The items of a yielded completion stay removed until the generator is resumed.
        """
        largest = self.sizes[-1]
        free_space = capacity - largest
        self.take(largest)
        available_length = 0
        for size in reversed(self.sizes[: bisect_right(self.sizes, free_space)]):
            available_length += size * self.counts[size]
            if available_length >= free_space:
                break
        for waste in range(
            max(free_space - available_length, 0), min(max_waste, free_space) + 1
        ):
            for subset in self._summing_to(free_space - waste, largest):
                if not self._is_dominated(subset, waste):
                    yield largest, *subset
        self.put_back(largest)

    def _summing_to(self, total: int, max_size: int) -> Iterator[Bin]:
        """Yield each subset of items up to ``max_size`` that sums to ``total``, largest first."""
        self._steps -= 1
        if self._steps < 0:
            raise _StepLimitExceeded
        if not total:
            yield ()
            return
        for index in reversed(range(bisect_right(self.sizes, min(total, max_size)))):
            size = self.sizes[index]
            if -(-total // size) * self.sizes[0] > total:
                return
            for count in range(min(self.counts[size], total // size), 0, -1):
                self.take(size, count)
                for smaller_items in self._summing_to(total - count * size, size - 1):
                    yield (size,) * count + smaller_items
                self.put_back(size, count)

    def _is_dominated(self, subset: Bin, waste: int) -> bool:
        """Check if an unpacked item could be added, or replace a smaller item or several items."""
        seen_sizes, subset_sums = set(), set()
        for size in subset:
            subset_sums |= {size + other for other in subset_sums | seen_sizes}
            seen_sizes.add(size)
        return any(
            self._has_between(size + 1, size + waste) for size in (0, *seen_sizes)
        ) or any(self._has_between(total, total + waste) for total in subset_sums)

    def _has_between(self, low: int, high: int) -> bool:
        return bisect_left(self.sizes, low) < bisect_right(self.sizes, high)


def complete_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of length 1 to ``capacity`` into bins, optimally if ``max_steps`` allows.

    Best fit provides the initial incumbent. The search then fills one bin at a time and
    backtracks as soon as the accumulated waste rules out using fewer bins than the incumbent. If
    the step limit is exceeded, the deepest partial packing is completed with best fit and
    returned if it improves on the incumbent.
    """
    best, lower_bound = pack_best_fit_decreasing(
        lengths, capacity
    ), bin_count_lower_bound(lengths, capacity)
    remaining = _RemainingItems(lengths, max_steps)
    total_length = sum(lengths)

    def get_max_waste() -> int:
        return (len(best) - 1) * capacity - total_length

    # A search node is (accumulated waste, bin count, last bin, parent node).
    deepest = (0, 0, (), None)
    stack = [(deepest, remaining.fillings(capacity, get_max_waste()))]
    with suppress(_StepLimitExceeded):
        while stack and len(best) > lower_bound:
            parent, completions = stack[-1]
            completion = next(completions, None)
            if completion is None:
                stack.pop()
                continue
            waste = parent[0] + capacity - sum(completion)
            if waste > get_max_waste():
                continue
            node = waste, parent[1] + 1, completion, parent
            if not remaining.sizes:
                best = _reconstruct_bins(node)
                continue
            deepest = max(deepest, node, key=lambda candidate: candidate[1])
            stack.append((node, remaining.fillings(capacity, get_max_waste() - waste)))
        return best
    return min(
        best,
        *_complete_partial_packings(_reconstruct_bins(deepest), lengths, capacity),
        key=len,
    )


def _reconstruct_bins(node: tuple) -> list[Bin]:
    bins = []
    while node[3]:
        _, _, completion, node = node
        bins.append(completion)
    return bins[::-1]


def _complete_partial_packings(
    bins: list[Bin], lengths: Sequence[int], capacity: int
) -> Iterator[list[Bin]]:
    """Yield full packings that keep all or a prefix of ``bins`` and pack the rest with best fit."""
    for fraction in (1, 0.9, 0.75, 0.5):
        fixed_bins = bins[: round(fraction * len(bins))]
        remaining = Counter(lengths) - Counter(
            size for items in fixed_bins for size in items
        )
        yield fixed_bins + pack_best_fit_decreasing(remaining.elements(), capacity)
