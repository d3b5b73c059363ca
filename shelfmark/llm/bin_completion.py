"""Bin completion (Korf, 2003) for a single bounded group of items.

The search fills one bin at a time. It takes the largest unpacked item and branches on the undominated
completions of its bin. A branch is pruned as soon as it wastes too much capacity to yield a packing
with fewer bins than the incumbent. Incumbents come from best-fit decreasing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]


def solve_bin_packing(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within ``max_steps`` search steps.

    The result is optimal if the search finishes before the limit, and is never worse than best-fit decreasing.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    search = _BinCompletionSearch(capacity, max_steps)
    while len(incumbent) > min_bins:
        packed_bins = search.fill(sizes, len(incumbent) - 1)
        unpacked = Counter(sizes) - Counter(
            size for items in packed_bins for size in items
        )
        candidate = packed_bins + best_fit_decreasing(unpacked.elements(), capacity)
        if len(candidate) >= len(incumbent):
            break
        incumbent = candidate
    return incumbent


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin that can hold it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        free_space, bin_idx = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))
    return [tuple(items) for items in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute a lower bound on the bin count from the total size plus the unavoidable waste beside large items."""
    sorted_sizes = sorted(sizes)
    waste = carry = n_used = 0
    for size in reversed(sorted_sizes):
        free_space = capacity - size
        if free_space >= size:
            break
        while sorted_sizes[n_used] <= free_space:
            carry += sorted_sizes[n_used]
            n_used += 1
        waste += max(0, free_space - carry)
        carry = max(0, carry - free_space)
    return -(-(sum(sorted_sizes) + waste) // capacity)


class _BinCompletionSearch:
    """Search state: the unpacked item sizes, as counts and as a bitset, and the remaining step budget."""

    def __init__(self, capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.counts: Counter[int] = Counter()
        self.present = 0

    def fill(self, sizes: Sequence[int], n_bins: int) -> list[Bin]:
        """Return a packing into at most ``n_bins``, or the longest partial packing found within the waste budget."""
        self.counts = Counter(sizes)
        self.present = sum(1 << size for size in self.counts)
        waste_budget = n_bins * self.capacity - sum(sizes)
        path: list[Bin] = []
        longest_path: list[Bin] = []
        branches = [self._completions(waste_budget)]
        while branches:
            if completion := next(branches[-1], None):
                path.append(completion)
                if not self.present:
                    return path
                waste_budget -= self.capacity - sum(completion)
                branches.append(self._completions(waste_budget))
                continue
            branches.pop()
            if len(path) > len(longest_path):
                longest_path = list(path)
            if path:
                waste_budget += self.capacity - sum(path.pop())
        return longest_path

    def _completions(self, waste_budget: int) -> Iterator[Bin]:
        """Yield bins containing the largest item, fuller ones first. A bin's items count as packed until resumed."""
        largest = self.present.bit_length() - 1
        free_space, min_waste = self.capacity - largest, 0
        self._take(largest)
        while min_waste <= min(free_space, waste_budget) and self.steps_left > 0:
            max_waste = min(4 * min_waste, waste_budget)
            for items in self._fillings(free_space, min_waste, max_waste):
                yield (largest, *items)
            if self.counts[free_space]:
                break  # A single item that fits exactly dominates every other completion.
            min_waste = max_waste + 1
        self._put_back(largest)

    def _fillings(
        self, free_space: int, min_waste: int, max_waste: int
    ) -> Iterator[list[int]]:
        """Yield undominated item sets that leave ``min_waste`` to ``max_waste`` unused, largest items first."""
        selected: list[int] = []
        max_size, just_added = free_space, True
        while self.steps_left > 0:
            self.steps_left -= 1
            if (
                size := (
                    self.present & ((2 << min(max_size, free_space)) - 1) | 1
                ).bit_length()
                - 1
            ):
                self._take(size)
                selected.append(size)
                free_space = free_space - size
                max_size = size
                just_added = True
                continue
            if (
                just_added
                and min_waste <= free_space <= max_waste
                and not self._dominated(selected, free_space)
            ):
                yield selected
            if not selected:
                return
            size = selected.pop()
            self._put_back(size)
            # An item that filled the bin exactly dominates any smaller replacements, so skip them.
            free_space, max_size, just_added = (
                free_space + size,
                size - 1 if free_space else 0,
                False,
            )

    def _dominated(self, selected: list[int], waste: int) -> bool:
        """Check whether an unpacked item could be added to ``selected``, or replace a subset that is no larger."""
        subset_sums = multi_item_sums = 0
        for size in selected:
            multi_item_sums |= subset_sums << size
            subset_sums |= subset_sums << size | 1 << size
        dominating_sizes = (subset_sums | 1) << 1 if waste else 0
        covered = 1
        while covered < waste:
            shift = min(covered, waste - covered)
            dominating_sizes |= dominating_sizes << shift
            covered += shift
        return bool((dominating_sizes | multi_item_sums) & self.present)

    def _take(self, size: int) -> None:
        self.counts[size] -= 1
        if not self.counts[size]:
            self.present ^= 1 << size

    def _put_back(self, size: int) -> None:
        self.counts[size] += 1
        self.present |= 1 << size
