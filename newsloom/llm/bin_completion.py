"""Bin packing by bin completion (Korf, 2002), for the bounded group of items assigned to one task.

Best-fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at a time: it takes the
largest remaining item and branches over the undominated completions of its bin, fullest first. A branch is pruned once
its waste, plus a lower bound on the waste of the remaining items, rules out using fewer bins than the incumbent. When
the search budget runs out, the deepest branch is completed by best fit and replaces the incumbent if it is better.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]

# Number of bins along a branch between checks of the lower bound on remaining waste.
BOUND_INTERVAL = 16


def pack(sizes: Sequence[int], capacity: int, effort: int) -> list[Bin]:
    """Pack all item sizes into bins. The bin count is optimal if the search finishes within ``effort`` steps."""
    incumbent = best_fit(sizes, capacity)
    remaining = _RemainingItems(sizes, capacity, effort)
    total_size = sum(sizes)
    min_bins = -(-(total_size + remaining.unavoidable_waste()) // capacity)
    branch: list[Bin] = []
    deepest_branch: list[Bin] = []
    stack: list[Iterator[Bin]] = []
    waste = 0

    while len(incumbent) > min_bins:
        slack = (len(incumbent) - 1) * capacity - total_size - waste
        if len(stack) == len(branch):
            if not remaining.sizes and slack >= 0:
                incumbent = list(branch)
            should_expand = remaining.sizes and (
                len(branch) % BOUND_INTERVAL or remaining.unavoidable_waste() <= slack
            )
            stack.append(remaining.completions(slack) if should_expand else iter(()))
        candidate = next(stack[-1], None)
        if candidate and capacity - sum(candidate) <= slack:
            branch.append(candidate)
            remaining.take(candidate)
            waste += capacity - sum(candidate)
            continue
        deepest_branch = (
            list(branch) if len(branch) > len(deepest_branch) else deepest_branch
        )
        if not branch or remaining.effort <= 0:
            break
        stack.pop()
        remaining.put_back(branch[-1])
        waste -= capacity - sum(branch.pop())

    if len(incumbent) == min_bins:
        return incumbent
    unpacked = Counter(sizes) - Counter(
        size for bin_items in deepest_branch for size in bin_items
    )
    return min(
        incumbent, deepest_branch + best_fit(unpacked.elements(), capacity), key=len
    )


def best_fit(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack by best-fit decreasing: place each item, largest first, in the fullest bin that can hold it."""
    residuals: list[int] = []
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        index = bisect_left(residuals, size)
        residual = residuals.pop(index) if index < len(residuals) else capacity
        bin_items = bins_by_residual[residual].pop() if residual < capacity else ()
        bins_by_residual[residual - size].append((*bin_items, size))
        insort(residuals, residual - size)
    return [bin_items for bins in bins_by_residual.values() for bin_items in bins]


class _RemainingItems:
    """Multiset of unpacked items, counted by size so that equal-sized items are interchangeable."""

    def __init__(self, sizes: Sequence[int], capacity: int, effort: int):
        self.capacity, self.effort = capacity, effort
        self.counts: list[int] = np.bincount(
            np.array(sizes, np.int64), minlength=capacity + 1
        ).tolist()
        self.sizes = sorted(set(sizes))

    def take(self, items: Bin) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, items: Bin) -> None:
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += 1

    def unavoidable_waste(self) -> int:
        """Return a lower bound on the wasted capacity.

        Items larger than half a bin cannot share one, and each gap they leave only fits items up to that gap's size.
        """
        counts = np.array(self.counts)
        gaps = np.arange((self.capacity + 1) // 2)
        return int(
            np.cumsum(gaps * (counts[self.capacity - gaps] - counts[gaps])).max()
        )

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest item, ordered by waste and then item count.

        The remaining items must be restored to their state at the first yield before the generator is resumed.
        """
        largest = self.sizes[-1]
        residual = self.capacity - largest
        for waste in range(min(max_waste, residual) + 1):
            for n_items in range((residual - waste) // self.sizes[0] + 1):
                self.effort -= 1
                if self.effort <= 0:
                    return
                for bin_items in self._extensions(
                    (largest,), residual - waste, n_items
                ):
                    if not self._is_dominated(bin_items, waste):
                        yield bin_items

    def _extensions(self, prefix: Bin, target_sum: int, n_items: int) -> Iterator[Bin]:
        """Yield each extension of ``prefix`` by ``n_items`` items summing to ``target_sum``, largest sizes first."""
        stack = [iter([(prefix, target_sum)])]
        while stack and self.effort > 0:
            self.effort -= 1
            bin_items, remaining_sum = next(stack[-1], (None, 0))
            items_left = n_items + 1 - len(stack)
            if bin_items is None:
                stack.pop()
            elif items_left > 1:
                stack.append(self._with_next_item(bin_items, remaining_sum, items_left))
            elif items_left == 0 == remaining_sum:
                yield bin_items
            elif (
                items_left == 1
                and remaining_sum <= bin_items[-1]
                and self._has_beside(remaining_sum, bin_items)
            ):
                yield *bin_items, remaining_sum

    def _with_next_item(
        self, bin_items: Bin, remaining_sum: int, items_left: int
    ) -> Iterator[tuple[Bin, int]]:
        min_size = -(-remaining_sum // items_left)
        max_size = min(bin_items[-1], remaining_sum - (items_left - 1) * self.sizes[0])
        for index in reversed(
            range(bisect_left(self.sizes, min_size), bisect_right(self.sizes, max_size))
        ):
            size = self.sizes[index]
            if self._has_beside(size, bin_items):
                yield (*bin_items, size), remaining_sum - size

    def _is_dominated(self, bin_items: Bin, waste: int) -> bool:
        """Return whether an excluded item can be added, or replace a smaller item or several of no greater total size."""
        subset_sums: set[int] = set()
        dominating_ranges = {(1, waste)}
        for size in bin_items[1:]:
            new_sums = {subset_sum + size for subset_sum in subset_sums}
            dominating_ranges |= {
                (size + 1, size + waste),
                *((total, total + waste) for total in new_sums),
            }
            subset_sums |= {size, *new_sums}
        self.effort -= len(dominating_ranges)
        return any(
            self._has_beside(self.sizes[index], bin_items)
            for min_size, max_size in dominating_ranges
            for index in range(
                bisect_left(self.sizes, min_size), bisect_right(self.sizes, max_size)
            )
        )

    def _has_beside(self, size: int, bin_items: Bin) -> bool:
        return self.counts[size] > bin_items.count(size)
