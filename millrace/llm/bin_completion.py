"""Bin packing for one shard of lengths using bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002)."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]


def complete_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack the lengths into bins. The packing is optimal unless the search exhausts ``max_steps``.

    The result is never worse than best-fit decreasing, which provides the initial incumbent.
    """
    return _BranchAndBoundSearch(lengths, capacity, max_steps).run()


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the bin with the least remaining capacity that fits it."""
    bins: list[list[int]] = []
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residuals: list[int] = []
    for length in sorted(lengths, reverse=True):
        if (idx := bisect_left(residuals, length)) < len(residuals):
            residual = residuals[idx]
            best_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        else:
            residual, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(length)
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(best_bin)
    return [*map(tuple, bins)]


def bin_count_lower_bound(length_counts: Counter[int], capacity: int) -> int:
    """Compute a lower bound on the number of bins from the total length plus unavoidable waste.

    Each item longer than half the capacity needs its own bin. Its residual capacity counts as waste
    to the extent that the items small enough to fit cannot fill it, even if they could be split.
    """
    waste = surplus = 0
    for residual in range((capacity + 1) // 2):
        surplus += residual * (
            length_counts[residual] - length_counts[capacity - residual]
        )
        waste = waste + max(-surplus, 0)
        surplus = max(surplus, 0)
    return -(
        -(sum(length * count for length, count in length_counts.items()) + waste)
        // capacity
    )


class _BranchAndBoundSearch:
    """Depth-first branch-and-bound search. Each level completes the bin holding the longest remaining item."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int) -> None:
        self.capacity = capacity
        self.steps_left = max_steps
        self.total = sum(lengths)
        self.stock = Counter(lengths)
        self.sizes = sorted(self.stock)
        self.path: list[Bin] = []
        self.waste = 0
        self.incumbent = best_fit_decreasing(lengths, capacity)

    def run(self) -> list[Bin]:
        lower_bound = bin_count_lower_bound(self.stock, self.capacity)
        stack, max_depth = [self._fillings()], 0
        while stack and len(self.incumbent) > lower_bound:
            if completion := next(stack[-1], None):
                self._take(completion)
                stack.append(self._fillings())
                continue
            if len(self.path) > max_depth or not self.sizes:
                max_depth = len(self.path)
                candidate = self.path + best_fit_decreasing(
                    self.stock.elements(), self.capacity
                )
                self.incumbent = min(self.incumbent, candidate, key=len)
            stack.pop()
            if self.path:
                self._put_back()
        return self.incumbent

    def _affordable(self, extra_waste: int) -> bool:
        """Consume a step and check that steps remain and adding ``extra_waste`` could still beat the incumbent."""
        self.steps_left -= 1
        return (
            self.steps_left > 0
            and self.total + self.waste + extra_waste
            <= (len(self.incumbent) - 1) * self.capacity
        )

    def _fillings(self) -> Iterator[Bin]:
        """Yield the undominated completions of the longest item's bin, ordered by waste, then item count."""
        if not self.sizes:
            return
        longest, shortest = self.sizes[-1], self.sizes[0]
        residual = self.capacity - longest
        for total in range(residual, shortest - 1, -1):
            for num_items in range(-(-total // longest), total // shortest + 1):
                if not self._affordable(residual - total):
                    return
                for others in self._sums(total, num_items, longest, longest):
                    if self._affordable(residual - total) and not self._dominated(
                        longest, others, residual - total
                    ):
                        yield longest, *others
        if self._affordable(residual) and not self._dominated(longest, (), residual):
            yield (longest,)

    def _sums(
        self, total: int, num_items: int, max_size: int, longest: int
    ) -> Iterator[Bin]:
        """Yield combinations of ``num_items`` items that sum to ``total``, reserving one copy of ``longest``.

        The most balanced combinations come first because they preserve the short items that later
        bins need for an exact fit.
        """
        start = bisect_left(self.sizes, -(-total // num_items))
        stop = bisect_right(
            self.sizes, min(max_size, total - (num_items - 1) * self.sizes[0])
        )
        for idx in range(start, stop):
            size = self.sizes[idx]
            for copies in range(
                min(num_items, total // size, self.stock[size] - (size == longest)),
                0,
                -1,
            ):
                self.steps_left -= 1
                if self.steps_left <= 0:
                    return
                if copies < num_items:
                    for rest in self._sums(
                        total - copies * size, num_items - copies, size - 1, longest
                    ):
                        yield (size,) * copies + rest
                elif copies * size == total:
                    yield (size,) * copies

    def _dominated(self, longest: int, others: Bin, waste: int) -> bool:
        """Check whether an excluded item could be added, or could replace items of no greater total length.

        If so, the resulting completion dominates this one: anything that can be packed after this
        completion can also be packed after that one.
        """
        subset_sums = multi_item_sums = 0
        for size in others:
            multi_item_sums |= subset_sums << size
            subset_sums |= multi_item_sums | 1 << size
        size_ranges = [(1, waste), *((size + 1, size + waste) for size in set(others))]
        while multi_item_sums:
            combined_size = multi_item_sums.bit_length() - 1
            size_ranges.append((combined_size, combined_size + waste))
            multi_item_sums ^= 1 << combined_size
        self.steps_left -= len(size_ranges)
        used_counts = Counter((longest, *others))
        return any(
            self.stock[self.sizes[idx]] > used_counts[self.sizes[idx]]
            for low, high in size_ranges
            for idx in range(
                bisect_left(self.sizes, low), bisect_right(self.sizes, high)
            )
        )

    def _take(self, completion: Bin) -> None:
        self.path.append(completion)
        self.waste += self.capacity - sum(completion)
        for size in completion:
            self.stock[size] -= 1
            if not self.stock[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def _put_back(self) -> None:
        completion = self.path.pop()
        self.waste -= self.capacity - sum(completion)
        for size in completion:
            if not self.stock[size]:
                insort(self.sizes, size)
            self.stock[size] += 1
