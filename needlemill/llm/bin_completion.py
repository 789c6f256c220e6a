"""Bin packing by bin completion (Korf, "An improved algorithm for optimal bin packing", 2003).

The branch-and-bound search fills one bin at a time, starting each with the largest remaining item
and branching on its undominated completions. A branch is pruned once it has wasted too much
capacity to beat the incumbent. Incumbents come from best-fit decreasing, applied first to all
items and then to the remaining items at intermediate nodes.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, partial

BinContents = tuple[int, ...]


class _RemainingItems:
    """A multiset of the items not yet packed. ``sizes`` is a bitset of their distinct sizes."""

    def __init__(self, items: Iterable[int]):
        self.counts = Counter()
        self.sizes = 0
        self.total = 0
        self.change(items, +1)

    def change(self, items: Iterable[int], sign: int) -> None:
        for size in items:
            self.counts[size] += sign
            self.total += sign * size
            self.sizes = (
                self.sizes | 1 << size if self.counts[size] else self.sizes ^ 1 << size
            )

    def sizes_between(self, min_size: int, max_size: int) -> Iterator[int]:
        while (bits := self.sizes >> min_size) and (
            size := min_size + _lowest_bit(bits)
        ) <= max_size:
            yield size
            min_size = size + 1


def best_fit_decreasing(items: Iterable[int], capacity: int) -> list[BinContents]:
    """Pack items in descending size order, placing each in the fullest bin that fits it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_bitset = 0
    for size in sorted(items, reverse=True):
        if feasible_bits := residual_bitset >> size:
            residual = size + _lowest_bit(feasible_bits)
            contents = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bitset ^= 1 << residual
        else:
            residual, contents = capacity, []
            bins.append(contents)
        contents.append(size)
        bins_by_residual[residual - size].append(contents)
        residual_bitset |= 1 << residual - size
    return [tuple(contents) for contents in bins]


def bin_count_lower_bound(items: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total item size plus unavoidable waste.

    Waste is the residual capacity of bins holding large items that no other item can fill.
    """
    sorted_sizes = sorted(items)
    waste = carryover = n_fitting = 0
    for residual in (
        capacity - size for size in reversed(sorted_sizes) if 2 * size > capacity
    ):
        while sorted_sizes[n_fitting] <= residual:
            carryover = carryover + sorted_sizes[n_fitting]
            n_fitting = n_fitting + 1
        waste = waste + max(residual - carryover, 0)
        carryover = max(carryover - residual, 0)
    return -(-(sum(sorted_sizes) + waste) // capacity)


def pack_bins(items: list[int], capacity: int, max_steps: int) -> list[BinContents]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within ``max_steps``.

    The result is optimal unless the step limit is hit, and never worse than best-fit decreasing.
    """
    return _BinCompletionSearch(items, capacity, max_steps).run()


class _BinCompletionSearch:
    def __init__(self, items: list[int], capacity: int, max_steps: int):
        self._stock = _RemainingItems(items)
        self._capacity = capacity
        self._steps_left = max_steps
        self._best = best_fit_decreasing(items, capacity)
        self._least = bin_count_lower_bound(items, capacity)
        self._path: list[BinContents] = []

    def run(self) -> list[BinContents]:
        branches = [self._fillings()]
        last_best_fit_total = self._stock.total
        while branches and len(self._best) > self._least and self._steps_left > 0:
            if len(self._path) == len(branches):
                self._stock.change(self._path.pop(), +1)
            completion = next(branches[-1], None)
            if completion is None:
                branches.pop()
            else:
                self._stock.change(completion, -1)
                self._path.append(completion)
                branches.append(self._fillings())
            # Run best fit at the deepest dead end so far, and whenever the remaining size halves.
            if self._stock.total < (
                last_best_fit_total if completion is None else last_best_fit_total / 2
            ):
                last_best_fit_total = self._stock.total
                self._try_best_fit()
            elif self._stock.total == 0:
                self._try_best_fit()
        return self._best

    def _try_best_fit(self) -> None:
        items = list(self._stock.counts.elements())
        self._steps_left -= len(items)
        solution = self._path + best_fit_decreasing(items, self._capacity)
        self._best = min(self._best, solution, key=len)

    def _allowed_waste(self) -> int:
        """Return how much capacity the remaining bins can waste and still beat the incumbent."""
        return (
            len(self._best) - 1 - len(self._path)
        ) * self._capacity - self._stock.total

    def _fillings(self) -> Iterator[BinContents]:
        """Lazily yield the undominated completions of the bin holding the largest remaining item.

        Completions are ordered by increasing waste. Ties favor fewer, larger items, which saves
        small items for the last bins.
        """
        if self._stock.total == 0:
            return
        largest = self._stock.sizes.bit_length() - 1
        smallest = _lowest_bit(self._stock.sizes)
        residual = self._capacity - largest
        get_subset_sums = cache(partial(self._reachable_sums, residual, largest))
        for waste, target_sum in enumerate(range(residual, -1, -1)):
            for n_items in range(-(-target_sum // largest), target_sum // smallest + 1):
                if waste > self._allowed_waste() or self._steps_left <= 0:
                    return
                # Finding an exact fit of one or two items is faster than computing all subset sums.
                if (waste or n_items > 2) and not get_subset_sums() >> target_sum & 1:
                    break
                for completion in self._completions(
                    (largest,), largest, target_sum, n_items
                ):
                    if waste > self._allowed_waste():
                        return
                    if not self._is_dominated(completion, waste):
                        yield completion

    def _completions(
        self, partial_bin: BinContents, max_size: int, target_sum: int, n_items: int
    ) -> Iterator[BinContents]:
        """Yield every way to add ``n_items`` sizes up to ``max_size`` summing to ``target_sum``."""
        if n_items == 0:
            yield partial_bin
            return
        smallest = _lowest_bit(self._stock.sizes)
        max_size = min(max_size, target_sum - (n_items - 1) * smallest)
        for size in self._stock.sizes_between(-(-target_sum // n_items), max_size):
            n_available = self._stock.counts[size] - (size == partial_bin[0])
            n_needed = max(target_sum - n_items * (size - 1), 1)
            self._steps_left -= 1
            for n in range(
                min(n_available, n_items, target_sum // size), n_needed - 1, -1
            ):
                if self._steps_left <= 0:
                    return
                self._steps_left -= 1
                extended_bin = partial_bin + (size,) * n
                yield from self._completions(
                    extended_bin, size - 1, target_sum - n * size, n_items - n
                )

    def _reachable_sums(self, residual: int, largest: int) -> int:
        """Return a bitset of the subset sums up to ``residual``, excluding the largest item."""
        sums, mask = 1, (2 << residual) - 1
        for size in self._stock.sizes_between(1, residual):
            for _ in range(
                min(self._stock.counts[size] - (size == largest), residual // size)
            ):
                sums |= sums << size & mask
            self._steps_left -= 1
            if sums >> size == mask >> size:
                break
        return sums

    def _is_dominated(self, completion: BinContents, waste: int) -> bool:
        """Return whether one excluded item can replace added items totaling at most its size."""
        excluded_sizes = self._stock.sizes
        for size, n in Counter(completion).items():
            excluded_sizes ^= (self._stock.counts[size] == n) << size
        single_item_sums = multi_item_sums = 0
        for size in completion[1:]:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        replacement_sizes = multi_item_sums
        for gain in range(1, waste + 1):
            replacement_sizes |= (1 | single_item_sums | multi_item_sums) << gain
        return bool(replacement_sizes & excluded_sizes)


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
