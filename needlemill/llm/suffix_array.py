"""Enhanced suffix arrays for integer strings: suffix array, inverse, LCP array and LCP intervals.

Longest common prefix (LCP) intervals correspond to suffix tree nodes, as in Abouelhoda, Kurtz and
Ohlebusch ("Replacing suffix trees with enhanced suffix arrays", 2004). Memory use is linear in the
string length.
"""

from typing import NamedTuple, Self

import numpy as np

from needlemill.functions.ragged import common_lengths, find_next_below, run_offsets


class LcpIntervals(NamedTuple):
    """Maximal suffix array ranges whose longest common prefix is exactly ``depths`` symbols long.

    An interval's children are the subranges whose suffixes also share the next symbol. Each field
    has one value per interval, and ends are exclusive.
    """

    depths: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    largest_child_starts: np.ndarray
    largest_child_ends: np.ndarray


class SuffixArray(NamedTuple):
    """A string's suffix array, together with its inverse and LCP array.

    Attributes:
        places: the suffix array: the start position of each suffix, in sorted order.
        rows: the inverse suffix array: the rank of the suffix starting at each position.
        common: the LCP array: each suffix's common prefix length with the previous sorted suffix.
    """

    places: np.ndarray
    rows: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> Self:
        """Build the suffix array of a string that ends with a unique sentinel symbol."""
        positions, ranks = _sort_by_doubling(symbols)
        return cls(positions, ranks, _compute_lcp(symbols, positions, ranks))

    def intervals(self) -> LcpIntervals:
        """Return all LCP intervals of positive depth.

        Each nonzero LCP entry starts a child of the interval bounded by the nearest smaller entries.
        """
        lcp = np.append(self.common, 0)
        splits = np.flatnonzero(lcp)
        ends = find_next_below(lcp, splits, lcp[splits])
        ends, splits = np.divmod(np.sort(ends * len(lcp) + splits), len(lcp))
        group_offsets = run_offsets(ends, lcp[splits])
        first_indices = group_offsets[:-1]
        last_indices = group_offsets[1:] - 1
        max_index = len(lcp) - 1
        depths = lcp[splits[first_indices]]
        starts = max_index - find_next_below(
            lcp[::-1], max_index - splits[first_indices], depths
        )

        child_ends = np.roll(splits, -1)
        child_ends[last_indices] = ends[last_indices]
        later_child_keys = np.maximum.reduceat(
            (child_ends - splits) * len(lcp) + splits, first_indices
        )
        largest_child_keys = np.maximum(
            (splits[first_indices] - starts) * len(lcp) + starts, later_child_keys
        )
        child_sizes, child_starts = np.divmod(largest_child_keys, len(lcp))
        return LcpIntervals(
            depths,
            starts,
            ends[first_indices],
            child_starts,
            child_starts + child_sizes,
        )


def _sort_by_doubling(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling. Each iteration sorts only the suffixes still tied."""
    positions = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    tied = positions.copy()
    keys = symbols
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        positions[tied] = positions[tied][order]
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[positions[tied]] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = (
            ranks[positions[tied]] * len(symbols)
            + ranks[positions[tied] + prefix_length]
        )
        prefix_length *= 2
    return positions, ranks


def _compute_lcp(
    symbols: np.ndarray, positions: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Compute the LCP array from the irreducible LCP values, which sum to ``O(n log n)``.

    Only adjacent sorted suffixes preceded by different symbols are compared. Any other suffix first
    differs from its predecessor at the same text position as the suffix starting one symbol earlier.
    """
    predecessors = positions[ranks - 1]
    irreducible = np.flatnonzero(
        (np.roll(symbols, 1) != symbols[predecessors - 1]) & (ranks > 0)
    )
    mismatch_positions = np.arange(len(symbols))
    mismatch_positions[irreducible] += common_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(mismatch_positions)[positions] - positions
