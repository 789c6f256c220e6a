"""NumPy helpers for ragged arrays in Arrow's layout: flat values plus offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

COMPARISONS_PER_STEP = 1 << 20


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the ``n + 1`` offsets of segments with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_segment_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = offsets_from_lengths(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the ``n + 1`` offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def bounded_slices(weights: np.ndarray, max_weight: int) -> list[slice]:
    """Split rows into slices whose weight, excluding the last row, is below ``max_weight``."""
    boundaries = run_offsets(offsets_from_lengths(weights)[:-1] // max_weight).tolist()
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ascending, non-negative keys, or -1 if it is missing."""
    indices = np.searchsorted(keys, targets)
    if len(keys) == 0:
        return indices - 1
    return np.where(keys.take(indices, mode="clip") == targets, indices, -1)


def flat_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and their row indices. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), lengths)


def list_array(
    values: pa.Array | np.ndarray, rows: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Build a list array from values and their row indices; the inverse of :func:`flat_lists`."""
    offsets = np.searchsorted(rows, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def row_keys(lists: pa.ListArray) -> np.ndarray:
    """Flatten lists of 32-bit integers to 64-bit keys with the row index in the upper 32 bits."""
    values, rows = flat_lists(lists)
    return rows << 32 | values.to_numpy().view(np.uint32)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of non-null strings, and their ``n + 1`` offsets."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_py()
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return points, offsets_from_lengths(pc.utf8_length(texts).to_numpy())


def common_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int | None = None
) -> np.ndarray:
    """Return the longest common prefix length, up to ``limit``, per pair of distinct positions.

    The last symbol must be a unique sentinel. All pairs are compared together in windows that
    double in size, so the work is proportional to the sum of the returned lengths.
    """
    limit = len(symbols) if limit is None else limit
    lengths, active = np.zeros(len(left), np.int64), np.flatnonzero(
        symbols[left] == symbols[right]
    )
    offset = 1
    while len(active) and offset < limit:
        width = min(offset, limit - offset, max(COMPARISONS_PER_STEP // len(active), 1))
        steps = np.arange(offset, offset + width)
        lhs, rhs = (
            symbols.take(pos[active, None] + steps, mode="clip")
            for pos in (left, right)
        )
        mismatches = lhs != rhs
        has_mismatch = mismatches.any(axis=1)
        lengths[active[has_mismatch]] = offset + mismatches[has_mismatch].argmax(axis=1)
        active, offset = active[~has_mismatch], offset + width
    lengths[active] = limit
    return lengths


def find_next_below(
    values: np.ndarray, positions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """For each position, return the next one with a value below its positive bound, or the end.

    Uses an array-backed segment tree of minima. Each search skips progressively larger ranges,
    then descends into the first one that contains such a value.
    """
    size = 1 << len(values).bit_length()
    minima = np.zeros(2 * size, np.int32)
    minima[size : size + len(values)] = values
    for level_start in (size >> shift for shift in range(1, size.bit_length())):
        children = minima[2 * level_start : 4 * level_start]
        minima[level_start : 2 * level_start] = np.minimum(
            children[::2], children[1::2]
        )

    nodes = size + positions + 1
    active = np.flatnonzero(minima[nodes] >= bounds)
    while len(active):
        nodes[active] = (nodes[active] + 1) >> (nodes[active] & 1)
        active = active[minima[nodes[active]] >= bounds[active]]
    active = np.flatnonzero(nodes < size)
    while len(active):
        nodes[active] = 2 * nodes[active] + (
            minima[2 * nodes[active]] >= bounds[active]
        )
        active = active[nodes[active] < size]
    return nodes - size
