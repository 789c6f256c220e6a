"""NumPy helpers for texts stored contiguously in a single Arrow buffer."""

import numpy as np
import pyarrow as pa

from needlemill.functions.ragged import offsets_from_lengths, ranges

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
TAIL_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and ``n + 1`` offsets of a string or binary array. Nulls count as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and offsets; the inverse of :func:`text_bytes`.

    Offsets are in bytes, regardless of the dtype of ``data``.
    """
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans of a buffer that belong to the same text."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_ids = text_ids[order]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (text_ids[1:] != text_ids[:-1])
    return (
        starts[is_boundary[:-1]],
        max_ends[is_boundary[1:]],
        text_ids[is_boundary[:-1]],
    )


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each sliding window in ``log2(window_size)`` passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of true ``mask`` values, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian 64-bit word at each byte offset up to ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]`` from only its bytes and the seed."""
    lengths = ends - starts
    n_words = np.maximum((lengths + 7) >> 3, 1)
    word_offsets = offsets_from_lengths(n_words)
    word_positions = ranges(0, n_words)
    words = sliding_uint64(data)[np.repeat(starts, n_words) + 8 * word_positions]
    words[word_offsets[1:] - 1] &= TAIL_MASKS[lengths - 8 * (n_words - 1)]
    words += (word_positions + (1 + (seed << 32))).view(np.uint64) * GOLDEN_GAMMA
    return mix64(
        np.add.reduceat(mix64(words), word_offsets[:-1]) + lengths.astype(np.uint64)
    )


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each ``hashes[start:end]`` from polynomial prefix sums."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=prefix_sums[1:]
    )
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * np.cumprod(np.full(len(prefix_sums), inverse))[starts]
    )
