"""Binary search over sorted patterns, for lists whose automaton would not fit in worker memory.

Every pattern that matches at a position is a prefix of the last pattern that sorts at or before the
text suffix starting there. The longest matching pattern prefix is shared with that pattern or its
successor. Suffixes are compared on their first 16 bytes, and the width doubles for those that
match in full.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from needlemill.functions.ragged import bounded_slices, offsets_from_lengths, ranges

FIRST_WIDTH = 16
TEXT_BYTES_PER_STEP = 1 << 17
WINDOW_BYTES_PER_STEP = 1 << 22
SLOTS_PER_START = 16
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class _PrefixLevel(NamedTuple):
    """The distinct fixed-width prefixes of patterns longer than the previous level's width.

    ``ids`` holds the index of the shortest pattern with each prefix, and ``parents`` holds the row
    of its longest proper prefix on this level, or -1.
    """

    keys: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    parents: np.ndarray


class SortedPatterns:
    """A sorted index of one or more distinct, non-empty patterns, identified by array position."""

    def __init__(self, patterns: pa.Array):
        self.patterns, self._levels = patterns, []
        self.lengths = pc.utf8_length(patterns).to_numpy()
        data, offsets = _encode_null_terminated(patterns)
        sizes = (np.diff(offsets) - 1).astype(np.int32)
        width = FIRST_WIDTH
        self._reach = max(width, 2 * int(sizes.max()))
        data = np.pad(data, (0, self._reach))
        ids = pc.sort_indices(patterns).to_numpy().astype(np.int32)
        while len(ids):
            keys = sliding_window_view(data, width)[offsets[ids]]
            self._levels.append(_level(keys, ids, sizes[ids]))
            ids, width = ids[sizes[ids] > width], 2 * width

        prefixes = self._levels[0].keys.view(np.uint64)
        n_bits = (SLOTS_PER_START * len(prefixes) // 2).bit_length()
        self._masks = (
            (255 * (np.arange(FIRST_WIDTH) < sizes.min())).astype("u1").view(np.uint64)
        )
        self._shift = 64 - n_bits
        self._may_start = np.zeros(1 << n_bits, bool)
        self._may_start[self._slots(*prefixes.T)] = True

    def occurrences(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield ``(slice of the texts, rows within it, start positions, pattern indices)``."""
        for chunk, data, offsets in self._steps(texts):
            words = np.ndarray(offsets[-1] + 8, np.uint64, data, strides=1)
            candidates = np.flatnonzero(
                self._may_start[self._slots(words[:-8], words[8:])]
            )
            matches = [(candidates[:0], self._levels[0].ids[:0])]
            for level, starts, rows, lcp, _ in self._bisected(data, candidates):
                while len(active := np.flatnonzero(rows >= 0)):
                    starts = starts[active]
                    rows = rows[active]
                    lcp = lcp[active]
                    full_matches = np.flatnonzero(level.sizes[rows] <= lcp)
                    matches.append(
                        (starts[full_matches], level.ids[rows[full_matches]])
                    )
                    rows = level.parents[rows]
            starts, ids = map(np.concatenate, zip(*matches))
            text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            symbol_idx = _byte_to_symbol_indices(data)[: len(text_idx)]
            yield chunk, text_idx[starts], (symbol_idx - symbol_idx[offsets[text_idx]])[
                starts
            ], ids

    def depths(self, texts: pa.Array) -> np.ndarray:
        """Return the length of the longest pattern prefix ending at each symbol of the texts."""
        chunk_depths = [np.zeros(0, np.int32)]
        for _, data, _ in self._steps(texts):
            symbol_idx = _byte_to_symbol_indices(data)
            symbol_starts = np.flatnonzero(
                (np.diff(symbol_idx, prepend=-1) > 0) & (data > 0)
            )
            ends = np.arange(symbol_idx[-1] + 1)
            for level, starts, rows, lcp, windows in self._bisected(
                data, symbol_starts
            ):
                lcp = np.maximum(lcp, _common_prefix_bytes(level, rows + 1, windows))
                np.maximum.at(ends, symbol_idx[starts], symbol_idx[starts + lcp])
            positions = symbol_idx[symbol_starts]
            earliest = np.searchsorted(np.maximum.accumulate(ends), positions, "right")
            chunk_depths.append(
                (positions + 1 - np.minimum(earliest, positions + 1)).astype(np.int32)
            )
        return np.concatenate(chunk_depths)

    def _steps(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        texts = texts.fill_null("")
        for chunk in bounded_slices(
            pc.binary_length(texts).to_numpy(), TEXT_BYTES_PER_STEP
        ):
            data, offsets = _encode_null_terminated(texts[chunk])
            yield chunk, np.pad(data, (0, self._reach)), offsets

    def _slots(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Hash two 64-bit words, masked to the byte length of the shortest pattern."""
        mixed = (one & self._masks[0]) * MIXERS[0]
        return (mixed ^ (mixed >> 32) ^ (other & self._masks[1])) * MIXERS[
            1
        ] >> self._shift

    def _bisected(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        """Binary search each level, yielding ``(level, starts, rows, lcp, windows)``.

        ``rows`` indexes the last key at or before each window, and ``lcp`` is the length in bytes
        of their longest common prefix.
        """
        # Searching in nearly ascending order improves CPU cache locality.
        sort_keys = np.ndarray(len(data) - 7, ">u8", data, strides=1)[starts]
        starts = starts[np.argsort(sort_keys.astype(np.uint64))]
        for level in self._levels:
            width = level.keys.shape[1]
            next_starts = [starts[:0]]
            chunk_size = max(WINDOW_BYTES_PER_STEP // width, 1)
            for offset in range(0, len(starts), chunk_size):
                chunk = starts[offset : offset + chunk_size]
                windows = sliding_window_view(data, width)[chunk]
                rows = (
                    np.searchsorted(
                        _as_byte_strings(level.keys), _as_byte_strings(windows), "right"
                    )
                    - 1
                )
                lcp = _common_prefix_bytes(level, rows, windows)
                yield level, chunk, rows, lcp, windows
                next_starts.append(chunk[lcp == width])
            starts = np.concatenate(next_starts)


def _encode_null_terminated(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return UTF-8 bytes incremented by one, with each text null-terminated, and text offsets."""
    single_list = pa.LargeListArray.from_arrays(
        [0, len(texts)], texts.cast(pa.large_binary())
    )
    joined = pc.binary_join(single_list, pa.scalar(b"", pa.large_binary()))[
        0
    ].as_buffer()
    offsets = offsets_from_lengths(pc.binary_length(texts).to_numpy())
    data = np.insert(np.frombuffer(joined, np.uint8) + 1, offsets[1:], 0)
    return data, offsets + np.arange(len(offsets))


def _byte_to_symbol_indices(data: np.ndarray) -> np.ndarray:
    """Map each encoded byte to its symbol index; a null terminator counts as one symbol."""
    return np.cumsum((data - 1) & 0xC0 != 0x80) - 1


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"S{rows.shape[1]}")[:, 0]


def _level(keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> _PrefixLevel:
    width = keys.shape[1]
    keys *= np.arange(width) < sizes[:, None]
    is_new = np.append(True, _as_byte_strings(keys)[1:] != _as_byte_strings(keys)[:-1])
    keys = keys[is_new]
    ids = ids[is_new]
    sizes = sizes[is_new]
    parents = np.full(len(keys), -1, np.int32)
    prefixes = np.flatnonzero((keys[1:] != keys[:-1]).argmax(axis=1) == sizes[:-1])
    for size in np.unique(sizes[prefixes]):
        rows = prefixes[sizes[prefixes] == size]
        max_keys = keys[rows]
        max_keys[:, size:] = 255
        n_longer = (
            np.searchsorted(_as_byte_strings(keys), _as_byte_strings(max_keys))
            - rows
            - 1
        )
        parents[ranges(rows + 1, n_longer)] = np.repeat(rows, n_longer)
    return _PrefixLevel(keys, ids, sizes, parents)


def _common_prefix_bytes(
    level: _PrefixLevel, rows: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    mismatches = level.keys.take(rows, axis=0, mode="clip") != windows
    first_mismatch = mismatches.argmax(axis=1)
    lcp = np.where(
        (first_mismatch > 0) | mismatches[:, 0], first_mismatch, windows.shape[1]
    )
    return np.minimum(lcp, level.sizes.take(rows, mode="clip"))
