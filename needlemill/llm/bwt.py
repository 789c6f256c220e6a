"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array construction.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino ("Lightweight LCP construction for
next-generation sequencing datasets", 2012). Each round extends every string's current suffix by one
symbol. It scans the previous round's file once and writes the next one with the new suffixes merged
in. Suffixes are never compared directly.

Each row's symbol and LCP are packed into one integer, and two files alternate as input and output.
A round therefore opens two files and needs no other requests to a remote file system.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

BLOCK_SYMBOLS = 1 << 16
FILE_NAMES = ("even", "odd")
MARKER = 0


class SuffixOrder(NamedTuple):
    """The non-empty suffixes of a string collection, in lexicographic order.

    Attributes:
        starts: start offset of each suffix in the collection's buffer.
        common: LCP length with the previous suffix, not crossing string boundaries.
    """

    starts: np.ndarray
    common: np.ndarray


class _InsertionColumn(NamedTuple):
    """The suffixes inserted in one round, in ascending row order."""

    rows: np.ndarray
    starts: np.ndarray
    common_above: np.ndarray
    common_below: np.ndarray


class _Block(NamedTuple):
    """A block of BWT rows: each suffix's preceding symbol and its LCP with the previous row."""

    symbols: np.ndarray
    common: np.ndarray
    is_new: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    folder: FileSystem,
    block_symbols: int = BLOCK_SYMBOLS,
) -> SuffixOrder:
    """Sort the suffixes of one or more concatenated strings of small non-negative integers.

    The cost is the collection size times half the string length, so this works best on many short
    strings. Two temporary files are written to ``folder`` and deleted afterwards.
    """
    lengths = np.diff(offsets)
    longest = int(lengths.max())
    preceding = np.append(np.int32(MARKER), data + np.int32(1))
    counts = np.zeros(preceding.max() + 1, np.int32)
    store = _BlockStore(folder, len(counts), longest, block_symbols)
    column = _InsertionColumn(*np.empty((4, 0), np.int32))
    n_started = 0
    for position in range(longest, 0, -1):
        # Strings are left-aligned, so shorter ones enter in later rounds with their empty suffix.
        ends = offsets[1:][lengths == position]
        column = _with_empty_suffixes(column, ends, n_started)
        n_started = n_started + len(ends)
        symbols = preceding.take(column.starts)
        np.add.at(counts, symbols, np.int32(1))
        other_counts = counts.copy()
        other_counts[symbols] = 0
        matches = _filter_rows_by_symbol(
            other_counts == 0, store.insert(column, symbols)
        )
        column = _extend_suffixes(
            column, matches, np.cumsum(other_counts, dtype=np.int32)
        )

    column = _with_empty_suffixes(column, offsets[1:][lengths == 0], n_started)
    bwt = _concat_blocks(store.insert(column, np.full(len(lengths), MARKER)))
    starts = _suffix_starts(bwt.symbols, offsets)
    store.remove()
    return SuffixOrder(starts[len(lengths) :], bwt.common[len(lengths) :])


class _BlockStore:
    """File-backed storage for the partial BWT, using only sequential reads and writes."""

    def __init__(
        self, folder: FileSystem, n_symbols: int, longest: int, block_symbols: int
    ):
        self._folder = folder
        self._block_symbols = block_symbols
        self._common_type = np.min_scalar_type(longest)
        self._common_bits = longest.bit_length()
        self._record_type = np.min_scalar_type(n_symbols << self._common_bits)
        self._n_rounds = self._n_rows = 0

    def insert(self, column: _InsertionColumn, symbols: np.ndarray) -> Iterator[_Block]:
        """Merge a column with the previous round's file, yielding each block as it is written."""
        previous = FILE_NAMES[1 - self._n_rounds % 2]
        current = FILE_NAMES[self._n_rounds % 2]
        source = (
            self._folder.open_input_stream(previous)
            if self._n_rounds
            else pa.BufferReader(b"")
        )
        self._n_rounds, self._n_rows = self._n_rounds + 1, self._n_rows + len(symbols)
        bits, dtype = self._common_bits, self._record_type
        new_records = symbols.astype(dtype) << bits | column.common_above.astype(dtype)
        with source, self._folder.open_output_stream(current) as sink:
            for start in range(0, self._n_rows, self._block_symbols):
                size = min(self._block_symbols, self._n_rows - start)
                in_block = slice(*np.searchsorted(column.rows, [start, start + size]))
                predecessors = slice(
                    *np.searchsorted(column.rows, [start - 1, start + size - 1])
                )
                rows, next_rows = (
                    column.rows[in_block] - start,
                    column.rows[predecessors] + 1 - start,
                )
                records, is_new = np.zeros(size, dtype), np.zeros(size, bool)
                is_new[rows] = True
                content = source.read((size - len(rows)) * dtype.itemsize)
                records[np.flatnonzero(~is_new)] = np.frombuffer(content, dtype)
                next_lcp = column.common_below[predecessors].astype(dtype)
                records[next_rows] = records[next_rows] >> bits << bits | next_lcp
                records[rows] = new_records[in_block]
                sink.write(records)
                lcp = (records & (1 << bits) - 1).astype(self._common_type)
                yield _Block(records >> bits, lcp, is_new)

    def remove(self) -> None:
        """Delete the temporary files written so far."""
        for name in FILE_NAMES[: self._n_rounds]:
            self._folder.delete_file(name)


def _with_empty_suffixes(
    column: _InsertionColumn, ends: np.ndarray, n_existing: int
) -> _InsertionColumn:
    """Insert empty suffixes after the existing ones; ``column.rows`` must not yet count either."""
    rows = n_existing + np.concatenate([np.arange(len(ends)), len(ends) + column.rows])
    zeros = np.zeros(len(ends), np.uint8)
    above = np.append(zeros, column.common_above)
    below = np.append(zeros, column.common_below)
    return _InsertionColumn(rows, np.append(ends, column.starts), above, below)


def _filter_rows_by_symbol(symbol_mask: np.ndarray, blocks: Iterator[_Block]) -> _Block:
    """Filter rows by ``symbol_mask``, recomputing each LCP against the previous retained row."""
    filtered, carry_lcp = [], None
    for symbols, lcp, is_new in blocks:
        rows = np.flatnonzero(symbol_mask.take(symbols))
        sentinel = np.full(1, np.iinfo(lcp.dtype).max, lcp.dtype)
        min_lcp = np.minimum.reduceat(np.append(lcp, sentinel), np.append(0, rows + 1))
        min_lcp[0] = min(min_lcp[0], carry_lcp) if filtered else 0
        carry_lcp = min_lcp[-1]
        filtered.append(_Block(symbols[rows], min_lcp[:-1], is_new[rows]))
    return _concat_blocks(filtered)


def _extend_suffixes(
    column: _InsertionColumn, matches: _Block, symbol_offsets: np.ndarray
) -> _InsertionColumn:
    """Compute the rows and LCPs of the inserted suffixes after prepending their BWT symbols.

    An extended suffix is ranked by its symbol's rank among that symbol's occurrences in the BWT,
    all of which are in ``matches``. Its LCP with a neighbour is one more than the minimum LCP
    between the two occurrences.
    """
    order, symbols = _stable_sort(matches.symbols)
    is_new = matches.is_new.take(order)
    positions = np.flatnonzero(is_new)
    pairs = np.flatnonzero((symbols[:-1] == symbols[1:]) & (is_new[:-1] | is_new[1:]))
    lcp = np.zeros(len(order) + 1, matches.common.dtype)
    lcp[1:][pairs] = 1 + _range_minima(
        matches.common[1:], order[pairs], order[1:][pairs]
    )
    indices = np.cumsum(matches.is_new, dtype=np.int32).take(order[positions]) - 1
    rows = positions + symbol_offsets.take(symbols[positions])
    return _InsertionColumn(
        rows, column.starts.take(indices) - 1, lcp[positions], lcp[1:][positions]
    )


def _suffix_starts(bwt: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recover each row's suffix offset by traversing all strings backwards with the LF mapping."""
    lf_mapping = np.empty(len(bwt), np.int32)
    n_strings = len(offsets) - 1
    lf_mapping[_stable_sort(bwt)[0]] = np.arange(len(bwt), dtype=np.int32)
    positions = offsets[1:][np.argsort(-np.diff(offsets), kind="stable")].astype(
        np.int32
    )
    rows = np.arange(n_strings)
    starts = np.empty(len(bwt), np.int32)
    while len(rows):
        starts[rows] = positions
        rows = lf_mapping.take(rows)
        is_active = rows >= n_strings
        rows = rows[is_active]
        positions = positions[is_active] - 1
    return starts


def _concat_blocks(blocks: Iterable[_Block]) -> _Block:
    return _Block(*map(np.concatenate, zip(*blocks)))


def _stable_sort(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stable sort indices and sorted symbols; sorting packed keys is faster than argsort."""
    keys = np.empty((len(symbols), 2), "<i4")
    keys[:, 0], keys[:, 1] = np.arange(len(symbols), dtype=np.int32), symbols
    keys.view("<i8").ravel().sort()
    return keys[:, 0].astype(np.intp), keys[:, 1].copy()


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries with a sparse table. Ranges must be non-empty."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level, minima in enumerate(table[:-1]):
        half = 1 << level
        np.minimum(minima[:-half], minima[half:], out=table[level + 1, :-half])
    offsets = levels * np.intp(len(values))
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + ends - (1 << levels))
    )
