"""Vectorized computation of failure links, outputs and transitions over sorted Arrow batches.

When states are sorted by reversed text, each is followed by all states that have it as a suffix.
These rows form its *range*, and ranges are nested. A state's failure link is therefore given by the
innermost enclosing range, its outputs by the accepting ranges that contain it, and its transition
on a symbol by the innermost range whose state has an edge for that symbol.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from needlemill.functions.ragged import (
    code_points,
    common_lengths,
    find_next_below,
    list_array,
    ranges,
)

LINK_SCHEMA = pa.schema(
    {
        "fail_state": pa.string(),
        "output_sizes": pa.list_(pa.int32()),
        "move_symbols": pa.string(),
        "move_depths": pa.list_(pa.int32()),
    }
)
NUMBERED_LINK_SCHEMA = pa.schema(
    {
        "fail_id": pa.int64(),
        "output_id": pa.int64(),
        "move_symbols": pa.string(),
        "move_ids": pa.list_(pa.int64()),
    }
)


def follow_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the ``LINK_SCHEMA`` columns to sorted ``(state, accepting, children)`` batches.

    Each pattern list must start with its root state.
    """

    def compute_columns(
        batch: pa.RecordBatch, lengths: np.ndarray, ends: np.ndarray
    ) -> tuple:
        depths = np.repeat(lengths + 1, pc.utf8_length(batch["children"]).to_numpy())
        links = batch["state"].take(_compute_suffix_links(ends))
        return (
            links,
            _compute_output_lengths(batch, lengths, ends),
            *_compute_transitions(batch, ends, depths),
        )

    return _follow(batches, LINK_SCHEMA, compute_columns)


def follow_numbered_suffixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append the ``NUMBERED_LINK_SCHEMA`` columns to sorted batches of numbered states.

    Takes the same input as :func:`follow_suffixes`, plus ``state_id`` and ``child_ids`` columns.
    """

    def compute_columns(
        batch: pa.RecordBatch, lengths: np.ndarray, ends: np.ndarray
    ) -> tuple:
        links = _compute_suffix_links(ends), _compute_suffix_links(
            ends, np.asarray(batch["accepting"])
        )
        transitions = _compute_transitions(
            batch, ends, batch["child_ids"].flatten().to_numpy()
        )
        return *map(batch["state_id"].take, links), *transitions

    return _follow(batches, NUMBERED_LINK_SCHEMA, compute_columns)


def _follow(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    compute_columns: Callable[..., tuple],
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        lengths, ends = _compute_state_ranges(combined["state"])
        carryover = [combined.filter(ends == len(combined))]
        for field, values in zip(schema, compute_columns(combined, lengths, ends)):
            batch = batch.append_column(field, values[len(combined) - len(batch) :])
        yield batch


def _compute_state_ranges(states: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each state's length and the exclusive end index of its range."""
    char_codes, offsets = code_points(states)
    lengths = np.diff(offsets).astype(np.int32)
    row_indices = np.arange(len(states))
    reversed_codes = np.insert(
        char_codes.view(np.int32), offsets[:-1], -1 - row_indices
    )[::-1].copy()
    reversed_starts = len(reversed_codes) - 1 - (offsets[1:] + row_indices)
    common_suffix_lengths = np.append(
        0, common_lengths(reversed_codes, reversed_starts[:-1], reversed_starts[1:])
    )
    return lengths, find_next_below(
        np.where(lengths, common_suffix_lengths + 1, 0), row_indices, lengths + 1
    )


def _compute_suffix_links(
    ends: np.ndarray, is_eligible: np.ndarray | bool = True
) -> pa.Array:
    """Return the row index of each state's longest eligible proper suffix, or null if none."""
    row_indices = np.arange(len(ends))
    suffixes = np.flatnonzero((ends > row_indices + 1) & is_eligible)
    links = np.append(suffixes, -1)[
        _find_innermost_ranges(suffixes + 1, ends[suffixes], row_indices)
    ]
    return pa.array(links, mask=links < 0)


def _compute_output_lengths(
    batch: pa.RecordBatch, lengths: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the lengths of each state's accepting suffixes in descending order."""
    accepting = np.flatnonzero(batch["accepting"])[::-1]
    range_sizes = ends[accepting] - accepting
    row_indices = ranges(accepting, range_sizes)
    order = np.argsort(row_indices, kind="stable")
    return list_array(
        np.repeat(lengths[accepting], range_sizes)[order],
        row_indices[order],
        len(batch),
    )


def _compute_transitions(
    batch: pa.RecordBatch, ends: np.ndarray, targets: np.ndarray
) -> tuple[pa.Array, ...]:
    """Return the symbols and targets of each state's transitions to non-root states.

    Row indices are offset per symbol, so edge ranges nest only within those of the same symbol.
    """
    char_codes, offsets = code_points(batch["children"])
    alphabet, symbol_ids = np.unique(char_codes, return_inverse=True)
    starts = symbol_ids * len(batch) + np.repeat(
        np.arange(len(batch)), np.diff(offsets)
    )
    starts, targets = np.sort(starts), targets[np.argsort(starts)]
    sources = starts % len(batch)
    stops = starts - sources + ends[sources]
    is_outermost = starts >= np.maximum.accumulate(np.append(0, stops))[:-1]
    covered_positions = ranges(starts[is_outermost], (stops - starts)[is_outermost])
    resolved_targets = targets[_find_innermost_ranges(starts, stops, covered_positions)]

    symbol_ids, row_indices = np.divmod(covered_positions, len(batch))
    order = np.argsort(row_indices, kind="stable")
    symbols = pa.array(map(chr, alphabet), pa.string()).take(symbol_ids[order])
    symbols, resolved_targets = (
        list_array(values, row_indices[order], len(batch))
        for values in (symbols, resolved_targets[order])
    )
    return pc.binary_join(symbols, ""), resolved_targets


def _find_innermost_ranges(
    starts: np.ndarray, ends: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the index of the innermost range containing each position, or -1 if there is none.

    Ranges must be properly nested and sorted by start. The innermost one is the last range at the
    position's nesting depth that starts at or before it.
    """
    ends, ranks = np.sort(ends), np.arange(1, len(starts) + 1)

    def compute_depth_keys(n_started: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return (n_started - np.searchsorted(ends, indices, "right")) * (
            len(starts) + 1
        ) + n_started

    range_keys = np.append(0, np.sort(compute_depth_keys(ranks, starts)))
    lookup_keys = compute_depth_keys(
        np.searchsorted(starts, positions, "right"), positions
    )
    return (
        range_keys[np.searchsorted(range_keys, lookup_keys, "right") - 1]
        % (len(starts) + 1)
        - 1
    )
