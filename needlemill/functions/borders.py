"""Vectorized pattern prefix match lengths at every position in a batch of texts."""

import numpy as np
import pyarrow as pa

from needlemill.functions.ragged import code_points, common_lengths

FIRST_ROUND_CHARS = 8


def prefix_match_lengths(
    patterns: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's common prefix length with its row's pattern, and the text offsets.

    Uses prefix doubling: positions that match a prefix are retested against one twice as long,
    until none remain. Each round takes linear time, even on periodic text.
    """
    (pattern_points, pattern_offsets), (points, offsets) = code_points(
        patterns
    ), code_points(texts)
    terminated = np.insert(pattern_points.view(np.int32), pattern_offsets[1:], -1)
    symbols = np.concatenate(
        [terminated, np.insert(points.view(np.int32), offsets[1:], -2)]
    )
    symbols[-1] = -3
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pattern_pos = pattern_offsets[rows] + rows
    text_pos = len(terminated) + np.arange(len(points)) + rows

    prefix_len = FIRST_ROUND_CHARS
    lengths = common_lengths(symbols, pattern_pos, text_pos, prefix_len)
    active = np.flatnonzero(lengths == prefix_len)
    while len(active):
        lengths[active] = _extend_matches(
            symbols, pattern_pos[active], text_pos[active], prefix_len
        )
        prefix_len *= 2
        active = active[lengths[active] == prefix_len]
    return lengths, offsets


def longest_prefix_ending_at(lengths: np.ndarray) -> np.ndarray:
    """Convert prefix match lengths by start position to the longest length by end position."""
    ends = np.arange(1, len(lengths) + 1)
    return np.maximum(
        ends - np.searchsorted(np.maximum.accumulate(ends - 1 + lengths), ends), 0
    )


def _extend_matches(
    symbols: np.ndarray, pattern_pos: np.ndarray, text_pos: np.ndarray, prefix_len: int
) -> np.ndarray:
    """Extend matches of ``prefix_len`` symbols to the first mismatch, up to twice that length.

    Matches that overlap by at least half form a chain with a common period. Each extends until the
    period breaks in the text or the pattern, so it only needs a direct comparison when both breaks
    coincide.
    """
    limit = 2 * prefix_len
    tails = np.flatnonzero(np.append(np.diff(text_pos) > prefix_len // 2, True))
    sizes = np.diff(tails, prepend=-1)
    in_chain = np.repeat(sizes > 1, sizes)
    tails = tails[sizes > 1]
    sizes = sizes[sizes > 1]
    periods = text_pos[tails] - text_pos[tails - 1]
    pattern_breaks = periods + common_lengths(
        symbols, pattern_pos[tails], pattern_pos[tails] + periods, limit
    )
    text_breaks = text_pos[tails] + common_lengths(
        symbols, text_pos[tails - 1], text_pos[tails], limit
    )
    pattern_extent = np.minimum(np.repeat(pattern_breaks, sizes), limit)
    text_extent = np.minimum(np.repeat(text_breaks, sizes) - text_pos[in_chain], limit)

    lengths = np.empty(len(text_pos), np.int64)
    pending = ~in_chain
    lengths[in_chain] = np.minimum(pattern_extent, text_extent)
    pending[in_chain] = (pattern_extent == text_extent) & (pattern_extent < limit)
    lengths[pending] = common_lengths(
        symbols, pattern_pos[pending], text_pos[pending], limit
    )
    return lengths
