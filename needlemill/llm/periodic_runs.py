"""Detect and collapse consecutively repeated word sequences (tandem repeats) in text.

A *run* is a maximal span of words that contains at least two copies of its smallest period. Its
last two periods form a *branching square*: two equal halves, followed by a word that does not start
a third. The algorithm follows Stoye and Gusfield ("Simple and flexible detection of contiguous
repeats using a suffix tree", 2002), using an enhanced suffix array:

1. The halves of a branching square start in different children of one LCP interval, whose depth is
   their length. One of them is therefore outside the largest child, so only those suffixes are tested.
2. Each square is rotated left for as long as it remains a square, which gives its run.

A text of ``n`` words takes ``O(n log n)`` time regardless of its periods, and no shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode_outer, size, when

from needlemill.functions.ragged import (
    bounded_slices,
    common_lengths,
    list_array,
    offsets_from_lengths,
    ranges,
    run_offsets,
)
from needlemill.llm.buffers import (
    binary_array,
    is_whitespace,
    find_marked_runs,
    merge_spans,
    text_bytes,
)
from needlemill.llm.frames import text_slices
from needlemill.llm.suffix_array import LcpIntervals, SuffixArray
from needlemill.plans.partitioning import repartition_if_small

RUN_FIELDS = ["start", "length", "period"]
RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"
SLICE_BYTES = 1 << 18
TESTS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class RunConfig:
    """Minimum size of a run to collapse: ``least_words`` words and ``least_copies`` full periods."""

    least_words: int = 6
    least_copies: int = 4

    def __post_init__(self):
        if self.least_copies < 2:
            raise ValueError(f"A run holds at least 2 copies, not {self.least_copies}")


def collapse_runs(docs: DataFrame, config: RunConfig = RunConfig()) -> DataFrame:
    """Collapse every run in ``text`` to its first period.

    Words are split on ASCII whitespace and compared exactly. Runs may overlap and nest; all are
    detected on the original text, and a word is removed if it falls after the first period of any
    run. The whitespace before it is removed too, and the rest of the text is unchanged.

    Returns:
        The columns of ``docs`` with the collapsed ``text``, plus ``runs``, which replaces any
        existing column of that name. It lists each run's ``start``, ``length`` and ``period`` in
        words, sorted by start and period. Null and empty texts are unchanged and have no runs. Rows
        are processed independently, so ids may be null or duplicated. Empty input returns no rows.
    """

    @arrow_udf(f"runs {RUNS_TYPE}, kept binary")
    def collapse(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, SLICE_BYTES)
        return pa.concat_arrays(
            [_collapse_batch(texts[rows], config) for rows in slices]
        )

    text = col("text").cast("string")
    # Wrap the UDF in a generator so that a downstream filter does not evaluate it a second time.
    with_runs = repartition_if_small(docs).withColumn(
        "runs", explode_outer(array(collapse(text)))
    )
    collapsed = when(size("runs.runs") > 0, col("runs.kept").cast("string")).otherwise(
        text
    )
    return with_runs.withColumns({"text": collapsed, "runs": col("runs.runs")})


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Return the starts, lengths and periods of all runs in a sequence of non-negative integers."""
    padded = np.concatenate([[-1], symbols, [-2]])
    ends, periods = np.hstack([np.empty((2, 0), np.int64), *_branching_squares(padded)])
    runs = np.hstack(
        [np.empty((3, 0), np.int64), *_extend_squares_to_runs(padded, ends, periods)]
    )
    runs[0] -= 1
    return runs[:, np.lexsort(runs[[2, 0]])]


def _branching_squares(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the end positions and periods of all branching squares, without duplicates."""
    suffixes = SuffixArray.of(symbols)
    intervals = suffixes.intervals()
    n_before = intervals.largest_child_starts - intervals.starts
    n_candidates = n_before + intervals.ends - intervals.largest_child_ends
    for chunk in bounded_slices(n_candidates, TESTS_PER_STEP):
        parents = LcpIntervals(
            *(np.repeat(field[chunk], n_candidates[chunk]) for field in intervals)
        )
        child_start = parents.largest_child_starts
        child_end = parents.largest_child_ends
        ranks = ranges(intervals.starts[chunk], n_candidates[chunk])
        positions = suffixes.places[
            np.where(ranks < child_start, ranks, ranks + child_end - child_start)
        ]

        # Case 1: the suffix starts the first half, and the second is in another child of its interval.
        next_ranks = suffixes.rows[positions + parents.depths]
        first_halves = np.flatnonzero(
            (parents.starts <= next_ranks) & (next_ranks < parents.ends)
        )
        midpoints = positions[first_halves] + parents.depths[first_halves]
        periods = parents.depths[first_halves]
        is_branching = symbols[midpoints] != symbols[midpoints + periods]
        yield np.stack([midpoints + periods, periods])[:, is_branching]

        # Case 2: the suffix starts the second half, and the first is in the skipped largest child.
        prev_ranks = suffixes.rows[np.maximum(positions - parents.depths, 0)]
        is_second_half = (child_start <= prev_ranks) & (prev_ranks < child_end)
        yield np.stack(
            [
                positions[is_second_half] + parents.depths[is_second_half],
                parents.depths[is_second_half],
            ]
        )


def _extend_squares_to_runs(
    symbols: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the starts, lengths and periods of the runs that end in the given squares.

    The shortest square at each end position is extended first. Longer squares that fit inside its
    run only repeat its period and are merged into it, so each end position needs at most a
    logarithmic number of iterations.
    """
    order = np.lexsort([periods, ends])
    reversed_symbols = symbols[::-1].copy()
    ends, periods = ends[order], periods[order]
    while len(ends):
        group_offsets = run_offsets(ends)
        end = ends[group_offsets[:-1]]
        period = periods[group_offsets[:-1]]
        before_square = len(symbols) - (end - 2 * period)
        length = 2 * period + common_lengths(
            reversed_symbols, before_square, before_square - period
        )
        yield np.stack([end - length, length, period])
        exceeds_run = 2 * periods > np.repeat(length, np.diff(group_offsets))
        ends = ends[exceeds_run]
        periods = periods[exceeds_run]


def _collapse_batch(texts: pa.Array, config: RunConfig) -> pa.StructArray:
    """Collapse runs in concatenated texts. Each text has its own symbols, so no run spans two texts."""
    data, offsets = text_bytes(texts)
    is_in_word = ~is_whitespace(data)
    word_starts, word_ends = find_marked_runs(is_in_word, offsets)
    words = binary_array(
        data[is_in_word], offsets_from_lengths(word_ends - word_starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(word_starts, offsets)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))

    runs = find_runs(text_indices << 32 | words.indices.to_numpy())
    is_long_enough = runs[1] >= np.maximum(
        config.least_words, config.least_copies * runs[2]
    )
    starts, lengths, periods = runs[:, is_long_enough]
    text_indices = text_indices[starts]
    fields = [starts - word_offsets[text_indices], lengths, periods]
    run_structs = pa.StructArray.from_arrays(fields, RUN_FIELDS)
    spans = merge_spans(
        word_ends[starts + periods - 1], word_ends[starts + lengths - 1], text_indices
    )
    columns = [
        list_array(run_structs, text_indices, len(texts)),
        _apply_cuts(data, offsets, *spans),
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "kept"])


def _apply_cuts(
    data: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    text_indices: np.ndarray,
) -> pa.Array:
    """Remove disjoint byte spans. Unchanged texts are returned empty to avoid copying them to the JVM."""
    n_removed = np.bincount(text_indices, ends - starts, len(offsets) - 1).astype(
        np.int64
    )
    keep_mask = np.repeat(n_removed > 0, np.diff(offsets))
    keep_mask[ranges(starts, ends - starts)] = False
    return binary_array(
        data[keep_mask],
        offsets_from_lengths(np.where(n_removed, np.diff(offsets) - n_removed, 0)),
    )
