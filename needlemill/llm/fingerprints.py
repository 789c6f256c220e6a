"""Text similarity digests built from statistically improbable features.

The scheme follows Roussev ("Data fingerprinting with similarity digests", 2010). Every 64-byte
window is ranked by the rarity of its entropy score. A window becomes a *feature* if it is the
rarest in enough of the neighbourhoods that contain it. A text's features are inserted into a
sequence of Bloom filters, and two digests are compared by their chance-adjusted bit overlap.

If a text has few features, a single edit can change all of them. Each digest is therefore padded to
``LEAST_FEATURES`` features with the text's rarest narrow windows, which are ranked the same way.
The proportion of narrow features decreases steadily with text length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from needlemill.functions.ragged import (
    bounded_slices,
    offsets_from_lengths,
    find_segment_indices,
    ranges,
    run_offsets,
)
from needlemill.llm.buffers import (
    binary_array,
    hash_slices,
    mix64,
    sliding_minimum,
    text_bytes,
)
from needlemill.llm.frames import split_batches, text_slices
from needlemill.plans.partitioning import repartition_if_small

WINDOW = 64
NARROW_WINDOW = 8
LEAST_FEATURES = 32
LEAST_VOTES = 16
MOST_ENTROPY = 1_000
LEAST_TELLING_ENTROPY = 100
NO_WINDOW = MOST_ENTROPY + 1

ADDRESS_BITS = 11
FILTER_BITS = 1 << ADDRESS_BITS
FILTER_BYTES = FILTER_BITS // 8
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160
FALSE_MATCH_CHANCE = 1e-6

BLOCK_BYTES = 1 << 17
POSITION_BITS = 18
PAIRS_PER_STEP = 1 << 15


class EntropyRanks(NamedTuple):
    """The rank of each entropy score from 0 to 1,000, for both window widths; 0 is rarest."""

    wide: list[int]
    narrow: list[int]


def fit_entropy_ranks(docs: DataFrame) -> EntropyRanks:
    """Rank entropy scores by their frequency among the windows of ``text``, rarest first.

    Near-constant windows, such as padding, are uninformative and rank last. Ties, such as all
    scores of an empty table, are broken by score. Digests are only comparable if they were built
    with the same ranks, so store the ranks alongside them.
    """

    def count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, NO_WINDOW + 1), np.int64)
        for batch in split_batches(batches):
            for hist, width in zip(counts, (WINDOW, NARROW_WINDOW)):
                scores = entropy_scores(*text_bytes(batch["text"]), width)
                for start in range(0, len(scores), BLOCK_BYTES):
                    hist += np.bincount(
                        scores[start : start + BLOCK_BYTES], minlength=len(hist)
                    )
        kinds, observed = np.nonzero(counts)
        yield pa.record_batch(
            {"kind": kinds, "score": observed, "n": counts[kinds, observed]}
        )

    texts = repartition_if_small(docs.select(col("text").cast("string")))
    counts_df = texts.mapInArrow(count_scores, "kind long, score long, n long")
    n_windows = np.zeros((2, NO_WINDOW + 1), np.int64)
    for kind, score, total in counts_df.groupBy("kind", "score").sum("n").collect():
        n_windows[kind, score] = total
    is_low_entropy = np.arange(NO_WINDOW) < LEAST_TELLING_ENTROPY
    return EntropyRanks(
        *(
            np.argsort(np.lexsort([hist[:-1], is_low_entropy])).tolist()
            for hist in n_windows
        )
    )


def fingerprint(text: Column, entropy_ranks: EntropyRanks) -> Column:
    """Compute a text's digest as a sequence of 256-byte Bloom filters, independently of other rows.

    A text shorter than a narrow window is hashed as a single feature. Null is treated as an empty
    string.
    """
    ranks = np.array(
        [[*width_ranks, NO_WINDOW] for width_ranks in entropy_ranks], np.int32
    )

    @arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_digests(texts[rows], ranks) for rows in text_slices(texts)]
        )

    return digest(text.cast("string"))


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Estimate the containment of one text in the other, from 0 to 1, in the higher direction.

    Each filter is scored against its best match and weighted by its number of set bits. Overlap
    that is not significant for the number of filter pairs scores 0, so a very short text never
    matches a long one. Equal digests have similarity 1, and a null digest matches nothing.
    """

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.equal(left, right).fill_null(False), 1.0, _digest_similarity(left, right)
        )

    return compare(one, other)


def entropy_scores(
    data: np.ndarray, offsets: np.ndarray, width: int = WINDOW
) -> np.ndarray:
    """Return the window entropy (0 to 1,000) at each byte, or ``NO_WINDOW`` near a text's end."""
    scores = np.empty(len(data), np.int16)
    increments = _entropy_increments(width)
    for start in range(0, len(data) - width + 1, BLOCK_BYTES):
        block = data[start : start + BLOCK_BYTES + width - 1]
        n_ahead, n_behind = np.zeros((2, len(block)), np.uint8)
        for distance in range(1, width):
            is_equal = (block[:-distance] == block[distance:]).view(np.uint8)
            n_ahead[:-distance] += is_equal
            n_behind[distance:] += is_equal
        deltas = increments.take(n_behind)
        deltas[width:] -= increments.take(n_ahead[:-width])
        redundancy = np.cumsum(deltas, dtype=np.int32)[width - 1 :]
        scores[start : start + len(redundancy)] = MOST_ENTROPY - (redundancy >> 10)
    n_trailing = np.minimum(np.diff(offsets), width - 1)
    scores[ranges(offsets[1:] - n_trailing, n_trailing)] = NO_WINDOW
    return scores


def _entropy_increments(width: int) -> np.ndarray:
    """Return the increase in a window's sum of ``n log2 n`` for each extra occurrence of a byte.

    A constant window sums to ``MOST_ENTROPY << 10``. Fixed-point values keep running sums exact.
    """
    counts = np.arange(width + 1)
    sums = counts * np.log2(np.maximum(counts, 1))
    return np.diff(np.round(sums / sums[-1] * (MOST_ENTROPY << 10))).astype(np.int32)


def _select_popular_windows(scores: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the start offsets of windows that receive at least ``LEAST_VOTES`` votes.

    Each span of 64 consecutive positions votes for its rarest window, the leftmost on a tie. The
    last 63 positions of a text have no window, so windows from different texts never compete.
    """
    padded = np.pad(scores, WINDOW - 1, constant_values=NO_WINDOW)
    selected = [np.empty(0, np.int64)]
    for start in range(0, len(scores), BLOCK_BYTES):
        block = ranks.take(padded[start : start + BLOCK_BYTES + 2 * (WINDOW - 1)])
        keys = block << POSITION_BITS | np.arange(len(block), dtype=np.int32)
        votes = sliding_minimum(keys, WINDOW)
        runs = run_offsets(votes)
        winners = votes[runs[:-1][np.diff(runs) >= LEAST_VOTES]].astype(np.int64)
        positions = winners[winners >> POSITION_BITS < NO_WINDOW] % (
            1 << POSITION_BITS
        ) - (WINDOW - 1)
        selected.append(start + positions[(positions >= 0) & (positions < BLOCK_BYTES)])
    return np.concatenate(selected)


def _wide_features(texts: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and row indices of each text's distinct popular windows, in order."""
    data, offsets = text_bytes(texts)
    starts = _select_popular_windows(entropy_scores(data, offsets), ranks)
    hashes = hash_slices(data, starts, starts + WINDOW)
    row_ids = find_segment_indices(starts, offsets)
    distinct = np.sort(
        np.unique(hashes ^ mix64(row_ids.astype(np.uint64)), return_index=True)[1]
    )
    return hashes[distinct], row_ids[distinct]


def _narrow_features(
    texts: pa.Array, ranks: np.ndarray, n_missing: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and row indices of each text's rarest distinct narrow windows.

    Ties are broken by hash, so an edit changes few of the selected features.
    """
    rows = np.flatnonzero(n_missing > 0)
    data, offsets = text_bytes(texts.take(rows))
    sizes = np.diff(offsets)
    n_windows = np.maximum(sizes - NARROW_WINDOW + 1, 1)
    starts = ranges(offsets[:-1], n_windows)
    row_ids = np.repeat(rows, n_windows)
    ends = starts + np.repeat(np.minimum(sizes, NARROW_WINDOW), n_windows)
    hashes = hash_slices(data, starts, ends)
    scores = np.append(entropy_scores(data, offsets, NARROW_WINDOW), NO_WINDOW)[starts]
    keys = (row_ids * len(ranks) + ranks[scores]) << 32 | (
        hashes >> np.uint64(32)
    ).view(np.int64)
    order = np.argsort(keys)
    distinct = order[run_offsets(keys[order])[:-1]]
    candidate_rows = row_ids[distinct]
    selected = distinct[
        ranges(0, np.bincount(candidate_rows)) < n_missing[candidate_rows]
    ]
    # Rehash: selection favours the smallest hashes, which would all map to the same few bits.
    return mix64(hashes[selected]), row_ids[selected]


def _compute_digests(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    wide = _wide_features(texts, ranks[0])
    n_missing = LEAST_FEATURES - np.bincount(wide[1], minlength=len(texts))
    hashes, row_ids = map(
        np.concatenate, zip(wide, _narrow_features(texts, ranks[1], n_missing))
    )
    order = np.argsort(row_ids, kind="stable")
    hashes, row_ids = hashes[order], row_ids[order]

    n_features = np.bincount(row_ids, minlength=len(texts))
    filter_offsets = offsets_from_lengths(-(-n_features // FEATURES_PER_FILTER))
    filter_ids = filter_offsets[row_ids] + ranges(0, n_features) // FEATURES_PER_FILTER
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for i in range(BITS_PER_FEATURE):
        bits[filter_ids, (hashes >> np.uint64(i * ADDRESS_BITS)) % FILTER_BITS] = True
    return binary_array(np.packbits(bits), filter_offsets * FILTER_BYTES)


def _unpack_filters(digests: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each Bloom filter's 64-bit words, set-bit count and digest row index."""
    data, offsets = text_bytes(digests)
    words = data.view(np.uint64).reshape(-1, FILTER_BYTES // 8)
    row_ids = np.repeat(np.arange(len(digests)), np.diff(offsets) // FILTER_BYTES)
    return words, np.bitwise_count(words).sum(axis=1, dtype=float), row_ids


def _digest_similarity(digests: pa.Array, other_digests: pa.Array) -> np.ndarray:
    (words, n_bits, rows), (other_words, other_bits, other_rows) = _unpack_filters(
        digests
    ), _unpack_filters(other_digests)
    candidate_starts = np.searchsorted(other_rows, rows)
    n_candidates = np.searchsorted(other_rows, rows, "right") - candidate_starts
    n_pairs = n_candidates * np.bincount(rows)[rows]
    best = np.zeros(len(rows))
    other_best = np.zeros(len(other_rows))
    for chunk in bounded_slices(n_candidates, PAIRS_PER_STEP):
        left = np.repeat(np.arange(chunk.start, chunk.stop), n_candidates[chunk])
        right = ranges(candidate_starts[chunk], n_candidates[chunk])
        n_shared = np.bitwise_count(words[left] & other_words[right]).sum(axis=1)
        scores = _chance_adjusted_overlap(
            n_shared, n_bits[left], other_bits[right], n_pairs[left]
        )
        np.maximum.at(best, left, scores)
        np.maximum.at(other_best, right, scores)

    def weighted_mean(
        row_ids: np.ndarray, scores: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        total, weight = (
            np.bincount(row_ids, x, len(digests)) for x in (scores * weights, weights)
        )
        return total / np.maximum(weight, 1)

    return np.maximum(
        weighted_mean(rows, best, n_bits),
        weighted_mean(other_rows, other_best, other_bits),
    )


def _chance_adjusted_overlap(
    n_shared: np.ndarray, one: np.ndarray, other: np.ndarray, n_pairs: np.ndarray
) -> np.ndarray:
    """Scale bit overlap from 0 (expected by chance) to 1 (full). Insignificant overlap scores 0.

    By the Chernoff bound, an overlap occurs by chance with probability at most ``exp(-exponent)``.
    """
    max_shared = np.minimum(one, other)
    density = np.maximum(one, other) / FILTER_BITS
    overlap = n_shared / max_shared
    outcomes = (overlap, density), (1 - overlap, 1 - density)
    exponent = max_shared * sum(p * np.log(np.where(p, p / q, 1)) for p, q in outcomes)
    is_significant = (overlap > density) & (
        exponent >= np.log(n_pairs / FALSE_MATCH_CHANCE)
    )
    return np.where(is_significant, (overlap - density) / (1 - density), 0)
