"""Word shingling, MinHash signatures, Bayesian pruning and exact Jaccard similarity, in numpy.

Pruning follows Satuluri and Parthasarathy ("Bayesian locality sensitive hashing for fast
similarity search", 2012), using the variant that verifies the remaining pairs exactly.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from needlemill.functions.ragged import offsets_from_lengths, ranges, run_offsets
from needlemill.llm.buffers import (
    GOLDEN_GAMMA,
    hash_runs,
    hash_slices,
    is_whitespace,
    find_marked_runs,
    mix64,
    text_bytes,
)

MATRIX_CELLS = 1 << 22
ANY_BAND = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and error bounds for MinHash LSH.

    Attributes:
        n_words: words per shingle. Text is lowercased and split on ASCII whitespace. A text with
            fewer words yields a single shingle, and a text with no words yields none.
        threshold: the minimum Jaccard similarity between two shingle sets.
        band_values: MinHash values per band, at most 8. Texts that match in a band are candidates.
        miss_rate: the probability that a pair exactly at the threshold matches in no band. It
            determines the number of bands. The false negative rate drops steeply above the threshold.
        tolerance: a candidate is pruned once the posterior probability that it reaches the
            threshold falls below this value.
    """

    n_words: int = 5
    threshold: float = 0.8
    band_values: int = 5
    miss_rate: float = 2e-7
    tolerance: float = 1e-9

    def __post_init__(self):
        probabilities = self.miss_rate, self.tolerance
        if not (0 < self.threshold <= 1 and all(0 < p < 1 for p in probabilities)):
            raise ValueError(
                "threshold, miss_rate and tolerance must lie between 0 and 1"
            )
        if self.n_words < 1 or not 1 <= self.band_values <= 8:
            raise ValueError("Need n_words >= 1 and 1 <= band_values <= 8")

    @cached_property
    def n_bands(self) -> int:
        """The number of bands needed to keep the false negative rate within ``miss_rate``."""
        p_mismatch = 1 - self.threshold**self.band_values
        return math.ceil(math.log(self.miss_rate, p_mismatch)) if p_mismatch else 1

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative number of matching values a pair needs after each band.

        Under a uniform prior, the posterior after ``m`` matches in ``n`` values is Beta(m + 1,
        n - m + 1). Its mass above the threshold ``t`` equals P(Binomial(n + 1, t) <= m).
        """
        bernoulli = [1 - self.threshold, self.threshold]
        binomial, min_matches = np.array(bernoulli), []
        for _ in range(self.n_bands):
            for _ in range(self.band_values):
                binomial = np.convolve(binomial, bernoulli)
            min_matches.append(
                int(np.searchsorted(np.cumsum(binomial), self.tolerance))
            )
        return min_matches


def shingle_hashes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles in text order, and each text's offset into them."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    starts, ends = find_marked_runs(~is_whitespace(data), offsets)
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    widths = np.clip(word_counts, 1, n_words)
    n_shingles = word_counts - widths + 1
    first_words = ranges(word_offsets[:-1], n_shingles)
    word_hashes = hash_slices(data, starts, ends)
    return hash_runs(
        word_hashes, first_words, first_words + np.repeat(widths, n_shingles)
    ), offsets_from_lengths(n_shingles)


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return one MinHash signature per text, with each value truncated to one byte.

    Distinct values then collide with probability 1/256, which can only make pruning less aggressive.
    """
    n_values = config.n_bands * config.band_values
    multipliers = (
        mix64(np.arange(1, n_values + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    keys = hashes.astype(np.uint32)
    min_hashes = np.zeros((len(offsets) - 1, n_values), np.uint64)
    starts = offsets[non_empty]
    permuted = np.empty_like(keys)
    for i, multiplier in enumerate(multipliers):
        min_hashes[non_empty, i] = np.minimum.reduceat(
            np.multiply(keys, multiplier, permuted), starts
        )
    return mix64(min_hashes).astype(np.uint8)


def pack_bands(signatures: np.ndarray, config: SimilarityConfig) -> np.ndarray:
    """Pack concatenated signatures into one 64-bit word per band and text."""
    bands = signatures.reshape(-1, config.n_bands, config.band_values).transpose(
        1, 0, 2
    )
    words = np.zeros((*bands.shape[:2], 8), np.uint8)
    words[:, :, : config.band_values] = bands
    return words.view(np.uint64)[:, :, 0]


def prune_pairs(
    left: np.ndarray,
    right: np.ndarray,
    words: np.ndarray,
    source_bands: np.ndarray,
    config: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare candidate pairs band by band, and return those that may reach the threshold.

    ``source_bands`` holds the band whose bucket each row came from. A pair that matches in an
    earlier band is handled there and dropped here, so each pair is emitted at most once. Rows from
    ``ANY_BAND`` are not compared anywhere else, so they only need to match in at least one band.
    """
    n_mismatches = np.zeros(len(left), np.int32)
    has_band_match = np.zeros(len(left), bool)
    for band, min_matches in enumerate(config.least_matches):
        difference = words[band][left] ^ words[band][right]
        n_mismatches += np.bitwise_count(
            (difference.view(np.uint8) != 0).view(np.uint64)
        )
        keep_mask = n_mismatches <= (band + 1) * config.band_values - min_matches
        keep_mask &= (difference != 0) | (source_bands[left] <= band)
        has_band_match |= difference == 0
        if not keep_mask.all():
            left, right = left[keep_mask], right[keep_mask]
            n_mismatches = n_mismatches[keep_mask]
            has_band_match = has_band_match[keep_mask]
    return left[has_band_match], right[has_band_match]


def exact_jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, n_words: int
) -> np.ndarray:
    """Compute Jaccard similarity for pairs in a bounded set of texts via a shingle incidence matrix."""
    hashes, offsets = shingle_hashes(texts, n_words)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))[order]
    distinct = run_offsets(hashes, text_indices)[:-1]
    text_indices = text_indices[distinct]
    doc_freqs = np.diff(run_offsets(hashes[distinct]))
    sizes = np.bincount(text_indices, minlength=len(texts))

    text_indices = text_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    intersection = np.zeros(len(left))
    width = max(MATRIX_CELLS // len(texts), 1)
    for start, first_cell in zip(
        range(0, len(doc_freqs), width), offsets_from_lengths(doc_freqs)[::width]
    ):
        counts = doc_freqs[start : start + width]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(texts), len(counts)), np.float32)
        incidence[text_indices[first_cell : first_cell + len(columns)], columns] = 1
        intersection += (incidence @ incidence.T)[left, right]
    return intersection / (sizes[left] + sizes[right] - intersection)
