"""A minimal perfect hash that maps ``n`` known keys to 0 through ``n - 1``, in 3 to 4 bits per key.

The construction follows Limasset, Rizk, Chikhi and Peterlongo ("Fast and scalable minimal
perfect hashing for massive key sets", 2017). Each level hashes the keys into a bit array. A key
with no collision sets its bit, and colliding keys move on to the next level. A key's index is the
rank of its bit.

Keys are rows of two unsigned 64-bit words, and are not stored.
"""

from typing import Self

import numpy as np

from needlemill.functions.ragged import offsets_from_lengths
from needlemill.llm.buffers import mix64

WORD_BITS = 64
PLACES_PER_KEY = 2


class PerfectHash:
    """A minimal perfect hash, stored as concatenated bit arrays and a word count per level."""

    def __init__(self, words: np.ndarray, level_words: np.ndarray):
        self.words, self.level_words = words, level_words
        self._first_words = offsets_from_lengths(level_words)
        self._ranks = offsets_from_lengths(np.bitwise_count(words))

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a perfect hash from distinct keys.

        Raises:
            ValueError: if there are duplicate keys.
        """
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            n_words = -(-PLACES_PER_KEY * len(keys) // WORD_BITS)
            slots = _places(keys, len(levels), n_words)
            has_single_key = np.bincount(slots, minlength=n_words * WORD_BITS) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[slots]]
        level_words = np.array([len(level) for level in levels], np.int64)
        return cls(np.concatenate([np.empty(0, "<u8"), *levels]), level_words)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's index. An unknown key returns -1 or the index of an arbitrary known key."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, n_words in enumerate(self.level_words.tolist()):
            word_indices, bit_offsets = np.divmod(
                _places(keys[pending], level, n_words), WORD_BITS
            )
            word_indices += self._first_words[level]
            prefix_bits = self.words[word_indices] << (
                WORD_BITS - 1 - bit_offsets
            ).astype(np.uint64)
            is_set = prefix_bits.view(np.int64) < 0
            ranks = self._ranks[word_indices] + np.bitwise_count(prefix_bits) - 1
            indices[pending[is_set]], pending = ranks[is_set], pending[~is_set]
        return indices


def _places(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(n_words * WORD_BITS)).astype(np.int64)
