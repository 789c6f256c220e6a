"""A bitmap index that records which text segments contain which n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from needlemill.functions.ragged import code_points, ranges

# Sentinel gram ID for the entry that maps each bit of a shard's bitmaps to its row ID.
ROWS = -1
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PROBES_PER_STEP = 512


@dataclass(frozen=True)
class GramLayout:
    """Tuning parameters for the n-gram index. They do not affect search results.

    Attributes:
        n_lengths: number of n-gram lengths (1, 2, 4, ... symbols). Short n-grams support short
            patterns; long ones stay selective on small alphabets such as DNA.
        hash_bits: hash width in bits for the n-grams of each length.
        slot_chars: length of the *slots* that texts are split into, so that long texts do not
            saturate the bitmaps.
        shard_slots: number of slots per *shard*, which is also the number of bits per bitmap.
        probe_chars: length of the pattern prefix used for lookups; determines the slot overlap.
        probe_grams: number of n-grams from that prefix to look up, longest first.
    """

    n_lengths: int = 4
    hash_bits: int = 12
    slot_chars: int = 1_024
    shard_slots: int = 4_096
    probe_chars: int = 20
    probe_grams: int = 12

    def postings(
        self, texts: pa.Array, row_ids: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield one ``(gram, bitmap)`` batch per shard for the given texts and their row IDs."""
        points, offsets = code_points(texts)
        n_slots = -(-np.diff(offsets) // self.slot_chars)
        text_idx = np.repeat(np.arange(len(texts)), n_slots)
        starts = offsets[text_idx] + ranges(0, n_slots) * self.slot_chars
        sizes = np.minimum(
            offsets[text_idx + 1] - starts, self.slot_chars + self.probe_chars - 1
        )
        for first_slot in range(0, len(starts), self.shard_slots):
            shard = slice(first_slot, first_slot + self.shard_slots)
            grams = [ROWS]
            bitmaps = [row_ids[text_idx[shard]].astype("<i8").tobytes()]
            symbols = points[ranges(starts[shard], sizes[shard])]
            for level, (slots, hashes) in enumerate(self._grams(symbols, sizes[shard])):
                bits = np.zeros((1 << self.hash_bits, len(starts[shard])), bool)
                bits[hashes, slots] = True
                packed = np.packbits(bits, axis=1)
                non_empty = np.flatnonzero(packed.any(axis=1))
                grams += (level << self.hash_bits | non_empty).tolist()
                bitmaps += map(bytes, packed[non_empty])
            yield pa.record_batch(
                {"gram": pa.array(grams, pa.int32()), "bitmap": bitmaps}
            )

    def probes(self, prefixes: pa.Array) -> np.ndarray:
        """Return the n-grams a matching slot must contain, one row per non-empty pattern prefix."""
        points, offsets = code_points(prefixes)
        levels = list(enumerate(self._grams(points, np.diff(offsets))))
        grams_by_prefix = [{} for _ in prefixes]
        for level, (slots, hashes) in reversed(levels):
            for slot, gram_hash in zip(slots.tolist(), hashes.tolist()):
                grams_by_prefix[slot][level << self.hash_bits | gram_hash] = None
        return np.array(
            [np.resize(list(grams), self.probe_grams) for grams in grams_by_prefix]
        )

    def _grams(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(slot indices, hashes)`` for each n-gram length, given concatenated slots."""
        slots = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        hashes = (symbols + np.uint64(1)) * HASH_MULTIPLIER
        length = 1
        for _ in range(self.n_lengths):
            start_slots = slots[: len(hashes)]
            in_slot = start_slots == slots[length - 1 :]
            yield start_slots[in_slot], (
                hashes[in_slot] >> np.uint64(64 - self.hash_bits)
            ).astype(np.int32)
            mixed = hashes ^ hashes >> np.uint64(29)
            hashes = (mixed[:-length] + hashes[length:]) * HASH_MULTIPLIER
            length = 2 * length


def find_candidate_rows(postings: pa.Table, probes: np.ndarray) -> np.ndarray:
    """Return the IDs of a shard's rows that have a slot containing all n-grams of any probe."""
    ordered = postings.sort_by("gram")
    grams, (row_ids, *bitmaps) = (
        ordered["gram"].to_numpy()[1:],
        ordered["bitmap"].to_pylist(),
    )
    row_ids = np.frombuffer(row_ids, "<i8")
    candidate_bitmap = np.zeros(-(-len(row_ids) // 8), np.uint8)
    bitmaps = np.frombuffer(b"".join(bitmaps), np.uint8).reshape(
        -1, len(candidate_bitmap)
    )
    gram_idx = np.searchsorted(grams, probes[np.isin(probes, grams).all(axis=1)])
    for start in range(0, len(gram_idx), PROBES_PER_STEP):
        hits = np.bitwise_and.reduce(
            bitmaps[gram_idx[start : start + PROBES_PER_STEP]], axis=1
        )
        candidate_bitmap |= np.bitwise_or.reduce(hits)
    return np.unique(row_ids[np.flatnonzero(np.unpackbits(candidate_bitmap))])
