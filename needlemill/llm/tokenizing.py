"""Encode text as token ids using a ``tokenizers`` definition file, caching the ids of each word."""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from needlemill.functions.ragged import find_sorted, offsets_from_lengths
from needlemill.llm.buffers import hash_slices, text_bytes

ENCODED_BYTES = 2 << 20
MOST_CACHED_BYTES = 48 << 20
WORDS_PER_CALL = 1_000
PROBE = "It's  a\tprobe,\n(of 12\v3)\fé\r\N{COMBINING ACUTE ACCENT} 'll end ."


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a definition file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


class TextEncoder:
    """Computes the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` for whole columns.

    If the tokenizer discards whitespace and encodes each word independently, token ids are cached
    per word and texts are assembled from the cache, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = chain.from_iterable(map(self._ids_of, PROBE.split()))
        self._is_wordwise = self._ids_of(PROBE) == list(per_word_ids)

        self._words = pa.array([], pa.string())
        self._ids = np.empty(
            0, np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )
        self._offsets = np.zeros(1, np.int32)
        self._hashes = np.empty(0, np.uint32)
        self._numbers_by_hash = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their ``n + 1`` offsets. Texts must be non-null."""
        if not self._is_wordwise:
            encoded = [
                np.array(self._ids_of(text), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), offsets_from_lengths(
                [len(ids) for ids in encoded]
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._number_words(dict_encoded.dictionary)
        cached_ids = pa.ListArray.from_arrays(self._offsets, self._ids)
        ids = cached_ids.take(cache_indices).take(dict_encoded.indices)
        pa.default_memory_pool().release_unused()
        return ids.values.to_numpy(), ids.offsets.take(words.offsets).to_numpy().astype(
            np.int64
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _number_words(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any cache misses."""
        if self._words.nbytes + self._ids.nbytes > MOST_CACHED_BYTES:
            self._keep_first(len(self._words) // 2)
        data, offsets = text_bytes(words)
        hashes = hash_slices(data, offsets[:-1], offsets[1:]).astype(np.uint32)
        order = np.argsort(hashes)
        cache_indices = np.full(len(words), -1)
        positions = find_sorted(self._hashes, hashes[order])
        hits = order[positions >= 0]
        candidates = self._numbers_by_hash[positions[positions >= 0]]
        is_match = np.asarray(
            pc.equal(words.take(hits), self._words.take(candidates)), bool
        )
        cache_indices[hits[is_match]] = candidates[is_match]

        misses = order[cache_indices[order] < 0]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        positions = np.searchsorted(self._hashes, hashes[misses], "right")
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._numbers_by_hash = np.insert(
            self._numbers_by_hash, positions, cache_indices[misses]
        )
        self._learn(words.take(misses).cast(pa.string()))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        ids, offsets = [self._ids], [self._offsets]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self._ids.dtype))
            ends = np.searchsorted(encoding.word_ids, np.arange(len(batch)), "right")
            offsets.append(offsets[-1][-1] + ends.astype(np.int32))
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)

    def _keep_first(self, n_words: int) -> None:
        """Evict the most recently added words, which tend to be the rarest."""
        self._words, self._offsets = self._words[:n_words], self._offsets[: n_words + 1]
        self._ids, mask = (
            self._ids[: self._offsets[-1]],
            self._numbers_by_hash < n_words,
        )
        self._hashes, self._numbers_by_hash = (
            self._hashes[mask],
            self._numbers_by_hash[mask],
        )


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Broadcast a definition file and return a getter for the worker-local encoder.

    Executors do not need a copy of the file, and each worker reuses its word cache across tasks.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
