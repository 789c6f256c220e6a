"""Deduplicate spans of consecutive sentences across the corpus, keeping the first occurrence."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from needlemill.functions.ragged import offsets_from_lengths, find_segment_indices
from needlemill.llm.buffers import (
    hash_runs,
    hash_slices,
    is_whitespace,
    find_marked_runs,
    mix64,
    sliding_minimum,
    text_bytes,
)
from needlemill.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    scratch_tables,
    split_batches,
)
from needlemill.llm.removal import SPAN_SCHEMA, remove_text_spans
from needlemill.plans.partitioning import repartition_if_small
from needlemill.plans.storage import checkpointed

HASHED_SCHEMA = f"{SPAN_SCHEMA}, high long, low long"
SPAN_KEY = ["high", "low"]
SENTENCE_TERMINATORS = list(b".!?")
CLAUSE_SEPARATORS = list(b",:;")
CLOSING_PUNCTUATION = list(b"\"')]")


@dataclass(frozen=True)
class SpanConfig:
    """Settings for sentence splitting and for the span hashed starting at each sentence.

    A sentence ends at a line break, or at whitespace after ``.``, ``!`` or ``?``, optionally with a
    closing quote or bracket in between. Two sentences match if they have the same word sequence.

    Attributes:
        n_sentences: minimum number of sentences in a span.
        least_words: minimum number of words in a span. Shorter spans are extended with more
            sentences, since sequences such as "Yes. No. Yes." repeat by chance.
        longest_sentence: maximum sentence length in words. Longer sentences are split; otherwise a
            passage pasted into the middle of one might not contain a complete span. Every window of
            this many words without a boundary is split at the word with the smallest hash,
            preferring words that end in a comma, colon or semicolon. Split points therefore depend
            on nearby words, not on where the sentence starts.
    """

    n_sentences: int = 3
    least_words: int = 25
    longest_sentence: int = 16

    def __post_init__(self):
        if min(self.n_sentences, self.least_words, self.longest_sentence) < 1:
            raise ValueError("All lengths must be at least 1")


def remove_repeated_sentences(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove every sentence that is part of a span that duplicates an earlier span.

    Occurrences are ordered by ``doc_id``, then by offset. Duplicates are detected on the original
    input using a 128-bit hash. Trailing whitespace is removed along with each sentence.

    Returns:
        The columns of ``docs``, with deduplicated ``text`` and a ``removed`` column listing the
        removed byte ranges, which overwrites any existing column of that name. Empty input gives
        empty output. Null, empty and too-short texts are unchanged. Rows with a null id are
        dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs)

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_hash_sentence_spans(batch, config) for batch in split_batches(batches))

    with scratch_tables(docs.sparkSession, "sentence-spans") as materialize:
        spans = materialize(
            repartition_if_small(select_id_and_text(docs)).mapInArrow(
                hash_spans, HASHED_SCHEMA
            )
        )
        position = struct("doc_id", "start")
        span_counts = spans.groupBy(SPAN_KEY).agg(
            F.min(position).alias("first"), count("*").alias("n")
        )
        # Materialize so both join sides come from a plain shuffle and skewed partitions are split.
        first_occurrences = materialize(span_counts.where("n > 1").drop("n"))
        duplicates = spans.join(first_occurrences.hint("merge"), SPAN_KEY).where(
            position != col("first")
        )
        duplicates = checkpointed(duplicates.select("doc_id", "start", "end"))
    return remove_text_spans(docs, duplicates)


def _hash_sentence_spans(batch: pa.RecordBatch, config: SpanConfig) -> pa.RecordBatch:
    data, offsets = text_bytes(batch["text"])
    starts, ends = find_marked_runs(~is_whitespace(data), offsets)
    word_hashes = hash_slices(data, starts, ends)
    is_start = _is_sentence_start(data, offsets, starts, ends)
    is_clause_end = np.isin(data[ends - 1], CLAUSE_SEPARATORS)
    is_start[
        _best_split_points(
            is_start[1:], is_clause_end, word_hashes, config.longest_sentence
        )
        + 1
    ] = True
    sentence_starts = np.flatnonzero(is_start)
    row_indices = find_segment_indices(starts[sentence_starts[:-1]], offsets)

    min_end_sentences = np.searchsorted(
        sentence_starts, sentence_starts[:-1] + config.least_words
    )
    end_sentences = np.maximum(
        np.arange(len(row_indices)) + config.n_sentences, min_end_sentences
    )
    valid = np.flatnonzero(
        end_sentences <= offsets_from_lengths(np.bincount(row_indices))[row_indices + 1]
    )
    start_words = sentence_starts[valid]
    end_words = sentence_starts[end_sentences[valid]]
    row_indices = row_indices[valid]
    span_ends = np.minimum(
        np.append(starts, len(data))[end_words], offsets[row_indices + 1]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": (starts[start_words] - offsets[row_indices]).astype(np.int32),
            "end": (span_ends - offsets[row_indices]).astype(np.int32),
            "high": hash_runs(word_hashes, start_words, end_words).view(np.int64),
            "low": hash_runs(mix64(word_hashes), start_words, end_words).view(np.int64),
        }
    )


def _is_sentence_start(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that start a sentence, plus a sentinel after the last word."""
    last_pos = ends - 1
    last_pos -= np.isin(data[last_pos], CLOSING_PUNCTUATION) & (last_pos > starts)
    is_start = np.append(True, np.isin(data[last_pos], SENTENCE_TERMINATORS))
    line_breaks = np.flatnonzero((data == ord("\n")) | (data == ord("\r")))
    is_start[np.searchsorted(starts, np.concatenate([line_breaks, offsets]))] = True
    return is_start


def _best_split_points(
    is_sentence_end: np.ndarray,
    is_clause_end: np.ndarray,
    word_hashes: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return the index of the best word to split after in each sliding window of words."""
    ranks = np.where(is_sentence_end, 0, np.where(is_clause_end, 1, 2)) << 28 | (
        word_hashes >> 36
    ).view(np.int64)
    return (
        sliding_minimum(ranks << 32 | np.arange(len(word_hashes)), window) & 0xFFFFFFFF
    )
