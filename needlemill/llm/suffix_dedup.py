"""Exact substring deduplication: remove long substrings that also occur earlier in the corpus.

A single corpus-wide suffix array cannot be shared across tasks, so the corpus is partitioned to
co-locate identical *windows* (substrings of the minimum match length):

1. A window's *anchor* is its minimizer: the smallest hash among its substrings of about a third of
   its length. Consecutive windows usually share an anchor, and together form a *fragment*. Every
   window belongs to exactly one fragment, and identical windows have the same anchor.
2. Fragments are grouped by anchor, without their text, and those with a unique anchor are dropped.
3. The remaining fragments are joined to their text and batched by anchor. Each batch's
   Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array are built column by column
   (:mod:`bwt`) and used to find its duplicate windows.

Each BWT pass rewrites the whole batch. To reduce the number of passes, a *symbol* spans several
bytes (ten for a 100-byte window), and each fragment is encoded as one string per symbol alignment.

Two kinds of exact duplicate would only inflate the batches, so they are deduplicated up front,
keeping the first occurrence: identical documents, matched by SHA-256, and fragments that occur more
than ``MOST_SORTED_COPIES`` times, matched by two 64-bit hashes.

A *hot anchor* is shared by many distinct fragments, as at the boundary of a frequent passage, and
would produce an oversized batch. To avoid this skew, each of its windows uses its own hash as the
anchor, which distributes them across all tasks.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from needlemill.functions.ragged import (
    flat_lists,
    offsets_from_lengths,
    find_segment_indices,
    ranges,
    run_offsets,
)
from needlemill.llm.buffers import (
    GOLDEN_GAMMA,
    binary_array,
    hash_slices,
    merge_spans,
    mix64,
    sliding_minimum,
    text_bytes,
    sliding_uint64,
)
from needlemill.llm.bwt import sort_suffixes
from needlemill.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    scratch_tables,
    split_batches,
    rebatch_by_key,
)
from needlemill.llm.removal import SPAN_SCHEMA, remove_spans, remove_text_spans
from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.partitioning import range_bucket_id, repartition_if_small
from needlemill.plans.storage import arrow_uri, checkpointed, ensure_shared_folder

FRAGMENT_SCHEMA = f"{SPAN_SCHEMA}, anchor long, content long"
FOLDED_BYTES = 8 << 20
MOST_SORTED_COPIES = 32
BLOCK_WINDOWS = 1 << 16
SKEW_PROBE_ONE_IN = 16
MOST_CROWDED_ANCHORS = 1 << 20


def remove_repeated_bytes(docs: DataFrame, window: int = 100, **options) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs earlier.

    Texts are treated as UTF-8, and matches never cross document boundaries. Occurrences are ordered
    by ``doc_id``, then by start offset. They may overlap, and are detected on the original input.
    ``options`` are passed to :func:`repeated_spans`.

    Returns:
        The columns of ``docs`` plus ``removed`` (the merged byte ranges removed) and ``kept`` (the
        remaining bytes); both overwrite existing columns of those names. Empty input gives empty
        output. Nothing is removed from texts that are null, empty or shorter than ``window``. Rows
        with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs)
    return remove_spans(docs, repeated_spans(docs, window, **options))


def remove_repeated_text(docs: DataFrame, window: int = 100, **options) -> DataFrame:
    """Like :func:`remove_repeated_bytes`, but update ``text``, dropping partly covered characters."""
    docs = deduplicate_by_id(docs)
    return remove_text_spans(docs, repeated_spans(docs, window, **options))


def repeated_spans(
    docs: DataFrame, window: int, *, crowd: int = 512, scratch_folder: str | None = None
) -> DataFrame:
    """Return ``(doc_id, start, end)`` byte ranges that cover exactly the duplicate substrings.

    Args:
        docs: rows with a unique ``doc_id`` and a ``text``.
        crowd: approximate number of distinct fragments above which an anchor is considered hot.
            Does not affect the result.
        scratch_folder: where each task creates, then deletes, a temporary directory for its
            sequential BWT files. Defaults to the shared folder. The files are private to the task,
            so use a disk available on every executor if the shared folder is an object store.
    """
    if window < 8:
        raise ValueError(f"A window must have at least 8 bytes, not {window}")
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    scratch_uri = arrow_uri(spark, scratch_folder or ensure_shared_folder(spark))

    def compare_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, parent_dir = FileSystem.from_uri(scratch_uri)
        task_dir = f"{parent_dir}/transform-{uuid.uuid4().hex}"
        file_system.create_dir(task_dir)
        try:
            for batch, _ in rebatch_by_key(split_batches(batches), ["anchor"]):
                yield _duplicate_window_spans(
                    batch, window, SubTreeFileSystem(task_dir, file_system)
                )
        finally:
            file_system.delete_dir(task_dir)

    with scratch_tables(spark, "repeated-bytes") as materialize:
        duplicate_docs = materialize(_exact_duplicate_spans(texts, window, materialize))
        unique_docs = texts.join(
            hint_join_by_size(duplicate_docs.select("doc_id")), "doc_id", "left_anti"
        )
        fragments = _extract_fragments(
            unique_docs, window, _estimate_hot_anchors(unique_docs, window, crowd)
        )
        shared = materialize(_filter_shared_anchors(fragments, window))
        candidates = _fetch(
            texts, shared.where("anchor is not null"), window
        ).repartition("anchor")
        matches = candidates.sortWithinPartitions("anchor").mapInArrow(
            compare_fragments, SPAN_SCHEMA
        )
        exact_duplicates = duplicate_docs.union(
            shared.where("anchor is null").drop("anchor")
        )
        return checkpointed(_merge_document_spans(exact_duplicates.union(matches)))


def _exact_duplicate_spans(
    texts: DataFrame, window: int, materialize: Callable
) -> DataFrame:
    """Return a span for each document of at least ``window`` bytes that duplicates an earlier one."""
    size = octet_length("text")
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = materialize(
        texts.where(size >= window).select("doc_id", size.alias("end"), digest)
    )
    digest_counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    duplicates = digests.join(
        materialize(digest_counts.where("n > 1")).hint("merge"), "digest"
    )
    return duplicates.where("doc_id > first").select(
        "doc_id", lit(0).alias("start"), "end"
    )


def _extract_fragments(texts: DataFrame, window: int, crowded: np.ndarray) -> DataFrame:
    hot_anchors_bc = texts.sparkSession.sparkContext.broadcast(crowded)

    def fragment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        to_fragments = partial(
            _fragment_batch, window=window, crowded=hot_anchors_bc.value
        )
        return map(to_fragments, split_batches(batches, FOLDED_BYTES))

    # Sort by id so a batch's first occurrence is its earliest and retries produce the same batches.
    return (
        repartition_if_small(texts)
        .sortWithinPartitions("doc_id")
        .mapInArrow(fragment_partition, FRAGMENT_SCHEMA)
    )


def _estimate_hot_anchors(texts: DataFrame, window: int, crowd: int) -> np.ndarray:
    """Estimate hot anchors from a sample. The estimate does not affect the deduplication result."""
    sample = texts.where(xxhash64("doc_id") % SKEW_PROBE_ONE_IN == 0)
    fragments = _extract_fragments(sample, window, np.empty(0, np.int64)).where(
        "content is not null"
    )
    counts = fragments.groupBy("anchor").agg(count_distinct("content").alias("n"))
    hot_anchors = checkpointed(
        counts.where(col("n") > max(crowd // SKEW_PROBE_ONE_IN, 1))
    )
    if hot_anchors.count() > MOST_CROWDED_ANCHORS:
        hot_anchors = hot_anchors.orderBy(desc("n"), "anchor").limit(
            MOST_CROWDED_ANCHORS
        )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy())


def _filter_shared_anchors(fragments: DataFrame, window: int) -> DataFrame:
    """Keep known duplicates, marked by a null anchor, and all other fragments that share an anchor.

    Each anchor is rekeyed to the offset bucket of its first occurrence. This merges adjacent anchors
    of a repeated passage, so the overlap between their fragments is sorted only once.
    """
    by_anchor = Window.partitionBy("anchor")
    content_hash = col("content")
    with_counts = fragments.withColumn("n_sharing", count("*").over(by_anchor))
    same_content = by_anchor.orderBy(content_hash).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    prev_hash = lag(content_hash).over(
        by_anchor.orderBy(content_hash, "doc_id", "start")
    )
    is_duplicate = (
        count("*").over(same_content) > MOST_SORTED_COPIES
    ) & content_hash.eqNullSafe(prev_hash)
    first_occurrence = F.min(struct("doc_id", "start")).over(by_anchor)
    bucket_key = xxhash64(
        first_occurrence.doc_id,
        range_bucket_id(first_occurrence.start, 3 * window // 2),
    )
    anchor = when(content_hash.isNotNull() & ~is_duplicate, bucket_key).alias("anchor")
    shared = with_counts.where("content is null or n_sharing > 1")
    return shared.select("doc_id", "start", "end", anchor)


def _fetch(texts: DataFrame, fragments: DataFrame, window: int) -> DataFrame:
    """Add each fragment's ``text``, merging same-anchor fragments whose windows are consecutive."""
    fragments_by_doc = fragments.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end", "anchor"))).alias("wanted")
    )

    def slice_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = text_bytes(batch["text"])
            spans, row_indices = flat_lists(batch["wanted"])
            starts, ends, anchors = (field.to_numpy() for field in spans.flatten())
            n_skipped = starts - offsets_from_lengths(ends - starts - window + 1)[:-1]
            group_offsets = run_offsets(row_indices, anchors, n_skipped)
            starts, anchors, row_indices = (
                values[group_offsets[:-1]] for values in (starts, anchors, row_indices)
            )
            ends = ends[group_offsets[1:] - 1]
            fragment_bytes = data[ranges(offsets[row_indices] + starts, ends - starts)]
            text = binary_array(fragment_bytes, offsets_from_lengths(ends - starts))
            columns = [batch["doc_id"].take(row_indices), starts, anchors, text]
            yield pa.record_batch(columns, ["doc_id", "start", "anchor", "text"])

    joined = texts.join(fragments_by_doc.hint("merge"), "doc_id")
    return joined.mapInArrow(
        slice_fragments, "doc_id long, start int, anchor long, text binary"
    )


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans within each document, reducing the row count roughly tenfold."""
    by_doc = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("opens", col("start") > prev_max_end)
    running_frame = by_doc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    span_groups = flagged.withColumn(
        "run", count_if("opens").over(running_frame)
    ).groupBy("doc_id", "run")
    return span_groups.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).drop("run")


def _fragment_batch(
    batch: pa.RecordBatch, window: int, crowded: np.ndarray
) -> pa.RecordBatch:
    """Split a batch of documents into fragments, given the sorted hot anchors in ``crowded``.

    Frequent duplicates within the batch are merged into spans, which get a null content hash and a
    synthetic anchor that spreads them across partitions.
    """
    data, offsets = text_bytes(batch["text"])
    blocks = [
        _fragment_block(data, offsets, block_start, window, crowded)
        for block_start in range(0, len(data) - window + 1, BLOCK_WINDOWS)
    ]
    starts, ends, anchors, content_hashes = np.hstack(
        [np.empty((4, 0), np.int64), *blocks]
    )
    _, first_indices, inverse, counts = np.unique_all(content_hashes)
    is_duplicate = (starts > starts[first_indices][inverse]) & (
        anchors == anchors[first_indices][inverse]
    )
    is_duplicate &= counts[inverse] > MOST_SORTED_COPIES
    spans = starts, ends, find_segment_indices(starts, offsets)
    duplicate_spans = merge_spans(*(values[is_duplicate] for values in spans))
    starts, ends, row_indices = (
        np.append(values[~is_duplicate], merged)
        for values, merged in zip(spans, duplicate_spans)
    )

    doc_ids = batch["doc_id"].to_numpy()[row_indices]
    n_unmerged = len(starts) - len(duplicate_spans[0])
    synthetic_anchors = mix64(
        doc_ids.view(np.uint64) * GOLDEN_GAMMA + starts.view(np.uint64)
    ).view(np.int64)
    null_hashes = pa.nulls(len(duplicate_spans[0]), pa.int64())
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "end": (ends - offsets[row_indices]).astype(np.int32),
            "anchor": np.append(anchors[~is_duplicate], synthetic_anchors[n_unmerged:]),
            "content": pa.concat_arrays(
                [pa.array(content_hashes[~is_duplicate]), null_hashes]
            ),
        }
    )


def _fragment_block(
    data: np.ndarray,
    offsets: np.ndarray,
    block_start: int,
    window: int,
    crowded: np.ndarray,
) -> np.ndarray:
    """Return fragment starts, ends, anchors and content hashes for one block of windows."""
    block = data[block_start : block_start + BLOCK_WINDOWS + window - 1]
    n_words = max(window // 24, 1)
    word_hashes = mix64(sliding_uint64(block))
    hashes = word_hashes[: len(block) - 8 * n_words + 1]
    for i in range(1, n_words):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[8 * i : 8 * i + len(hashes)]

    # Pack the position into the low bits to break ties by leftmost position and recover the argmin.
    keys = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = sliding_minimum(keys, window - 8 * n_words + 1)
    local_offsets = (
        offsets[
            slice(*np.searchsorted(offsets, [block_start, block_start + len(block)]))
        ]
        - block_start
    )
    text_boundaries = np.clip(
        np.concatenate([local_offsets, local_offsets - window + 1]), 0, len(minimizers)
    )
    boundaries = np.sort(np.concatenate([run_offsets(minimizers), text_boundaries]))
    starts = boundaries[:-1]
    n_windows = np.diff(boundaries)
    text_ends = (
        offsets[find_segment_indices(block_start + starts, offsets) + 1] - block_start
    )
    is_valid = (n_windows > 0) & (starts + window <= text_ends)
    starts = starts[is_valid]
    n_windows = n_windows[is_valid]
    anchors = hashes[minimizers[starts].astype(np.uint32)].view(np.int64)

    is_hot = np.searchsorted(crowded, anchors) < np.searchsorted(
        crowded, anchors, "right"
    )
    n_parts = np.where(is_hot, n_windows, 1)
    starts = ranges(starts, n_parts)
    is_hot_window = np.repeat(is_hot, n_parts)
    ends = starts + np.repeat(n_windows // n_parts, n_parts) + window - 1
    content_hashes = hash_slices(block, starts, ends).view(np.int64)
    anchors = np.repeat(anchors, n_parts)
    anchors[is_hot_window] = hash_slices(
        block, starts[is_hot_window], ends[is_hot_window], 1
    ).view(np.int64)
    return np.stack([block_start + starts, block_start + ends, anchors, content_hashes])


def _duplicate_window_spans(
    batch: pa.RecordBatch, window: int, folder: FileSystem
) -> pa.RecordBatch:
    """Return the spans of duplicate windows in a batch of fragments, excluding first occurrences."""
    batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = text_bytes(batch["text"])
    stride = math.isqrt(window)
    symbols, string_offsets, positions = _symbol_strings(data, offsets, window, stride)
    suffixes = sort_suffixes(symbols, string_offsets, folder)
    matches_previous = suffixes.common >= window // stride
    match_indices = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    positions = positions[suffixes.starts[match_indices]]
    group_offsets = np.append(
        np.flatnonzero(~matches_previous[match_indices]), len(match_indices)
    )
    first_positions = np.repeat(
        np.minimum.reduceat(positions, group_offsets[:-1]), np.diff(group_offsets)
    )
    duplicate_starts = np.sort(positions[positions != first_positions])
    starts, ends, row_indices = merge_spans(
        duplicate_starts,
        duplicate_starts + window,
        find_segment_indices(duplicate_starts, offsets),
    )
    shifts = batch["start"].to_numpy()[row_indices] - offsets[row_indices]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": (starts + shifts).astype(np.int32),
            "end": (ends + shifts).astype(np.int32),
        }
    )


def _symbol_strings(
    data: np.ndarray, offsets: np.ndarray, window: int, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode fragments as symbol strings; return the symbols, string offsets and byte positions.

    Symbols start ``stride`` bytes apart and overlap so that a whole number of them covers exactly
    one window. They are dictionary-encoded by their bytes, so ids cannot collide.
    """
    width, (starts, ends) = stride + window % stride, _split_long_fragments(
        offsets, window
    )
    n_strings = np.minimum(ends - starts - window + 1, stride)
    string_starts = ranges(starts, n_strings)
    lengths = (np.repeat(ends, n_strings) - string_starts - width) // stride + 1
    positions = np.repeat(string_starts, lengths) + stride * ranges(0, lengths)
    symbol_bytes = np.ascontiguousarray(sliding_window_view(data, width))
    all_symbols = pa.Array.from_buffers(
        pa.binary(width), len(symbol_bytes), [None, pa.py_buffer(symbol_bytes)]
    )
    return (
        all_symbols.dictionary_encode().indices.to_numpy()[positions],
        offsets_from_lengths(lengths),
        positions,
    )


def _split_long_fragments(
    offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split long fragments into overlapping parts so that each window falls in exactly one part.

    A batch needs one BWT pass per symbol of its longest string, even if few strings are that long.
    """
    max_windows = 2 * window
    n_parts = (np.diff(offsets) - window) // max_windows + 1
    starts = np.repeat(offsets[:-1], n_parts) + max_windows * ranges(0, n_parts)
    return starts, np.minimum(
        starts + max_windows + window - 1, np.repeat(offsets[1:], n_parts)
    )
