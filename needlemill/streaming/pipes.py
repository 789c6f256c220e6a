"""Process pipes: text streams delivered as ``(stream_id, seq, text, sent_at)`` pieces.

Pieces may be late, duplicated or out of order. A pipe is readable up to its first missing sequence
number. Later pieces are buffered in a table, one row each, and their text is not shuffled again
until it is ready. Every step groups by piece or by range of pieces, so even a skewed pipe with a
third of the traffic is distributed across the cluster.

Each batch reads the pre-batch snapshot of every table, so its writes may happen in any order.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, right, struct
from pyspark.sql.streaming import StreamingQuery

from needlemill.dictionary.store import load_search
from needlemill.functions.strings import null_to_empty
from needlemill.operators.pieces import find_in_segments, join_pieces
from needlemill.plans.concurrency import run_concurrently
from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.storage import checkpointed
from needlemill.sinks.keyed_table import KeyedTable
from needlemill.sinks.tables import read_batches, store_batch
from needlemill.streaming.runner import start_batches

PIECE_KEY = ["stream_id", "seq"]


class _BatchProgress(NamedTuple):
    """State changes for the pipes in one micro-batch.

    Attributes:
        pipes: each pipe's stored state, if any, with the updated ``next_seq``.
        ready: the pieces that have become readable; may contain duplicates.
        update_waiting: upserts blocked pieces into the pending table and deletes released ones.
    """

    pipes: DataFrame
    ready: DataFrame
    update_waiting: Callable[[], None]


def pipe_progress_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the state table maintained by :func:`start_pipe_progress`."""
    schema = (
        "stream_id bigint, next_seq bigint, n_chars_ready bigint, n_waiting bigint, "
        "waiting_since timestamp_ntz"
    )
    return KeyedTable(spark, f"{folder}/progress", schema, ["stream_id"])


def start_pipe_progress(
    pieces: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track each pipe's readable offset and the number of pieces blocked by a sequence gap."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        progress = pipe_progress_table(batch.sparkSession, folder)
        pending = _pending_pieces_table(batch, folder)
        pipes, ready, update_pending = _compute_batch_progress(
            batch, batch_id, progress, pending
        )
        update_pending()
        char_deltas = (
            ready.distinct().groupBy("stream_id").agg(F.sum("n_chars").alias("gain"))
        )
        backlogs = (
            pending.read(among=pipes.select("stream_id"))
            .groupBy("stream_id")
            .agg(count("*").alias("n_waiting"), F.min("sent_at").alias("waiting_since"))
        )
        updated = (
            pipes.select("stream_id", "next_seq", "n_chars_ready")
            .join(char_deltas, "stream_id", "left")
            .join(backlogs, "stream_id", "left")
            .fillna(0)
            .withColumn("n_chars_ready", col("n_chars_ready") + col("gain"))
        )
        progress.merge(updated, number=batch_id)

    with_lengths = pieces.withColumn("n_chars", length(null_to_empty(col("text"))))
    return start_batches(
        with_lengths.select(*PIECE_KEY, "n_chars", "sent_at"),
        process_batch,
        folder,
        interval,
    )


def start_pipe_search(
    pieces: DataFrame, dictionary_folder: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Search pipes with a saved dictionary, across piece boundaries, batches and restarts.

    Between batches, each pipe's state holds its length and its trailing overlap characters.
    """
    search = load_search(pieces.sparkSession, dictionary_folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pending = _pending_pieces_table(batch, folder)
        schema = "stream_id bigint, next_seq bigint, n_chars bigint, tail string"
        positions = KeyedTable(spark, f"{folder}/positions", schema, ["stream_id"])
        pipes, ready, update_pending = _compute_batch_progress(
            batch, batch_id, positions, pending
        )
        pipes = pipes.fillna({"n_chars": 0, "tail": ""})
        segments = checkpointed(_build_ready_segments(pipes, ready, search.overlap))
        new_matches = find_in_segments(segments, search).where(col("end_seq") >= 0)
        matches = new_matches.select("stream_id", "position", "pattern")
        updated_state = _updated_pipe_state(pipes, segments, search.overlap)
        run_concurrently(
            spark,
            partial(store_batch, matches, folder, "matches", batch_id),
            partial(positions.merge, updated_state, number=batch_id),
            update_pending,
        )

    return start_batches(
        pieces.select(*PIECE_KEY, "text"), process_batch, folder, interval
    )


def read_pipe_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``(stream_id, position, pattern)`` rows written by :func:`start_pipe_search`."""
    schema = "stream_id bigint, position bigint, pattern string"
    return read_batches(spark, folder, "matches", schema)


def _pending_pieces_table(batch: DataFrame, folder: str) -> KeyedTable:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in batch.dtypes)
    return KeyedTable(batch.sparkSession, f"{folder}/waiting", schema, PIECE_KEY)


def _compute_batch_progress(
    batch: DataFrame, batch_id: int, state: KeyedTable, pending: KeyedTable
) -> _BatchProgress:
    """Advance each pipe to its first missing sequence number, found from the piece keys alone."""
    seq = col("seq")
    first_unread = col("first_unread")
    next_seq = col("next_seq")
    batch_keys = checkpointed(batch.select(*PIECE_KEY).distinct())
    stream_ids = batch_keys.select("stream_id").distinct()
    previous_state = state.read(batch_id, among=stream_ids).withColumnRenamed(
        "next_seq", "first_unread"
    )
    pipes = checkpointed(
        stream_ids.join(previous_state, "stream_id", "left").fillna(0, "first_unread")
    )

    # A pipe advances only when its next expected piece arrives, so skip all other backlogs.
    expected_keys = pipes.select("stream_id", first_unread.alias("seq"))
    advancing_ids = expected_keys.join(batch_keys, PIECE_KEY, "left_semi").select(
        "stream_id"
    )
    pending_keys = checkpointed(
        pending.read(before=batch_id, among=advancing_ids).select(*PIECE_KEY)
    )
    available_keys = batch_keys.union(pending_keys)
    gaps = (
        available_keys.withColumn("seq", seq + 1)
        .union(expected_keys)
        .join(available_keys, PIECE_KEY, "left_anti")
        .join(hint_join_by_size(pipes.select("stream_id", first_unread)), "stream_id")
        .where(seq >= first_unread)
    )
    first_gaps = gaps.groupBy("stream_id").agg(F.min(seq).alias("next_seq"))
    pipes = checkpointed(pipes.join(first_gaps, "stream_id"))

    ranges = hint_join_by_size(pipes.select("stream_id", first_unread, next_seq))
    is_ready = (seq >= first_unread) & (seq < next_seq)
    with_ranges = batch.join(ranges, "stream_id")
    released_keys = (
        pending_keys.join(ranges, "stream_id").where(is_ready).select(*PIECE_KEY)
    )
    ready = with_ranges.where(is_ready).select(*batch.columns)
    blocked = with_ranges.where(seq > next_seq).select(*batch.columns).distinct()
    return _BatchProgress(
        pipes,
        ready.union(pending.read(before=batch_id, among=released_keys)),
        partial(pending.merge, blocked, deletes=released_keys, number=batch_id),
    )


def _build_ready_segments(
    pipes: DataFrame, ready: DataFrame, overlap: int
) -> DataFrame:
    """Concatenate ready pieces into segments, prepending each pipe's stored tail as piece -1."""
    tails = pipes.select("stream_id", lit(-1).alias("seq"), col("tail").alias("text"))
    base_offsets = pipes.select(
        "stream_id", (col("n_chars") - length("tail")).alias("origin")
    )
    return (
        join_pieces(ready.unionByName(tails), "stream_id", overlap)
        .join(hint_join_by_size(base_offsets), "stream_id")
        .withColumn("start", col("start") + col("origin"))
    )


def _updated_pipe_state(
    pipes: DataFrame, segments: DataFrame, overlap: int
) -> DataFrame:
    segment_ends = segments.select(
        "stream_id",
        (col("start") + length("text")).alias("n_chars"),
        right("text", lit(overlap)).alias("tail"),
    )
    return (
        pipes.unionByName(segment_ends, allowMissingColumns=True)
        .groupBy("stream_id")
        .agg(
            F.max("next_seq").alias("next_seq"),
            F.max(struct("n_chars", "tail")).alias("last"),
        )
        .select("stream_id", "next_seq", "last.*")
    )
