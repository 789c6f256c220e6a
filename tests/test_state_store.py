"""Tests for stateful streaming jobs backed by Spark's state store."""

import json
import random
import time
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from needlemill import PatternSearch, find_in_pieces, find_literal
from needlemill.operators.row_search import RowSearch
from needlemill.sources.literals import patterns_from_values
from needlemill.streaming import runner
from needlemill.streaming.closed_hours import (
    CHAINING_SETTING,
    read_closed_hours,
    start_closed_hours,
)
from needlemill.streaming.seams import find_in_stream, read_boundary_matches
from needlemill.streaming.stitching import BorderStitcher, RangeStitcher
from tests.brute_force.basics import group_by_key, search
from tests.brute_force.streams import matches_by_piece
from tests.odd_warehouse import write_table
from tests.support import assert_rows_equal, override_limits, collect_rows, settings

PATTERNS = ["a", "ab", "aba", "baab", "aaaaaa"]
OVERLAP = 5
NOON = datetime(2025, 3, 1, 12)


def deliver(spark, folder, table_name, rows, files_per_batch=None):
    """Add a Parquet file with the latest mtime to the input directory and return its stream."""
    input_dir = folder / "inbox"
    input_dir.mkdir(exist_ok=True)
    write_table(input_dir / ".part", table_name, rows)
    (input_dir / ".part").rename(
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    )
    time.sleep(0.02)
    return runner.stream_table(spark, str(input_dir), table_name, files_per_batch)


def delete_last_commit(checkpoint_dir):
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink()


def read_state_store(spark, checkpoint_dir):
    return (
        spark.read.format("statestore")
        .load(str(checkpoint_dir))
        .select("key", "value")
        .collect()
    )


def find_new_matches(segment):
    for start, pattern in search(segment.text, PATTERNS):
        if (
            end := start + len(pattern)
        ) > segment.ends_after and start < segment.starts_before:
            chunk_index = np.searchsorted(segment.piece_starts, end) - 1
            yield segment.piece_seqs[chunk_index], end - segment.piece_starts[
                chunk_index
            ], pattern


@pytest.mark.parametrize("seed", range(60))
def test_stitching_yields_each_match_once_for_out_of_order_chunks(seed):
    rng = random.Random(seed)
    range_size = rng.choice([1, 2, 5, 99])
    n_missing = seed % 3
    sizes = rng.choice([[0, 0, 0, 1], [0, 1, 2], [1, 3, 9]])
    texts = {seq: "".join(rng.choices("aab", k=rng.choice(sizes))) for seq in range(50)}
    texts = dict(rng.sample(sorted(texts.items()), 50 - n_missing))
    arrivals = [
        (rng.randrange(6), seq) for seq in [*texts, *rng.choices(list(texts), k=20)]
    ]

    range_states, boundary_state, segments, boundary_updates = {}, [], [], []
    for batch_id, seqs in sorted(group_by_key(arrivals).items()):
        for range_id, received_seqs in group_by_key(
            (seq // range_size, seq) for seq in seqs
        ).items():
            seq_range = range(range_id * range_size, (range_id + 1) * range_size)
            stitcher = RangeStitcher(
                range_states.get(range_id, []), range_id, seq_range, OVERLAP, 3
            )
            for row in stitcher.take(
                pd.DataFrame(
                    {"seq": received_seqs, "text": map(texts.get, received_seqs)}
                )
            ):
                (boundary_updates if row.text is None else segments).append(row)
            range_states[range_id] = stitcher.saved()
        if boundary_updates and batch_id % 2:
            updates_pdf = pd.DataFrame(boundary_updates)
            stitcher = BorderStitcher(boundary_state, OVERLAP)
            for column in ("piece_seqs", "piece_starts"):
                updates_pdf[column] = updates_pdf[column].map(np.array)
            segments += stitcher.take(updates_pdf.sample(frac=1, random_state=seed))
            boundary_state = stitcher.saved()
            boundary_updates = []

    assert_rows_equal(
        [m for segment in segments for m in find_new_matches(segment)],
        matches_by_piece(texts, PATTERNS),
    )
    assert sum(map(len, range_states.values())) <= len(range_states) + n_missing


def test_stream_search_matches_batch_across_crashes_with_bounded_state(spark, tmp_path):
    rng = random.Random(0)
    output_dir = tmp_path / "out"
    sizes = [*(rng.choice([0, 1, 2, 200]) for _ in range(300)), 3, *[0] * 45, 3]
    chunks = [
        (1, seq, "".join(rng.choices("aab", k=size)), NOON)
        for seq, size in enumerate(sizes)
    ]
    chunks += [
        (2, 0, "ba", NOON),
        (2, 1, None, NOON),
        (2, 2, "ab", NOON),
        (None, 0, "a", NOON),
    ]
    arrivals = rng.sample(chunks, len(chunks)) + rng.sample(chunks, 40)
    patterns_df = patterns_from_values(spark, PATTERNS)
    row_search = RowSearch(patterns_df)
    with override_limits(spark, bucket_rows=20), settings(
        spark, {"spark.sql.shuffle.partitions": 2}
    ):
        for batch_id in range(3):
            stream_df = deliver(spark, tmp_path, "chunks", arrivals[batch_id::3])
            find_in_stream(
                stream_df, row_search, str(output_dir)
            ).borders.awaitTermination()
            if batch_id < 2:
                delete_last_commit(
                    output_dir / ("ranges", "borders")[batch_id] / "checkpoint"
                )

    def resolve_match_position(stream_id, end_seq, end_offset, pattern):
        preceding_texts = (
            text or ""
            for chunk_stream_id, seq, text, _ in chunks
            if chunk_stream_id == stream_id and seq < end_seq
        )
        return (
            stream_id,
            sum(map(len, preceding_texts)) + end_offset - len(pattern),
            pattern,
            end_seq,
        )

    batch_matches_df = find_in_pieces(
        spark.read.parquet(f"{tmp_path}/inbox"), "stream_id", PatternSearch(patterns_df)
    )
    stream_matches = [
        resolve_match_position(*row)
        for row in collect_rows(read_boundary_matches(spark, str(output_dir)))
    ]
    assert_rows_equal(batch_matches_df.drop("crosses_pieces"), stream_matches)

    range_states, (boundary_state,) = (
        read_state_store(spark, output_dir / name / "checkpoint")
        for name in ("ranges", "borders")
    )
    assert (
        len(range_states) == 18 + 1
        and max(len(json.dumps(state.value)) for state in range_states) < 100
    )
    assert len(json.dumps(boundary_state.value)) < 200


def test_idle_stream_state_is_evicted(spark, tmp_path):
    stream_df = deliver(
        spark, tmp_path, "chunks", [(1, 0, "b", NOON), (1, 1, "aab", NOON)]
    )
    row_search = RowSearch(patterns_from_values(spark, ["baab"]))
    output_dir = str(tmp_path / "out")
    with pytest.raises(ValueError, match="interval"):
        find_in_stream(
            stream_df, row_search, output_dir, forget_after=timedelta(hours=1)
        )
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        queries = find_in_stream(
            stream_df, row_search, output_dir, "0.2 seconds", timedelta(milliseconds=1)
        )
    deadline = time.monotonic() + 60
    state_row_counts = []
    while state_row_counts[-1:] != [0] and time.monotonic() < deadline:
        queries.ranges.awaitTermination(1)
        state_row_counts = [
            progress.stateOperators[0].numRowsTotal
            for progress in queries.ranges.recentProgress
        ]
    for query in queries:
        query.stop()
    assert (state_row_counts[0], state_row_counts[-1]) == (1, 0)
    assert_rows_equal(read_boundary_matches(spark, output_dir), [(1, 1, 3, "baab")])


def test_find_literal_returns_overlapping_matches_in_stream(spark, tmp_path):
    stream_df = deliver(spark, tmp_path, "chunks", [(1, 0, "ababa", NOON)]).select(
        "seq", "text"
    )
    writer = find_literal(stream_df, "aba").writeStream.option(
        "path", f"{tmp_path}/found"
    )
    runner.start(writer, str(tmp_path), None).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/found"), [(0, 0, "aba"), (0, 2, "aba")]
    )


@pytest.mark.parametrize("restarts", [False, True])
def test_hourly_window_is_emitted_once_and_late_data_is_dropped(
    cramped, tmp_path, restarts
):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    pre_epoch = datetime(1900, 1, 1)
    batches = [
        [
            (NOON, "aa"),
            (pre_epoch, "a"),
            (None, "a"),
            (NOON + 3 * hour - microsecond, "x"),
        ],
        [(NOON + hour - microsecond, None), (NOON + 3 * hour, "x")],
        [(NOON, "aaaa"), (NOON + hour, "a"), (NOON + 5 * hour, "x")],
    ]
    row_search = RowSearch(patterns_from_values(cramped, ["a"]))
    output_dir = tmp_path / "out"
    for batch in batches:
        rows = [
            (0, None, None, None, text, None, created_at, NOON)
            for created_at, text in batch
        ]
        stream_df = deliver(cramped, tmp_path, "texts", rows, files_per_batch=1)
        if restarts:
            start_closed_hours(
                stream_df, row_search, str(output_dir)
            ).awaitTermination()
            delete_last_commit(output_dir / "checkpoint")
    start_closed_hours(stream_df, row_search, str(output_dir)).awaitTermination()

    expected = [(pre_epoch, 1, 1, 1), (NOON, 2, 1, 2)]
    expected += [(NOON + hour, 1, 1, 1), (NOON + 2 * hour, 1, 0, 0)]
    assert_rows_equal(read_closed_hours(cramped, str(output_dir)), expected)
    assert len(read_state_store(cramped, output_dir / "checkpoint")) == 2
    assert cramped.conf.get(CHAINING_SETTING) == "true"
