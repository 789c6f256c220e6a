"""Tests for streaming jobs with out-of-order batches and one crash injected just before a commit."""

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from needlemill.jobs.build import build_compact
from needlemill.operators.history import PatternHistory
from needlemill.operators.search import PatternSearch
from needlemill.queries import inputs
from needlemill.sinks.tables import read_batches
from needlemill.sources.folders import file_id
from needlemill.sources.literals import patterns_from_values
from needlemill.sources.tables import read_table
from needlemill.streaming import pipes, runner, texts, totals
from tests.brute_force import streams
from tests.brute_force.basics import search
from tests.odd_warehouse import write_table
from tests.support import (
    assert_rows_equal,
    override_limits,
    settings,
    shuffle_records_written,
)

N_INPUT_BATCHES = 3
CRASHING_BATCH = 1
START = datetime(2025, 3, 1)


@pytest.fixture(autouse=True)
def crash_once(monkeypatch):
    """Fail one batch after all its writes, so that the restart replays it."""
    crashed_batches = []

    def start_crashing_query(stream_df, process_batch, folder, interval):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == CRASHING_BATCH and not crashed_batches:
                crashed_batches.append(batch_id)
                raise RuntimeError("planned crash")

        return runner.start_batches(stream_df, process_and_crash, folder, interval)

    for module in (pipes, texts, totals):
        monkeypatch.setattr(module, "start_batches", start_crashing_query)


def run_stream_with_restart(start_query):
    try:
        start_query().awaitTermination()
    except StreamingQueryException as error:
        assert "planned crash" in str(error)
        start_query().awaitTermination()


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def feed(spark, odd, tmp_path, out):
    def ingest_in_batches(table_name, start_query, **options):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        rows = [tuple(vars(row).values()) for row in getattr(odd, table_name)]
        for batch_id in range(N_INPUT_BATCHES):
            write_table(
                input_dir / f"{batch_id}.parquet",
                table_name,
                rows[batch_id::N_INPUT_BATCHES],
            )
            stream_df = runner.stream_table(spark, str(input_dir), table_name)
            run_stream_with_restart(
                partial(start_query, stream_df, folder=out, **options)
            )

    return ingest_in_batches


@pytest.fixture(scope="module")
def dictionary(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dictionary"))
    build_compact(read_table(spark, odd.data_dir, "motifs"), folder)
    return folder


@pytest.fixture(scope="module")
def standing(spark, odd):
    return inputs.build_motif_search(spark, odd.data_dir)


@pytest.fixture(scope="module")
def own_lists(spark, odd):
    return inputs.build_pattern_set_search(spark, odd.data_dir)


def test_text_search(spark, odd, feed, dictionary, out):
    feed("texts", texts.start_text_search, dictionary_folder=dictionary)
    assert_rows_equal(
        texts.read_text_matches(spark, out), streams.stream_text_matches(odd)
    )


def test_point_in_time_search(spark, odd, feed, out):
    tables = (
        read_table(spark, odd.data_dir, name) for name in ("patterns", "pattern_edits")
    )
    feed("texts", texts.start_historic_search, history=PatternHistory(*tables))
    expected = streams.stream_search_with_changing_patterns(odd)
    assert_rows_equal(texts.read_text_matches(spark, out), expected)


def test_validated_search_quarantines_invalid_texts(spark, odd, feed, own_lists, out):
    pattern_sets_df = read_table(spark, odd.data_dir, "pattern_sets")
    feed("texts", texts.start_checked_search, sets=pattern_sets_df, search=own_lists)
    expected_routes = list(streams.stream_alphabet_quarantine(odd))
    assert_rows_equal(texts.read_routes(spark, out), expected_routes)
    quarantine_df = read_batches(
        spark, out, "quarantine", "doc_id bigint, route string"
    )
    assert_rows_equal(
        quarantine_df, [row[:2] for row in expected_routes if row[1] != "searched"]
    )
    assert texts.read_text_matches(spark, out).count() == sum(
        row[3] or 0 for row in expected_routes
    )


def test_folder_search(spark, odd, standing, tmp_path, out):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    non_empty_files = [row for row in odd.text_files if row.content]
    first_empty, *other_empty = (row for row in odd.text_files if row.content == b"")
    for batch in (
        non_empty_files[::2],
        [*non_empty_files[1::2], first_empty],
        other_empty,
    ):
        for row in batch:
            (input_dir / f"{row.file_id}.txt").write_bytes(row.content)
        run_stream_with_restart(
            partial(texts.start_folder_search, spark, str(input_dir), standing, out)
        )
    log_df = texts.read_file_log(spark, out).withColumn("file_name", file_id("txt"))
    assert_rows_equal(log_df, streams.stream_file_drop_search(odd))


def test_folder_search_handles_oversized_files_and_files_deleted_before_replay(
    spark, tmp_path, out
):
    patterns = ["é\nAB", "ABA", "A" * 30]
    text = "ABABAé\n" * 9 + "A" * 40
    input_dir = tmp_path / "in box"
    (input_dir / "late").mkdir(parents=True)
    pattern_search = PatternSearch(patterns_from_values(spark, patterns))
    start_query = partial(
        texts.start_folder_search, spark, str(input_dir), pattern_search, out
    )
    file_size_limit = settings(spark, {"spark.sql.sources.binaryFile.maxLength": 16})
    with file_size_limit, override_limits(spark, piece_bytes=7, segment_pieces=2):
        (input_dir / "50%+.txt").write_bytes(text.replace("\n", "\r\n").encode())
        start_query().awaitTermination()
        # Synthetic test data: a file whose last byte is invalid UTF-8.
        (input_dir / "late/spoiled").write_bytes(b"ABA" * 9 + b"\xff")
        (deleted_file := input_dir / "gone").write_text("ABA")
        with pytest.raises(StreamingQueryException, match="planned crash"):
            start_query().awaitTermination()
        deleted_file.unlink()
        start_query().awaitTermination()

    expected_matches = [("50%+.txt", *match) for match in search(text, patterns)]
    skipped_files = [
        ("late/spoiled", "undecodable", None, None),
        ("gone", "missing", None, None),
    ]
    expected_log = [
        ("50%+.txt", "searched", len(text), len(expected_matches)),
        *skipped_files,
    ]
    assert_rows_equal(texts.read_file_log(spark, out), expected_log)
    read_output = partial(read_batches, spark, out)
    assert_rows_equal(
        read_output("matches", "file_name string, position bigint, pattern string"),
        expected_matches,
    )
    quarantined_rows = (
        read_output("quarantine", "seq bigint, content binary").sort("seq").collect()
    )
    assert (
        b"".join(row.content for row in quarantined_rows)
        == (input_dir / "late/spoiled").read_bytes()
    )


def test_hourly_counts(spark, odd, feed, standing, out):
    feed("texts", totals.start_hourly_counts, search=standing)
    assert_rows_equal(
        totals.hourly_counts(spark, out).read(), streams.stream_hourly_match_counts(odd)
    )


def test_final_hourly_counts_wait_for_watermark(spark, odd, standing, tmp_path, out):
    read_table(spark, odd.data_dir, "texts").write.parquet(f"{tmp_path}/inbox")
    stream_df = runner.stream_table(spark, f"{tmp_path}/inbox", "texts")
    writer = totals.final_hourly_counts(stream_df, standing, "2 hours").writeStream
    runner.start(writer.option("path", f"{out}/counts"), out, None).awaitTermination()
    window_start_cutoff = max(
        row.created_at for row in odd.texts if row.created_at
    ) - timedelta(hours=3)
    expected = [
        row[:3]
        for row in streams.stream_hourly_match_counts(odd)
        if row[0] <= window_start_cutoff
    ]
    assert_rows_equal(spark.read.parquet(f"{out}/counts"), expected)


def test_running_totals(spark, odd, feed, own_lists, out):
    feed("texts", totals.start_running_totals, search=own_lists)
    expected = streams.stream_running_pattern_totals(odd)
    assert_rows_equal(totals.running_totals(spark, out).read(), expected)


def test_bursts(spark, odd, feed, own_lists, out):
    feed("texts", totals.start_bursts, search=own_lists)
    assert_rows_equal(
        totals.bursts(spark, out).read(), streams.stream_match_bursts(odd)
    )


def test_chunk_stream_progress(spark, odd, feed, out):
    feed("chunks", pipes.start_pipe_progress)
    assert_rows_equal(
        pipes.pipe_progress_table(spark, out).read(), streams.stream_chunk_progress(odd)
    )


def test_chunk_stream_search(spark, odd, feed, dictionary, out):
    feed("chunks", pipes.start_pipe_search, dictionary_folder=dictionary)
    assert_rows_equal(
        pipes.read_pipe_matches(spark, out), streams.search_piped_text_stream(odd)
    )


def pipe_rows(n_earlier):
    chunks = [(stream_id, 0, "TA", START) for stream_id in range(n_earlier)]
    return "chunks", chunks, [(0, 1, "TA", START)]


def burst_rows(n_earlier):
    timestamps = [START - timedelta(hours=hours) for hours in (0, *range(n_earlier))]
    rows = [
        (doc_id, 7, "dna", "intake", "A", None, ts, ts)
        for doc_id, ts in enumerate(timestamps)
    ]
    return "texts", rows[1:], rows[:1]


@pytest.mark.parametrize("job", ["pipes", "bursts", "files"])
def test_small_batch_shuffle_does_not_grow_with_history(
    spark, standing, own_lists, tmp_path, monkeypatch, job
):
    monkeypatch.undo()

    def run_batch(folder, batch_id, n_earlier):
        input_dir = folder / "inbox"
        out = str(folder / "out")
        input_dir.mkdir(parents=True, exist_ok=True)
        if job == "files":
            for file_index in range(1 if batch_id else n_earlier):
                (input_dir / f"{batch_id}-{file_index}").write_text(
                    "TA" * (1 - file_index % 2)
                )
            return texts.start_folder_search(
                spark, str(input_dir), standing, out
            ).awaitTermination()
        table_name, *batches = (pipe_rows if job == "pipes" else burst_rows)(n_earlier)
        write_table(input_dir / f"{batch_id}.parquet", table_name, batches[batch_id])
        stream_df = runner.stream_table(spark, str(input_dir), table_name)
        if job == "pipes":
            return pipes.start_pipe_progress(stream_df, out).awaitTermination()
        return totals.start_bursts(stream_df, own_lists, out).awaitTermination()

    def count_shuffle_records(n_earlier):
        folder = tmp_path / str(n_earlier)
        run_batch(folder, 0, n_earlier)
        with shuffle_records_written(spark, folder / "events") as record_counts:
            run_batch(folder, 1, n_earlier)
        return sum(record_counts)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert 0 < count_shuffle_records(300) <= count_shuffle_records(2)
