"""Test job outputs, recovery after interruption and idempotency on rerun."""

import csv
import json
from collections import Counter
from copy import deepcopy
from pathlib import Path

import pytest
from pyspark.sql.functions import col, format_string, raise_error, when

from needlemill.jobs import automata, build, search
from needlemill.jobs.daily import DailySearch
from needlemill.jobs.refresh import FileMatches, ListMatches, PatternRegistry
from needlemill.operators.patterns import (
    IgnoredPatternsWarning,
    active_entries,
    apply_edits,
)
from needlemill.queries import inputs
from needlemill.request_jobs.files import (
    report_file_requests,
    search_automaton_requests,
)
from needlemill.request_jobs.queue import run_requests
from needlemill.sinks.reports import read_csv_reports
from needlemill.sinks.tables import read_stored
from needlemill.sources.folders import file_id
from needlemill.sources.literals import patterns_from_values, texts_from_values
from needlemill.sources.tables import SCHEMAS, read_table
from needlemill.sources.text_files import decode_files, ingest_text_folder
from tests.brute_force import basics, commands, dictionaries, folders
from tests.brute_force import automata as plain_automata
from tests.odd_warehouse import MALFORMED_BODIES
from tests.support import assert_rows_equal, collect_rows

SINGLE_PART_NAME = "part-00001-of-00001"


@pytest.fixture
def table(spark, odd):
    return lambda name, *columns: read_table(spark, odd.data_dir, name, *columns)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def write_files(folder, files):
    folder.mkdir()
    for name, content in files:
        if content is not None:
            (folder / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
    return str(folder)


@pytest.fixture
def text_folder(odd, tmp_path):
    return write_files(
        tmp_path / "texts", ((f"{r.file_id}.txt", r.content) for r in odd.text_files)
    )


@pytest.fixture
def pattern_folder(odd, tmp_path):
    return write_files(
        tmp_path / "lists", ((f"{r.list_id}.txt", r.content) for r in odd.pattern_files)
    )


@pytest.fixture
def automaton_folder(odd, tmp_path):
    files = ((f"{row.automaton_id}.json", row.body) for row in odd.saved_automata)
    return write_files(tmp_path / "automata", files)


def get_undecodable_files(warehouse):
    return [
        row
        for row in warehouse.text_files
        if row.content and warehouse.files[row.file_id] is None
    ]


def test_folder_ingestion_records_status_per_file(spark, odd, table, text_folder, out):
    expected_files_df = table("text_files").select(
        format_string("%d.txt", "file_id").alias("file_name")
    )
    files_df = ingest_text_folder(spark, text_folder, out, expected_files_df)
    actual_df = files_df.select(file_id("txt"), "status", "n_bytes", "n_chars", "text")
    assert_rows_equal(actual_df, folders.read_text_files(odd))


def test_folder_search_includes_hidden_files(spark, tmp_path, out):
    input_dir = write_files(tmp_path / "in", [("_b.txt", "xA"), (".c.txt", "A")])
    records_df = read_csv_reports(
        spark, search.search_folder(spark, ["A"], input_dir, "csv", out)
    )
    assert_rows_equal(
        records_df, [("_b.txt.csv", 1, 1, "A"), (".c.txt.csv", 1, 0, "A")]
    )


def test_large_file_search_matches_across_chunks_and_rejects_invalid_utf8(
    spark, tmp_path, out
):
    content = "é😀\r\nTATA\rx".encode() * 20_000
    patterns_df = patterns_from_values(spark, ["😀\nT", "A\nxé"])
    (tmp_path / "text").write_bytes(content)
    # Deliberately corrupt the file with a truncated UTF-8 sequence.
    (tmp_path / "cut").write_bytes(content + b"\xc3")
    with pytest.raises(ValueError, match="not UTF-8"):
        search.search_large_file(patterns_df, f"{tmp_path}/cut", out)
    assert not Path(out).exists()

    expected = basics.search(basics.decode(content), ["😀\nT", "A\nxé"])
    matches_df = search.search_large_file(patterns_df, f"{tmp_path}/text", out)
    assert_rows_equal(
        matches_df,
        [(*match, row_number) for row_number, match in enumerate(expected, 1)],
    )
    report = Path(out, f"reports/v0/report.{SINGLE_PART_NAME}.txt").read_text("utf-8")
    assert report == "\n".join(folders.text_report(expected)) + "\n"


def test_strict_search_quarantines_texts_outside_saved_alphabet(spark, odd, table, out):
    with pytest.warns(IgnoredPatternsWarning):
        build.build_from_lists(table("pattern_sets"), table("patterns"), f"{out}/built")
    search.search_saved_strictly(
        table("texts", "doc_id", "set_id", "text"), f"{out}/built", out
    )
    outcomes = list(dictionaries.search_with_built_dictionaries(odd))
    quarantine_df = read_stored(spark, out, "quarantine").select("doc_id", "status")
    assert_rows_equal(
        quarantine_df, [row[:2] for row in outcomes if row[1] != "searched"]
    )
    matches_df = read_stored(spark, out, "matches").drop("set_id")
    assert_rows_equal(
        matches_df, [(row[0], *match) for row in outcomes for match in row[3] or ()]
    )


def test_folder_search_writes_one_report_per_file(spark, odd, text_folder, out):
    search.search_folder(spark, ["A"], text_folder, "csv", out)
    reports_dir = Path(
        search.search_folder(spark, ["TATA", "he"], text_folder, "text", out)
    )
    reports = {
        path.name: path.read_text().splitlines() for path in reports_dir.glob("*.*")
    }
    assert reports == {
        f"{text_file_id}.txt.{SINGLE_PART_NAME}.txt": folders.text_report(
            basics.search(text, ["TATA", "he"])
        )
        for text_file_id, text in odd.files.items()
        if text is not None
    }
    quarantine_df = read_stored(spark, out, "quarantine").select("file_name", "content")
    assert_rows_equal(
        quarantine_df,
        [(f"{row.file_id}.txt", row.content) for row in get_undecodable_files(odd)],
    )


def test_invalid_options_raise_before_writing_output(spark, table, tmp_path, out):
    texts_df = texts_from_values(spark, ["ACGT"])
    for job in [
        lambda: search.search_folder(spark, ["A"], "nowhere", "xml", out),
        lambda: search.search_folder(spark, ["A", ""], "nowhere", "csv", out),
        lambda: search.export_matches(texts_df, table("motifs"), ["csv", "xml"], out),
        lambda: search.search_strictly(texts_df, ["AN"], "ACGT", out),
        lambda: search.search_strictly(texts_df, ["A"], "ACGT", out, "boyer-moore"),
    ]:
        with pytest.raises(ValueError):
            job()
    assert not list(tmp_path.iterdir())


def test_strict_search_excludes_quarantined_texts_from_matches(spark, out):
    texts_df = texts_from_values(spark, ["ATAT", "ATxA"])
    with pytest.warns(IgnoredPatternsWarning):
        search.search_strictly(texts_df, ["AT", "x"], None, out, "kmp")
    assert_rows_equal(read_stored(spark, out, "matches"), [(0, 0, "AT"), (0, 2, "AT")])
    assert_rows_equal(read_stored(spark, out, "quarantine"), [(1, 2, "x", "ATxA")])


def test_strict_search_reads_each_text_once(spark, out):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    texts_df = texts_from_values(spark, ["ATAT", "ATxA", "AA"])
    outcomes_df = search.search_strictly(
        texts_df.mapInArrow(count_rows, texts_df.schema), ["AT"], None, out
    )
    ok_fields = "ok", None, None
    assert_rows_equal(
        outcomes_df,
        [(0, *ok_fields, (0, 2)), (1, "refused", 2, "x", None), (2, *ok_fields, ())],
    )
    assert rows_read.value == 3


def test_saved_dictionaries_are_reusable_in_later_search(odd, table, out):
    texts_df = table("texts", "doc_id", "set_id", "text")
    search.search_and_save(texts_df.limit(0), table("patterns"), out)
    matches_df = search.search_saved(texts_df, f"{out}/dictionary", out, per_list=True)
    assert_rows_equal(matches_df, commands.search_and_save_dictionaries(odd))


def test_export_overwrites_previous_export(spark, table, out):
    search.export_matches(
        table("texts", "doc_id", "text"), table("motifs"), ["csv"], out
    )
    exported_df = search.export_matches(
        texts_from_values(spark, ["null"]), table("motifs"), ["csv"], out
    )
    assert_rows_equal(exported_df, [(0, 0, "null", "csv")])


def test_search_sequence_folder(odd, table, tmp_path, out):
    files = (
        (f"{r.file_id}.fa", r.content)
        for r in odd.text_files
        if r.file_path.endswith(".fa")
    )
    matches_df = search.search_sequence_folder(
        table("motifs"), write_files(tmp_path / "in", files), out
    )
    assert_rows_equal(
        matches_df.withColumn("file_name", file_id("fa")),
        folders.search_wrapped_sequences(odd),
    )


def test_build_from_pattern_files(spark, odd, table, pattern_folder, out):
    expected_files_df = table("pattern_files").select(
        format_string("%d.txt", "list_id").alias("file_name")
    )
    outcomes_df = build.build_from_folder(spark, pattern_folder, out, expected_files_df)
    assert_rows_equal(
        outcomes_df.drop("file_name"), folders.build_from_pattern_files(odd)
    )
    patterns_df, _ = build.load_pattern_folder(spark, pattern_folder, out)
    assert_rows_equal(patterns_df, folders.load_pattern_files(odd))


def test_import_automata_populates_all_tables(spark, odd, automaton_folder, out):
    automata.import_automata(spark, automaton_folder, out)
    readable = plain_automata.readable(odd).items()
    expected = {
        "patterns": [
            (key, p) for key, a in readable for p in set(plain_automata.patterns_of(a))
        ],
        "states": [
            (key, state, state in a.accepting)
            for key, a in readable
            for state in a.states
        ],
        "transitions": [row[:5] for row in plain_automata.saved_automaton_edges(odd)],
        "fail_links": [
            (key, *link)
            for key, a in readable
            for link in zip(
                a.states[1:], [0] * len(a.states) if a.links is None else a.links
            )
        ],
        "quarantine": [
            (f"{row.automaton_id}.json", row.body.encode())
            for row in odd.saved_automata
            if row.body is not None and not plain_automata.parse(row.body)
        ],
    }
    for table_name, rows in expected.items():
        assert_rows_equal(read_stored(spark, out, table_name), rows)


def test_add_transitions_saves_new_transitions_idempotently(spark, odd, table, out):
    args = table("automaton_calls"), inputs.saved_automata(spark, odd.data_dir), out
    results = {row[0]: row[1:] for row in collect_rows(automata.add_transitions(*args))}
    added_rows = [
        (
            call.automaton_id,
            call.state,
            call.symbol,
            call.to_state,
            results[call.call_id][1],
        )
        for call in odd.automaton_calls
        if call.op == "add_edge" and results[call.call_id][0] == "added"
    ]
    assert added_rows and read_stored(spark, out, "refused").count() == len(
        results
    ) - len(added_rows)
    assert automata.add_transitions(*args).where("result = 'added'").isEmpty()
    existing_rows = [row[:5] for row in plain_automata.saved_automaton_edges(odd)]
    assert_rows_equal(
        automata.transition_table(spark, out).read(), existing_rows + added_rows
    )


def test_stale_accepting_state_updates_are_ignored(spark, odd, table, out):
    calls_df = table("automaton_calls")
    automata_df = inputs.saved_automata(spark, odd.data_dir)
    automata.update_marks(calls_df.where("call_id >= 300"), automata_df, out)
    stored_df = automata.update_marks(calls_df.where("call_id < 400"), automata_df, out)
    assert_rows_equal(stored_df, plain_automata.update_accepting_states(odd))


def test_edited_automata_round_trip_with_all_fields(spark, odd, table, out):
    automata_df = inputs.saved_automata(spark, odd.data_dir)
    folder = Path(
        automata.save_edited_automata(table("automaton_calls"), automata_df, out)
    )
    bodies = {int(path.stem): path.read_text("utf-8") for path in folder.glob("*.json")}
    actual = {key: plain_automata.parse(body) for key, body in bodies.items()}
    assert actual == plain_automata.edited(odd) != plain_automata.readable(odd)
    assert all(len(json.loads(body)["dfa"]) == 6 for body in bodies.values())


def test_precompute_automata_preserves_existing_data(spark, odd, automaton_folder, out):
    automata.precompute_automata(spark, automaton_folder, out)
    expected = deepcopy(plain_automata.readable(odd))
    missing_counts = Counter()
    for automaton in expected.values():
        automaton.kinds = {
            e: kind for e, kind in automaton.kinds.items() if e in automaton.edges
        }
    for key, state, symbol, target in plain_automata.precompute_saved_automata(odd):
        if target is None:
            missing_counts[key] += 1
        else:
            expected[key].edges[state, symbol] = target
            expected[key].kinds[state, symbol] = "failure"
    files = Path(out, "automata/v0").glob("*.json")
    assert {
        int(f.stem): plain_automata.parse(f.read_text("utf-8")) for f in files
    } == expected
    assert_rows_equal(read_stored(spark, out, "incomplete"), missing_counts.items())
    assert read_stored(spark, out, "quarantine").count() == len(MALFORMED_BODIES) - 1


def test_merge_edits_handles_duplicate_and_out_of_order_batches(spark, odd, table, out):
    registry = PatternRegistry(spark, out)
    edits_df = table("pattern_edits")
    for batch_filter in ("edit_id >= 30", "edit_id < 40", "edit_id < 40"):
        registry.start(table("patterns"))
        registry.merge_edits(edits_df.where(batch_filter))
    assert registry.patterns.changes(3).isEmpty()
    assert_rows_equal(
        registry.patterns.read().drop("last_edited_at"),
        commands.merge_pattern_edits(odd),
    )
    invalid_edit_ids = {(row.edit_id,) for row in odd.pattern_edits if not row.pattern}
    assert_rows_equal(registry.quarantine.read().select("edit_id"), invalid_edit_ids)


def test_refresh_after_failure_equals_full_search(spark, odd, table, out):
    match_store = ListMatches(spark, out)
    texts_df = table("texts", "doc_id", "set_id", "text")
    edited_df = apply_edits(
        active_entries(table("patterns")), table("pattern_edits")
    ).where("active")
    with pytest.raises(Exception, match="lost"):
        match_store.refresh(
            texts_df.withColumn("text", raise_error("lost").cast("string")),
            table("patterns"),
        )
    match_store.refresh(texts_df, edited_df)
    assert match_store.refresh(texts_df, edited_df).isEmpty()
    expected = [
        (row.set_id, pattern, row.doc_id, start)
        for row in odd.texts
        for start, pattern in basics.search(row.text, odd.active_patterns(row.set_id))
    ]
    assert_rows_equal(match_store.matches.read(), expected)


def test_file_delivery_is_idempotent(spark, odd, table, out):
    match_store = FileMatches(
        spark, out, inputs.build_motif_search(spark, odd.data_dir)
    )
    for batch_filter in ("file_id % 2 = 0", "file_id % 2 = 1", "true"):
        match_store.deliver(table("text_files").where(batch_filter))
    assert match_store.matches.changes(2).isEmpty()
    assert_rows_equal(
        match_store.matches.read(), commands.refresh_matches_for_changed_files(odd)
    )
    quarantine_df = match_store.quarantine.read().select("file_id", "content")
    assert_rows_equal(
        quarantine_df,
        [(row.file_id, row.content) for row in get_undecodable_files(odd)],
    )


def test_resumed_search_skips_completed_days_and_overwrites_partial_output(
    spark, odd, table, out
):
    texts_df = table("texts", "doc_id", "received_at", "text")
    motif_search = inputs.build_motif_search(spark, odd.data_dir)
    days = sorted({row.received_at.date() for row in odd.texts})
    assert (
        DailySearch(spark, out).run(
            texts_df, motif_search, days_per_step=2, max_steps=1
        )
        == days[:2]
    )
    stale_df = spark.createDataFrame(
        [(0, 0, "stale")], "doc_id bigint, position int, pattern string"
    )
    stale_df.write.parquet(f"{out}/matches/1/v0/day={days[2]}")

    is_pending = col("received_at").cast("date") >= days[2]
    masked_df = texts_df.withColumn("text", when(is_pending, col("text")))
    assert (
        DailySearch(spark, out).run(masked_df, motif_search, days_per_step=100)
        == days[2:]
    )
    assert_rows_equal(
        DailySearch(spark, out).summary(), commands.resume_interrupted_search(odd)
    )


def test_file_requests_produce_report_or_failure_reason(
    spark, odd, table, pattern_folder, text_folder, out
):
    reports_dir = report_file_requests(
        table("search_requests"), pattern_folder, text_folder, out
    )
    expected = [
        (f"{request_id}.csv", *rest)
        for request_id, *rest in folders.search_files_csv_report(odd)
    ]
    assert_rows_equal(read_csv_reports(spark, reports_dir), expected)
    failures = dict(collect_rows(read_stored(spark, out, "failed")))
    reported_ids = [
        int(path.name.split(".")[0])
        for path in Path(reports_dir).glob(f"*.{SINGLE_PART_NAME}.csv")
    ]
    file_request_ids = [
        row.request_id
        for row in odd.search_requests
        if None not in (row.list_id, row.file_id)
    ]
    assert failures and sorted([*failures, *reported_ids]) == sorted(file_request_ids)


def test_automaton_requests_produce_matches_or_failure_reason(
    spark, odd, table, automaton_folder, out
):
    files_df = decode_files(table("text_files"))
    matches_df = search_automaton_requests(
        table("search_requests"), automaton_folder, files_df, out
    )
    assert_rows_equal(matches_df, folders.search_with_saved_automata(odd))
    reasons = {reason for _, reason in collect_rows(read_stored(spark, out, "failed"))}
    assert {"unreadable_patterns", "missing_text"} <= reasons


def test_each_queued_request_writes_report_in_requested_format(
    spark, odd, table, tmp_path, out
):
    run_requests(
        table("search_requests"),
        decode_files(table("pattern_files")),
        inputs.saved_automata(spark, odd.data_dir),
        decode_files(table("text_files")),
        table("chunks"),
        out,
    )
    for request in odd.search_requests:
        status, matches = commands.expected_response(odd, request)
        extension = "csv" if request.output_format == "csv" else "txt"
        path = (
            tmp_path
            / f"out/reports/v0/{request.request_id}.{SINGLE_PART_NAME}.{extension}"
        )
        with open(path, encoding="utf-8", newline="") as report:
            if extension == "txt":
                lines = (
                    [f"Error: {status}"]
                    if matches is None
                    else folders.text_report(matches)
                )
                assert report.read() == "\n".join(lines) + "\n"
            elif matches is None:
                assert list(csv.reader(report)) == [["error"], [status]]
            else:
                records = [[str(start), pattern] for start, pattern in matches]
                assert list(csv.reader(report)) == [["position", "pattern"], *records]


def test_queue_enforces_only_explicit_alphabets_when_derivation_is_disabled(
    spark, odd, table, out
):
    rows = [
        (n, ["AT"], None, None, "xAT", None, None, None, a, None)
        for n, a in enumerate(["", "AT"])
    ]
    outcomes_df = run_requests(
        spark.createDataFrame(rows, SCHEMAS["search_requests"]),
        decode_files(table("pattern_files")),
        inputs.saved_automata(spark, odd.data_dir),
        decode_files(table("text_files")),
        table("chunks"),
        out,
        derive_alphabets=False,
    )
    assert_rows_equal(
        outcomes_df, [(0, "ok", "0.txt", 1), (1, "foreign_text_symbol", "1.txt", None)]
    )
