import json
import random
from dataclasses import replace
from datetime import datetime
from itertools import product
from pathlib import Path

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from needlemill.automata.graphs import find_incorrect_fail_links
from needlemill.automata.tables import find_integrity_problems as document_problems
from needlemill.dictionary import extension, store
from needlemill.dictionary.catalog import CatalogDictionary
from needlemill.dictionary.inspection import integrity_problems, next_states
from needlemill.dictionary.nesting import LINK_SCHEMA, follow_suffixes
from needlemill.dictionary.tables import OPTIONS_SCHEMA, TABLE_SCHEMAS, build_dictionary
from needlemill.jobs import build
from needlemill.jobs.search import search_saved_strictly
from needlemill.operators.patterns import (
    IgnoredPatternsWarning,
    active_entries,
    apply_edits,
)
from needlemill.queries.dictionaries import (
    build_multi_pattern_automata,
    build_single_pattern_automata,
)
from needlemill.sinks.tables import read_stored
from needlemill.sources.automaton_files import read_automaton_folder
from needlemill.sources.tables import SCHEMAS, read_table
from tests.brute_force import dictionaries as brute_force
from tests.brute_force.basics import Warehouse, group_by_key, search
from tests.odd_warehouse import write_table
from tests.support import (
    assert_rows_equal,
    final_plan,
    collect_rows,
    settings,
    shuffle_records_written,
)

PATTERNS = ["GTCA", "TCT", "TC", "TTGTTT"]
PATTERN_SETS = st.sets(st.text("ab😀", min_size=1, max_size=6), min_size=1)
TEXT = "GTCTCAGTCATTGTTTGTTTC"


def entries(spark, **patterns_by_set):
    rows = [
        (int(name[1:]), p, True)
        for name, patterns in patterns_by_set.items()
        for p in patterns
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["patterns"]).coalesce(1)


def edits(spark, *changes, day=1):
    rows = [
        (edit_id, *change, datetime(2025, 3, day))
        for edit_id, change in enumerate(changes)
    ]
    return spark.createDataFrame(rows, SCHEMAS["pattern_edits"]).coalesce(1)


def assert_tables_equal(actual, expected):
    for table_name in TABLE_SCHEMAS:
        assert_rows_equal(
            getattr(actual, table_name), collect_rows(getattr(expected, table_name))
        )


@pytest.fixture(scope="module")
def dictionary(spark):
    """Build a dictionary of two identical pattern sets, precomputing transitions for set 1 only."""
    options_df = spark.createDataFrame([(2, "", False)], OPTIONS_SCHEMA)
    return build_dictionary(entries(spark, n1=PATTERNS, n2=PATTERNS), options_df)


@pytest.mark.parametrize("set_id", [1, 2])
def test_table_traversal_finds_all_matches(dictionary, set_id):
    def collect_set_rows(table_name):
        return [
            row[1:]
            for row in collect_rows(getattr(dictionary, table_name))
            if row[0] == set_id
        ]

    transitions = {
        (state, symbol): target
        for state, symbol, target, _ in collect_set_rows("transitions")
    }
    fail_links = dict(collect_set_rows("fail_links"))
    outputs = group_by_key(row[:2] for row in collect_set_rows("outputs"))
    assert len(transitions) == (
        4 * len(collect_set_rows("states")) if set_id == 1 else len(fail_links)
    )
    state, matches = "", []
    for end, symbol in enumerate(TEXT, 1):
        while state and (state, symbol) not in transitions:
            state = fail_links[state]
        state = transitions.get((state, symbol), "")
        matches += [(end - len(pattern), pattern) for pattern in outputs.get(state, ())]
    assert_rows_equal(matches, search(TEXT, PATTERNS))


@hypothesis.settings(max_examples=200, deadline=None)
@hypothesis.given(st.lists(PATTERN_SETS, min_size=1, max_size=3), st.integers(1, 40))
def test_states_inherit_from_suffixes_across_batches(pattern_sets, batch_size):
    rows, expected = [], []
    for patterns in pattern_sets:
        states = brute_force.distinct_prefixes(patterns)
        for state in sorted(states, key=lambda state: state[::-1]):
            children = "".join(symbol for symbol in "ab😀" if state + symbol in states)
            rows.append(
                {"state": state, "accepting": state in patterns, "children": children}
            )
            fail_link = brute_force.longest_suffix(state[1:], states) if state else None
            lengths = [
                len(pattern) for pattern in brute_force.ending_patterns(state, patterns)
            ]
            transitions = (
                (x, len(brute_force.longest_suffix(state + x, states))) for x in "ab😀"
            )
            expected.append(
                (
                    fail_link,
                    lengths,
                    [transition for transition in transitions if transition[1]],
                )
            )
    batches = follow_suffixes(pa.Table.from_pylist(rows).to_batches(batch_size))
    link_rows = zip(
        *pa.Table.from_batches(batches).select(LINK_SCHEMA.names).to_pydict().values()
    )
    assert [
        (fail_link, lengths, list(zip(*transitions)))
        for fail_link, lengths, *transitions in link_rows
    ] == expected


def test_next_states(spark, dictionary):
    expected = [
        (1, "GT", "C", False, "GTC", "success"),
        (1, "TC", "G", True, "G", "failure"),
        (2, "TC", "G", True, None, None),
        (1, "TC", "x", True, None, None),
        (1, "xx", "G", None, None, None),
    ]
    schema = "set_id bigint, state string, symbol string"
    lookups_df = spark.createDataFrame([row[:3] for row in expected], schema)
    assert_rows_equal(next_states(dictionary, lookups_df), expected)


def test_published_dictionary_returns_same_results_without_shuffling_its_tables(
    spark, dictionary, tmp_path
):
    folder = f"{tmp_path}/it's 100% here"
    lookup_states = ["", "GT", "TC", "xx", None]
    rows = list(product([1, 2, 2, None], lookup_states, ["C", "G", None]))
    lookups_df = spark.createDataFrame(rows, "set_id int, state string, symbol string")
    CatalogDictionary.publish(
        build_dictionary(entries(spark, n1=["x"])), "words", folder, 2
    )
    published = CatalogDictionary.publish(dictionary, "words", folder, 3)
    assert_rows_equal(
        published.next_states(lookups_df),
        collect_rows(next_states(dictionary, lookups_df)),
    )

    attached = CatalogDictionary.attach(spark, "same_words", folder)
    assert_rows_equal(
        attached.answers(lookups_df), collect_rows(published.answers(lookups_df))
    )
    assert_rows_equal(
        spark.sql("SELECT * FROM same_words_outputs"), collect_rows(dictionary.outputs)
    )
    operators = final_plan(attached.answers(lookups_df)).splitlines()
    scan_indices = [i for i, operator in enumerate(operators) if "FileScan" in operator]
    assert len(scan_indices) == 2 and all(
        "Bucketed: true" in operators[i] for i in scan_indices
    )
    assert not any(
        "Exchange" in operator
        for i in scan_indices
        for operator in operators[i - 3 : i]
    )


def test_integrity_problems(spark, dictionary):
    assert integrity_problems(dictionary).collect() == []
    invalid_rows = [
        (2, "x", "A", "", ""),
        (2, "T", "x", "y", ""),
        (2, "", "G", "y", ""),
    ]
    invalid_df = spark.createDataFrame(invalid_rows, TABLE_SCHEMAS["transitions"])
    problems_df = integrity_problems(
        replace(dictionary, transitions=dictionary.transitions.union(invalid_df))
    )
    expected_counts = {
        "unknown_source": 1,
        "unknown_target": 2,
        "foreign_symbol": 1,
        "repeated_transition": 1,
    }
    assert_rows_equal(
        problems_df, [(2, *problem) for problem in expected_counts.items()]
    )


def test_incremental_updates_match_full_build_and_are_overwritten_by_rebuild(
    spark, dictionary, tmp_path
):
    folder = str(tmp_path)
    first_edits_df = edits(
        spark, (1, "CAN", True), (1, "TC", False), (2, "TC", True), (3, "AA", False)
    )
    second_edits_df = edits(spark, (3, "AA", True), day=2)
    store.save_dictionary(dictionary, folder)
    store.extend_dictionary(folder, first_edits_df)
    assert_rows_equal(
        store.extend_dictionary(folder, second_edits_df),
        [(3, "AA", "A", "A", False, True)],
    )

    revised_df = spark.read.parquet(f"{folder}/tables/v0/revisions/v0/lists")
    assert_rows_equal(revised_df.select("set_id"), [(1,), (3,)])
    edited_df = apply_edits(
        apply_edits(dictionary.patterns, first_edits_df), second_edits_df
    )
    rebuilt = build_dictionary(edited_df, dictionary.lists, precompute=False)
    assert_tables_equal(store.load_dictionary(spark, folder), rebuilt)

    store.save_dictionary(dictionary, folder)
    assert_tables_equal(store.load_dictionary(spark, folder), dictionary)


def test_stale_edits_are_ignored_and_toggling_active_writes_no_revision(
    spark, dictionary, tmp_path
):
    folder = str(tmp_path)
    newer_edits_df = edits(spark, (1, "TC", False), (2, "TC", True), day=5)
    store.save_dictionary(dictionary, folder)
    assert_rows_equal(
        store.extend_dictionary(folder, newer_edits_df),
        [(1, "TC", "", "", True, False)],
    )
    stale_edits_df = edits(spark, (1, "TC", True), (2, "TC", False), day=1)
    assert store.extend_dictionary(folder, stale_edits_df).collect() == []
    inactive_df = store.load_dictionary(spark, folder).patterns.where("not active")
    assert_rows_equal(inactive_df, [(1, "TC", False)])
    assert not (tmp_path / "tables/v0/revisions").exists()


def test_reads_skip_revisions_superseded_by_compaction(
    spark, dictionary, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MOST_LAYERS", 2)
    folder = str(tmp_path)
    additions = [(2, "CAN", True), (2, "AN", False)]
    store.save_dictionary(dictionary, folder)
    for change in additions:
        store.extend_dictionary(folder, edits(spark, change, day=2))
    loaded = store.load_dictionary(spark, folder)
    assert not any("revisions/v0" in path for path in loaded.states.inputFiles())
    edited_df = apply_edits(dictionary.patterns, edits(spark, *additions))
    rebuilt = build_dictionary(edited_df, dictionary.lists)
    assert_tables_equal(loaded, rebuilt)

    store.compact_dictionary(spark, folder)
    assert (
        store.extend_dictionary(folder, edits(spark, (2, "AN", True))).collect() == []
    )
    compacted = store.load_dictionary(spark, folder)
    assert all(
        "/tables/v1/fail_links/" in path for path in compacted.fail_links.inputFiles()
    )
    assert_tables_equal(compacted, rebuilt)


@pytest.mark.parametrize("ending_chars", [2, 16])
def test_random_incremental_updates_to_many_sets_match_full_build(
    spark, tmp_path, monkeypatch, ending_chars
):
    monkeypatch.setattr(extension, "ENDING_CHARS", ending_chars)
    rng = random.Random(ending_chars)
    folder = str(tmp_path)

    def generate_entries(n_entries, n_sets, symbols):
        patterns = (
            "".join(rng.choices(symbols, k=rng.randint(1, 7))) for _ in range(n_entries)
        )
        keys = dict.fromkeys((rng.randrange(n_sets), pattern) for pattern in patterns)
        return [(*key, rng.random() < 0.8) for key in keys]

    patterns_df = spark.createDataFrame(
        generate_entries(250, 40, "aab"), TABLE_SCHEMAS["patterns"]
    )
    options_df = spark.createDataFrame(
        [(n, None, n % 2 > 0) for n in range(40)], OPTIONS_SCHEMA
    )
    original = build_dictionary(patterns_df, options_df)
    store.save_dictionary(original, folder)
    for day in (1, 2):
        edits_df = edits(spark, *generate_entries(90, 44, "aaaabb😀"), day=day)
        store.extend_dictionary(folder, edits_df)
        patterns_df = apply_edits(patterns_df, edits_df)
    rebuilt = build_dictionary(patterns_df, original.lists, precompute=False)
    assert_tables_equal(store.load_dictionary(spark, folder), rebuilt)


def test_adding_one_pattern_writes_only_changed_rows_with_bounded_shuffle(
    spark, tmp_path
):
    rng, folder = random.Random(0), str(tmp_path)
    *patterns, new_pattern = ("".join(rng.choices("ACGT", k=24)) for _ in range(801))
    store.save_dictionary(build_dictionary(entries(spark, n1=patterns)), folder)
    original = store.load_dictionary(spark, folder)
    with shuffle_records_written(spark, tmp_path / "events") as shuffle_counts:
        store.extend_dictionary(folder, edits(spark, (1, new_pattern, True))).collect()
    assert sum(shuffle_counts) < original.states.count() / 5

    rebuilt = build_dictionary(entries(spark, n1=[*patterns, new_pattern]))
    for table_name in TABLE_SCHEMAS.keys() - {"lists"}:
        written_df = spark.read.parquet(f"{folder}/tables/v0/revisions/v0/{table_name}")
        assert_rows_equal(
            written_df,
            collect_rows(
                getattr(rebuilt, table_name).exceptAll(getattr(original, table_name))
            ),
        )


def test_edit_cannot_extend_explicit_alphabet(spark, tmp_path):
    folder = str(tmp_path)
    options_df = spark.createDataFrame([(1, "ACGT", True)], OPTIONS_SCHEMA)
    original = build_dictionary(entries(spark, n1=["AC", "GT"]), options_df)
    store.save_dictionary(original, folder)
    invalid_edits_df = edits(spark, (1, "Cx", False), (1, "xx", True))
    assert store.extend_dictionary(folder, invalid_edits_df).collect() == []
    expected_rejected = [(1, "Cx", "foreign_symbol"), (1, "xx", "foreign_symbol")]
    assert_rows_equal(
        store.rejected_edits_table(spark, folder).read(), expected_rejected
    )
    assert_tables_equal(store.load_dictionary(spark, folder), original)
    texts_df = spark.createDataFrame(
        [(7, 1, "ACxGT")], "doc_id long, set_id long, text string"
    )
    assert_rows_equal(
        search_saved_strictly(texts_df, folder, f"{folder}/out"),
        [(7, "refused", 2, None)],
    )


def test_search_index_is_reused_until_dictionary_changes(
    spark, dictionary, tmp_path, monkeypatch
):
    folder = str(tmp_path)
    texts_df = spark.createDataFrame([(TEXT,)], "text string")
    store.save_dictionary(dictionary, folder)
    store.index_dictionary(spark, folder)
    with monkeypatch.context() as patch:
        patch.delattr("needlemill.operators.search.route_patterns")
        assert_rows_equal(
            store.load_search(spark, folder).matches(texts_df), search(TEXT, PATTERNS)
        )
    store.extend_dictionary(folder, edits(spark, (1, "TC", False), (2, "TC", False)))
    matches_df = store.load_search(spark, folder).matches(texts_df)
    assert_rows_equal(matches_df, search(TEXT, set(PATTERNS) - {"TC"}))


def test_partially_written_builds_and_revisions_are_ignored(
    spark, dictionary, tmp_path
):
    store.save_dictionary(dictionary, str(tmp_path))
    for partial_dir in ("v0/revisions/v0", "v1"):
        entries(spark, n1=["AAA"]).write.parquet(
            f"{tmp_path}/tables/{partial_dir}/patterns"
        )
    assert_rows_equal(
        store.load_dictionary(spark, str(tmp_path)).patterns,
        collect_rows(dictionary.patterns),
    )


def test_loading_missing_dictionary_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.load_dictionary(spark, str(tmp_path))


def test_search_excludes_inactive_patterns(spark):
    edited_df = apply_edits(
        active_entries(entries(spark, n1=PATTERNS)), edits(spark, (1, "TC", False))
    )
    prepared_search = build_dictionary(edited_df, precompute=False).search()
    matches_df = prepared_search.matches(
        spark.createDataFrame([(TEXT,)], "text string")
    )
    assert_rows_equal(matches_df, search(TEXT, set(PATTERNS) - {"TC"}))


def test_json_documents_round_trip_as_valid_automata(cramped, odd, tmp_path):
    sets_df, patterns_df = (
        read_table(cramped, odd.data_dir, name) for name in ("pattern_sets", "patterns")
    )
    with pytest.warns(IgnoredPatternsWarning):
        build.build_documents(sets_df, patterns_df, str(tmp_path))
    outcomes = {row[0]: row for row in brute_force.build_dictionaries(odd)}
    expected_rejected = [row[:2] for row in outcomes.values() if row[1] != "built"]
    assert_rows_equal(
        read_stored(cramped, str(tmp_path), "rejected"), expected_rejected
    )

    for row in odd.pattern_sets:
        _, status, _, _, n_symbols, n_states, n_transitions = outcomes[row.set_id]
        if status == "built":
            document = json.loads(
                (tmp_path / f"automata/v0/{row.set_id}.json").read_bytes()
            )
            dfa = document["dfa"]
            _, used_patterns, _ = brute_force.validate_pattern_list(
                odd.entries[row.set_id], row.algorithm, None
            )
            assert (document.get("patterns") or [document["pattern"]]) == used_patterns
            assert (len(dfa["alphabets"]), dfa["states"] + 1) == (n_symbols, n_states)
            assert sum(map(len, dfa["transitions"].values())) == n_transitions
            state_ids = brute_force.distinct_prefixes(used_patterns)
            assert set(dfa["accepting_states"]) == {
                state_ids[pattern] for pattern in used_patterns
            }
            for state, state_id in state_ids.items():
                for symbol, target in dfa["transitions"].get(str(state_id), {}).items():
                    assert (
                        target
                        == state_ids[
                            brute_force.longest_suffix(state + symbol, state_ids)
                        ]
                    )

    automata_df = read_automaton_folder(cramped, f"{tmp_path}/automata/v0")
    problems_df = document_problems(automata_df).select("automaton_id", "problem")
    assert_rows_equal(problems_df, [(1, "incomplete"), (4, "incomplete")])
    assert find_incorrect_fail_links(automata_df).collect() == []


def test_documents_with_special_characters_round_trip_across_input_splits(
    spark, tmp_path
):
    special_patterns = [
        '"1": ',
        "\N{LINE SEPARATOR}\x85",
        "\r\n",
        "7},",
        "\\",
        "null",
        "\0😀",
        "7},",
    ]
    set_rows = [(1, "", None, None, True), (2, "", None, None, False)]
    pattern_rows = [
        (n, 1 + n % 2, special_patterns[n // 2])
        for n in range(2 * len(special_patterns))
    ]
    write_table(tmp_path / "pattern_sets.parquet", "pattern_sets", set_rows)
    write_table(tmp_path / "patterns.parquet", "patterns", pattern_rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        states = collect_rows(build_multi_pattern_automata(spark, str(tmp_path)))
    assert_rows_equal(
        states, brute_force.build_multi_pattern_automata(Warehouse(tmp_path))
    )


def test_document_with_millions_of_transitions_round_trips(spark, tmp_path):
    alphabet = "".join(map(chr, range(0x4E00, 0x4E00 + 7_000)))
    pattern = alphabet[:100] * 3
    write_table(
        tmp_path / "pattern_sets.parquet",
        "pattern_sets",
        [(1, "", alphabet, "kmp", True)],
    )
    write_table(tmp_path / "patterns.parquet", "patterns", [(0, 1, pattern)])
    saved_df = build_single_pattern_automata(spark, str(tmp_path))
    assert_rows_equal(saved_df, [(1, pattern, 0, [*[0] * 100, *range(1, 201)])])
    (document_uri,) = (path for path in saved_df.inputFiles() if path.endswith(".json"))
    dfa = json.loads(Path(document_uri.removeprefix("file:")).read_bytes())["dfa"]
    assert sum(map(len, dfa["transitions"].values())) == 301 * 7_000
