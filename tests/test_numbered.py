"""Compare edited numbered dictionaries with reference automata built one prefix at a time."""

import random
from datetime import datetime

import pytest

from needlemill.dictionary.catalog import CatalogDictionary
from needlemill.dictionary.inspection import integrity_problems, next_states
from needlemill.dictionary.numbered import build_numbered
from needlemill.dictionary.store import (
    EDIT_SCHEMA,
    compact_dictionary,
    extend_dictionary,
    load_dictionary,
    rejected_edits_table,
    save_dictionary,
)
from needlemill.dictionary.tables import OPTIONS_SCHEMA
from tests.brute_force.dictionaries import (
    ending_patterns,
    longest_suffix,
    distinct_prefixes,
)
from tests.support import assert_rows_equal, final_plan

UNTOUCHED, EXPLICIT, NESTED, UNKNOWN = range(4)


def words(seed, symbols):
    rng = random.Random(seed)
    return ["".join(rng.choices(symbols, k=rng.randint(1, 6))) for _ in range(6)]


INITIAL_PATTERNS = {
    UNTOUCHED: ["abab", "b"],
    EXPLICIT: ["ACG", "AC", "", None, "CG", "A"],
    NESTED: ["a" * 7],
}
INITIAL_PATTERNS |= {set_id: words(set_id, "ab") for set_id in range(4, 30)}
ADDED_PATTERNS = {
    EXPLICIT: ["GT", "C"],
    NESTED: ["a" * n for n in range(1, 10)],
    UNKNOWN: ["xy", "y"],
}
ADDED_PATTERNS |= {
    set_id: words(100 + set_id, "ab😀"[: 2 + set_id % 2]) for set_id in range(4, 30)
}
DEACTIVATED_PATTERNS = [
    (EXPLICIT, "AC"),
    (NESTED, "aaa"),
    (NESTED, "a" * 7),
    (5, INITIAL_PATTERNS[5][0]),
]


def create_edits_df(spark, entries, day, active):
    edit_time = datetime(2025, 3, day)
    rows = [
        (*entry, edit_time, edit_id, active) for edit_id, entry in enumerate(entries)
    ]
    return spark.createDataFrame(rows, EDIT_SCHEMA)


def build_expected_tables():
    names = "patterns", "states", "transitions", "fail_links", "output_links", "outputs"
    tables = {name: [] for name in names}
    for set_id in INITIAL_PATTERNS | ADDED_PATTERNS:
        entries = INITIAL_PATTERNS.get(set_id, []) + ADDED_PATTERNS.get(set_id, [])
        state_ids, patterns = distinct_prefixes(entries), set(filter(None, entries))
        active = {
            pattern
            for pattern in patterns
            if (set_id, pattern) not in DEACTIVATED_PATTERNS
        }
        tables["patterns"] += [
            (set_id, pattern, pattern in active, state_ids[pattern])
            for pattern in patterns
        ]
        tables["states"].append((set_id, 0, None, None, False))
        for state, state_id in list(state_ids.items())[1:]:
            tables["states"].append(
                (set_id, state_id, state_ids[state[:-1]], state[-1], state in active)
            )
            tables["fail_links"].append(
                (set_id, state_id, state_ids[longest_suffix(state[1:], state_ids)])
            )
            nearest_output = ending_patterns(state[1:], patterns)[:1]
            tables["output_links"] += [
                (set_id, state_id, state_ids[pattern]) for pattern in nearest_output
            ]
            tables["outputs"] += [
                (set_id, state_id, pattern)
                for pattern in ending_patterns(state, active)
            ]
        for word in (
            state + symbol for state in state_ids for symbol in set("".join(patterns))
        ):
            transition = (
                set_id,
                state_ids[word[:-1]],
                word[-1],
                state_ids[longest_suffix(word, state_ids)],
            )
            if word in state_ids or set_id != UNKNOWN:
                tables["transitions"].append(
                    (*transition, "success" if word in state_ids else "failure")
                )
    return tables


def assert_matches_expected_tables(dictionary):
    for name, rows in build_expected_tables().items():
        if name != "outputs":
            assert_rows_equal(getattr(dictionary, name), rows)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("numbered")
    rows = [
        (set_id, *entry)
        for set_id, patterns in INITIAL_PATTERNS.items()
        for entry in enumerate(patterns)
    ]
    patterns_df = spark.createDataFrame(
        rows, "set_id long, pattern_id long, pattern string"
    )
    options_df = spark.createDataFrame([(EXPLICIT, "ACGT", True)], OPTIONS_SCHEMA)
    save_dictionary(build_numbered(patterns_df, options_df), str(folder))
    added = [
        (set_id, pattern)
        for set_id, patterns in ADDED_PATTERNS.items()
        for pattern in patterns
    ]
    edge_cases = [(EXPLICIT, "Cx"), (UNTOUCHED, ""), (UNTOUCHED, None), added[0]]
    extend_dictionary(str(folder), create_edits_df(spark, added + edge_cases, 1, True))
    extend_dictionary(
        str(folder), create_edits_df(spark, DEACTIVATED_PATTERNS, 3, False)
    )
    return folder


@pytest.fixture(scope="module")
def edited(spark, folder):
    return load_dictionary(spark, str(folder))


def test_incremental_edits_match_full_build_and_preserve_state_ids(
    spark, folder, edited
):
    assert_matches_expected_tables(edited)
    assert integrity_problems(edited).isEmpty()
    assert_rows_equal(
        rejected_edits_table(spark, str(folder)).read(),
        [(EXPLICIT, "Cx", "foreign_symbol")],
    )


def test_only_changed_rows_are_written_and_deactivation_writes_no_revision(
    spark, folder
):
    (revision,) = folder.glob("tables/v0/revisions/*")
    for table in ("states", "transitions", "fail_links"):
        base_rows = set(spark.read.parquet(f"{folder}/tables/v0/{table}").collect())
        changed_rows = spark.read.parquet(f"{revision}/{table}").collect()
        assert base_rows.isdisjoint(changed_rows) and UNTOUCHED not in {
            row.set_id for row in changed_rows
        }


def test_output_lookup_follows_links_and_skips_inactive_patterns(spark, edited):
    edge_cases_df = spark.createDataFrame(
        [(NESTED, 9), (NESTED, 99), (None, 1)], "a long, b long"
    )
    lookup_keys_df = edited.states.select("set_id", "state_id").union(edge_cases_df)
    assert_rows_equal(
        edited.outputs_of(lookup_keys_df), build_expected_tables()["outputs"]
    )


def test_catalog_lookups_by_state_id_match_dictionary_and_use_bucketed_scans(
    spark, edited, tmp_path
):
    expected = [
        (EXPLICIT, 1, "C", True, 2, "success"),
        (EXPLICIT, 2, "A", False, 1, "failure"),
        (UNKNOWN, 1, "x", False, None, None),
        (UNKNOWN, 9, "x", None, None, None),
    ]
    schema = "set_id int, state_id int, symbol string"
    lookup_keys_df = spark.createDataFrame([row[:3] for row in expected], schema)
    assert_rows_equal(next_states(edited, lookup_keys_df), expected)
    published = CatalogDictionary.publish(edited, "numbered_lists", str(tmp_path), 3)
    assert_rows_equal(published.next_states(lookup_keys_df), expected)
    assert_rows_equal(
        published.table("output_links"), build_expected_tables()["output_links"]
    )
    assert final_plan(published.answers(lookup_keys_df)).count("Bucketed: true") == 2


def test_stale_edits_are_ignored_after_compaction(spark, folder):
    compact_dictionary(spark, str(folder))
    assert extend_dictionary(
        str(folder), create_edits_df(spark, DEACTIVATED_PATTERNS, 2, True)
    ).isEmpty()
    assert_matches_expected_tables(load_dictionary(spark, str(folder)))
