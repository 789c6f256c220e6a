"""Tests on small handwritten automata whose results can be verified manually."""

import json
from pathlib import Path

import pytest

from needlemill import find_matches
from needlemill.automata import graphs, tables
from needlemill.automata.calls import resolve_lookups, validate_edge_calls
from needlemill.automata.parsing import parse_automata
from needlemill.automata.replay import replay_texts
from needlemill.automata.writing import as_documents, store_documents
from needlemill.jobs.automata import save_edited_automata
from needlemill.jobs.single import load_list
from needlemill.sources.literals import texts_from_values
from needlemill.sources.tables import SCHEMAS
from tests.brute_force import automata as plain_automata
from tests.odd_warehouse import MALFORMED_BODIES, UNUSUAL_BODIES
from tests.support import assert_rows_equal

# Two paths lead from state 0 to state 3, with one back edge. State 4 is isolated.
DIAMOND_AUTOMATON = {
    "dfa": {
        "states": 4,
        "alphabets": ["a", "b", "c"],
        "transitions": {
            "0": {"a": 1, "b": 2, "c": 0},
            "1": {"c": 3},
            "2": {"a": 3},
            "3": {"b": 0},
        },
        "transition_types": {
            "0": {"a": "success", "b": "success", "c": "failure"},
            "1": {"c": "success"},
            "2": {"a": "success"},
            "3": {"b": "failure"},
        },
        "initial_state": 0,
        "accepting_states": [3],
    }
}

# Deliberately malformed: each tries to close or override the JSON envelope a parser wraps it in.
MALFORMED_ENVELOPES = [
    '{"dfa":{"transitions":{}}}],"x":[',
    '{"dfa":{"transitions":{}}}],"closed":true} junk',
    '{"dfa":{"transitions":{}}},{}],"x":[0',
    '0],"documents":[{},{"dfa":{"transitions":{}}}',
    '"{\\"dfa\\":{\\"transitions\\":{}}}"',
    '{"dfa":"{\\"transitions\\":{}}"}',
    '{"dfa":{"transitions":{}},"fail_functions":[0],"fail_functions":"x"}',
    '{"dfa":{"transitions":{"0":{"a":1,"a":"1"}}}}',
    '{"dfa":5,"dfa":{"transitions":{}}} junk',
]
DUPLICATE_KEY_BODIES = [
    '{"dfa":{"transitions":{}},"fail_functions":"x","fail_functions":[0]}',
    '{"dfa":{"transitions":{"0":{"a":"x","a":1}}}}',
    '{"dfa":{"transitions":{}},"pattern_map":{"1":5,"1":"a"}}',
    '{"dfa": 5, "dfa": {"transitions": [], "transitions": {"0": 1, "0": {"\\"": 2, "s": 3}}},\n'
    '"patterns": [1], "patterns": ["s", "{", "", null, "\\\\", "\\u00e9"], "other": {"a": [{}]}}',
]


def parse_bodies(spark, bodies):
    rows = list(enumerate(bodies))
    return parse_automata(
        spark.createDataFrame(rows, "automaton_id bigint, body string")
    )


def make_calls_df(spark, op, call_args):
    rows = [(call_id, 0, op, *args, None) for call_id, args in enumerate(call_args)]
    return spark.createDataFrame(rows, SCHEMAS["automaton_calls"])


@pytest.fixture(scope="module")
def diamond(spark):
    return parse_bodies(spark, [json.dumps(DIAMOND_AUTOMATON, indent=2)])


def test_only_bodies_matching_schema_are_readable(spark):
    parsed_df = parse_bodies(spark, [*MALFORMED_BODIES, *UNUSUAL_BODIES]).select(
        "automaton_id", "readable"
    )
    assert_rows_equal(
        parsed_df,
        enumerate([False] * len(MALFORMED_BODIES) + [True] * len(UNUSUAL_BODIES)),
    )


@pytest.mark.parametrize("readable", [False, True])
def test_parsing_matches_reference_json_parser_on_edge_cases(spark, readable):
    bodies = DUPLICATE_KEY_BODIES if readable else MALFORMED_ENVELOPES
    rows = parse_bodies(spark, bodies).sort("automaton_id").collect()
    assert [row.readable for row in rows] == [readable] * len(bodies)
    for row, expected in zip(rows, map(plain_automata.parse, bodies)):
        assert bool(expected) == readable
        if readable:
            assert {edge[:2]: edge.to_state for edge in row.edges} == expected.edges
            fields = row.listed_patterns, row.fail_functions, row.pattern_map
            assert fields == (expected.listed, expected.links, expected.labels)


def test_json_document_round_trips(diamond, tmp_path):
    path = store_documents(
        as_documents(diamond, tables.edge_table(diamond)), str(tmp_path)
    )
    assert json.loads(Path(path, "0.json").read_bytes()) == DIAMOND_AUTOMATON


def test_search_uses_edited_accepting_states(spark, tmp_path):
    automata_df = parse_bodies(
        spark,
        [
            json.dumps(
                DIAMOND_AUTOMATON | {"patterns": ["ac"], "pattern_map": {"3": "ac"}}
            )
        ],
    )
    unmark_df = make_calls_df(spark, "unmark", [(3, "", 0)])
    mark_df = make_calls_df(spark, "mark", [(1, "", 0)])
    path = save_edited_automata(unmark_df.union(mark_df), automata_df, str(tmp_path))
    patterns_df = load_list(spark, automaton_file=f"{path}/0.json").entries
    assert_rows_equal(
        find_matches(texts_from_values(spark, ["bac"]), patterns_df), [(0, 1, "a")]
    )


def test_lookups_resolve_existing_and_missing_transitions(spark, diamond):
    lookups_df = make_calls_df(
        spark,
        "lookup",
        [(0, "a", None), (3, "b", None), (1, "a", None), (5, "a", None)],
    )
    expected = [
        (0, "found", 1, "success", False),
        (1, "found", 0, "failure", True),
        (2, "no_transition", None, None, False),
        (3, "no_state", None, None, None),
    ]
    assert_rows_equal(resolve_lookups(lookups_df, diamond), expected)


def test_new_edges_are_validated_in_call_order(spark, diamond):
    expected_by_edge = {
        (0, "a", 2): "exists",
        (1, "x", 2): "bad_symbol",
        (5, "a", 2): "bad_source",
        (1, "a", 5): "bad_target",
        (1, "a", 4): "added",
        (1, "a", 2): "exists",
    }
    calls_df = make_calls_df(spark, "add_edge", expected_by_edge)
    result_df = validate_edge_calls(calls_df, diamond, tables.edge_table(diamond))
    assert_rows_equal(
        result_df.select("call_id", "result"), enumerate(expected_by_edge.values())
    )


def test_breadth_first_traversal_lists_each_edge_once(diamond):
    edges = [
        (1, 0, "a", 1),
        (1, 0, "b", 2),
        (2, 1, "c", 3),
        (2, 2, "a", 3),
        (3, 3, "b", 0),
    ]
    assert_rows_equal(
        graphs.edges_by_level(diamond),
        [(0, n, *edge) for n, edge in enumerate(edges, 1)],
    )


def test_finds_useless_states_and_smallest_accepted_word(diamond):
    assert_rows_equal(graphs.find_useless_states(diamond), [(0, 4, False, False)])
    assert_rows_equal(graphs.reconstruct_patterns(diamond), [(0, 3, "ac", None)])


def test_replay_stops_at_missing_transition(spark, diamond):
    rows = [(0, 0, "cacbba"), (1, 0, "acc"), (2, 0, ""), (3, 0, None), (4, 9, "a")]
    texts_df = spark.createDataFrame(rows, "id int, automaton_id bigint, text string")
    expected = [(0, None, 3, [2, 5]), (1, 2, 3, [1]), (2, None, 0, [])]
    assert_rows_equal(replay_texts(texts_df, "id", diamond), expected)
