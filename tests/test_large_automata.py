"""Test byte-range loading and table-based traversal of automata. Malformed inputs are synthetic."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, isnull

from needlemill.automata import frontiers, graphs, tables
from needlemill.automata.loading import load_automata
from needlemill.jobs.large_automata import search_with_automaton
from needlemill.queries.inputs import saved_automata
from needlemill.sinks.tables import read_stored
from needlemill.sources.automaton_files import read_automaton_folder
from needlemill.sources.json_tokens import END, ERROR, count_marks, list_values
from needlemill.sources.json_values import read_json_values
from needlemill.sources.literals import texts_from_values
from tests.brute_force.automata import distances
from tests.brute_force.basics import group_by_key
from tests.support import assert_rows_equal, override_limits, collect_rows
from tests.test_automata import (
    MALFORMED_ENVELOPES,
    DIAMOND_AUTOMATON,
    DUPLICATE_KEY_BODIES,
)

TEXTS = st.text('a"\\,:{}[] \n/é😀', max_size=6)
SCALARS = (
    st.none() | st.booleans() | st.integers(-99, 99) | st.floats(-1e30, 1e30) | TEXTS
)
DOCUMENTS = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(TEXTS, children),
    max_leaves=9,
)
TRANSITION_SCHEMA = "automaton_id long, state long, symbol string, to_state long"


def in_order(value, key=None, depth=0):
    """Flatten a JSON value and its descendants into ``(depth, key, text)`` tuples in pre-order."""
    if not isinstance(value, (dict, list)):
        return [(depth, key, value if isinstance(value, str) else json.dumps(value))]
    members = (
        value.items() if isinstance(value, dict) else ((None, item) for item in value)
    )
    return [
        (depth, key, None),
        *(row for k, v in members for row in in_order(v, k, depth + 1)),
    ]


def is_valid_json(content):
    try:
        json.loads(content.decode())
    except ValueError:
        return False
    return True


def reconstruct_json_value(row, children_by_parent):
    children = sorted(children_by_parent.get((row.file_name, row.offset), ()))
    if row.kind == "object":
        return {
            member.key: reconstruct_json_value(member, children_by_parent)
            for member in children
        }
    if row.kind == "array":
        return [
            reconstruct_json_value(element, children_by_parent) for element in children
        ]
    return row.text if row.kind == "string" else json.loads(row.text)


@settings(max_examples=200, deadline=None)
@given(DOCUMENTS, st.sampled_from([None, 1]), st.booleans(), st.integers(1, 40))
def test_each_value_is_emitted_once_for_any_byte_range_size(
    document, indent, ensure_ascii, range_bytes
):
    content = json.dumps(document, indent=indent, ensure_ascii=ensure_ascii).encode()
    reader, rows, in_string, depth = pa.BufferReader(content), [], 0, 0
    for start in range(0, len(content), range_bytes):
        rows += pa.table(
            list_values(reader, start, range_bytes, in_string, depth)
        ).to_pylist()
        (counts,) = pa.table(count_marks(reader, start, range_bytes)).to_pylist()
        depth += counts["n_openings"][in_string] - counts["n_closings"][in_string]
        in_string = (in_string + counts["n_quotes"]) % 2
    assert ERROR not in {row["kind"] for row in rows}
    actual = [
        (row["depth"], row["key"], row["text"]) for row in rows if row["kind"] != END
    ]
    assert actual == in_order(document)


@pytest.mark.parametrize("range_bytes", [7, 23, 9_999])
def test_json_validation_and_parsing_match_stdlib(spark, tmp_path, range_bytes):
    rng = random.Random(range_bytes)
    valid_json = b'{"a":[1,{"b":[],"c":{}},[-2.5e3,"\\\\",",\xc3\xa9"]],"":null,"d":{"e":[0],"e":true}}'
    contents = [
        valid_json,
        b"",
        b" ",
        b"1 2",
        b"1,2",
        b"[1,2}",
        b'{"a":1,2}',
        b'[1,"a":2]',
        b'"\\\\" ',
    ]
    contents += [b'["' + b"\\" * 2_500 + b'",1]', b"[" * 300 + b"1,2" + b"]" * 300]
    for _ in range(300):
        offset = rng.randrange(len(valid_json))
        inserted_bytes = rng.choices(b'{}[],:"\\ 01\xff', k=rng.randrange(2))
        contents.append(
            valid_json[:offset]
            + bytes(inserted_bytes)
            + valid_json[offset + rng.randrange(2) :]
        )
    for i, content in enumerate(contents):
        (tmp_path / str(i)).write_bytes(content)
    with override_limits(spark, piece_bytes=range_bytes, segment_pieces=1):
        files_df, values_df = read_json_values(spark, str(tmp_path))

    expected_validity = [
        (str(i), is_valid_json(content)) for i, content in enumerate(contents)
    ]
    assert_rows_equal(
        files_df.select("file_name", isnull("bad_offset")), expected_validity
    )
    children = group_by_key(
        ((row.file_name, row.parent), row) for row in values_df.collect()
    )
    parsed = {
        name: reconstruct_json_value(*children[name, None], children)
        for name, _ in children
    }
    assert parsed == {
        name: json.loads(contents[int(name)])
        for name, is_valid in expected_validity
        if is_valid
    }


@pytest.mark.parametrize("range_bytes", [13, 9_999])
def test_byte_range_load_matches_whole_file_load(spark, odd, tmp_path, range_bytes):
    bodies = [row.body for row in odd.saved_automata if row.body is not None]
    bodies += [
        *MALFORMED_ENVELOPES,
        *DUPLICATE_KEY_BODIES,
        '{"dfa.transitions": {}, "dfa": {}}',
    ]
    bodies += [
        '{"dfa": {"transitions": {"01": {}}}}',
        '{"dfa": {"transitions": {"1": {"ab": 1}}}}',
    ]
    for automaton_id, body in enumerate(bodies):
        (tmp_path / f"{automaton_id}.json").write_text(body)
    with override_limits(spark, piece_bytes=range_bytes, segment_pieces=1):
        loaded = load_automata(spark, str(tmp_path))

    metadata_cols = "algorithm", "highest_state", "initial_state"
    baseline_df = read_automaton_folder(spark, str(tmp_path)).checkpoint()
    readable_df = loaded.automata.where("problem is null").select(
        "automaton_id", *metadata_cols
    )
    assert_rows_equal(
        readable_df,
        collect_rows(
            baseline_df.where("readable").select("automaton_id", *metadata_cols)
        ),
    )
    assert loaded.automata.count() == len(bodies)
    assert_rows_equal(
        loaded.alphabet,
        collect_rows(baseline_df.select("automaton_id", explode("alphabet"))),
    )
    assert_rows_equal(loaded.states, collect_rows(tables.state_table(baseline_df)))
    assert_rows_equal(loaded.transitions, collect_rows(tables.edge_table(baseline_df)))
    assert_rows_equal(
        loaded.fail_links, collect_rows(tables.fail_link_table(baseline_df))
    )
    assert_rows_equal(loaded.patterns, collect_rows(tables.pattern_table(baseline_df)))


def test_edge_table_traversal_matches_per_row_traversal(cramped, odd):
    automata_df = saved_automata(cramped, odd.data_dir).where(
        "initial_state is not null"
    )
    roots_df = automata_df.select("automaton_id", col("initial_state").alias("state"))
    numbered_edges_df = frontiers.number_edges_by_level(
        tables.edge_table(automata_df), roots_df
    )
    assert_rows_equal(
        numbered_edges_df, collect_rows(graphs.edges_by_level(automata_df))
    )


def test_depths_and_shortest_words_on_random_cyclic_graphs(spark):
    rng = random.Random(0)
    edges = [
        (n, source, x, rng.randint(-9, 40))
        for n in range(9)
        for source in range(-9, 35)
        for x in "aé"
    ]
    expected = []
    for key, graph_edges in group_by_key((edge[0], edge[1:]) for edge in edges).items():
        depths, words = distances([0], [edge[::2] for edge in graph_edges]), {0: ""}
        for _, state, symbol, target in sorted(
            (depths[e[0]], *e) for e in graph_edges if e[0] in depths
        ):
            words.setdefault(target, words[state] + symbol)
        expected += [
            (key, state, depth, words[state]) for state, depth in depths.items()
        ]

    edges_df = spark.createDataFrame(edges, TRANSITION_SCHEMA)
    with override_limits(spark, bucket_rows=16):
        depths = frontiers.compute_state_depths(edges_df, edges_df.where("state = 0"))
    assert_rows_equal(depths, [row[:3] for row in expected])
    words = frontiers.find_shortest_words(
        edges_df, depths, depths.where("state % 2 = 0")
    )
    assert_rows_equal(
        words,
        [(key, state, word) for key, state, _, word in expected if state % 2 == 0],
    )


def test_chain_traversal_iterates_per_block_not_per_level(spark, monkeypatch):
    iterations = []
    original_relax = frontiers._relaxed
    monkeypatch.setattr(
        frontiers,
        "_relaxed",
        lambda *args: iterations.append(1) or original_relax(*args),
    )
    chain_df = spark.range(20_000).selectExpr(
        "0L", "id", "inline(array(('a', id + 1), ('b', 0L)))"
    )
    chain_df = chain_df.toDF("automaton_id", "state", "symbol", "to_state")
    depths_df = frontiers.compute_state_depths(chain_df, chain_df.where("state = 0"))
    assert depths_df.where("depth = state").count() == 20_001 and len(iterations) == 3


def test_search_writes_automaton_tables_matches_and_quarantine(spark, tmp_path):
    document = {"dfa": DIAMOND_AUTOMATON["dfa"] | {"accepting_states": [0, 3, 4]}}
    (tmp_path / "diamond").write_text(json.dumps(document, indent=3, sort_keys=True))
    texts_df = texts_from_values(spark, ["acac", "acx", None])
    output_dir = f"{tmp_path}/out"
    states_df = search_with_automaton(f"{tmp_path}/diamond", texts_df, output_dir)
    other_states = [(1, 1, None, None), (2, 1, None, None), (4, None, None, 0)]
    assert_rows_equal(states_df, [(0, 0, "", 0), (3, 2, "ac", 2), *other_states])
    assert_rows_equal(
        read_stored(spark, output_dir, "matches"), [(0, 0, "ac"), (0, 2, "ac")]
    )
    assert_rows_equal(
        read_stored(spark, output_dir, "quarantine"),
        [(1, "foreign_symbol", 2, "x", "acx")],
    )
    assert read_stored(spark, f"{output_dir}/automaton", "transitions").count() == 6


def test_malformed_file_raises_without_writing_output(spark, tmp_path):
    (tmp_path / "cut").write_text(json.dumps(DIAMOND_AUTOMATON)[:-1])
    with pytest.raises(
        ValueError, match="not a readable automaton: malformed JSON from byte"
    ):
        search_with_automaton(
            f"{tmp_path}/cut", texts_from_values(spark, ["a"]), f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()
