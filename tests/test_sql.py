import random

import pytest
from pyspark.errors import PythonException

from needlemill.functions.scanning import LONGEST_SCANNED_PATTERN
from needlemill.operators.search import PatternSearch
from needlemill.queries.matches import find_all_motifs, own_list_totals_in_sql
from needlemill.sources.literals import texts_from_values
from needlemill.sql import create_match_view, register_list, register_warehouse
from tests.brute_force.basics import search
from tests.support import assert_rows_equal, final_plan, override_limits, collect_rows

LATERAL_JOIN_SQL = (
    "SELECT doc_id, found.* FROM texts, LATERAL find_all_matches(text) AS found"
)


@pytest.fixture(scope="module")
def session(spark, odd):
    session = spark.newSession()
    register_warehouse(session, odd.data_dir)
    return session


def test_lateral_query_matches_operator_in_single_arrow_pass(session, odd):
    expected_df = find_all_motifs(session, odd.data_dir).drop("match_no")
    assert_rows_equal(session.sql(LATERAL_JOIN_SQL), collect_rows(expected_df))
    plan = final_plan(
        session.sql(f"{LATERAL_JOIN_SQL} WHERE kind = 'dna' AND found.position > 0")
    )
    assert plan.count("ArrowEvalPython") == 1 and "EqualTo(kind,dna)" in plan
    assert "ReadSchema: struct<doc_id:bigint,kind:string,text:string>" in plan
    assert not any(
        node in plan for node in ("BatchEvalPython", "UDTF", "Join", "Exchange")
    )


def test_arrow_udtf_processes_table_argument_in_batches(session, odd):
    dna_query = "SELECT doc_id, text FROM texts WHERE kind = 'dna'"
    matches_df = session.sql(f"SELECT * FROM find_all_matches_in(TABLE({dna_query}))")
    dna_matches = [
        (row, matches) for row, matches in odd.standing_matches if row.kind == "dna"
    ]
    assert_rows_equal(
        matches_df,
        [(row.doc_id, *match) for row, matches in dna_matches for match in matches],
    )
    plan = final_plan(matches_df)
    assert "ArrowEvalPythonUDTF" in plan and "EqualTo(kind,dna)" in plan
    assert not any(node in plan for node in ("BatchEvalPython", "Join", "Exchange"))


def test_udtf_accepts_string_null_and_duplicate_ids(session):
    register_list(session, ["AB", "B"], "pairs", id_type="string")
    values_sql = "VALUES ('x', '😀AB'), ('x', 'B'), (NULL, 'B'), ('y', NULL), ('z', '')"
    expected = [("x", 1, "AB"), ("x", 2, "B"), ("x", 0, "B"), (None, 0, "B")]
    assert_rows_equal(
        session.sql(f"SELECT * FROM pairs_in(TABLE({values_sql}))"), expected
    )
    assert_rows_equal(
        session.sql("SELECT * FROM pairs_in(TABLE(SELECT 'x', 'none'))"), []
    )
    with pytest.raises(PythonException, match="Expected an id and a text"):
        session.sql("SELECT * FROM pairs_in(TABLE(SELECT 'AB'))").collect()


def test_lateral_join_preserves_input_columns_with_conflicting_names(session):
    register_list(session, ["AB", "B"], "pairs")
    query = """
        SELECT own.position, own.pattern, own.text, found.position, found.pattern
        FROM VALUES (7, 'xAB', 'B'), (8, NULL, 'B'), (9, '', 'B') AS own(position, pattern, text)
    """
    expected = [(7, "xAB", "B", 1, "AB"), (7, "xAB", "B", 2, "B")]
    assert_rows_equal(
        session.sql(f"{query}, LATERAL pairs(own.pattern) AS found"), expected
    )
    outer_df = session.sql(
        f"{query} LATERAL VIEW OUTER inline(pairs_array(own.pattern)) found"
    )
    assert_rows_equal(
        outer_df, [*expected, (8, None, "B", None, None), (9, "", "B", None, None)]
    )
    assert_rows_equal(session.sql("SELECT * FROM pairs('😀B')"), [(1, "B")])
    assert_rows_equal(
        session.sql("SELECT size(pairs_array('ABB')), size(pairs_array(''))"), [(3, 0)]
    )


def test_find_patterns_accepts_literal_and_per_row_patterns(session, odd):
    literal_query = (
        "SELECT * FROM find_patterns('aaa', array('aa', '', NULL, 'aa', 'b'))"
    )
    assert_rows_equal(session.sql(literal_query), [(0, "aa"), (1, "aa")])
    per_row_query = """
        WITH lists AS (SELECT set_id, collect_list(pattern) AS own FROM patterns GROUP BY set_id)
        SELECT doc_id, found.* FROM texts LEFT JOIN lists USING (set_id),
            LATERAL find_patterns(text, own) AS found
    """
    expected = [
        (row.doc_id, *match) for row, matches in odd.own_matches for match in matches
    ]
    assert_rows_equal(session.sql(per_row_query), expected)
    assert final_plan(session.sql(per_row_query)).count("Join") == 1


@pytest.mark.parametrize("broadcast_chars", [9_000, 10**6])
def test_register_list_supports_any_list_size_and_pattern_length(
    session, broadcast_chars
):
    rng = random.Random(0)
    long_pattern = "".join(rng.choices("AC", k=LONGEST_SCANNED_PATTERN // 2 + 9)) * 2
    patterns = [long_pattern, *("".join(rng.choices("AC", k=12)) for _ in range(50))]
    texts = [f"x{long_pattern * 2}", None, long_pattern[:99]]
    with override_limits(session, broadcast_chars=broadcast_chars):
        register_list(session, patterns, "probes")
    query = "SELECT doc_id, found.* FROM {rows}, LATERAL probes(text) AS found"
    expected = [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in search(text, patterns)
    ]
    assert_rows_equal(
        session.sql(query, rows=texts_from_values(session, texts)), expected
    )


def test_table_of_null_and_empty_patterns_returns_no_matches(session):
    register_list(
        session, session.sql("SELECT explode(array('', NULL)) AS pattern"), "nothing"
    )
    assert session.sql("SELECT * FROM nothing('text')").collect() == []


def test_match_view_uses_joins_for_large_pattern_list(session, odd):
    with override_limits(session, broadcast_chars=1):
        create_match_view(
            "said", session.table("conversations"), "role", session.table("motifs")
        )
    matches_df = session.sql(
        "SELECT searched.conv_id, searched.text, position, pattern FROM said"
    )
    expected = [
        (row.conv_id, row.text, *match)
        for row in odd.conversations
        for match in search(row.role, odd.standing)
    ]
    assert_rows_equal(matches_df, expected)
    assert "Python" not in final_plan(matches_df)


@pytest.mark.parametrize(
    "patterns, name", [([], "f"), ([""], "f"), (["A"], "f(); DROP")]
)
def test_register_list_rejects_invalid_patterns_and_names(session, patterns, name):
    with pytest.raises(ValueError):
        register_list(session, patterns, name)


def test_outer_functions_preserve_unmatched_rows(session):
    register_list(session, ["AB", "B"], "pairs")
    values_sql = "VALUES (7, 'xAB'), (8, NULL), (9, ''), (9, 'x') AS own(id, text)"
    expected = [
        (7, 1, "AB"),
        (7, 2, "B"),
        *((row_id, None, None) for row_id in (8, 9, 9)),
    ]
    for call in ("pairs_outer(text)", "find_patterns_outer(text, array('AB', 'B'))"):
        matches_df = session.sql(
            f"SELECT id, found.* FROM {values_sql}, LATERAL {call} AS found"
        )
        assert_rows_equal(matches_df, expected)
        assert_rows_equal(
            matches_df.where("position IS NULL").select("id"), [(8,), (9,), (9,)]
        )
        assert not any(node in final_plan(matches_df) for node in ("Join", "Exchange"))


def test_match_view_accepts_saved_search_keyed_by_pattern_set(session, odd, tmp_path):
    PatternSearch(session.table("patterns"), by="set_id").save(str(tmp_path))
    saved_search = PatternSearch.load(session, str(tmp_path))
    texts_df = session.table("texts")
    create_match_view("own", texts_df, "text", saved_search)
    matches_df = session.sql(
        "SELECT searched.doc_id, searched.set_id, position, pattern FROM own"
    )
    expected = [
        (row.doc_id, row.set_id, *match)
        for row, matches in odd.own_matches
        for match in matches
    ]
    assert_rows_equal(matches_df, expected)
    with pytest.raises(ValueError, match="no column set_id"):
        create_match_view("own", texts_df.drop("set_id"), "text", saved_search)


def test_sql_totals_query_does_not_leak_temp_views(spark, odd):
    session = spark.newSession()
    assert own_list_totals_in_sql(session, odd.data_dir).collect()
    assert session.sql("SHOW VIEWS").where("isTemporary").isEmpty()
