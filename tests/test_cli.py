import io
import json

import pytest

from needlemill.cli import main
from needlemill.dictionary.long_patterns import LongAutomata
from needlemill.jobs.single import load_list
from needlemill.operators.patterns import IgnoredPatternsWarning
from tests.brute_force.basics import starts
from tests.support import assert_rows_equal, override_limits

REPORT = (
    "Pattern 'CAT' found at position 0\n"
    "Pattern 'AT' found at position 1\n"
    "Pattern 'AT' found at position 4\n"
    "\n"
    "Total matches found: 3\n"
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status
        return capsys.readouterr()

    return run_cli


def test_inline_patterns_and_text(run):
    assert run("search", "--patterns", "AT", "CAT", "-t", "CAT\nAT").out == REPORT


def test_stdin_input_with_multipart_report(spark, run, monkeypatch):
    monkeypatch.setattr(
        "sys.stdin", io.TextIOWrapper(io.BytesIO("a,é\r\na,a,".encode()))
    )
    with override_limits(spark, group_rows=2):
        stdout = run("search", "--patterns", "a,", "--output-format", "csv").out
    assert stdout == 'position,pattern\n0,"a,"\n4,"a,"\n6,"a,"\n'


def test_file_search_writes_report_and_saves_reusable_dictionary(run, tmp_path):
    (tmp_path / "list").write_text(" AT \n\n\tCAT\nAT")
    (tmp_path / "text").write_bytes(b"CAT\r\nAT")
    args = [
        "--patterns-file",
        tmp_path / "list",
        "-f",
        tmp_path / "text",
        "-o",
        tmp_path / "out",
    ]
    assert "3 patterns" in run("search", *args, "--save", tmp_path / "saved").err
    assert (
        tmp_path / "out/reports/v0/report.part-00001-of-00001.txt"
    ).read_text() == REPORT
    assert (
        run("search", "--dictionary", tmp_path / "saved", "-f", tmp_path / "text").out
        == REPORT
    )


def test_json_automaton_works_without_pattern_list(run, tmp_path):
    run("build", "--patterns", "CAT", "AT", "--json", "--no-precompute", "-o", tmp_path)
    document = json.loads((tmp_path / "automata/v0/0.json").read_text())
    assert document["fail_functions"] == [0, 4, 5, 0, 0]
    (tmp_path / "bare.json").write_text(json.dumps({"dfa": document["dfa"]}, indent=2))
    automaton_args = "--automaton", tmp_path / "bare.json", "--any-symbol"
    assert run("search", *automaton_args, "-t", "CAT\nAT").out == REPORT


def test_json_automaton_respects_alphabet_and_accepting_states(run, tmp_path):
    json_path = tmp_path / "words.json"
    run(
        "build",
        "--patterns",
        "AC",
        "GT",
        "--alphabet",
        "ACGT",
        "--output-file",
        json_path,
    )
    assert (
        "'x' at position 2"
        in run("search", "--automaton", json_path, "-t", "ACxGT", status=1).err
    )
    document = json.loads(json_path.read_text())
    document["dfa"]["accepting_states"] = [3]
    json_path.write_text(json.dumps(document))
    stdout = run(
        "search", "--automaton", json_path, "-t", "ACGT", "--output-format", "csv"
    ).out
    assert stdout == "position,pattern\n2,G\n"


def test_writes_multipart_report_and_automaton_to_named_files(spark, run, tmp_path):
    output_args = (
        "--output-file",
        tmp_path / "found.csv",
        "--save-file",
        tmp_path / "a.json",
    )
    with override_limits(spark, group_rows=2):
        run(
            "search",
            "--patterns",
            "a",
            "-t",
            "aaaaa",
            "--output-format",
            "csv",
            *output_args,
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a.json", "found.csv"]
    assert (
        tmp_path / "found.csv"
    ).read_text() == "position,pattern\n0,a\n1,a\n2,a\n3,a\n4,a\n"
    assert json.loads((tmp_path / "a.json").read_text())["patterns"] == ["a"]


def test_build_long_treats_whole_file_as_one_pattern(spark, run, tmp_path):
    (tmp_path / "sequence").write_text("TTGTTT")
    run("build-long", tmp_path / "sequence", "-o", tmp_path / "out")
    states_df = LongAutomata.load(spark, f"{tmp_path}/out").states.sort("state")
    assert [row.fail_state for row in states_df.collect()] == [None, 0, 1, 0, 1, 2, 2]


@pytest.mark.parametrize("as_json", [False, True])
def test_search_enforces_saved_alphabet(run, tmp_path, as_json):
    run(
        "build",
        "--patterns",
        "AC",
        "--alphabet",
        "ACGT",
        "-o",
        tmp_path,
        *["--json"] * as_json,
    )
    source_args = ["--dictionary", tmp_path]
    if as_json:
        source_args = ["--automaton", tmp_path / "automata/v0/0.json"]
    assert (
        "'x' at position 2" in run("search", *source_args, "-t", "ACxAC", status=1).err
    )
    assert "found: 1" in run("search", *source_args, "--strict", "-t", "ACGT").out


def test_single_pattern_mode_warns(run):
    with pytest.warns(IgnoredPatternsWarning):
        stdout = run("search", "--patterns", "x", "AT", "-a", "kmp", "-t", "CAT").out
    assert stdout == "\nTotal matches found: 0\n"


@pytest.mark.parametrize(
    "options, message",
    [
        (["--patterns", "AT", "--strict"], "'x' at position 2"),
        (["--patterns", "AT", "--alphabet", "ATx"], "'y' at position 3"),
        (["--patterns", "AT", "--alphabet", "Axy"], "outside the alphabet"),
        (["--patterns", ""], "must not be empty"),
        (["--patterns-file", "/no/such/file"], "does not exist"),
        (["--automaton", __file__], "not a readable automaton"),
    ],
)
def test_failures_print_error_and_no_report(run, options, message):
    captured = run("search", *options, "-t", "ATxy", status=1)
    assert message in captured.err and captured.out == ""


def test_rejects_non_utf8_text(run, tmp_path):
    # Deliberately invalid UTF-8.
    (tmp_path / "text").write_bytes(b"AT\xff")
    captured = run("search", "--patterns", "AT", "-f", tmp_path / "text", status=1)
    assert "not UTF-8" in captured.err and captured.out == ""


def test_rejects_pattern_file_with_only_blank_lines(run, tmp_path):
    (tmp_path / "list").write_text(" \n\n")
    captured = run(
        "build", "--patterns-file", tmp_path / "list", "-o", tmp_path / "out", status=1
    )
    assert "At least one pattern" in captured.err and not (tmp_path / "out").exists()


@pytest.mark.parametrize("sources", [{}, {"patterns": ["A"], "patterns_file": "list"}])
def test_requires_exactly_one_pattern_source(spark, sources):
    with pytest.raises(ValueError, match="exactly one"):
        load_list(spark, **sources)


def test_named_query_writes_parquet(spark, run, odd, tmp_path):
    run("query", "validate_patterns", odd.data_dir, "-o", tmp_path)
    assert spark.read.parquet(f"{tmp_path}/parquet/v0").count() == len(odd.patterns)


def test_sql_searches_with_pattern_list_defined_by_query(spark, run, odd, tmp_path):
    statement = "SELECT page_id, found.position FROM pages, LATERAL tags(html) AS found"
    list_args = "--list", "tags", "SELECT '<pre>' AS pattern"
    run("sql", odd.data_dir, statement, *list_args, "-o", tmp_path)
    expected = [
        (row.page_id, pos) for row in odd.pages for pos in starts(row.html, "<pre>")
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/parquet/v0"), expected)


def test_edit_adds_and_deactivates_patterns_and_enforces_alphabet(run, tmp_path):
    search_args = (
        "search",
        "--dictionary",
        tmp_path,
        "-t",
        "CAT",
        "--output-format",
        "csv",
    )
    run("build", "--patterns", "AT", "CAT", "--alphabet", "ACGT", "-o", tmp_path)
    assert "alphabet" in run("edit", tmp_path, "--patterns", "C", "Cx", status=1).err
    assert "2 states changed" in run("edit", tmp_path, "--patterns", "T").err
    run("edit", tmp_path, "--switch-off", "--patterns", "AT")
    assert run(*search_args).out == "position,pattern\n0,CAT\n2,T\n"


def test_incrementally_built_index_is_searchable(spark, run, tmp_path):
    index_dir = tmp_path / "index"
    output_dir = tmp_path / "found"
    for name, text, *options in [("old", "CAT"), ("new", "TATA", "--add")]:
        texts_df = spark.createDataFrame(
            [(name, text), (name, None)], "name string, text string"
        )
        texts_df.write.parquet(str(tmp_path / name))
        run("index", tmp_path / name, "-o", index_dir, *options)
    run("search-index", index_dir, "-o", output_dir, "--patterns", "AT", "TA")
    expected = [("old", 1, "AT"), ("new", 0, "TA"), ("new", 1, "AT"), ("new", 2, "TA")]
    assert_rows_equal(
        spark.read.parquet(str(output_dir), recursiveFileLookup=True), expected
    )
    run("index", tmp_path / "new", "-o", tmp_path / "missing", "--add", status=1)


def test_update_index_upserts_and_deletes_texts(spark, run, tmp_path):
    index_dir = tmp_path / "index"
    output_dir = tmp_path / "found"
    table_queries = {
        "old": "VALUES ('a', 1, 'CAT'), ('b', 1, 'AT') AS texts(name, day, text)",
        "new": "VALUES ('a', 2, 'GGAT') AS texts(name, day, text)",
        "gone": "SELECT 'b' AS name",
    }
    for name, query in table_queries.items():
        spark.sql(query).write.parquet(str(tmp_path / name))
    run("index", tmp_path / "old", "-o", index_dir)
    run("update-index", index_dir, "--merge", tmp_path / "new", status=1)
    run(
        "update-index",
        index_dir,
        "--merge",
        tmp_path / "new",
        "--key",
        "name",
        "--order",
        "day",
    )
    run("update-index", index_dir, "--remove", tmp_path / "gone")
    run("update-index", index_dir, "--compact")
    run("search-index", index_dir, "-o", output_dir, "--patterns", "AT")
    assert_rows_equal(
        spark.read.parquet(str(output_dir), recursiveFileLookup=True),
        [("a", 2, 2, "AT")],
    )


def test_sql_view_matches_texts_to_pattern_lists_by_key(spark, run, tmp_path):
    texts = "VALUES (1, 'CAT'), (2, 'CAT') AS texts(owner, text)"
    patterns = "VALUES (1, 'AT'), (2, 'C') AS patterns(owner, pattern)"
    statement = "SELECT searched.owner, position, pattern FROM hits"
    output_dir = tmp_path / "found"
    run(
        "sql",
        tmp_path,
        statement,
        "--view",
        "hits",
        texts,
        patterns,
        "--by",
        "owner",
        "-o",
        output_dir,
    )
    expected = [(1, 1, "AT"), (2, 0, "C")]
    assert_rows_equal(
        spark.read.parquet(str(output_dir), recursiveFileLookup=True), expected
    )
