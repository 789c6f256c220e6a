"""Command-line interface; ``python -m needlemill --help`` lists the commands."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from needlemill.dictionary.store import load_search
from needlemill.jobs.build import build_long_patterns
from needlemill.jobs.single import PatternList, load_list
from needlemill.jobs.text_index import TextIndex
from needlemill.operators.patterns import ALGORITHMS, MULTI_PATTERN
from needlemill.operators.search import PatternSearch
from needlemill.plans.storage import checkpointed
from needlemill.queries.catalog import QUERIES
from needlemill.session import session_builder
from needlemill.sinks.files import store_files, write_file
from needlemill.sinks.formats import FORMAT_OPTIONS, write_as
from needlemill.sinks.reports import REPORT_FORMATS, to_report_fragments
from needlemill.sources.large_files import load_text_pieces, read_file_pieces, spool
from needlemill.sources.literals import texts_from_values
from needlemill.sql import create_match_view, register_list, register_warehouse

INPUT_ERRORS = (ValueError, OSError, AnalysisException)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(spark or session_builder().getOrCreate(), arguments)
    except INPUT_ERRORS as error:
        _print_stderr(f"needlemill: {error}")
        return 1
    return 0


def _print_stderr(message: str) -> None:
    print(message, file=sys.stderr)


def _run_build(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _save_patterns(
        _load_pattern_list(spark, arguments),
        arguments.output,
        arguments.output_file,
        arguments,
    )


def _run_build_long(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _, chunks, undecodable = load_text_pieces(spark, arguments.files)
    if invalid_file := undecodable.select("file_name").first():
        raise ValueError(f"{invalid_file[0]} is not UTF-8")
    build_long_patterns(chunks, "file_name", arguments.output)
    _print_stderr(f"Wrote {arguments.output}")


def _run_edit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    patterns = PatternList(_load_entries(spark, arguments))
    changed_states = patterns.merge_into(
        arguments.folder, active=not arguments.switch_off
    )
    _print_stderr(f"{arguments.folder}: {changed_states.count()} states changed")


def _save_patterns(
    patterns: PatternList,
    folder: str | None,
    file_path: str | None,
    arguments: argparse.Namespace,
) -> None:
    if folder:
        _print_stderr(
            f"Wrote {patterns.save(folder, arguments.json, arguments.numbered)}"
        )
    if file_path:
        patterns.save_file(file_path)
        _print_stderr(f"Wrote {file_path}")


def _search(spark: SparkSession, arguments: argparse.Namespace) -> None:
    patterns = _load_pattern_list(spark, arguments)
    _save_patterns(patterns, arguments.save, arguments.save_file, arguments)
    if arguments.text is not None:
        chunks = texts_from_values(spark, [arguments.text]).toDF("seq", "text")
    else:
        chunks = read_file_pieces(
            spark, arguments.file or spool(spark, sys.stdin.buffer)
        )
    report_files = patterns.report(chunks, arguments.output_format, arguments.strict)
    if arguments.output:
        _print_stderr(f"Wrote {store_files(report_files, arguments.output, 'reports')}")
    elif arguments.output_file:
        write_file(to_report_fragments(report_files), ["part"], arguments.output_file)
        _print_stderr(f"Wrote {arguments.output_file}")
    else:
        # Materialize the report before printing so that a failure never leaves partial output.
        parts = checkpointed(
            to_report_fragments(report_files).sort("part")
        ).toLocalIterator()
        sys.stdout.writelines(part["content"] for part in parts)


def _run_index(spark: SparkSession, arguments: argparse.Namespace) -> None:
    texts = spark.read.parquet(arguments.table)
    if "text" not in texts.columns:
        raise ValueError(f"{arguments.table} has no column text")
    if arguments.add:
        TextIndex.load(spark, arguments.output).add(texts)
    else:
        TextIndex.build(texts, arguments.output)
    _print_stderr(f"Wrote {arguments.output}")


def _run_update_index(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.merge and not (arguments.key and arguments.order):
        raise ValueError("--merge needs --key and --order")
    index = TextIndex.load(spark, arguments.folder)
    if arguments.merge:
        index.merge(spark.read.parquet(arguments.merge), arguments.key, arguments.order)
    elif arguments.remove:
        index.remove(spark.read.parquet(arguments.remove))
    else:
        index.compacted()
    _print_stderr(f"Wrote {arguments.folder}")


def _run_search_index(spark: SparkSession, arguments: argparse.Namespace) -> None:
    index = TextIndex.load(spark, arguments.folder)
    _write_or_show(index.search(_load_entries(spark, arguments)), arguments)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(QUERIES[arguments.name](spark, arguments.data_dir), arguments)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    register_warehouse(spark, arguments.data_dir)
    for name, query in arguments.list:
        register_list(spark, spark.sql(query), name)
    for name, texts_query, patterns_query in arguments.view:
        search = PatternSearch(spark.sql(patterns_query), by=arguments.by)
        create_match_view(name, spark.sql(texts_query), "text", search)
    _write_or_show(spark.sql(arguments.statement), arguments)


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        _print_stderr(
            f"Wrote {write_as(result, arguments.output, arguments.output_format)}"
        )
    else:
        result.show()


def _load_entries(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    loaded = load_list(
        spark, patterns=arguments.patterns, patterns_file=arguments.patterns_file
    )
    return loaded.entries


def _load_pattern_list(
    spark: SparkSession, arguments: argparse.Namespace
) -> PatternList:
    entries, saved_alphabet, is_enforced = load_list(
        spark,
        patterns=arguments.patterns,
        patterns_file=arguments.patterns_file,
        dictionary=arguments.dictionary,
        automaton_file=arguments.automaton,
    )
    if arguments.patterns_file:
        _print_stderr(f"{arguments.patterns_file}: {entries.count()} patterns")
    if not (arguments.dictionary or arguments.automaton):
        return PatternList(
            entries, arguments.algorithm, arguments.alphabet, arguments.precompute
        )
    use_saved_alphabet = arguments.strict or (is_enforced and not arguments.any_symbol)
    alphabet = arguments.alphabet or (saved_alphabet if use_saved_alphabet else None)
    search = load_search(spark, arguments.dictionary) if arguments.dictionary else None
    return PatternList(entries, MULTI_PATTERN, alphabet, arguments.precompute, search)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "needlemill", description="Exact multi-pattern text search."
    )
    commands = parser.add_subparsers(required=True)
    list_opts = _build_list_options()
    table_opts = _build_table_options()

    build = commands.add_parser(
        "build", parents=[list_opts], help="save a pattern list's automaton"
    )
    output_group = build.add_mutually_exclusive_group(required=True)
    output_group.add_argument("-o", "--output", metavar="FOLDER")
    output_group.add_argument("--output-file", metavar="FILE", help="one JSON document")
    build.set_defaults(run=_run_build, strict=False, any_symbol=False)

    build_long = commands.add_parser(
        "build-long", help="save the automata of whole files as patterns"
    )
    build_long.add_argument(
        "files", metavar="PATH", help="a file of any size, or a folder of them"
    )
    build_long.add_argument("-o", "--output", metavar="FOLDER", required=True)
    build_long.set_defaults(run=_run_build_long)

    edit = commands.add_parser(
        "edit", help="add patterns to saved tables, or switch them off"
    )
    edit.add_argument("folder", metavar="DICTIONARY")
    _add_pattern_sources(edit)
    edit.add_argument(
        "--switch-off", action="store_true", help="report these patterns no more"
    )
    edit.set_defaults(run=_run_edit)

    search = commands.add_parser(
        "search", parents=[list_opts], help="report the matches in one text"
    )
    text_group = search.add_argument_group(
        "text (default: stdin)"
    ).add_mutually_exclusive_group()
    text_group.add_argument("-t", "--text")
    text_group.add_argument("-f", "--file", help="UTF-8, of any size")
    alphabet_group = search.add_mutually_exclusive_group()
    alphabet_group.add_argument(
        "--strict", action="store_true", help="enforce a derived alphabet too"
    )
    alphabet_group.add_argument(
        "--any-symbol", action="store_true", help="do not enforce a saved alphabet"
    )
    search.add_argument(
        "--save", metavar="FOLDER", help="also save the automaton, as build does"
    )
    search.add_argument(
        "--save-file", metavar="FILE", help="also save it as one JSON document"
    )
    search.add_argument("--output-format", choices=REPORT_FORMATS, default="text")
    output_group = search.add_argument_group(
        "report (default: stdout)"
    ).add_mutually_exclusive_group()
    output_group.add_argument(
        "-o", "--output", metavar="FOLDER", help="in numbered parts"
    )
    output_group.add_argument("--output-file", metavar="FILE")
    search.set_defaults(run=_search)

    index = commands.add_parser(
        "index", help="store a table of texts with an index of their grams"
    )
    index.add_argument("table", metavar="TABLE", help="Parquet with a column text")
    index.add_argument("-o", "--output", metavar="FOLDER", required=True)
    index.add_argument(
        "--add", action="store_true", help="keep the texts that the index has"
    )
    index.set_defaults(run=_run_index)

    update = commands.add_parser("update-index", help="replace or remove indexed texts")
    update.add_argument("folder", metavar="INDEX")
    mode_group = update.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--merge", metavar="TABLE", help="Parquet with new versions of texts"
    )
    mode_group.add_argument(
        "--remove", metavar="TABLE", help="Parquet with the keys of texts"
    )
    mode_group.add_argument(
        "--compact", action="store_true", help="rewrite the current texts"
    )
    update.add_argument(
        "--key", nargs="+", metavar="COLUMN", help="what names a merged text"
    )
    update.add_argument(
        "--order", nargs="+", metavar="COLUMN", help="what rises with its versions"
    )
    update.set_defaults(run=_run_update_index)

    search_index = commands.add_parser(
        "search-index", parents=[table_opts], help="search indexed texts"
    )
    search_index.add_argument("folder", metavar="INDEX")
    _add_pattern_sources(search_index)
    search_index.set_defaults(run=_run_search_index)

    query = commands.add_parser(
        "query", parents=[table_opts], help="run a ready-made query"
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    query.add_argument("data_dir", metavar="WAREHOUSE")
    query.set_defaults(run=_run_query)

    sql = commands.add_parser(
        "sql", parents=[table_opts], help="run SQL with the search functions"
    )
    sql.add_argument("data_dir", metavar="WAREHOUSE")
    sql.add_argument("statement", metavar="STATEMENT")
    sql.add_argument(
        "--list",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "QUERY"),
        help="make NAME(text) search for the column pattern of QUERY",
    )
    sql.add_argument(
        "--view",
        nargs=3,
        action="append",
        default=[],
        metavar=("NAME", "TEXTS", "PATTERNS"),
        help="make a view of the matches between two queries, for lists and texts of any size",
    )
    sql.add_argument(
        "--by", metavar="COLUMN", help="in views, search each text for its own list"
    )
    sql.set_defaults(run=_run_sql)
    return parser


def _build_table_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--output-format", choices=FORMAT_OPTIONS, default="parquet")
    parser.add_argument(
        "-o", "--output", metavar="FOLDER", help="default: show the first rows"
    )
    return parser


def _add_pattern_sources(
    parser: argparse.ArgumentParser, saved_too: bool = False
) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--patterns", nargs="+", metavar="PATTERN")
    source_group.add_argument(
        "--patterns-file", metavar="FILE", help="one pattern per line"
    )
    if saved_too:
        source_group.add_argument(
            "--dictionary", metavar="FOLDER", help="tables that build saved"
        )
        source_group.add_argument(
            "--automaton", metavar="FILE", help="an automaton saved as JSON"
        )


def _build_list_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    _add_pattern_sources(parser, saved_too=True)
    parser.add_argument(
        "-a",
        "--algorithm",
        choices=ALGORITHMS,
        default=MULTI_PATTERN,
        help="kmp: first pattern only",
    )
    parser.add_argument(
        "--alphabet", metavar="SYMBOLS", help="refuse all other symbols"
    )
    parser.add_argument(
        "--precompute",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="save a transition for every state and symbol",
    )
    format_group = parser.add_mutually_exclusive_group()
    format_group.add_argument(
        "--json", action="store_true", help="save one JSON document, not tables"
    )
    format_group.add_argument(
        "--numbered", action="store_true", help="save tables that suit long patterns"
    )
    return parser
