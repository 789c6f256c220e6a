"""Jobs for the search command: produce matches or reports using patterns or a saved dictionary."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from needlemill.dictionary.store import (
    index_dictionary,
    load_dictionary,
    load_search,
    save_dictionary,
)
from needlemill.dictionary.tables import build_dictionary
from needlemill.functions.strings import match_end
from needlemill.operators.alphabets import with_first_violation
from needlemill.operators.patterns import (
    MULTI_PATTERN,
    SINGLE_PATTERN,
    active_entries,
    check_algorithm,
    warn_of_ignored_patterns,
)
from needlemill.operators.pieces import find_in_pieces
from needlemill.operators.positions import number_matches
from needlemill.operators.search import PatternSearch, find_matches
from needlemill.plans.concurrency import run_concurrently
from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.partitioning import repartition_if_small
from needlemill.plans.storage import checkpointed, new_work_folder
from needlemill.sinks.files import store_files
from needlemill.sinks.formats import check_formats, read_as, write_as
from needlemill.sinks.reports import REPORT_FORMATS, format_report_files, report_name
from needlemill.sinks.tables import store_table
from needlemill.sources.large_files import load_text_pieces, read_file_pieces
from needlemill.sources.literals import check_literals, patterns_from_values
from needlemill.sources.sequences import parse_sequence_records
from needlemill.sources.text_files import OK


def validate_literals(
    patterns: Sequence[str], algorithm: str = MULTI_PATTERN, alphabet: str | None = None
) -> list[str]:
    """Validate inline patterns against the search options and return the ones to search for.

    Raises:
        ValueError: if the algorithm is unknown, no patterns are given, or a pattern is empty or
            contains symbols outside the alphabet.
    """
    check_algorithm(algorithm)
    if algorithm == SINGLE_PATTERN:
        warn_of_ignored_patterns(int(len(patterns) > 1))
        patterns = patterns[:1]
    check_literals(patterns)
    if alphabet and (bad_symbols := set("".join(patterns)) - set(alphabet)):
        raise ValueError(
            f"The patterns use symbols outside the alphabet: {sorted(bad_symbols)}"
        )
    return list(patterns)


def search_folder(
    spark: SparkSession,
    patterns: DataFrame | Sequence[str],
    input_folder: str,
    output_format: str,
    folder: str,
) -> str:
    """Search every file under a folder and write one report per file to ``<folder>/reports``.

    Reports are named after their input files; see :mod:`needlemill.sinks.reports`. Files can be any
    size. Files that are not valid UTF-8 are written to ``<folder>/quarantine`` in chunks. Returns
    the path to the reports.
    """
    check_formats([output_format], REPORT_FORMATS)
    if not isinstance(patterns, DataFrame):
        patterns = patterns_from_values(spark, patterns)
    files, chunks, undecodable = load_text_pieces(spark, input_folder)
    store_table(undecodable.hint("rebalance"), folder, "quarantine")
    report_col = report_name(col("file_name"), lit(output_format)).alias("report")
    matches = find_in_pieces(
        chunks.select(report_col, "seq", "text"), "report", PatternSearch(patterns)
    )
    reports = files.where(col("status") == OK).select(report_col)
    return store_files(format_report_files(reports, matches), folder, "reports")


def search_sequence_folder(
    patterns: DataFrame, input_folder: str, folder: str
) -> DataFrame:
    """Search FASTA files by record, matching across line breaks and excluding headers.

    Files and records can be any size. Non-UTF-8 files are written to ``<folder>/quarantine``.

    Returns:
        ``(file_name, record_no, header, position, pattern)``.
    """
    loaded = load_text_pieces(patterns.sparkSession, input_folder, whole_lines=True)
    store_table(loaded.undecodable.hint("rebalance"), folder, "quarantine")
    matches = find_in_pieces(
        parse_sequence_records(loaded.pieces), "record", PatternSearch(patterns)
    )
    return matches.select("record.*", "position", "pattern")


def search_or_quarantine(
    texts: DataFrame,
    is_valid: Column,
    search: PatternSearch,
    folder: str,
    prefilter: Column | None = None,
) -> DataFrame:
    """Search valid texts and quarantine invalid ones, reading and validating each text once.

    Writes ``<folder>/matches`` and ``<folder>/quarantine``. Returns the matches, plus one row with
    a null ``pattern`` for each unmatched text.

    Args:
        prefilter: a cheap predicate; valid texts that fail it are not searched.
    """
    text = col("text")
    should_search = is_valid if prefilter is None else is_valid & prefilter
    search_input = texts.withColumns(
        {"refused": when(~is_valid, text), "text": when(should_search, text)}
    )
    results = search.matches(search_input, keep_unmatched=True)
    results = store_table(
        results, new_work_folder(texts.sparkSession, "strict-search"), "findings"
    )
    rejected = (
        results.where(~is_valid)
        .withColumnRenamed("refused", "text")
        .select(texts.columns)
    )
    matches = results.dropna(subset="pattern").select("doc_id", "position", "pattern")
    run_concurrently(
        texts.sparkSession,
        partial(store_table, rejected, folder, "quarantine"),
        partial(store_table, matches, folder, "matches"),
    )
    return results.drop("refused")


def search_strictly(
    texts: DataFrame,
    patterns: Sequence[str],
    alphabet: str | None,
    folder: str,
    algorithm: str = MULTI_PATTERN,
) -> DataFrame:
    """Validate ``(doc_id, text)`` rows against an alphabet and search the valid ones.

    The alphabet defaults to the symbols in the patterns. Invalid texts are written to
    ``<folder>/quarantine`` and excluded from ``<folder>/matches``, even if a match precedes the
    first invalid symbol. Each text is read and validated once.

    Returns:
        ``(doc_id, status, bad_position, bad_symbol, positions)``; status is ``ok`` or ``refused``.
    """
    spark = texts.sparkSession
    patterns = validate_literals(patterns, algorithm, alphabet)
    alphabet_col = lit(alphabet or "".join(patterns))
    validated = with_first_violation(
        repartition_if_small(texts).withColumn("alphabet", alphabet_col)
    )
    validated = validated.select("doc_id", "bad_position", "bad_symbol", "text")
    is_valid = col("bad_symbol").isNull()
    prefilter = col("text").contains(patterns[0]) if len(patterns) == 1 else None
    search = PatternSearch(patterns_from_values(spark, patterns))
    results = search_or_quarantine(validated, is_valid, search, folder, prefilter)
    status = when(is_valid, "ok").otherwise("refused").alias("status")
    positions = when(is_valid, sort_array(collect_list("position"))).alias("positions")
    return results.groupBy("doc_id", status, "bad_position", "bad_symbol").agg(
        positions
    )


def search_and_save(texts: DataFrame, patterns: DataFrame, folder: str) -> DataFrame:
    """Search each text with its pattern list and save the dictionary for :func:`search_saved`.

    Writes ``<folder>/dictionary`` and ``<folder>/matches`` concurrently, and returns the matches.
    """
    spark = texts.sparkSession
    search = PatternSearch(patterns, by="set_id")

    def write_dictionary() -> None:
        dictionary = build_dictionary(active_entries(patterns), precompute=False)
        save_dictionary(dictionary, f"{folder}/dictionary")
        index_dictionary(spark, f"{folder}/dictionary", per_list=True, search=search)

    write_matches = partial(store_table, search.matches(texts), folder, "matches")
    return run_concurrently(spark, write_matches, write_dictionary)[0]


def search_saved(
    texts: DataFrame, dictionary_folder: str, folder: str, per_list: bool = False
) -> DataFrame:
    """Search with a saved dictionary, then write and return ``<folder>/matches``."""
    search = load_search(texts.sparkSession, dictionary_folder, per_list)
    return store_table(search.matches(texts), folder, "matches")


def search_saved_strictly(
    texts: DataFrame, dictionary_folder: str, folder: str
) -> DataFrame:
    """Search each ``(doc_id, set_id, text)`` row with its saved list, enforcing its alphabet.

    Invalid texts are written to ``<folder>/quarantine`` with a ``status`` of ``no_dictionary`` or
    ``refused``. Only matches in valid texts are written to ``<folder>/matches``.

    Returns:
        ``(doc_id, status, bad_position, matches)``, with the matches in report order.
    """
    spark = texts.sparkSession
    alphabets = load_dictionary(spark, dictionary_folder).lists.select(
        "set_id", "alphabet"
    )
    validated = with_first_violation(
        repartition_if_small(texts).join(hint_join_by_size(alphabets), "set_id", "left")
    )
    reason = when(col("alphabet").isNull(), "no_dictionary").when(
        col("bad_symbol").isNotNull(), "refused"
    )
    validated = validated.withColumn("status", reason).drop("alphabet")
    is_valid = isnull("status")
    search = load_search(spark, dictionary_folder, per_list=True)
    results = search_or_quarantine(validated, is_valid, search, folder)
    match = struct(
        match_end().alias("end"), struct("position", "pattern").alias("match")
    )
    sorted_matches = sort_array(collect_list(when(col("pattern").isNotNull(), match)))
    matches_by_doc = results.groupBy("doc_id", "status", "bad_position").agg(
        when(is_valid, sorted_matches["match"]).alias("matches")
    )
    return matches_by_doc.fillna("searched", "status")


def search_large_file(
    patterns: DataFrame, path: str, folder: str, output_format: str = "text"
) -> DataFrame:
    """Search a single UTF-8 file of any size, reading byte ranges in parallel.

    Writes the matches to ``<folder>/matches`` and the report to ``<folder>/reports``.

    Returns:
        ``(position, pattern, match_no)``, numbered in report order.

    Raises:
        ValueError: if the file is not valid UTF-8, in which case nothing is written.
    """
    check_formats([output_format], REPORT_FORMATS)
    spark = patterns.sparkSession
    report_col = report_name(lit("report"), lit(output_format)).alias("report")
    chunks = read_file_pieces(spark, path).select(report_col, "seq", "text")
    results = find_in_pieces(chunks, "report", PatternSearch(patterns))
    matches = store_table(
        results.select("report", "position", "pattern"), folder, "matches"
    )
    store_files(
        format_report_files(spark.range(1).select(report_col), matches),
        folder,
        "reports",
    )
    return number_matches(matches, ["report"]).drop("report")


def export_matches(
    texts: DataFrame, patterns: DataFrame, formats: Sequence[str], folder: str
) -> DataFrame:
    """Search once and write ``<folder>/<format>`` for each format, overwriting earlier exports.

    Returns:
        The union of all exports, reloaded from storage, with a ``format`` column.
    """
    formats = list(dict.fromkeys(formats))
    check_formats(formats)
    spark = texts.sparkSession
    matches = checkpointed(find_matches(texts, patterns))
    run_concurrently(
        spark, *(partial(write_as, matches, folder, fmt) for fmt in formats)
    )
    exports = (
        read_as(spark, folder, fmt, matches.schema).withColumn("format", lit(fmt))
        for fmt in formats
    )
    return reduce(DataFrame.unionByName, exports)
