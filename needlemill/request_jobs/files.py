"""Process requests that use a pattern file or a saved automaton. No alphabet is enforced."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from needlemill.automata.loading import load_automata
from needlemill.operators.pieces import join_pieces
from needlemill.operators.search import PatternSearch
from needlemill.plans.concurrency import run_concurrently
from needlemill.plans.joins import hint_join_by_size, prepare_lookup_table
from needlemill.plans.storage import checkpointed
from needlemill.request_jobs.matching import (
    file_segments,
    literal_segments,
    match_requests,
    source_key,
    with_file_error,
)
from needlemill.sinks.files import store_files
from needlemill.sinks.reports import format_report_files, report_name
from needlemill.sinks.tables import store_table
from needlemill.sources.folders import file_id
from needlemill.sources.large_files import load_text_pieces
from needlemill.sources.pattern_files import (
    NO_PATTERNS,
    distinct_file_patterns,
    build_load_report,
)
from needlemill.sources.text_files import OK


def report_file_requests(
    requests: DataFrame, pattern_folder: str, text_folder: str, folder: str
) -> str:
    """Search ``<file_id>.txt`` for the lines of ``<list_id>.txt``, for requests with both IDs.

    Writes ``<request_id>.csv`` files to ``<folder>/reports`` and returns their path. Failed
    requests are written to ``<folder>/failed``.
    """
    spark = requests.sparkSession
    pattern_files, text_files = run_concurrently(
        spark,
        lambda: load_text_pieces(spark, pattern_folder, whole_lines=True),
        lambda: load_text_pieces(spark, text_folder),
    )
    lists, lines, _ = (df.withColumn("list_id", file_id("txt")) for df in pattern_files)
    files, chunks, _ = (df.withColumn("file_id", file_id("txt")) for df in text_files)
    patterns = checkpointed(distinct_file_patterns(lines, "list_id"))
    statuses = prepare_lookup_table(
        build_load_report(lists, patterns, "list_id").select("list_id", "status")
    )
    failure_reason = (
        when(col("status") == OK, col("file_problem"))
        .when(col("status") == NO_PATTERNS, NO_PATTERNS)
        .otherwise("unreadable_patterns")
    )
    file_requests = requests.select("request_id", "list_id", "file_id").dropna()
    resolved = with_file_error(
        file_requests.join(statuses, "list_id", "left"), files
    ).select(
        "request_id",
        report_name(col("request_id"), lit("csv")).alias("report"),
        col("list_id").alias("list_key"),
        source_key("file", "file_id").alias("text_key"),
        failure_reason.alias("reason"),
    )
    valid_requests = _quarantine_failures(resolved, folder)
    search = PatternSearch(
        patterns.withColumnRenamed("list_id", "list_key"), by="list_key"
    )
    keyed_chunks = chunks.withColumn("text_key", source_key("file", "file_id"))
    matches = match_requests(
        valid_requests, search, join_pieces(keyed_chunks, "text_key", search.overlap)
    )
    return store_files(format_report_files(valid_requests, matches), folder, "reports")


def search_automaton_requests(
    requests: DataFrame, automaton_folder: str, files: DataFrame, folder: str
) -> DataFrame:
    """Search each request's ``text``, falling back to its file, with ``<automaton_id>.json``.

    Automata of any size are supported. Each is rebuilt from its patterns, so errors in its stored
    transitions and failure links cannot cause missed matches. Writes ``<folder>/failed`` and
    ``<folder>/matches``, and returns the matches.

    Args:
        files: decoded text files, keyed by ``file_id``.
    """
    loaded = load_automata(requests.sparkSession, automaton_folder)
    valid_automata = loaded.automata.where(col("problem").isNull())
    readable = hint_join_by_size(
        valid_automata.select("automaton_id", lit(True).alias("readable"))
    )
    is_literal = col("text").isNotNull()
    failure_reason = when(col("readable").isNull(), "unreadable_patterns").when(
        ~is_literal, col("file_problem")
    )
    text_key = when(is_literal, source_key("literal", "request_id")).otherwise(
        source_key("file", "file_id")
    )
    automaton_requests = requests.where(col("automaton_id").isNotNull())
    resolved = with_file_error(
        automaton_requests.join(readable, "automaton_id", "left"), files
    ).select(
        "request_id",
        "automaton_id",
        col("automaton_id").alias("list_key"),
        text_key.alias("text_key"),
        failure_reason.alias("reason"),
    )
    valid_requests = _quarantine_failures(resolved, folder)
    patterns = checkpointed(loaded.patterns.toDF("list_key", "pattern"))
    search = PatternSearch(patterns, by="list_key")
    segments = literal_segments(automaton_requests).unionByName(file_segments(files))
    matches = match_requests(valid_requests, search, segments).select(
        "request_id", "automaton_id", col("position").cast("int"), "pattern"
    )
    return store_table(matches, folder, "matches")


def _quarantine_failures(requests: DataFrame, folder: str) -> DataFrame:
    requests = checkpointed(requests)
    has_failed = col("reason").isNotNull()
    store_table(
        requests.where(has_failed).select("request_id", "reason"), folder, "failed"
    )
    return requests.where(~has_failed).drop("reason")
