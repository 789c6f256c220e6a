"""Jobs for the build command, which compiles pattern lists into dictionaries or JSON automata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from needlemill.automata.writing import store_documents
from needlemill.dictionary.export import (
    STATE_RECORD_SCHEMA,
    build_list_documents,
    build_state_records,
)
from needlemill.dictionary.long_patterns import LongAutomata, build_long_automata
from needlemill.dictionary.numbered import build_numbered
from needlemill.dictionary.store import (
    index_dictionary,
    load_dictionary,
    save_dictionary,
)
from needlemill.dictionary.tables import as_single_list, build_dictionary
from needlemill.operators.patterns import (
    active_entries,
    check_options,
    describe_lists,
    warn_of_ignored_patterns,
)
from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.storage import checkpointed
from needlemill.sinks.formats import read_as, write_as
from needlemill.sinks.tables import store_table
from needlemill.sources.folders import file_id
from needlemill.sources.large_files import load_text_pieces
from needlemill.sources.pattern_files import distinct_file_patterns, build_load_report
from needlemill.sources.text_files import OK

BUILT = "built"


def build_from_lists(
    pattern_sets: DataFrame,
    patterns: DataFrame,
    folder: str,
    per_list: bool = True,
    numbered: bool = False,
) -> DataFrame:
    """Validate pattern lists, build each with its options and save the dictionary to a folder.

    Writes invalid lists to ``<folder>/rejected`` with a reason. Rerunning overwrites all tables.

    Args:
        pattern_sets: ``(set_id, algorithm, alphabet, precompute)``.
        patterns: ``(set_id, pattern_id, pattern)``.
        per_list: whether the search index saved with the tables is for per-list searches.
        numbered: identify states by number instead of by prefix, as required for long patterns; see
            :mod:`needlemill.dictionary.numbered`.

    Returns:
        One row per list with its ``status``, ``warned`` flag and row counts in the saved tables.
    """
    lists = validate_lists(pattern_sets, patterns)
    _write_rejected(lists, folder)
    entries = get_used_entries(lists, patterns)
    options = lists.select("set_id", "alphabet", "precompute")
    if numbered:
        save_dictionary(build_numbered(entries, options), folder)
    else:
        save_dictionary(build_dictionary(active_entries(entries), options), folder)
    index_dictionary(pattern_sets.sparkSession, folder, per_list)
    row_counts = load_dictionary(pattern_sets.sparkSession, folder).sizes(
        n_patterns="patterns",
        n_symbols="alphabet",
        n_states="states",
        n_transitions="transitions",
    )
    statuses = lists.select(
        "set_id", coalesce("problem", lit(BUILT)).alias("status"), "warned"
    )
    return statuses.join(row_counts, "set_id", "left")


def build_compact(patterns: DataFrame, folder: str) -> None:
    """Save all valid patterns as one list, with failure links but no precomputed transitions."""
    entries = active_entries(as_single_list(patterns))
    save_dictionary(build_dictionary(entries, precompute=False), folder)
    index_dictionary(patterns.sparkSession, folder)


def build_long_patterns(chunks: DataFrame, key: str, folder: str) -> LongAutomata:
    """Build and save one automaton per pattern of any length, given as ``(key, seq, text)`` chunks.

    Writes empty patterns to ``<folder>/rejected``. Returns the automata reloaded from storage.
    """
    build_long_automata(chunks, key).save(folder)
    automata = LongAutomata.load(chunks.sparkSession, folder)
    rejected = (
        chunks.select(key).dropna().distinct().join(automata.patterns, key, "left_anti")
    )
    store_table(rejected.withColumn("reason", lit("empty_pattern")), folder, "rejected")
    return automata


def load_pattern_folder(
    spark: SparkSession,
    pattern_folder: str,
    folder: str,
    expected_files: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read a folder of pattern files and write each file's status and count to ``<folder>/files``.

    Returns:
        The distinct patterns per file and the load report. Both identify a file's list by
        ``set_id``, which is its :func:`~needlemill.sources.folders.file_id`.
    """
    loaded = load_text_pieces(spark, pattern_folder, expected_files, whole_lines=True)
    files, chunks, _ = (df.withColumn("set_id", file_id("txt")) for df in loaded)
    patterns = checkpointed(distinct_file_patterns(chunks, "set_id"))
    load_report = build_load_report(files, patterns, "set_id").hint("rebalance")
    return patterns, store_table(load_report, folder, "files")


def build_from_folder(
    spark: SparkSession,
    pattern_folder: str,
    folder: str,
    expected_files: DataFrame | None = None,
) -> DataFrame:
    """Build and save the full dictionary for every file that contains at least one pattern.

    Returns:
        One row per file with its ``status``, ``n_loaded`` and row counts in the saved tables.
    """
    patterns, files = load_pattern_folder(spark, pattern_folder, folder, expected_files)
    save_dictionary(build_dictionary(patterns.withColumn("active", lit(True))), folder)
    index_dictionary(spark, folder, per_list=True)
    row_counts = load_dictionary(spark, folder).sizes(
        n_patterns="patterns",
        n_states="states",
        n_transitions="transitions",
        n_outputs="outputs",
    )
    return files.replace(OK, BUILT, "status").join(row_counts, "set_id", "left")


def build_documents(
    pattern_sets: DataFrame, patterns: DataFrame, folder: str
) -> DataFrame:
    """Like :func:`build_from_lists`, but write ``<set_id>.json`` files to ``<folder>/automata``.

    Returns:
        One row per list with its ``status`` and the number of ignored entries, ``n_ignored``.
    """
    lists = validate_lists(pattern_sets, patterns)
    _write_rejected(lists, folder)
    options = lists.select("set_id", "is_single", "alphabet", "precompute").fillna(True)
    store_documents(
        build_list_documents(get_used_entries(lists, patterns), options), folder
    )
    return lists.select(
        "set_id",
        coalesce("problem", lit(BUILT)).alias("status"),
        when(col("warned"), col("n_entries") - 1).otherwise(0).alias("n_ignored"),
    )


def export_state_records(patterns: DataFrame, folder: str) -> DataFrame:
    """Write every list's automaton to ``<folder>/json``, one line per state, and read it back."""
    write_as(build_state_records(patterns), folder, "json")
    return read_as(patterns.sparkSession, folder, "json", STATE_RECORD_SCHEMA)


def validate_lists(pattern_sets: DataFrame, patterns: DataFrame) -> DataFrame:
    """Validate each list's options and warn about ignored patterns.

    See :func:`~needlemill.operators.patterns.check_options` for the validation rules.
    """
    sets_with_stats = pattern_sets.join(
        describe_lists(patterns, "set_id"), "set_id", "left"
    )
    lists = checkpointed(check_options(sets_with_stats))
    warn_of_ignored_patterns(lists.where("warned").count())
    return lists


def get_used_entries(lists: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the entries of valid lists, keeping only the first for single-pattern lists."""
    valid_lists = lists.where(col("problem").isNull()).select(
        "set_id", "is_single", "first_id"
    )
    is_used = ~col("is_single") | (col("pattern_id") == col("first_id"))
    return (
        patterns.join(hint_join_by_size(valid_lists), "set_id")
        .where(is_used)
        .select(*patterns.columns)
    )


def _write_rejected(lists: DataFrame, folder: str) -> None:
    reasons = lists.select("set_id", col("problem").alias("reason"))
    store_table(reasons.where(col("reason").isNotNull()), folder, "rejected")
