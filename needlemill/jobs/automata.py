"""Jobs that import saved JSON automata, apply change logs and fill in missing transitions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, lit

from needlemill.automata import tables
from needlemill.automata.calls import (
    ADDED,
    EDGE_KEY,
    STATE_KEY,
    apply_calls,
    get_latest_valid_marks,
    validate_mark_calls,
    validate_edge_calls,
)
from needlemill.automata.completion import compute_missing_transitions
from needlemill.automata.graphs import reconstruct_patterns, with_accepted_patterns
from needlemill.automata.writing import as_documents, store_documents
from needlemill.dictionary.links import FAILURE
from needlemill.operators.search import find_matches
from needlemill.plans.concurrency import run_concurrently
from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.storage import checkpointed
from needlemill.sinks.keyed_table import KeyedTable
from needlemill.sinks.tables import store_table
from needlemill.sources.automaton_files import read_automaton_folder


def import_automata(
    spark: SparkSession,
    input_folder: str,
    folder: str,
    expected_files: DataFrame | None = None,
) -> DataFrame:
    """Load a folder of JSON automata into tables, writing unreadable files to ``quarantine``.

    Writes ``automata``, ``patterns``, ``states``, ``transitions`` and ``fail_links``. Returns the
    ``automata`` table, which has one row per file.
    """
    automata = checkpointed(read_automaton_folder(spark, input_folder, expected_files))
    output_tables = {
        "automata": tables.summary_table(automata, "file_name"),
        "patterns": tables.pattern_table(automata),
        "states": tables.state_table(automata),
        "transitions": tables.edge_table(automata),
        "fail_links": tables.fail_link_table(automata),
        "quarantine": automata.where(~col("readable")).select("file_name", "content"),
    }
    writes = (
        partial(store_table, df, folder, name) for name, df in output_tables.items()
    )
    return run_concurrently(spark, *writes)[0]


def transition_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the transitions table maintained by :func:`add_transitions`."""
    schema = "automaton_id bigint, state int, symbol string, to_state int, kind string"
    return KeyedTable(spark, f"{folder}/transitions", schema, EDGE_KEY)


def add_transitions(calls: DataFrame, automata: DataFrame, folder: str) -> DataFrame:
    """Insert valid ``add_edge`` calls into a table seeded with the saved transitions.

    Writes rejected calls to ``<folder>/refused``. Returns ``(call_id, result, stored_kind)``.
    """
    spark = calls.sparkSession
    automata = checkpointed(
        automata.select("automaton_id", "highest_state", "alphabet", "edges")
    )
    target = transition_table(spark, folder)
    target.merge(tables.edge_table(automata), number=0)
    validated = checkpointed(validate_edge_calls(calls, automata, target.read()))
    is_added = col("result") == ADDED
    added = validated.where(is_added).withColumnRenamed("stored_kind", "kind")
    rejected = (
        validated.where(~is_added)
        .drop("stored_kind")
        .withColumnRenamed("result", "reason")
    )
    run_concurrently(
        spark,
        partial(target.merge, added),
        partial(store_table, rejected, folder, "refused"),
    )
    return validated.select("call_id", "result", "stored_kind")


def update_marks(calls: DataFrame, automata: DataFrame, folder: str) -> DataFrame:
    """Upsert ``mark`` and ``unmark`` calls into a table seeded with the saved accepting states.

    For each state, the call with the highest ID takes precedence, even across runs. Writes rejected
    calls to ``<folder>/refused``. Returns the updated table.
    """
    spark = calls.sparkSession
    automata = checkpointed(
        automata.select("automaton_id", "highest_state", "accepting")
    )
    target = KeyedTable(
        spark,
        f"{folder}/accepting_states",
        "automaton_id bigint, state int, was_accepting boolean, accepting boolean, "
        "last_call_id bigint",
        STATE_KEY,
    )
    initial_marks = tables.accepting_table(automata).withColumn(
        "was_accepting", lit(True)
    )
    validated = validate_mark_calls(calls, automata)
    run_concurrently(
        spark,
        partial(target.merge, initial_marks, number=0),
        partial(
            store_table, validated.where(col("reason").isNotNull()), folder, "refused"
        ),
    )
    existing = (
        target.read().drop("accepting").withColumnRenamed("last_call_id", "applied")
    )
    is_newer = col("applied").isNull() | (col("last_call_id") > col("applied"))
    upserts = (
        get_latest_valid_marks(validated)
        .join(existing, STATE_KEY, "left")
        .where(is_newer)
        .fillna(False)
    )
    target.merge(upserts)
    return target.read()


def save_edited_automata(
    calls: DataFrame, automata: DataFrame, folder: str, respell_all: bool = False
) -> str:
    """Apply all valid calls, write the documents to ``<folder>/automata`` and return their path.

    Patterns and labels are regenerated from the accepting states so that searches with the new
    files reflect those states. This applies to automata whose accepting states changed, or to all
    automata if ``respell_all`` is set.
    """
    edited = apply_calls(calls, checkpointed(automata))
    edited = checkpointed(
        with_accepted_patterns(edited, col("has_new_marks") | respell_all)
    )
    return store_documents(as_documents(edited, tables.edge_table(edited)), folder)


def search_accepted_words(
    requests: DataFrame, automaton_folder: str, folder: str
) -> DataFrame:
    """Search each ``(request_id, automaton_id, text)`` row for the words its automaton accepts.

    Writes and returns ``<folder>/matches``, with both IDs, ``position``, ``pattern`` and ``state``.
    """
    automata = read_automaton_folder(requests.sparkSession, automaton_folder).where(
        "readable"
    )
    patterns = checkpointed(reconstruct_patterns(automata).drop("label_agrees"))
    texts = requests.select("request_id", "automaton_id", "text").dropna()
    matches = find_matches(texts, patterns, by="automaton_id")
    matches_with_state = matches.join(
        hint_join_by_size(patterns), ["automaton_id", "pattern"]
    )
    return store_table(
        matches_with_state.select(*matches.columns, "state"), folder, "matches"
    )


def precompute_automata(
    spark: SparkSession, input_folder: str, folder: str
) -> DataFrame:
    """Fill in the missing transitions of a folder of JSON automata from their failure links.

    Writes the completed documents to ``<folder>/automata`` and unreadable files to ``quarantine``.
    Automata that still lack transitions are listed in ``incomplete`` with the number missing.

    Returns:
        The ``missing`` table; see
        :func:`~needlemill.automata.completion.compute_missing_transitions`.
    """
    files = checkpointed(read_automaton_folder(spark, input_folder))
    automata = files.where("readable")
    unreadable = files.where(~col("readable"))
    missing = store_table(compute_missing_transitions(automata), folder, "missing")
    is_valid_edge = col("to_state").isNotNull() & (length("symbol") == 1)
    new_edges = missing.where(is_valid_edge).withColumn("kind", lit(FAILURE))
    gap_counts = (
        missing.where(~is_valid_edge)
        .groupBy("automaton_id")
        .agg(count("*").alias("n_gaps"))
    )
    documents = as_documents(
        automata, tables.edge_table(automata).unionByName(new_edges)
    )
    run_concurrently(
        spark,
        partial(store_documents, documents, folder),
        partial(store_table, gap_counts, folder, "incomplete"),
        partial(
            store_table, unreadable.select("file_name", "content"), folder, "quarantine"
        ),
    )
    return missing
