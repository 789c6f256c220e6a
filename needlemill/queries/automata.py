"""Queries on the saved JSON automata and their call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnotnull

from needlemill.automata import frontiers, graphs, tables
from needlemill.automata.calls import resolve_lookups
from needlemill.automata.parsing import parse_automata
from needlemill.automata.replay import replay_texts
from needlemill.jobs.automata import (
    add_transitions,
    save_edited_automata,
    search_accepted_words,
    update_marks,
)
from needlemill.plans.joins import prepare_lookup_table
from needlemill.plans.storage import checkpointed, new_work_folder
from needlemill.queries.inputs import build_probe_automaton, saved_automata
from needlemill.sources.automaton_files import read_automaton_folder
from needlemill.sources.tables import read_table


def saved_automaton_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested transitions of all parseable automata into one edge table."""
    return tables.edges_with_acceptance(saved_automata(spark, data_dir))


def check_saved_automata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check automata for dangling states, unknown symbols, invalid kinds and missing entries."""
    raw_automata = read_table(spark, data_dir, "saved_automata", "automaton_id", "body")
    return tables.find_integrity_problems(parse_automata(raw_automata))


def lookup_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next state, transition kind and acceptance for each lookup call."""
    automata = saved_automata(spark, data_dir).select(
        "automaton_id", "highest_state", "accepting", "edges"
    )
    return resolve_lookups(
        read_table(spark, data_dir, "automaton_calls"), checkpointed(automata)
    )


def add_transitions_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the proposed transitions, store the valid ones and return the result for each."""
    calls = read_table(spark, data_dir, "automaton_calls")
    return add_transitions(
        calls, saved_automata(spark, data_dir), new_work_folder(spark, "edges")
    )


def update_accepting_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all valid mark and unmark calls and return the stored accepting states."""
    calls = read_table(spark, data_dir, "automaton_calls")
    return update_marks(
        calls, saved_automata(spark, data_dir), new_work_folder(spark, "marks")
    )


def rewrite_edited_automata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each parseable automaton with the calls applied, then reload and summarize it."""
    calls = read_table(spark, data_dir, "automaton_calls")
    folder = new_work_folder(spark, "edited-automata")
    path = save_edited_automata(calls, saved_automata(spark, data_dir), folder)
    return tables.summary_table(read_automaton_folder(spark, path))


def search_with_edited_automata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save automata with updated accepting states, then search each request for accepted words."""
    calls = read_table(spark, data_dir, "automaton_calls").where(
        col("op").isin("mark", "unmark")
    )
    automata = saved_automata(spark, data_dir)
    folder = new_work_folder(spark, "marked-automata")
    path = save_edited_automata(calls, automata, folder, respell_all=True)
    matches = search_accepted_words(
        read_table(spark, data_dir, "search_requests"), path, folder
    )
    previously_accepting = prepare_lookup_table(tables.accepting_table(automata))
    was_accepting = isnotnull("accepting").alias("was_accepting")
    return matches.join(previously_accepting, ["automaton_id", "state"], "left").select(
        "request_id", "position", "pattern", "state", was_accepting
    )


def scan_with_saved_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each request's text through its saved automaton and report where it accepts or halts."""
    requests = read_table(
        spark, data_dir, "search_requests", "request_id", "automaton_id", "text"
    )
    return replay_texts(requests, "request_id", saved_automata(spark, data_dir))


def automaton_breadth_first_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges reachable from each automaton's initial state, by BFS level."""
    return graphs.edges_by_level(saved_automata(spark, data_dir))


def panel_edges_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the edges of the probe panel's completed automaton by BFS over its edge table."""
    automaton = build_probe_automaton(spark, data_dir)
    edges = automaton.rows.select("automaton_id", "state", inline("edges"))
    roots = automaton.heads.select("automaton_id", col("initial_state").alias("state"))
    return frontiers.number_edges_by_level(edges, roots).drop("automaton_id")


def automaton_useless_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states that are unreachable or can never lead to a match."""
    return graphs.find_useless_states(saved_automata(spark, data_dir))


def recover_saved_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct patterns from success edges for automata saved without a pattern list."""
    without_patterns = saved_automata(spark, data_dir).where(
        col("listed_patterns").isNull()
    )
    return graphs.reconstruct_patterns(without_patterns)


def audit_saved_fail_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored failure links that would cause missed or spurious matches."""
    return graphs.find_incorrect_fail_links(saved_automata(spark, data_dir))
