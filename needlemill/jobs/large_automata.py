"""Import, traverse and search with JSON automata that are too large for one machine."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    when,
)

from needlemill.automata.frontiers import find_shortest_words, compute_state_depths
from needlemill.automata.loading import AutomatonTables, load_automata, load_automaton
from needlemill.jobs.search import search_or_quarantine
from needlemill.operators.alphabets import with_first_violation
from needlemill.operators.search import PatternSearch
from needlemill.plans.concurrency import run_concurrently
from needlemill.plans.joins import hint_sort_merge
from needlemill.plans.partitioning import repartition_if_small
from needlemill.plans.storage import checkpointed
from needlemill.sinks.tables import store_table


class TraversedAutomaton(NamedTuple):
    """The states, accepted patterns and alphabet found by traversing an automaton.

    Attributes:
        states: ``(state, depth, pattern, accepting)``. ``depth`` is the length of the shortest path
            from state 0. For accepting states, ``pattern`` is the string along that path. Both are
            null for unreachable states.
        alphabet: the stored alphabet, falling back to the transition symbols if it is empty.
    """

    states: DataFrame
    alphabet: str


def import_large_automata(
    spark: SparkSession, input_folder: str, folder: str
) -> AutomatonTables:
    """Load JSON automata of any size, write their tables to ``folder`` and return the tables.

    Unreadable files have ``problem`` set in the ``automata`` table and no rows in the other tables.
    """
    return _write_tables(load_automata(spark, input_folder), folder)


def traverse_automaton(automaton: AutomatonTables) -> TraversedAutomaton:
    """Derive state depths and patterns from the transitions and accepting states.

    Stored patterns and labels are ignored.
    """
    edges = checkpointed(automaton.transitions.drop("kind"))
    depths = compute_state_depths(
        edges, automaton.automata.select("automaton_id", lit(0).alias("state"))
    )
    words = find_shortest_words(edges, depths, automaton.states.where("accepting"))
    states = automaton.states.select("state", "accepting")
    for state_attrs in (depths, words):
        states = states.join(
            hint_sort_merge(state_attrs.drop("automaton_id")), "state", "left"
        )

    def collect_alphabet(df: DataFrame) -> str:
        single_chars = df.where(length("symbol") == 1)
        return single_chars.agg(array_join(collect_set("symbol"), "")).first()[0]

    enriched = states.select(
        "state", "depth", col("word").alias("pattern"), "accepting"
    )
    return TraversedAutomaton(
        checkpointed(enriched),
        collect_alphabet(automaton.alphabet) or collect_alphabet(edges),
    )


def search_with_automaton(path: str, texts: DataFrame, folder: str) -> DataFrame:
    """Search ``(doc_id, text)`` rows for the patterns accepted by a JSON automaton.

    Writes the automaton's tables to ``<folder>/automaton``, texts with symbols outside its alphabet
    to ``<folder>/quarantine``, and matches in the remaining texts to ``<folder>/matches``.

    Returns:
        ``(state, depth, pattern, n_matches)``; the last two are null for non-accepting states.

    Raises:
        ValueError: if the file is unreadable, in which case nothing is written.
    """
    automaton = _write_tables(
        load_automaton(texts.sparkSession, path), f"{folder}/automaton"
    )
    states, alphabet = traverse_automaton(automaton)
    validated = with_first_violation(
        repartition_if_small(texts).withColumn("alphabet", lit(alphabet))
    )
    reason = when(col("bad_symbol").isNotNull(), "foreign_symbol").alias("reason")
    with_reason = validated.select(
        "doc_id", reason, "bad_position", "bad_symbol", "text"
    )
    results = search_or_quarantine(
        with_reason, isnull("reason"), PatternSearch(states), folder
    )

    counts = results.dropna(subset="pattern").groupBy("pattern").count()
    n_matches = when(col("accepting"), coalesce("count", lit(0))).alias("n_matches")
    # Most states have a null pattern; exclude them from the join to avoid skew on the null key.
    joined = states.dropna(subset="pattern").join(
        hint_sort_merge(counts), "pattern", "left"
    )
    all_states = joined.unionByName(
        states.where(isnull("pattern")), allowMissingColumns=True
    )
    return all_states.select("state", "depth", "pattern", n_matches)


def _write_tables(tables: AutomatonTables, folder: str) -> AutomatonTables:
    writes = (
        partial(store_table, df, folder, name) for name, df in vars(tables).items()
    )
    return AutomatonTables(*run_concurrently(tables.automata.sparkSession, *writes))
