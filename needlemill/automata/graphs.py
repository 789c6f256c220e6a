"""Reachability in saved automata: levels, useless states, state words and failure link audits.

A saved automaton is a single document, so its graph fits in one row. Traversing it within that row
takes one pass, whereas joins would need a shuffle for every level of the deepest automaton.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    arrow_udf,
    coalesce,
    explode,
    get,
    inline,
    least,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    when,
)

from needlemill.automata.parsing import state_exists
from needlemill.automata.tables import enumerate_states, unnest
from needlemill.automata.walks import edge_depths, reached_states, spelled_words
from needlemill.dictionary.links import SUCCESS, link_states
from needlemill.operators.patterns import MULTI_PATTERN, SINGLE_PATTERN
from needlemill.plans.joins import hint_join_by_size
from needlemill.plans.storage import checkpointed


def edges_by_level(automata: DataFrame) -> DataFrame:
    """Number the edges reachable from the initial state, ordered by depth, state and symbol.

    Self-loops on the initial state are excluded. Returns
    ``(automaton_id, edge_no, depth, from_state, symbol, to_state)``.
    """
    initial_state = F.col("initial_state")
    depths_udf = arrow_udf(edge_depths, "array<int>")
    edges = arrays_zip(
        "depth",
        F.col("edges.state").alias("from_state"),
        F.col("edges.symbol").alias("symbol"),
        F.col("edges.to_state").alias("to_state"),
    )
    reachable_edges = F.filter(
        edges,
        lambda edge: edge["depth"].isNotNull()
        & ((edge["from_state"] != initial_state) | (edge["to_state"] != initial_state)),
    )
    return (
        automata.where(initial_state.isNotNull())
        .withColumn(
            "depth", depths_udf("edges.state", "edges.to_state", array(initial_state))
        )
        .select(
            "automaton_id",
            posexplode(sort_array(reachable_edges)).alias("index", "edge"),
        )
        .select(
            "automaton_id", (F.col("index") + 1).cast("long").alias("edge_no"), "edge.*"
        )
    )


def find_useless_states(automata: DataFrame) -> DataFrame:
    """Return the existing states that are not both ``reachable`` from 0 and ``productive``.

    A state is productive if it is accepting or can reach an accepting state. Nonexistent states
    are ignored.
    """
    reach_udf = arrow_udf(reached_states, "array<int>")
    valid_edges = F.filter(
        "edges",
        lambda edge: state_exists(edge["state"]) & state_exists(edge["to_state"]),
    )
    reachability = checkpointed(
        automata.withColumn("edges", valid_edges).select(
            "automaton_id",
            "highest_state",
            reach_udf("edges.state", "edges.to_state", array(lit(0))).alias(
                "reachable"
            ),
            reach_udf(
                "edges.to_state", "edges.state", F.filter("accepting", state_exists)
            ).alias("productive"),
        )
    )
    n_useful = least(size("reachable"), size("productive"))
    affected_automata = reachability.where(n_useful <= F.col("highest_state"))
    states = enumerate_states(affected_automata)
    for flag_name in ("reachable", "productive"):
        flagged_states = affected_automata.select(
            "automaton_id",
            explode(flag_name).alias("state"),
            lit(True).alias(flag_name),
        )
        states = states.join(
            flagged_states.hint("merge"), ["automaton_id", "state"], "left"
        )
    return states.fillna(False).where(~(F.col("reachable") & F.col("productive")))


def reconstruct_patterns(automata: DataFrame) -> DataFrame:
    """Reconstruct the word of each accepting state and compare it with the stored label.

    Returns ``(automaton_id, state, pattern, label_agrees)``; ``pattern`` is null if no path of
    success edges leads to the state.
    """
    labelled_words = arrays_zip("words", coalesce("labels", array()).alias("label"))
    word = F.col("words.word")
    return (
        _with_state_words(automata, F.col("accepting"))
        .select("automaton_id", inline(labelled_words))
        .select(
            "automaton_id",
            "words.state",
            word.alias("pattern"),
            (F.col("label") == word).alias("label_agrees"),
        )
    )


def with_accepted_patterns(automata: DataFrame, condition: Column) -> DataFrame:
    """Replace patterns and labels with the non-empty words of the accepting states.

    Only rows matching ``condition`` are updated. A single-pattern automaton that no longer has
    exactly one pattern becomes a multi-pattern one.
    """
    accepted_words = F.filter("words", lambda entry: entry["word"] != "")
    is_single = F.col("algorithm").eqNullSafe(SINGLE_PATTERN) & (
        size(accepted_words) == 1
    )
    labels = map_from_entries(accepted_words).cast("map<string, string>")
    derived = {
        "algorithm": when(is_single, SINGLE_PATTERN).otherwise(MULTI_PATTERN),
        "listed_patterns": accepted_words["word"],
        "pattern_map": when(~is_single, labels),
    }
    updates = {
        name: when(condition, col).otherwise(F.col(name))
        for name, col in derived.items()
    }
    return (
        _with_state_words(automata, sort_array("accepting"))
        .withColumns(updates)
        .drop("words")
    )


def find_incorrect_fail_links(automata: DataFrame) -> DataFrame:
    """Compare stored failure links with the expected links computed from the states' words.

    Returns ``(automaton_id, state, word, stored_fail, right_fail)`` for each mismatch.
    """
    state = F.col("state")
    with_links = automata.where(F.col("fail_functions").isNotNull())
    with_words = _with_state_words(
        with_links, array_union(array(lit(0)), "edges.to_state")
    )
    reachable = unnest(with_words, "words", "fail_functions").where(
        F.col("word").isNotNull()
    )
    words = checkpointed(
        reachable.select(
            F.col("automaton_id").alias("set_id"),
            F.col("word").alias("state"),
            state.alias("state_id"),
            when(state > 0, get("fail_functions", state - 1)).alias("stored_fail"),
        )
    )
    expected_links = link_states(words.withColumn("accepting", lit(False)))
    ids = words.select(
        "set_id", state.alias("fail_state"), F.col("state_id").alias("right_fail")
    )
    return (
        expected_links.join(hint_join_by_size(ids), ["set_id", "fail_state"])
        .where(~F.col("stored_fail").eqNullSafe(F.col("right_fail")))
        .select(
            F.col("set_id").alias("automaton_id"),
            F.col("state_id").alias("state"),
            state.alias("word"),
            "stored_fail",
            "right_fail",
        )
    )


def _with_state_words(automata: DataFrame, target_states: Column) -> DataFrame:
    """Add ``words``, an array of ``(state, word)`` structs for the target states.

    A state's word is the shortest string along success edges from state 0, with ties broken
    lexicographically. It is null if there is no such path.
    """
    words_udf = arrow_udf(spelled_words, "array<string>")
    sorted_edges = sort_array(F.filter("edges", lambda edge: edge["kind"] == SUCCESS))
    words = words_udf(
        "trie.state", "trie.symbol", "trie.to_state", array(lit(0)), "state"
    )
    return (
        automata.withColumns({"trie": sorted_edges, "state": target_states})
        .withColumn("word", words)
        .select(*automata.columns, arrays_zip("state", "word").alias("words"))
    )
